"""Jobs over the yearly combine feed as uploaded: one input per combine year.

The yearly inputs keep their header rows (a file read without skipping
headers), so counts and exports here see them as data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprintlake.functions.text import BYTE_ORDER_MARK
from sprintlake.operators.setops import union_many
from sprintlake.plans.feeds import YEARLY_COLUMNS
from sprintlake.sources.files import compact_parts, export_directory, text_value
from sprintlake.sources.tables import create_table_as, table_name


def is_header_row(player: str = "player", pos: str = "pos"):
    """A header row: position exactly ``Pos`` and player exactly ``Player``, maybe after one byte-order mark."""
    return (F.col(pos) == "Pos") & F.col(player).isin("Player", BYTE_ORDER_MARK + "Player")


def input_counts(raw_yearly: DataFrame) -> DataFrame:
    """Rows and header rows per combine year, plus a total row with ``combine_year`` NULL.

    ``rollup`` computes the per-year rows and the total from one partial
    aggregate.
    """
    return (
        raw_yearly.rollup("combine_year")
        .agg(F.count(F.lit(1)).alias("row_count"), F.count_if(is_header_row()).alias("header_rows"))
        .select(F.col("combine_year").cast("int").alias("combine_year"), "row_count", "header_rows")
    )


def union_of_inputs(spark: SparkSession, raw_yearly: DataFrame, database: str, inputs_dir: str) -> DataFrame:
    """Store each yearly input as an all-text table ``yearly_<combine year>`` and return the union of all.

    All are written in one pass; a missing year gives ``yearly_unknown``.
    """
    fields = raw_yearly.select(*YEARLY_COLUMNS)
    label = F.coalesce(F.col("combine_year").cast("string"), F.lit("unknown")).alias("input")
    raw_yearly.select(*YEARLY_COLUMNS, label).write.partitionBy("input").parquet(inputs_dir)
    inputs = [
        spark.catalog.createTable(
            table_name(database, f"yearly_{year}"), path=f"{inputs_dir}/input={year}", source="parquet", schema=fields.schema
        )
        for (year,) in raw_yearly.select(label).distinct().orderBy("input").collect()  # one row per year
    ]
    return union_many(inputs or [fields])


def assemble(
    spark: SparkSession,
    raw_yearly: DataFrame,
    database: str,
    inputs_dir: str,
    export_dir: str,
    merged_dir: str,
    mode: str = "errorifexists",
) -> DataFrame:
    """Union the yearly inputs into one delimited file for the yearly cleaner.

    1. Store each yearly input as an all-text table ``yearly_<combine year>``.
    2. Store their union, the thirteen fields with no year column, as a table.
    3. Export the union as unquoted comma-delimited part files (NULL as
       ``\\N``); with ``mode='overwrite'`` an export directory the caller owns
       is replaced, by default an existing one makes the job fail.
    4. Merge the part files into one file.

    Returns the exported lines, computed from the stored union.
    """
    union = table_name(database, "yearly_union")
    create_table_as(union_of_inputs(spark, raw_yearly, database, inputs_dir), union)
    lines = export_directory(spark.table(union), export_dir, mode=mode)
    compact_parts(spark, export_dir, merged_dir, 1)
    return text_value(lines)
