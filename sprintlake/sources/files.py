"""Delimited files: readers and writers.

Readers bind every field as text or as a declared type; writers produce
either unquoted delimited part files (``\\N`` for NULL, as warehouse exports
do) or a single headed CSV file. The CSV readers accept LF and CRLF
files and a leading byte-order mark; the text reader and all writers use
``\\n`` only, so a carriage return that belongs to the data is kept rather
than taken for a line break.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sprintlake.functions.text import BYTE_ORDER_MARK, NULL_TOKEN, join_fields
from sprintlake.operators.reshape import quoted
from sprintlake.sources.workspace import checkpointed

LINE_SEP = "\n"


def scan_csv(spark: SparkSession, path: str, quote: str = "") -> DataFrame:
    """Comma-delimited text with a header; every field a string, columns named by the trimmed header.

    No quote handling unless ``quote`` is given.
    """
    df = spark.read.csv(path, header=True, quote=quote, inferSchema=False)
    return df.toDF(*[c.strip() for c in df.columns])


def scan_typed(spark: SparkSession, path: str, schema: str, skip_header: bool = True, quote: str = "") -> DataFrame:
    """Delimited text bound by position to a fixed schema, skipping each file's first line.

    ``\\N``, empty fields and values that do not parse as the declared type
    are NULL; missing trailing fields are NULL; extra fields are ignored.
    No quote handling unless ``quote`` is given; a quote inside a quoted
    field is then doubled.
    """
    return spark.read.csv(
        path,
        schema=schema,
        header=skip_header,
        quote=quote,
        escape=quote or "\\",
        nullValue=NULL_TOKEN,
        mode="PERMISSIVE",
        enforceSchema=True,
    )


def scan_raw(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Delimited text as all-string columns without skipping headers, so headers arrive as rows."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    return spark.read.csv(path, schema=schema, header=False, quote="", mode="PERMISSIVE")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files as one row per ``\\n``-terminated line (column ``value``)."""
    return spark.read.text(path, lineSep=LINE_SEP)


def export_directory(
    df: DataFrame,
    path: str,
    columns: Sequence[str] | None = None,
    sep: str = ",",
    mode: str = "errorifexists",
) -> DataFrame:
    """Write a directory of unquoted delimited part files: no header, NULL as ``\\N``.

    Fields are joined as they are, so a value holding the separator is not
    quoted; each task writes its own part file. By default an existing
    directory makes the write fail; ``mode='overwrite'`` replaces it, for
    callers that own the directory. Returns the lines written.
    """
    cols = list(columns) if columns is not None else df.columns
    lines = df.select(join_fields([quoted(c) for c in cols], sep).alias("value"))
    lines.write.mode(mode).text(path, lineSep=LINE_SEP)
    return lines


def export_single_csv(
    df: DataFrame,
    path: str,
    header: Sequence[str],
    mode: str = "errorifexists",
    null_value: str = "",
) -> None:
    """Write one headed CSV file (the only part file in directory ``path``).

    The one task that writes the file also reads ``df``, so pass stored rows:
    as Parquet they are much smaller than they would be in a shuffle.
    ``mode='errorifexists'`` fails when the output
    exists; ``'overwrite'`` replaces it. Values holding a comma are quoted,
    quotes inside them doubled; an empty text is written as ``""``, which
    tells it from a NULL.
    """
    out = df.toDF(*header)
    (
        out.coalesce(1)
        .write.mode(mode)
        .option("header", True)
        .option("nullValue", null_value)
        .option("emptyValue", '""')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("lineSep", LINE_SEP)
        .csv(path)
    )


def deal_out(sources: DataFrame, size: str, files: int) -> DataFrame:
    """Add ``file_no``, from 0 to ``files - 1``: the output file that takes each source file.

    Sources are dealt out by size, largest first, in turn and then in turn
    backwards, so every output file gets some and their sizes are similar.
    ``sources`` has one row per source file, few enough to rank together.
    """
    turn = F.row_number().over(Window.orderBy(F.desc(size), *[c for c in sources.columns if c != size])) - 1
    place = turn % files
    backwards = F.floor(turn / files) % 2 == 1
    return sources.withColumn("file_no", F.when(backwards, files - 1 - place).otherwise(place).cast("int"))


def in_one_part(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` by ``order`` as a single partition, for a file that one task writes.

    Ranges of rows are sorted by tasks of their own and stored, so the writer
    reads one after the other and never holds the rows to sort them.
    """
    return checkpointed(rows.repartitionByRange(*order).sortWithinPartitions(*order)).coalesce(1)


def compact_parts(spark: SparkSession, source: str, target: str, files: int = 1) -> None:
    """Concatenate the part files of ``source`` into ``files`` files under ``target``, byte for byte.

    Parts are read line by line, so their size does not matter. The line
    reader drops a byte-order mark that opens a part; a part that is longer
    than its lines had one, and its first line gets it back. Every part ends
    with a newline in the merged file, and empty parts add nothing. Each
    output file has one writer by nature.
    """
    lines = spark.read.text(source, lineSep=LINE_SEP).select(
        "value",
        F.col("_metadata.file_path").alias("part"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("_metadata.file_size").alias("size"),
        F.monotonically_increasing_id().alias("at"),
    )
    read = F.sum(F.octet_length("value") + 1)
    parts = lines.groupBy("part").agg(
        F.max("size").alias("size"), F.min(F.struct("block", "at")).alias("first"), (F.max("size") - read > 0).alias("marked")
    )
    lines = lines.drop("size").join(deal_out(parts, "size", files), "part")
    opens = F.col("marked") & (F.struct("block", "at") == F.col("first"))
    lines = lines.withColumn("value", F.when(opens, F.concat(F.lit(BYTE_ORDER_MARK), "value")).otherwise(F.col("value")))
    order = "part", "block", "at"
    merged = in_one_part(lines, *order) if files == 1 else lines.repartitionById(files, F.col("file_no")).sortWithinPartitions(*order)
    merged.select("value").write.mode("errorifexists").text(target, lineSep=LINE_SEP)


def text_value(df: DataFrame) -> DataFrame:
    """Rename the text reader's ``value`` column to ``line``."""
    return df.select(F.col("value").alias("line"))
