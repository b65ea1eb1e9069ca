"""Catalog tables: declare, load, append, store and scan.

These map the usual warehouse statements onto Spark data source tables,
which need no Hive support:

* an external table over a delimited directory is ``CREATE TABLE ... USING csv
  LOCATION``;
* loading a file appends its rows and leaves the source file in place;
* appends add rows by position and never merge or replace, so running an
  append twice doubles the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sprintlake.functions.text import NULL_TOKEN


def table_name(database: str | None, name: str) -> str:
    """Qualified, quoted table name."""
    return f"`{database}`.`{name}`" if database else f"`{name}`"


def use_database(spark: SparkSession, database: str) -> None:
    """Make ``database`` the current namespace for unqualified names."""
    spark.catalog.setCurrentDatabase(database)


def external_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: str,
    header: bool = False,
    sep: str = ",",
    quote: str = "",
) -> DataFrame:
    """Name a delimited directory as a table with a fixed schema bound by position.

    No quote handling unless ``quote`` is given; a quote inside a quoted field
    is then doubled. ``\\N`` and empty fields read as NULL, and so do fields that
    do not parse as the declared type. Extra fields are ignored and missing
    ones are NULL.
    """
    struct = spark.createDataFrame([], schema).schema
    return spark.catalog.createTable(
        name,
        path=path,
        source="csv",
        schema=struct,
        header=str(header).lower(),
        sep=sep,
        quote=quote,
        escape=quote or "\\",
        nullValue=NULL_TOKEN,
        mode="PERMISSIVE",
    )


def create_table(spark: SparkSession, name: str, schema: str, if_not_exists: bool = False) -> None:
    """Declare an empty Parquet table with a typed schema."""
    exists = "IF NOT EXISTS " if if_not_exists else ""
    spark.sql(f"CREATE TABLE {exists}{name} ({schema}) USING parquet")


def insert_into(df: DataFrame, name: str) -> None:
    """Append rows by position, casting to the table's column types."""
    df.write.insertInto(name, overwrite=False)


def create_table_as(df: DataFrame, name: str) -> None:
    """Store a result as a new Parquet table; fails if the table exists."""
    df.write.format("parquet").mode("errorifexists").saveAsTable(name)


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a whole named table."""
    return spark.table(name)


def load_into_table(spark: SparkSession, path: str, table: str, skip_header: bool = True) -> None:
    """Append the rows of delimited files to a table, bound by position to the table's schema.

    The source files stay where they are. Fields that do not parse as the
    column type, ``\\N`` and empty fields become NULL.
    """
    from sprintlake.sources.files import scan_typed

    schema = spark.table(table).schema
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    insert_into(scan_typed(spark, path, ddl, skip_header=skip_header), table)
