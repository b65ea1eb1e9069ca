"""Incremental cleaning and summaries of the yearly feed as its uploads land.

Uploads land as files in a folder. A file stream source picks up new files
in modification-time order (the upload order), a few per micro-batch, and
records which files it has taken in the query's checkpoint. Every sink here
is exactly-once across stops and restarts:

* the cleaned-row sink is Spark's file sink, whose commit log lists the
  files of each finished batch, so a batch cut short by a stop is redone
  and its partial files are never read;
* the round-and-position summary is a streaming aggregate whose running
  totals live in the checkpoint's state store; each batch publishes the
  whole (small) summary into its own ``batch_id=n`` folder, so replaying a
  batch rewrites the same rows and readers take the latest batch;
* the per-file cleaner writes each batch to a folder named by its batch id,
  replacing that folder, so a replayed batch replaces its own output;
* the cleaner of files that land in parts joins lines and headers of
  different batches, which wait for each other in the state store.

Each function returns the started ``StreamingQuery``; use
``trigger="available_now"`` to process everything that has landed and stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sprintlake.operators.aggregate import group_summary
from sprintlake.plans.cleaning import clean_yearly
from sprintlake.plans.landed import clean_yearly_lines
from sprintlake.sources.lines import ARRIVED, FILE, LINE, LINE_NO

# Schema of landed yearly uploads: the thirteen text fields, the combine year and the upload time.
YEARLY_UPLOAD_SCHEMA = (
    "player string, pos string, school string, college string, ht string, wt string, forty_yd string, "
    "vertical string, bench string, broad_jump string, three_cone string, shuttle string, "
    "drafted_tm_rnd_yr string, combine_year int, loaded_at timestamp_ntz"
)

# Schema of landed combine files: a row for each line, numbered from 1 within its file.
LANDED_LINE_SCHEMA = f"{FILE} string, {LINE_NO} bigint, {LINE} string"

# Schema of combine files that land in parts: the same, and when the part with the line arrived.
LANDED_PART_SCHEMA = f"{LANDED_LINE_SCHEMA}, {ARRIVED} timestamp"


def _trigger(writer, trigger: str):
    if trigger == "available_now":
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def _start_with_state(spark: SparkSession, writer) -> StreamingQuery:
    """Start a query that keeps state, in at most one partition for each core.

    Each batch writes files for every partition of every state, however few
    rows it has. A query takes the session's settings when it starts, and its
    checkpoint keeps the number of partitions from then on.
    """
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", min(int(usual), spark.sparkContext.defaultParallelism))
    try:
        return writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)


def yearly_uploads(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Stream of rows from Parquet uploads landing in ``landing_dir`` (subfolders included)."""
    return (
        spark.readStream.schema(YEARLY_UPLOAD_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(landing_dir)
    )


def clean_yearly_uploads(uploads: DataFrame) -> DataFrame:
    """The yearly cleaner applied row by row to a stream, keeping each row's combine year and upload time."""
    return clean_yearly(uploads, keep=("combine_year", "loaded_at"))


def start_yearly_clean(
    spark: SparkSession,
    landing_dir: str,
    sink_dir: str,
    checkpoint_dir: str,
    trigger: str = "available_now",
    files_per_batch: int = 1,
) -> StreamingQuery:
    """Append cleaned yearly rows to a Parquet sink as uploads land; exactly once across restarts."""
    cleaned = clean_yearly_uploads(yearly_uploads(spark, landing_dir, files_per_batch))
    writer = (
        cleaned.writeStream.format("parquet")
        .option("path", sink_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    return _trigger(writer, trigger).start()


def start_yearly_round_position(
    spark: SparkSession,
    landing_dir: str,
    summary_dir: str,
    checkpoint_dir: str,
    trigger: str = "available_now",
    files_per_batch: int = 1,
) -> StreamingQuery:
    """Keep the round-and-position summary of the cleaned yearly feed up to date as uploads land.

    The running count, sums and extremes per group are the aggregation state
    kept in the checkpoint; after each batch the complete summary is written
    to ``summary_dir/batch_id=<n>``. ``read_published_summary`` returns the
    latest one.
    """
    cleaned = clean_yearly_uploads(yearly_uploads(spark, landing_dir, files_per_batch))
    summary = group_summary(cleaned, ["round", "pos"], "40yd")

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{summary_dir}/batch_id={batch_id}")

    writer = (
        summary.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(publish)
    )
    return _start_with_state(spark, _trigger(writer, trigger))


def read_published_summary(spark: SparkSession, summary_dir: str) -> DataFrame:
    """The summary published by the latest batch of ``start_yearly_round_position``."""
    published = spark.read.parquet(summary_dir)
    latest = published.select(F.max("batch_id")).scalar()
    return published.filter(F.col("batch_id") == latest).drop("batch_id")


def landed_lines(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Stream of the lines of landed combine files, from Parquet files in ``landing_dir`` (subfolders included).

    All lines of a landed file must arrive in one Parquet file, which may hold
    several landed files. Spark reads its row groups in separate tasks.
    """
    return (
        spark.readStream.schema(LANDED_LINE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(landing_dir)
    )


def start_file_clean(
    spark: SparkSession,
    landing_dir: str,
    sink_dir: str,
    checkpoint_dir: str,
    trigger: str = "available_now",
    files_per_batch: int = 1,
) -> StreamingQuery:
    """Clean each landed combine file once, by its own header, as files arrive.

    A micro-batch holds whole files, so each file is cleaned with its header
    in one batch. Batch ``n`` replaces folder ``batch_id=n`` of the sink,
    which makes a replayed batch harmless.
    """

    def clean_batch(batch: DataFrame, batch_id: int) -> None:
        clean_yearly_lines(batch).write.mode("overwrite").parquet(f"{sink_dir}/batch_id={batch_id}")

    writer = landed_lines(spark, landing_dir, files_per_batch).writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(clean_batch)
    return _trigger(writer, trigger).start()


def read_file_clean_sink(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Rows written by ``start_file_clean``, without the batch folder column."""
    return spark.read.parquet(sink_dir).drop("batch_id")


def start_part_clean(
    spark: SparkSession,
    landing_dir: str,
    sink_dir: str,
    checkpoint_dir: str,
    most_apart: str = "1 day",
    trigger: str = "available_now",
    files_per_batch: int = 1,
) -> StreamingQuery:
    """Clean combine files whose lines land in several parts, the header with any of them.

    Each line is cleaned by its own file's header as soon as both are there.
    Parts of a file may arrive up to ``most_apart`` after each other; that is
    also how far a part may land out of order. A line or header that lands
    again within this time counts once. Lines without a header by then give no
    rows, and the state forgets them.
    """
    parts = spark.readStream.schema(LANDED_PART_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
    lines = parts.option("recursiveFileLookup", "true").parquet(landing_dir).withWatermark(ARRIVED, most_apart)
    cleaned = clean_yearly_lines(lines.dropDuplicatesWithinWatermark([FILE, LINE_NO]), most_apart)
    writer = cleaned.writeStream.format("parquet").option("path", sink_dir).option("checkpointLocation", checkpoint_dir)
    return _start_with_state(spark, _trigger(writer.outputMode("append"), trigger))
