"""A round-and-position summary that stays right when files are uploaded again, with what it said after each upload.

Uploads arrive in order of time. A new upload of a file takes the place of the
one before it, so its rows count and the earlier ones no longer do. Sums alone
could be corrected that way, but not a minimum or maximum, so what is kept is how
often each time occurs in each round and position: a few thousand counts, however
many athletes there are. Every batch

1. counts the times of its uploads and stores them, for the day when they are replaced;
2. takes off the counts of the uploads that it replaces;
3. publishes the summary as of each upload time, and stores the counts.

Each batch writes to folders with its number and reads only those of earlier
batches, so a batch that is repeated after a stop writes the same once more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sprintlake.plans.cleaning import clean_yearly
from sprintlake.streaming.yearly import YEARLY_UPLOAD_SCHEMA, _trigger

NAMED_UPLOAD_SCHEMA = f"file_name string, {YEARLY_UPLOAD_SCHEMA}"

_UPLOAD = ("file_name", "loaded_at")
_VALUE = ("round", "pos", "40yd")


def summary_of_counts(counts: DataFrame, keys: list[str]) -> DataFrame:
    """The measures of a round-and-position summary from ``n``, how often each 40-yard time occurs in a group."""
    time, n = F.col("40yd"), F.col("n")
    timed = F.when(time.isNotNull(), n)
    mean = F.sum(time * n).over(Window.partitionBy(*keys)) / F.sum(timed).over(Window.partitionBy(*keys))
    return counts.withColumn("mean", mean).groupBy(*keys).agg(
        F.sum("n").alias("players"),
        F.first("mean").alias("mean_40yd"),
        F.sqrt(F.sum(n * F.pow(time - F.col("mean"), F.lit(2))) / F.sum(timed)).alias("stddev_40yd"),
        F.min("40yd").alias("min_40yd"),
        F.max("40yd").alias("max_40yd"),
        F.coalesce(F.sum(F.when(time.isNull(), n)), F.lit(0)).alias("missing_values_40yd"),
    )


def upload_counts(uploads: DataFrame) -> DataFrame:
    """How often each cleaned round, position and time occurs in each upload; an upload without any has one row of nulls."""
    counted = clean_yearly(uploads, keep=_UPLOAD).groupBy(*_UPLOAD, *_VALUE).agg(F.count(F.lit(1)).alias("n"))
    return uploads.select(*_UPLOAD).distinct().join(counted, list(_UPLOAD), "left")


def count_changes(uploads: DataFrame, replaced: DataFrame) -> DataFrame:
    """By how much each count changes at each upload time: up with an upload, down when the same file comes again.

    ``replaced`` has the counts of earlier uploads, which were added before.
    """
    both = uploads.withColumn("is_new", F.lit(True)).unionByName(replaced.withColumn("is_new", F.lit(False)))
    in_turn = Window.partitionBy("file_name").orderBy("loaded_at")
    after = both.select(*_UPLOAD).distinct().withColumn("after", F.lead("loaded_at").over(in_turn))
    added = F.when(F.col("is_new"), F.struct(F.col("loaded_at").alias("as_of"), F.col("n").alias("n")))
    taken = F.when(F.col("after").isNotNull(), F.struct(F.col("after").alias("as_of"), (-F.col("n")).alias("n")))
    steps = both.join(after, list(_UPLOAD)).filter("n is not null").select(*_VALUE, F.explode(F.array_compact(F.array(added, taken))).alias("step"))
    return steps.groupBy("step.as_of", *_VALUE).agg(F.sum("step.n").alias("n"))


def counts_over_time(changes: DataFrame, before: DataFrame, times: DataFrame) -> DataFrame:
    """All counts as of each ``as_of`` of ``times``, from those before the first and the changes since.

    Each count holds from one change of it to the next, so a running sum of the
    changes finds it, and it is then listed for the times in between.
    """
    asked = times.select("as_of", F.lit(True).alias("asked")).union(changes.select("as_of", F.lit(False)))
    # One row for each upload time.
    turns = asked.filter("as_of IS NOT NULL").groupBy("as_of").agg(F.max("asked").alias("asked")).withColumn("turn", F.row_number().over(Window.orderBy("as_of")))
    end = turns.agg(F.coalesce(F.max("turn"), F.lit(0)) + 1).first()[0]
    steps = changes.join(turns, "as_of").select("turn", *_VALUE, "n").union(before.select(F.lit(0), *_VALUE, "n"))
    since = Window.partitionBy(*_VALUE).orderBy("turn")
    held = steps.select(
        F.greatest("turn", F.lit(1)).alias("first"), F.lead("turn", 1, end).over(since).alias("until"), *_VALUE, F.sum("n").over(since).alias("n")
    ).filter("n > 0 AND until > first")
    listed = held.select(F.explode(F.sequence("first", F.col("until") - 1)).alias("turn"), *_VALUE, "n")
    return listed.join(F.broadcast(turns.filter("asked")), "turn").select("as_of", *_VALUE, "n")


def start_summary_history(
    spark: SparkSession, landing_dir: str, history_dir: str, checkpoint_dir: str, trigger: str = "available_now", files_per_batch: int = 1
) -> StreamingQuery:
    """Follow the uploads that land as Parquet files in ``landing_dir`` and publish the summary as of each in ``history_dir``."""

    def earlier(part: str, batch_id: int) -> DataFrame:
        return spark.read.parquet(f"{history_dir}/{part}").filter(F.col("batch_id") < batch_id)

    def publish(batch: DataFrame, batch_id: int) -> None:
        def store(df: DataFrame, part: str) -> DataFrame:
            path = f"{history_dir}/{part}/batch_id={batch_id}"
            df.write.mode("overwrite").parquet(path)
            return spark.read.schema(df.schema).parquet(path)

        uploads = store(upload_counts(batch), "uploads")
        replaced, before = uploads.limit(0), uploads.limit(0).select(*_VALUE, "n")
        if batch_id:
            again = earlier("uploads", batch_id).join(uploads.select("file_name").distinct(), "file_name")
            latest = again.groupBy("file_name").agg(F.max("loaded_at").alias("loaded_at"))
            replaced = again.join(latest, list(_UPLOAD)).select(*uploads.columns)
            counts = earlier("counts", batch_id)
            before = counts.filter(F.col("batch_id") == counts.agg(F.max("batch_id")).first()[0]).select(*_VALUE, "n")
        times = uploads.select(F.col("loaded_at").alias("as_of"))
        changes = count_changes(uploads, replaced).persist()
        counts = counts_over_time(changes, before, times).persist()
        store(counts.filter(F.col("as_of") == times.agg(F.max("as_of")).first()[0]).select(*_VALUE, "n"), "counts")
        store(summary_of_counts(counts, ["as_of", "round", "pos"]), "summary")
        counts.unpersist()
        changes.unpersist()

    landed = spark.readStream.schema(NAMED_UPLOAD_SCHEMA).option("maxFilesPerTrigger", files_per_batch).option("recursiveFileLookup", "true")
    writer = landed.parquet(landing_dir).writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(publish)
    return _trigger(writer, trigger).start()


def read_summary_history(spark: SparkSession, history_dir: str) -> DataFrame:
    """The summary as of each upload time. Of uploads with one time that came in several batches, the last one saw them all."""
    published = spark.read.parquet(f"{history_dir}/summary")
    last = published.groupBy(F.col("as_of").alias("time")).agg(F.max("batch_id").alias("last"))
    return published.join(last, (F.col("as_of") == F.col("time")) & (F.col("batch_id") == F.col("last"))).drop("batch_id", "time", "last")
