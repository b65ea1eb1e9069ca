"""Exact deduplication: one row stays of all whose texts are equal after white space is evened out.

Texts are grouped by a 128-bit hash of their content together with the
content itself, so equal bytes decide and never the hash alone. The hash then
serves as a short key to tell every row about its group. Should two different
texts share a hash, their rows are matched by hash and text instead.

Copies collapse within each task before anything is shuffled, so a text that
makes up a third of the corpus costs one row per task.

* A null text counts as empty; empty texts equal each other.
* Of equal texts the smallest id stays. A row without an id never wins over one that has one.
* An empty table gives an empty result; other columns of the input are ignored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sprintlake.sources.workspace import written_table

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def even_white_space(text: Column | str) -> Column:
    """The text with each run of ASCII white space replaced by one space; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def exact_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", content_hash: Callable[[Column], Column] = F.md5
) -> DataFrame:
    """One row per input row: id, keep_id (the row that stays), group_size, kept, text_sha256 of the evened text."""
    texts = docs.select(F.col(doc_id).alias("doc_id"), even_white_space(F.col(text)).alias("body")).withColumn(
        "hash", content_hash(F.col("body"))
    )
    size = F.count(F.lit(1)).alias("group_size")
    groups = texts.groupBy("hash", "body").agg(F.min("doc_id").alias("keep_id"), size)
    groups = written_table(groups.select("hash", "keep_id", "group_size"), "exact_dedup")
    collided = groups.groupBy("hash").count().filter("count > 1").select("hash")

    rows = texts.select("doc_id", "hash", F.sha2("body", 256).alias("text_sha256"))
    if collided.isEmpty():
        found = rows.join(groups, "hash")
    else:
        mixed = texts.join(collided, "hash")
        by_text = mixed.groupBy("hash", "body").agg(F.min("doc_id").alias("keep_id"), size)
        found = rows.join(collided, "hash", "left_anti").join(groups, "hash").unionByName(
            mixed.join(by_text, ["hash", "body"]).withColumn("text_sha256", F.sha2("body", 256)).drop("body")
        )
    return found.select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def run_exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact copies among all documents."""
    return exact_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
