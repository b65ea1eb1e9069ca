"""Where jobs put what they write.

Jobs never pick a machine-local folder. Their outputs go under one shared
root, taken from the session in this order:

1. ``sprintlake.output.dir``, if the cluster sets it;
2. ``spark.checkpoint.dir``, the shared folder the cluster names for
   checkpoints;
3. ``spark.sql.warehouse.dir``.

Each run gets its own fresh folder below the root, so reruns never collide
and nothing a job did not create is ever replaced or removed.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "sprintlake.output.dir"


def output_root(spark: SparkSession) -> str:
    """The shared folder for job outputs."""
    for key in (OUTPUT_DIR_CONF, "spark.checkpoint.dir"):
        value = spark.conf.get(key, None)
        if value:
            return value.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set on the context if it was not set yet."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = spark.conf.get("spark.checkpoint.dir", None) or output_root(spark) + "/checkpoints"
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, not yet existing folder for one run of ``job``."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{output_root(spark)}/sprintlake/{job}/{stamp}-{uuid.uuid4().hex[:10]}"


def new_database(spark: SparkSession, job: str, location: str) -> str:
    """Create a fresh catalog database for one run of ``job`` at ``location`` and return its name."""
    name = f"{job}_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE `{name}` LOCATION '{location}'")
    return name


def checkpointed(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and return a DataFrame reading it back.

    This cuts the lineage: later steps that use the result several times read
    the written copy instead of recomputing it, and a lost executor costs a
    re-read, not a recomputation. The rows are kept in memory only while
    they are written, so the checkpoint job does not compute them twice.
    """
    checkpoint_root(df.sparkSession)
    staged = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return staged.checkpoint(eager=True)
    finally:
        staged.unpersist()


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet in the new folder ``path`` and return a DataFrame reading it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def written_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in a fresh folder of the shared output root and return a DataFrame reading it back.

    Like ``checkpointed`` it cuts the lineage and survives lost executors,
    but nothing is held in memory and later steps read only the columns that
    they use. The folder stays until whoever runs the job expires it.
    """
    return stored(df, new_run_dir(df.sparkSession, name))
