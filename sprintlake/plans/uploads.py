"""Yearly files that are uploaded more than once: their current state, and what each upload changed.

An upload is all lines of one file name with one upload time. Both jobs first
reduce the table to its uploads, one row each, and join the lines with those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sprintlake.functions.text import trim_ctl
from sprintlake.plans.feeds import YEARLY_COLUMNS


def current_snapshot(uploads: DataFrame) -> DataFrame:
    """Every line of each file's latest upload, unchanged; files uploaded once are kept whole."""
    latest = uploads.groupBy("file_name").agg(F.max("loaded_at").alias("loaded_at"))
    return uploads.join(latest, ["file_name", "loaded_at"]).select(*uploads.columns)


def upload_changes(uploads: DataFrame) -> DataFrame:
    """Athlete rows that an upload holds more or fewer copies of than the same file's upload before it.

    Columns: file_name, loaded_at, previous_loaded_at, change (``added`` or
    ``removed``), copies, and the thirteen trimmed fields. Header rows don't
    count. Each distinct row counts for its own upload and against the next
    one, so one sum compares them all and no upload is gathered in one task.
    """
    in_turn = Window.partitionBy("file_name").orderBy("loaded_at")
    steps = uploads.select("file_name", "loaded_at").distinct().select(
        "file_name",
        "loaded_at",
        F.lag("loaded_at").over(in_turn).alias("before"),
        F.lead("loaded_at").over(in_turn).alias("after"),
    ).filter("before IS NOT NULL OR after IS NOT NULL")

    fields = uploads.select("file_name", "loaded_at", *[trim_ctl(c).alias(c) for c in YEARLY_COLUMNS])
    athletes = fields.filter(~F.col("pos").eqNullSafe(F.lit("Pos")))
    compared = F.array(
        F.struct(F.col("loaded_at").alias("loaded_at"), F.col("before").alias("previous_loaded_at"), F.lit(1).alias("sign")),
        F.struct(F.col("after").alias("loaded_at"), F.col("loaded_at").alias("previous_loaded_at"), F.lit(-1).alias("sign")),
    )
    counted = (
        athletes.join(steps, ["file_name", "loaded_at"])
        .select("file_name", *YEARLY_COLUMNS, F.explode(compared).alias("step"))
        .filter("step.loaded_at IS NOT NULL AND step.previous_loaded_at IS NOT NULL")
        .groupBy("file_name", "step.loaded_at", "step.previous_loaded_at", *YEARLY_COLUMNS)
        .agg(F.sum("step.sign").alias("more"))
    )
    return counted.filter("more != 0").select(
        "file_name",
        "loaded_at",
        "previous_loaded_at",
        F.when(F.col("more") > 0, "added").otherwise("removed").alias("change"),
        F.abs("more").alias("copies"),
        *YEARLY_COLUMNS,
    )
