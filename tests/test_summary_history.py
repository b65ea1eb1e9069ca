"""The summary's history through corrected uploads, compared with a fresh summary of each file's latest upload."""

from __future__ import annotations

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from sprintlake.operators.aggregate import group_summary
from sprintlake.plans.cleaning import clean_yearly
from sprintlake.plans.uploads import current_snapshot
from sprintlake.streaming.history import NAMED_UPLOAD_SCHEMA, counts_over_time, read_summary_history, start_summary_history
from tests.conftest import assert_same_rows


def _upload(rng, name, at, n):
    """Invented lines of one upload: a header, timed and untimed athletes, and some whom the cleaner drops."""
    def line(pos, time, draft):
        return (name, "Name", pos, "", "", "", "", time, "", "", "", "", "", draft, 2020, at)

    return [line("Pos", "40yd", "Drafted")] + [
        line(rng.choice(["QB", "WR ", "CB"]), rng.choice(["4.5", "4.61", "4.7", "NA", ""]), rng.choice(["", "Gulls / 2nd / 40th pick / 2020", "Gulls"])) for _ in range(n)
    ]


def _land(spark, folder, batches):
    for k, rows in batches:
        spark.createDataFrame(rows, NAMED_UPLOAD_SCHEMA).coalesce(1).write.parquet(f"{folder}/upload={k}")
        for name in os.listdir(f"{folder}/upload={k}"):
            os.utime(f"{folder}/upload={k}/{name}", (10**9 + k, 10**9 + k))


def test_history_equals_a_fresh_summary_at_each_time(spark, tmp_path):
    rng, day = random.Random(7), dt.datetime(2021, 1, 1)
    names = ["a", "b", "c", "a", "a", "b", "d", "b", "c"]
    uploads = [_upload(rng, name, day + dt.timedelta(days=k), 0 if k in (4, 6) else 15) for k, name in enumerate(names)]
    uploads[3] = [(*r[:-1], day + dt.timedelta(days=3)) for r in uploads[0]]  # the same file once more, unchanged
    uploads[8] = [(*r[:-1], day + dt.timedelta(days=7)) for r in uploads[8]]  # at the time of another file
    landing, history, checkpoint = (str(tmp_path / d) for d in ("landing", "history", "checkpoint"))
    _land(spark, landing, list(enumerate(uploads))[:5])
    start_summary_history(spark, landing, history, checkpoint, files_per_batch=2).awaitTermination()
    _land(spark, landing, list(enumerate(uploads))[5:])
    start_summary_history(spark, landing, history, checkpoint, files_per_batch=3).awaitTermination()
    found = read_summary_history(spark, history)

    everything, expected = spark.createDataFrame([r for u in uploads for r in u], NAMED_UPLOAD_SCHEMA), []
    for k in range(8):
        at = day + dt.timedelta(days=k)
        current = clean_yearly(current_snapshot(everything.filter(F.col("loaded_at") <= F.lit(at))))
        expected += [(at, *r) for r in group_summary(current, ["round", "pos"], "40yd").collect()]
    assert_same_rows(found.collect(), expected)


def test_counts_as_of_very_many_times(spark):
    rng = random.Random(3)
    times = [dt.datetime(2021, 1, 1) + dt.timedelta(hours=k) for k in range(2000)]
    steps = {(rng.choice(times), "1", "QB", rng.choice([4.5, 4.6, None])): rng.choice([2, 1, -1]) for _ in range(300)}
    before = {("1", "QB", 4.5): 5, ("1", "QB", None): 1, ("2", "WR", 4.4): 3}
    schema = "round string, pos string, `40yd` double, n long"
    found = counts_over_time(
        spark.createDataFrame([(*k, n) for k, n in steps.items()], "as_of timestamp_ntz, " + schema),
        spark.createDataFrame([(*k, n) for k, n in before.items()], schema),
        spark.createDataFrame([(t,) for t in times], "as_of timestamp_ntz"),
    )
    expected, now = [], dict(before)
    for t in times:
        for value in [k[1:] for k in steps if k[0] == t]:
            now[value] = now.get(value, 0) + steps[t, *value]
        expected += [(t, *value, n) for value, n in now.items() if n > 0]
    assert_same_rows(found.collect(), expected)
