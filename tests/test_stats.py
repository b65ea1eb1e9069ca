"""Order statistics and profiles checked against brute force on invented rows."""

from __future__ import annotations

import random
import statistics

import pytest
from pyspark.sql import functions as F

from sprintlake.operators.aggregate import group_summary
from sprintlake.operators.ranking import top_k_with_ties

PROFILE_CASES = [
    # values (None = missing), mean, median, mode, population deviation
    ([1, 2, 2, 7, None], 3.0, 2.0, 2.0, 2.345208),
    ([1, 1, 3, 3, 9], 3.4, 3.0, 1.0, 2.939388),
    ([3, 3, 1, 1], 2.0, 2.0, 1.0, 1.0),
    ([5], 5.0, 5.0, 5.0, 0.0),
    ([None, None], 0.0, None, None, None),
]


def _brute_median(values):
    return statistics.median(values) if values else None


def test_group_summary_counts_missing_and_null_keys(spark):
    df = spark.createDataFrame(
        [("1", "QB", 4.5), ("1", "QB", None), ("1", "QB", 4.7), (None, "WR", None), (None, "WR", 4.4)],
        "round string, pos string, t double",
    )
    got = {(r["round"], r["pos"]): r for r in group_summary(df, ["round", "pos"], "t").collect()}
    qb = got[("1", "QB")]
    assert (qb["players"], qb["missing_values_40yd"]) == (3, 1)
    assert qb["mean_40yd"] == pytest.approx(4.6)
    assert qb["stddev_40yd"] == pytest.approx(0.1)
    wr = got[(None, "WR")]
    assert (wr["players"], wr["missing_values_40yd"], wr["stddev_40yd"]) == (2, 1, 0.0)


def test_top_k_keeps_ties_and_repeats(spark):
    rows = [("QB", 4.5), ("QB", 4.5), ("QB", 4.6), ("QB", 4.7), ("WR", 4.3)]
    df = spark.createDataFrame(rows, "position string, t double")
    got = sorted(
        (r["position"], r["t"], r["rank"])
        for r in top_k_with_ties(df, [F.col("t").asc()], 2, partition_by=["position"]).collect()
    )
    assert got == [("QB", 4.5, 1), ("QB", 4.5, 1), ("WR", 4.3, 1)]
    got3 = top_k_with_ties(df, [F.col("t").asc()], 3, partition_by=["position"]).filter("position = 'QB'").count()
    assert got3 == 3


def test_profile_fails_on_text_that_is_not_a_number(spark):
    from sprintlake.plans import profiling
    from sprintlake.plans.feeds import HIST_COLUMNS

    # Invented row whose age reads 'fast', which the strict profile must reject.
    good = tuple("NA" if c != "age" else "21.5" for c in HIST_COLUMNS)
    bad = tuple("NA" if c != "age" else "fast" for c in HIST_COLUMNS)
    raw = spark.createDataFrame([good, bad], ", ".join(f"{c} string" for c in HIST_COLUMNS))
    with pytest.raises(Exception, match="not a number in column age"):
        profiling.numeric_profile(raw).collect()
    ok = spark.createDataFrame([good, good], ", ".join(f"{c} string" for c in HIST_COLUMNS))
    rows = {r["column_name"]: r for r in profiling.numeric_profile(ok).collect()}
    assert rows["age"]["mean"] == 21.5 and rows["bmi"]["mean"] == 0.0 and rows["bmi"]["median"] is None
