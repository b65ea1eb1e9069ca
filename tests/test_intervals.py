"""Confidence intervals of means and medians against their formulas."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import numpy as np
import pytest

from sprintlake.plans import jobs
from sprintlake.plans.analysis import combine_feeds
from sprintlake.plans.intervals import round_position_intervals


def check(rows, groups):
    assert {(r["round"], r.pos) for r in rows} == set(groups) and len(rows) == len(groups)
    for r in rows:
        times = np.sort([t for t in groups[r["round"], r.pos] if t is not None])
        n = len(times)
        assert r.timed == n
        if not n:
            assert set(r[3:]) == {None}
            continue
        assert r.mean_40yd == pytest.approx(times.mean()) and r.median_40yd == pytest.approx(np.median(times))
        assert times[0] <= r.mean_low <= r.mean_40yd <= r.mean_high <= times[-1]
        assert times[0] <= r.median_low <= r.median_40yd <= r.median_high <= times[-1]
        if n >= 30:
            error = times.std() / math.sqrt(n)
            assert abs(r.mean_low - r.mean_40yd + 1.96 * error) <= 0.4 * error + 1e-12
            assert abs(r.mean_high - r.mean_40yd - 1.96 * error) <= 0.4 * error + 1e-12
            far, near = (max(1, math.floor(n / 2 - 1.23 * math.sqrt(n) - 1)), math.ceil(n / 2 - 0.73 * math.sqrt(n) + 1))
            assert times[far - 1] <= r.median_low <= times[near - 1]
            assert times[n - near] <= r.median_high <= times[n - far]


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "odd"])
def test_intervals_of_the_feeds(spark, data_root, name):
    folder = os.path.join(data_root, name)
    groups = defaultdict(list)
    for r in combine_feeds(*(spark.read.parquet(f"{folder}/{f}.parquet") for f in ("cleaned_hist", "cleaned_combine"))).collect():
        groups[r["round"], r.pos].append(r["40yd"])
    check(jobs.run_round_position_intervals(spark, folder).collect(), groups)


def test_same_rows_in_another_order(spark):
    rows = [("1", "QB", 4.5 + i % 7 / 100) for i in range(60)] + [(None, "RB", None), ("2", None, 4.4)]
    schema = "round string, pos string, `40yd` double"
    one, two = (sorted(map(str, round_position_intervals(spark.createDataFrame(r, schema)).collect())) for r in (rows, rows[::-1]))
    assert one == two and len(one) == 3
