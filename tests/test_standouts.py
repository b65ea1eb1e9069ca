"""Unbeaten and implausible athletes, compared with a search through all of them."""

from __future__ import annotations

import os

import numpy as np
import pytest

from sprintlake.operators import skyline as skylines
from sprintlake.plans.feeds import HIST_COLUMNS

SCHEMA = ", ".join(f"{c} string" for c in HIST_COLUMNS)


def test_skyline_over_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(skylines, "BLOCK", 25)
    rng = np.random.default_rng(5)
    rows = [(g, *[None if rng.random() < 0.1 else float(v) for v in rng.integers(0, 9, 3)]) for g in ["a", "b", None] for _ in range(200)]
    found = skylines.skyline(spark.createDataFrame(rows, "g string, x double, y double, z double"), "g", ["x", "y", "z"])

    def value(row):
        return [-np.inf if v is None else v for v in row[1:]]

    def beats(a, b):
        return a[0] == b[0] and all(x >= y for x, y in zip(value(a), value(b))) and value(a) != value(b)

    expected = {r for r in rows if not any(beats(o, r) for o in rows)}
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


def test_beaten_rows_are_dropped_where_they_are(spark, monkeypatch):
    monkeypatch.setattr(skylines, "NEARBY", 1)
    rows = [("a", "best", 2.0, 2.0), ("a", "beaten", 1.0, 2.0), ("a", "best", 2.0, 2.0), ("a", "other", None, 3.0), ("a", "worse", None, None)]
    rows += [(None, "alone", None, None), (None, "alone", None, None), ("b", "zero", 0.0, 1.0), ("b", "minus zero", -0.0, 1.0)]
    points = spark.createDataFrame(rows, "g string, name string, x double, y double").coalesce(1)
    found = skylines.drop_beaten_nearby(points, "g", ["x", "y"])
    assert [r["name"] for r in found.collect()] == ["best", "best", "other", "alone", "alone", "zero", "minus zero"]
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    assert skylines.drop_beaten_nearby(points.limit(0), "g", ["x", "y"]).collect() == []
