"""Approximate jobs checked against exact answers within their stated error bounds."""

from __future__ import annotations

import math
import os

import pytest

from sprintlake.plans import jobs
from tests.conftest import duck

TRIM = r"regexp_replace({c}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def _rank_ok(sorted_values, value, fraction, tolerance):
    """True when ``value`` sits at some 1-based rank r with |r - fraction*n| <= tolerance."""
    n = len(sorted_values)
    target = fraction * n
    positions = [i + 1 for i, v in enumerate(sorted_values) if v == value]
    return any(abs(r - target) <= tolerance for r in positions)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_approx_distinct_counts_within_five_percent(spark, data_root, dataset):
    con = duck(os.path.join(data_root, dataset))
    got = {r["column_name"]: r for r in jobs.run_approx_distinct_counts(spark, os.path.join(data_root, dataset)).collect()}
    columns = [r[0] for r in con.sql("DESCRIBE draft_history").fetchall()]
    assert set(got) == set(columns)
    rows = con.sql("SELECT COUNT(*) FROM draft_history").fetchall()[0][0]
    for c in columns:
        exact = con.sql(f"SELECT COUNT(DISTINCT {TRIM.format(c=c)}) FROM draft_history").fetchall()[0][0]
        r = got[c]
        assert r["row_count"] == rows
        if exact <= 100:
            assert r["approx_distinct"] == exact, c
        else:
            assert abs(r["approx_distinct"] - exact) <= math.ceil(0.05 * exact), c


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_approx_numeric_medians_within_rank_error(spark, data_root, dataset):
    con = duck(os.path.join(data_root, dataset))
    got = jobs.run_approx_numeric_medians(spark, os.path.join(data_root, dataset)).collect()
    assert len(got) == 11
    for r in got:
        c = r["column_name"]
        values = sorted(
            v[0]
            for v in con.sql(
                f"SELECT CAST({TRIM.format(c=c)} AS DOUBLE) FROM draft_history WHERE {TRIM.format(c=c)} <> 'NA'"
            ).fetchall()
        )
        assert r["present"] == len(values)
        if not values:
            assert r["approx_median"] is None
        else:
            assert _rank_ok(values, r["approx_median"], 0.5, 0.005 * len(values) + 1), c


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_approx_quartiles_within_rank_error(spark, data_root, dataset):
    con = duck(os.path.join(data_root, dataset))
    got = jobs.run_approx_round_position_quantiles(spark, os.path.join(data_root, dataset)).collect()
    num = (
        "CASE WHEN regexp_full_match(t, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN CAST(t AS DOUBLE) END"
    )
    base = con.sql(
        f"""SELECT "round", pos, {num} AS v FROM (
              SELECT "round", pos, {TRIM.format(c='forty_yd')} AS t FROM cleaned_hist
              UNION ALL SELECT "round", pos, {TRIM.format(c='forty_yd')} AS t FROM cleaned_combine)"""
    ).fetchall()
    groups = {}
    for rnd, pos, v in base:
        groups.setdefault((rnd, pos), []).append(v)
    assert {(r["round"], r["pos"]) for r in got} == set(groups)
    for r in got:
        rows = groups[(r["round"], r["pos"])]
        times = sorted(v for v in rows if v is not None)
        assert (r["players"], r["timed"]) == (len(rows), len(times))
        quartiles = [r["p25_40yd"], r["p50_40yd"], r["p75_40yd"]]
        if not times:
            assert quartiles == [None, None, None]
            continue
        assert quartiles[0] <= quartiles[1] <= quartiles[2]
        for p, q in zip([0.25, 0.5, 0.75], quartiles):
            assert _rank_ok(times, q, p, 0.01 * len(times) + 1)
