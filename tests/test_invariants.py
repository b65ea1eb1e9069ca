"""Invariants of the summaries: counts add up, statistics are ordered, partitioning does not matter."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from sprintlake.functions.text import trim_ctl
from sprintlake.plans import analysis, cleaning
from sprintlake.plans.feeds import read_table
from tests.conftest import assert_same_rows


@pytest.fixture(scope="module")
def feeds(spark, data_root):
    root = os.path.join(data_root, "odd")
    return read_table(spark, root, "cleaned_hist"), read_table(spark, root, "cleaned_combine")


def test_players_sum_to_input_rows(feeds):
    hist, yearly = feeds
    summary = analysis.round_position_summary(analysis.combine_feeds(hist, yearly))
    total = summary.agg(F.sum("players"), F.sum("missing_values_40yd")).first()
    assert total[0] == hist.count() + yearly.count()
    combined = analysis.combine_feeds(hist, yearly)
    assert total[1] == combined.filter(F.col("40yd").isNull()).count()


def test_statistics_are_ordered(feeds):
    summary = analysis.round_position_summary(analysis.combine_feeds(*feeds)).collect()
    for r in summary:
        if r["mean_40yd"] is None:
            assert r["missing_values_40yd"] == r["players"] and r["stddev_40yd"] is None
        else:
            assert r["min_40yd"] <= r["mean_40yd"] + 1e-12 and r["mean_40yd"] <= r["max_40yd"] + 1e-12
            assert r["stddev_40yd"] >= 0.0


def test_rollup_levels_each_cover_every_row(feeds):
    hist, yearly = feeds
    rollup = analysis.round_position_rollup(analysis.combine_feeds(hist, yearly))
    totals = {r["level"]: r["players"] for r in rollup.groupBy("level").agg(F.sum("players").alias("players")).collect()}
    assert set(totals.values()) == {hist.count() + yearly.count()}
    assert set(totals) == {"round_pos", "round", "all"}


@pytest.mark.parametrize("partitions", [1, 7, 31])
def test_results_do_not_depend_on_partitioning(spark, feeds, partitions):
    hist, yearly = feeds
    base = analysis.round_position_summary(analysis.combine_feeds(hist, yearly)).collect()
    shuffled = analysis.round_position_summary(
        analysis.combine_feeds(hist.repartition(partitions), yearly.repartition(partitions))
    ).collect()
    assert_same_rows(shuffled, base)
    med = analysis.round_position_median(analysis.combine_feeds(hist, yearly)).collect()
    med_shuffled = analysis.round_position_median(
        analysis.combine_feeds(hist.repartition(partitions), yearly.repartition(partitions))
    ).collect()
    assert_same_rows(med_shuffled, med)


def test_cleaned_yearly_has_no_unparsed_missing_times(spark, data_root):
    raw = read_table(spark, os.path.join(data_root, "sf0.01"), "combine_yearly")
    cleaned = cleaning.clean_yearly(raw)
    # Only 'NA' may leave a NULL time; empty and 'N/A' rows are dropped.
    na_rows = raw.filter(cleaning.yearly_keep_condition() & (trim_ctl("forty_yd") == "NA")).count()
    assert cleaned.filter(F.col("40yd").isNull()).count() == na_rows
