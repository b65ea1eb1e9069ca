"""Physical plans: no Python in the hot path, shuffles only where a job needs one, columns pruned at the scan."""

from __future__ import annotations

import os
import re

from sprintlake.plans import analysis, cleaning, landed, profiling
from sprintlake.plans.feeds import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _exchanges(plan: str) -> int:
    return len(re.findall(r"Exchange (hashpartitioning|SinglePartition|rangepartitioning|RoundRobin)", plan))


def _no_python(plan: str) -> None:
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan


def test_cleaners_are_one_stage_without_shuffle(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    hist = cleaning.clean_historical(read_table(spark, root, "draft_history"))
    yearly = cleaning.clean_yearly(read_table(spark, root, "combine_yearly"))
    extract = profiling.categorical_extract(read_table(spark, root, "draft_history"))
    for df in (hist, yearly, extract):
        plan = _plan(df)
        _no_python(plan)
        assert _exchanges(plan) == 0
    read_schema = re.search(r"ReadSchema: struct<([^>]*)>", _plan(hist)).group(1)
    assert "bmi" not in read_schema and "school" not in read_schema
    assert sorted(x.split(":")[0] for x in read_schema.split(",")) == sorted(
        ["player", "sprint_40yd", "drafted_tm_rnd_yr", "position"]
    )


def test_flagship_summary_shuffles_once(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    combined = analysis.combine_feeds(read_table(spark, root, "cleaned_hist"), read_table(spark, root, "cleaned_combine"))
    plan = _plan(analysis.round_position_summary(combined))
    _no_python(plan)
    assert _exchanges(plan) == 1
    assert "partial_count" in plan and "partial_avg" in plan


def test_top_k_is_limited_before_the_shuffle(spark, data_root):
    raw = read_table(spark, os.path.join(data_root, "sf0.01"), "draft_history")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(profiling.fastest_by_position(raw))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in plan
    assert plan.index("WindowGroupLimit") < plan.rindex("Exchange") or plan.count("WindowGroupLimit") >= 2


def test_profiles_and_file_jobs_stay_in_the_jvm(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    raw = read_table(spark, root, "draft_history")
    lines = read_table(spark, root, "feed_lines")
    for df in (
        profiling.numeric_profile(raw),
        profiling.missing_value_report(raw),
        landed.clean_yearly_lines(lines),
        landed.feed_file_audit(lines),
        landed.compact_lines(lines, 2),
    ):
        _no_python(_plan(df))


def test_landed_scans_push_the_file_filter(spark, data_root):
    lines = read_table(spark, os.path.join(data_root, "sf0.01"), "feed_lines")
    plan = _plan(landed.scan_raw_lines(lines))
    assert "PushedFilters: [IsNotNull(file_name), StringStartsWith(file_name,combine_)]" in plan


def test_value_counts_parse_distinct_texts_only(spark, data_root):
    raw = read_table(spark, os.path.join(data_root, "sf0.01"), "draft_history")
    optimized = profiling.value_counts(raw)._jdf.queryExecution().optimizedPlan().toString()
    # Values are parsed in the output of the raw-text count, never below it (which would parse
    # every row), and the present-value filter stays above both aggregates.
    below_counts = optimized[optimized.index("Expand"):]
    assert "raise_error" not in below_counts and "Filter" not in below_counts
    assert optimized.index("Filter") < optimized.index("Aggregate")
