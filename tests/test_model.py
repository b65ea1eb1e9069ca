"""Draft-outcome model: held-out accuracy against the majority-class baseline."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from sprintlake.plans import model
from sprintlake.plans.feeds import HIST_COLUMNS


def _held_out(scored):
    test = scored.filter((F.col("split") == "test") & F.col("actual").isNotNull())
    return test.select(
        F.avg(((F.col("p_drafted") > 0.5) == (F.col("actual") != "Undrafted")).cast("double")).alias("accuracy"),
        F.avg((F.col("actual") != "Undrafted").cast("double")).alias("drafted_rate"),
        F.count(F.lit(1)).alias("rows"),
    ).first()


def test_learns_a_clear_speed_signal(spark):
    # Invented athletes: fast runners are drafted in early rounds, slow ones are not;
    # some measurements are missing and one draft field is malformed.
    rng = random.Random(11)
    rows = []
    for i in range(1500):
        t = rng.uniform(4.3, 5.3)
        draft = "NA" if t > 4.8 else f"Gulls / {1 + int((t - 4.3) * 12)}th / {i}th pick / 2015"
        values = {c: "NA" for c in HIST_COLUMNS}
        values.update(
            player=f"Runner {i}\\Run{i:04d}", year=str(2000 + i % 20), sprint_40yd=f"{t:.2f}",
            weight=f"{rng.uniform(80, 120):.1f}" if i % 7 else "NA", drafted_tm_rnd_yr=draft,
            position=rng.choice(["QB", "WR", "RB"]), school="State", player_type="offense",
            position_type="backs_receivers", drafted="Yes" if draft != "NA" else "No",
        )
        rows.append(tuple(values[c] for c in HIST_COLUMNS))
    rows.append(tuple("Gulls / 3rd" if c == "drafted_tm_rnd_yr" else "NA" for c in HIST_COLUMNS))
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in HIST_COLUMNS))
    scored = model.draft_outcome_scores(raw)
    assert scored.count() == raw.count()
    result = _held_out(scored)
    assert result["accuracy"] > 0.9


def test_beats_majority_baseline_on_feed(spark, data_root):
    raw = spark.read.parquet(os.path.join(data_root, "sf0.01", "draft_history.parquet"))
    scored = model.draft_outcome_scores(raw)
    assert scored.count() == raw.count()
    result = _held_out(scored)
    baseline = max(result["drafted_rate"], 1 - result["drafted_rate"])
    assert result["rows"] > 1000
    assert result["accuracy"] > baseline + 0.05


def test_round_is_nearer_than_the_median_round(spark, data_root):
    raw = spark.read.parquet(os.path.join(data_root, "sf0.1", "draft_history.parquet"))
    drafted = model.draft_outcome_scores(raw).filter(F.col("actual").between("1", "7")).withColumn("round", F.col("actual").cast("int"))
    usual = drafted.filter("split = 'train'").agg(F.median("round")).first()[0]
    held_out = drafted.filter("split = 'test'").agg(
        F.avg(F.abs(F.col("round") - F.col("round_if_drafted"))).alias("error"), F.avg(F.abs(F.col("round") - usual)).alias("usual_error")
    ).first()
    assert held_out["error"] < held_out["usual_error"]


def test_athletes_are_not_dealt_out_by_position(spark, capsys):
    columns = ", ".join(f"cast(id as double) as {c}" for c in model.RELATIVE_FEATURES)
    frame = spark.range(50).selectExpr("if(id % 5 = 0, null, 'QB') as position_code", *columns.split(", "))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = model.add_position_relative(frame, frame)
        found.explain()
        assert "BroadcastHashJoin" in capsys.readouterr().out and found.count() == 50
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
