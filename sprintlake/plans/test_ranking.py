"""Which physical test tells draft rounds apart best, over both raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sprintlake.functions.draft import draft_round_historical, draft_round_yearly
from sprintlake.functions.numbers import to_double
from sprintlake.functions.text import trim_ctl
from sprintlake.operators.reshape import unpivot_columns
from sprintlake.plans.analysis import round_speed_effect
from sprintlake.plans.feeds import SKILL_POSITIONS

METRES_PER_INCH = 0.0254

#: Each test's column in the yearly feed, and by what its results are multiplied to match the historical feed.
YEARLY_TESTS = {
    "sprint_40yd": ("forty_yd", 1),
    "vertical_jump": ("vertical", METRES_PER_INCH),
    "bench_press_reps": ("bench", 1),
    "broad_jump": ("broad_jump", METRES_PER_INCH),
    "agility_3cone": ("three_cone", 1),
    "shuttle": ("shuttle", 1),
}


def tested_athletes(historical: DataFrame, yearly: DataFrame) -> DataFrame:
    """Skill-position athletes of both raw feeds with position, round and the six results in one unit; all rows are kept."""
    def skilled(feed: DataFrame, pos: str) -> DataFrame:
        return feed.filter(trim_ctl(pos).isin(list(SKILL_POSITIONS)))

    old = skilled(historical, "position").select(
        trim_ctl("position").alias("pos"), draft_round_historical("drafted_tm_rnd_yr").alias("round"), *[to_double(t).alias(t) for t in YEARLY_TESTS]
    )
    new = skilled(yearly, "pos").filter("drafted_tm_rnd_yr IS NOT NULL").select(
        trim_ctl("pos").alias("pos"), draft_round_yearly("drafted_tm_rnd_yr").alias("round"),
        *[(to_double(c) * unit).alias(t) for t, (c, unit) in YEARLY_TESTS.items()],
    )
    return old.unionByName(new)


def draft_test_ranking(athletes: DataFrame) -> DataFrame:
    """Per position, the tests by the share of their variation that lies between draft rounds, greatest first."""
    results = unpivot_columns(athletes, list(YEARLY_TESTS), ["pos", "round"], "test", "40yd")
    # Position and test together are what the comparison of rounds treats as a position.
    effect = round_speed_effect(results.select(F.struct("pos", "test").alias("pos"), "round", "40yd"))
    share = F.col("share_explained")
    order = Window.partitionBy("pos.pos").orderBy(share.desc_nulls_last())
    return effect.select("pos.pos", "pos.test", F.col("timed").alias("tested"), share, F.when(share.isNotNull(), F.rank().over(order)).alias("rank"))
