"""Round-and-position summaries of 40-yard times over the cleaned feeds.

The flagship question: how do sprint times of skill-position athletes vary
by draft round and position? The cleaned feeds arrive with the time as text;
``combine_feeds`` types it and unions the two feeds, keeping every row
(athletes present in both feeds count twice, since names are not keys).
Each summary is one partial aggregate, one shuffle on the group keys and a
final aggregate; group counts are tiny, so nothing downstream is large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sprintlake.functions.numbers import MISSING_TOKEN, is_decimal, to_double
from sprintlake.functions.text import join_fields, trim_ctl
from sprintlake.operators.aggregate import group_summary
from sprintlake.operators.stats import approx_quantiles, join_on_keys
from sprintlake.plans.feeds import SKILL_POSITIONS, VALID_ROUNDS

# Output columns of every round-and-position summary after its keys.
SUMMARY_MEASURES = (
    "players",
    "mean_40yd",
    "stddev_40yd",
    "min_40yd",
    "max_40yd",
    "missing_values_40yd",
)


def typed_feed(cleaned: DataFrame, time_col: str = "forty_yd") -> DataFrame:
    """A cleaned feed bound to ``player, pos, 40yd double, round``.

    The time is read with surrounding white space ignored; ``NA``, empty,
    NULL or any other text that is not a number becomes NULL. Player,
    position and round are kept exactly as stored.
    """
    return cleaned.select(
        F.col("player"),
        F.col("pos"),
        to_double(time_col).alias("40yd"),
        F.col("round"),
    )


def combine_feeds(historical: DataFrame, yearly: DataFrame) -> DataFrame:
    """Union of the two typed cleaned feeds, duplicates kept, no feed column."""
    return typed_feed(historical).unionByName(typed_feed(yearly))


def round_position_summary(combined: DataFrame) -> DataFrame:
    """Per (round, pos): players, mean, population deviation, min, max and missing count of 40yd.

    ``players`` counts every row, NULL times included; the statistics use
    only the non-NULL times; a NULL round or position is a group of its own.
    """
    return group_summary(combined, ["round", "pos"], "40yd")


def round_position_by_feed(historical: DataFrame, yearly: DataFrame) -> DataFrame:
    """The round-and-position summary computed separately per source feed."""
    tagged = typed_feed(historical).withColumn("feed", F.lit("historical")).unionByName(
        typed_feed(yearly).withColumn("feed", F.lit("yearly"))
    )
    return group_summary(tagged, ["feed", "round", "pos"], "40yd")


def round_position_rollup(combined: DataFrame) -> DataFrame:
    """Round-and-position rows plus per-round subtotals and a grand total.

    ``rollup`` computes all three levels from one partial aggregate;
    ``grouping_id`` tells a subtotal apart from a stored NULL round or pos.
    """
    levels = F.grouping_id("round", "pos")
    out = combined.rollup("round", "pos").agg(
        levels.alias("__level"),
        F.count(F.lit(1)).alias("players"),
        F.avg("40yd").alias("mean_40yd"),
        F.stddev_pop("40yd").alias("stddev_40yd"),
        F.min("40yd").alias("min_40yd"),
        F.max("40yd").alias("max_40yd"),
        F.count_if(F.col("40yd").isNull()).alias("missing_values_40yd"),
    )
    level = (
        F.when(F.col("__level") == 0, F.lit("round_pos"))
        .when(F.col("__level") == 1, F.lit("round"))
        .otherwise(F.lit("all"))
    )
    return out.select(level.alias("level"), "round", "pos", *SUMMARY_MEASURES)


def round_position_median(combined: DataFrame) -> DataFrame:
    """Exact median time per (round, pos), with row and timed counts."""
    # A median's buffer holds distinct times, of which there are a few hundred however many athletes run.
    return combined.groupBy("round", "pos").agg(
        F.count(F.lit(1)).alias("players"), F.count("40yd").alias("timed"), F.median("40yd").alias("median_40yd")
    )


def round_position_quantiles(combined: DataFrame, relative_error: float = 0.004) -> DataFrame:
    """Approximate quartiles of the time per (round, pos) with exact row and timed counts.

    The rank error is at most ``relative_error`` times the group's timed count.
    """
    return combined.groupBy("round", "pos").agg(
        F.count(F.lit(1)).alias("players"),
        F.count("40yd").alias("timed"),
        *approx_quantiles("40yd", [0.25, 0.5, 0.75], ["p25_40yd", "p50_40yd", "p75_40yd"], relative_error),
    )


def combined_lines(combined: DataFrame) -> DataFrame:
    """The export text of the combined feed: fields joined by commas, unquoted, NULL as ``\\N``.

    The time is written as the shortest decimal that reads back as the same
    double, with at least one digit after the point (``4.5``, ``5.0``).
    """
    return combined.select(join_fields(["player", "pos", F.col("40yd"), "round"]).alias("line"))


def preview(combined: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows by player, pos, 40yd and round, ascending with NULL first.

    Text compares by code point, so upper case sorts before lower case. Spark
    plans this as a distributed top-n: each task keeps its first ``n`` rows.
    """
    order = [F.col(c).asc_nulls_first() for c in ("player", "pos", "40yd", "round")]
    return combined.orderBy(*order).limit(n)


def round_position_by_year(cleaned_with_year: DataFrame) -> DataFrame:
    """Per (year, round, pos) of the cleaned historical rows: the flagship measures."""
    return group_summary(cleaned_with_year, ["year", "round", "pos"], "40yd")


def players_by_year(cleaned_yearly: DataFrame) -> DataFrame:
    """Per combine year and position: kept rows, timed rows and mean time."""
    return cleaned_yearly.groupBy("combine_year", "pos").agg(
        F.count(F.lit(1)).alias("players"),
        F.count("40yd").alias("timed"),
        F.avg("40yd").alias("mean_40yd"),
    )


def feed_overlap(historical: DataFrame, yearly: DataFrame) -> DataFrame:
    """Player keys (trimmed name and position) present in both cleaned feeds.

    Each feed is first reduced to one row per key (row count and its round
    values), so a very common name costs one row per feed, not a product of
    rows. ``same_round`` is true when every row of the key in both feeds
    holds one and the same round, a NULL round being a value of its own.
    """

    def per_key(df: DataFrame, tag: str) -> DataFrame:
        return df.groupBy(trim_ctl("player").alias("player"), trim_ctl("pos").alias("pos")).agg(
            F.count(F.lit(1)).alias(f"{tag}_rows"),
            F.count_if(F.col("round").isNull()).alias(f"{tag}_null_rounds"),
            F.min("round").alias(f"{tag}_min_round"),
            F.max("round").alias(f"{tag}_max_round"),
        )

    both = join_on_keys(per_key(historical, "hist"), per_key(yearly, "yearly"), ["player", "pos"])
    all_null = (F.col("hist_null_rounds") == F.col("hist_rows")) & (F.col("yearly_null_rounds") == F.col("yearly_rows"))
    one_value = (
        (F.col("hist_null_rounds") == 0)
        & (F.col("yearly_null_rounds") == 0)
        & (F.col("hist_min_round") == F.col("hist_max_round"))
        & (F.col("yearly_min_round") == F.col("yearly_max_round"))
        & (F.col("hist_min_round") == F.col("yearly_min_round"))
    )
    return both.select(
        "player", "pos", "hist_rows", "yearly_rows", (all_null | one_value).alias("same_round")
    )


def quarantine_reason(time_col: str = "forty_yd") -> Column:
    """Why a cleaned row cannot be used, checked in order: ``bad_time``, ``bad_pos``, ``bad_round``.

    ``bad_time``: a time that is present, not ``NA`` and not a number (empty
    counts as bad). ``bad_pos``: not exactly QB, WR, TE or RB. ``bad_round``:
    NULL or not exactly 1 to 7 or ``Undrafted``.
    """
    t = trim_ctl(time_col)
    bad_time = F.col(time_col).isNotNull() & (t != MISSING_TOKEN) & ~F.coalesce(is_decimal(t), F.lit(False))
    bad_pos = ~F.coalesce(F.col("pos").isin(list(SKILL_POSITIONS)), F.lit(False))
    bad_round = ~F.coalesce(F.col("round").isin(list(VALID_ROUNDS)), F.lit(False))
    return (
        F.when(bad_time, F.lit("bad_time"))
        .when(bad_pos, F.lit("bad_pos"))
        .when(bad_round, F.lit("bad_round"))
    )


def cleaned_feed_quarantine(historical: DataFrame, yearly: DataFrame) -> DataFrame:
    """Rows of either cleaned feed the analysis cannot use, as stored, with their feed and reason."""
    cols = ["player", "pos", "forty_yd", "round"]
    tagged = historical.select(F.lit("historical").alias("feed"), *cols).unionByName(
        yearly.select(F.lit("yearly").alias("feed"), *cols)
    )
    return tagged.withColumn("reason", quarantine_reason()).filter(F.col("reason").isNotNull())


def feed_time_agreement(historical: DataFrame, yearly: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """How far the two cleaned feeds disagree on 40-yard times, per position.

    A player key is the trimmed name and position. Each feed is reduced to
    one row per key (its mean time over timed rows) before the join, so a
    common name costs one row per feed. For keys timed in both feeds:
    ``players`` keys, ``mean_abs_diff`` and ``max_abs_diff`` of the two
    feeds' mean times, and ``share_equal`` the share of keys whose means
    differ by less than ``tolerance`` seconds.
    """

    def per_key(df: DataFrame, name: str) -> DataFrame:
        typed = df.select(trim_ctl("player").alias("player"), trim_ctl("pos").alias("pos"), to_double("forty_yd").alias("t"))
        return typed.groupBy("player", "pos").agg(F.avg("t").alias(name))

    both = join_on_keys(per_key(historical, "hist_mean"), per_key(yearly, "yearly_mean"), ["player", "pos"])
    diff = F.abs(F.col("hist_mean") - F.col("yearly_mean"))
    timed = both.filter(F.col("hist_mean").isNotNull() & F.col("yearly_mean").isNotNull()).withColumn("diff", diff)
    return timed.groupBy("pos").agg(
        F.count(F.lit(1)).alias("players"),
        F.avg("diff").alias("mean_abs_diff"),
        F.max("diff").alias("max_abs_diff"),
        F.avg((F.col("diff") < tolerance).cast("double")).alias("share_equal"),
    )


def round_speed_effect(combined: DataFrame) -> DataFrame:
    """Per position, how much of the spread in 40-yard times lies between draft rounds (one-way analysis of variance).

    Rows without a time are left out; a NULL round is a round of its own. After
    one aggregate per position and round everything works on those few rows.
    ``share_explained`` is NULL if all times are equal; ``f_statistic`` is NULL
    for a single round or if no round holds two different times.
    """
    t = F.col("40yd")
    rounds = combined.filter(t.isNotNull()).groupBy("pos", "round").agg(
        F.count(F.lit(1)).alias("n"), F.avg(t).alias("mean"), F.var_pop(t).alias("variance"), F.min(t).alias("least"), F.max(t).alias("most")
    )
    position = Window.partitionBy("pos")
    overall = F.sum(F.col("n") * F.col("mean")).over(position) / F.sum("n").over(position)
    sums = rounds.withColumn("overall", overall).groupBy("pos").agg(
        F.sum("n").alias("timed"),
        F.count(F.lit(1)).alias("rounds"),
        F.sum(F.col("n") * F.pow(F.col("mean") - F.col("overall"), F.lit(2))).alias("between_ss"),
        F.sum(F.col("n") * F.col("variance")).alias("within_ss"),
        (F.min("least") < F.max("most")).alias("differ"),
        F.max(F.col("least") < F.col("most")).alias("differ_within"),
    )
    between, within = F.col("between_ss"), F.col("within_ss")
    f_statistic = (between / (F.col("rounds") - 1)) / (within / (F.col("timed") - F.col("rounds")))
    return sums.select(
        "pos", "timed", "rounds", "between_ss", "within_ss",
        F.when(F.col("differ"), between / (between + within)).alias("share_explained"),
        F.when((F.col("rounds") > 1) & F.col("differ_within"), f_statistic).alias("f_statistic"),
    )
