"""Profiles of the historical and yearly feeds.

Numeric profiles reshape the measurement columns into long form
``(column_name, value)`` so one aggregate serves every column in one scan.
The historical feed is parsed strictly: a value that is neither ``NA`` nor a
number fails the job, since it means the feed is not what the profile
assumes. The yearly feed is parsed leniently: anything that is not a number
is missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sprintlake.functions.draft import (
    UNDRAFTED,
    draft_overall_pick,
    draft_round_number,
    draft_team,
    draft_tokens,
    is_four_token_draft,
    strip_id_suffix,
)
from sprintlake.functions.numbers import MISSING_TOKEN, is_decimal, to_double, to_double_strict
from sprintlake.functions.text import digits, field, trim_ctl
from sprintlake.operators.aggregate import frequencies
from sprintlake.operators.ranking import top_k_with_ties
from sprintlake.operators.reshape import quoted, unpivot_columns
from sprintlake.operators.stats import join_on_keys, profile_frequencies, text_frequencies
from sprintlake.plans.feeds import (
    HIST_CATEGORICAL_COLUMNS,
    HIST_COLUMNS,
    HIST_NUMERIC_COLUMNS,
    YEARLY_NUMERIC_COLUMNS,
)


def hist_measurements(raw: DataFrame, ids: tuple[Column, ...] = ()) -> DataFrame:
    """Long form of the eleven historical measurements: ``(ids..., column_name, value)``.

    ``NA`` gives a NULL value; any other text that is not a number fails the job.
    """
    parsed = {name: to_double_strict(name, name) for name in HIST_NUMERIC_COLUMNS}
    return unpivot_columns(raw, parsed, ids=ids)


def _strict(text: Column, column_name: Column) -> Column:
    """Strict parse of one measurement text; the error names the column."""
    t = trim_ctl(text)
    return (
        F.when(t.isNull() | (t == MISSING_TOKEN), F.lit(None).cast("double"))
        .when(is_decimal(t), t.cast("double"))
        .otherwise(
            F.raise_error(F.concat(F.lit("not a number in column "), column_name, F.lit(": '"), t, F.lit("'"))).cast(
                "double"
            )
        )
    )


def hist_frequencies(raw: DataFrame, by_position: bool = False, drop_missing: bool = False) -> DataFrame:
    """Frequency table of the eleven measurements, parsed strictly, optionally per trimmed position.

    Texts are counted before they are parsed, so the per-row work is one
    partial aggregate and parsing runs once per distinct text.
    """
    ids = [("position", trim_ctl("position"))] if by_position else []
    return text_frequencies(raw, HIST_NUMERIC_COLUMNS, _strict, ids=ids, drop_missing=drop_missing)


def numeric_profile(raw: DataFrame) -> DataFrame:
    """Mean, exact median, mode and population deviation of each historical measurement.

    Mean is 0.0 for a column with no value; median, mode and deviation are
    NULL then. Values compare as doubles, so ``5`` and ``5.0`` are one value.
    """
    return profile_frequencies(hist_frequencies(raw), ["column_name"], present_name=None)


def numeric_profile_by_position(raw: DataFrame) -> DataFrame:
    """The numeric profile per trimmed position code (case kept), with the count of present values."""
    return profile_frequencies(hist_frequencies(raw, by_position=True), ["position", "column_name"])


def yearly_numeric_profile(raw_yearly: DataFrame) -> DataFrame:
    """Profile of the yearly feed's test columns over all combine years, header rows excluded.

    A value is missing when NULL, empty, ``N/A``, ``NA`` or otherwise not a
    number.
    """
    rows = raw_yearly.filter(~trim_ctl("pos").eqNullSafe(F.lit("Pos")))
    freq = text_frequencies(rows, YEARLY_NUMERIC_COLUMNS, lambda text, _name: to_double(text))
    return profile_frequencies(freq, ["column_name"])


def value_counts(raw: DataFrame) -> DataFrame:
    """How many rows hold each present value of each historical measurement."""
    return hist_frequencies(raw, drop_missing=True)


def unpivot_measurements(raw: DataFrame) -> DataFrame:
    """One row per input row and measurement column, missing values kept as NULL."""
    return hist_measurements(raw)


def missing_value_report(raw: DataFrame, columns: tuple[str, ...] = HIST_COLUMNS) -> DataFrame:
    """Per column: all rows, ``NA`` tokens, empty values and NULLs (values trimmed first).

    One wide aggregate over the table (no row explosion), then reshaped into
    one row per column.
    """
    aggs = []
    for name in columns:
        t = trim_ctl(name)
        aggs += [
            F.count_if(t == MISSING_TOKEN).alias(f"{name}__na"),
            F.count_if(t == "").alias(f"{name}__empty"),
            F.count_if(quoted(name).isNull()).alias(f"{name}__null"),
        ]
    wide = raw.agg(F.count(F.lit(1)).alias("__rows"), *aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                F.col(f"{name}__na").alias("na_values"),
                F.col(f"{name}__empty").alias("empty_values"),
                F.col(f"{name}__null").alias("null_values"),
            )
            for name in columns
        ]
    )
    return wide.select(F.col("__rows").alias("row_count"), F.explode(entries).alias("e")).select(
        "e.column_name", "row_count", "e.na_values", "e.empty_values", "e.null_values"
    )


def categorical_extract(raw: DataFrame) -> DataFrame:
    """The five categorical columns trimmed, plus the drafting team; one row per input row."""
    return raw.select(
        *[trim_ctl(c).alias(c) for c in HIST_CATEGORICAL_COLUMNS],
        draft_team("drafted_tm_rnd_yr").alias("team"),
    )


def categorical_profile(extract: DataFrame) -> DataFrame:
    """Distinct values of the five categorical columns of an extract, in one long table.

    Empty strings and NULL are values of their own; the team is not profiled.
    """
    return unpivot_columns(extract, list(HIST_CATEGORICAL_COLUMNS)).distinct()


def categorical_value_counts(raw: DataFrame) -> DataFrame:
    """Rows per distinct value of each categorical column and of the team, NULL included."""
    long = unpivot_columns(categorical_extract(raw), [*HIST_CATEGORICAL_COLUMNS, "team"])
    return frequencies(long, ["column_name"], "value", drop_nulls=False)


def draft_parts(raw: DataFrame) -> DataFrame:
    """Each distinct trimmed draft value with its row count, team, numeric round and overall pick.

    Values are counted first and parsed after, so each distinct value is
    parsed once.
    """
    counted = raw.groupBy(trim_ctl("drafted_tm_rnd_yr").alias("drafted_tm_rnd_yr")).agg(
        F.count(F.lit(1)).alias("row_count")
    )
    d = F.col("drafted_tm_rnd_yr")
    return counted.select(
        d,
        "row_count",
        draft_team(d).alias("team"),
        draft_round_number(d).alias("round_no"),
        draft_overall_pick(d).alias("overall_pick"),
    )


def malformed_draft_reason(c: str = "drafted_tm_rnd_yr") -> Column:
    """Why a draft field cannot be parsed: ``token_count``, ``round_not_numeric``, or NULL when fine."""
    t = trim_ctl(c)
    second = field(draft_tokens(c), 1)
    return (
        F.when(t == MISSING_TOKEN, F.lit(None).cast("string"))
        .when(~is_four_token_draft(c), F.lit("token_count"))
        .when(digits(second) == "", F.lit("round_not_numeric"))
    )


def malformed_draft_rows(raw: DataFrame) -> DataFrame:
    """Historical rows whose draft field is neither ``NA`` nor four tokens with a numeric round."""
    return (
        raw.select(*[quoted(c) for c in HIST_COLUMNS], malformed_draft_reason().alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def top_schools(raw: DataFrame, k: int = 10) -> DataFrame:
    """Schools ranked by athletes; every school with rank at most ``k`` (ties at the cut kept).

    ``share`` is athletes over all rows of the table.
    """
    counts = raw.groupBy(trim_ctl("school").alias("school")).agg(F.count(F.lit(1)).alias("athletes"))
    total = raw.select(F.count(F.lit(1))).scalar()
    top = top_k_with_ties(counts, order_by=[F.col("athletes").desc()], k=k)
    return top.select("school", "athletes", "rank", (F.col("athletes") / total).alias("share"))


def school_draft_summary(raw: DataFrame) -> DataFrame:
    """Per trimmed school: athletes, drafted athletes, timed athletes and mean 40-yard time."""
    time = to_double("sprint_40yd")
    return raw.groupBy(trim_ctl("school").alias("school")).agg(
        F.count(F.lit(1)).alias("athletes"),
        F.count_if(trim_ctl("drafted_tm_rnd_yr") != MISSING_TOKEN).alias("drafted"),
        F.count(time).alias("timed"),
        F.avg(time).alias("mean_40yd"),
    )


def fastest_by_position(raw: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` fastest timed rows per trimmed position, ties at the cut included.

    ``rank`` is 1 plus the rows of the same position with a strictly smaller
    time, so a repeated row appears twice with one rank.
    """
    timed = raw.select(
        trim_ctl("position").alias("position"),
        strip_id_suffix("player").alias("player"),
        to_double("sprint_40yd").alias("sprint_40yd"),
        trim_ctl("year").alias("year"),
    ).filter(F.col("sprint_40yd").isNotNull())
    top = top_k_with_ties(timed, order_by=[F.col("sprint_40yd").asc()], k=k, partition_by=["position"])
    return top.select("position", "rank", "player", "sprint_40yd", "year")


def draft_team_counts(raw: DataFrame) -> DataFrame:
    """Per drafting team and numeric round: drafted rows, timed rows and mean 40-yard time."""
    d = "drafted_tm_rnd_yr"
    time = to_double("sprint_40yd")
    rows = raw.select(draft_team(d).alias("team"), draft_round_number(d).alias("round_no"), time.alias("t"))
    kept = rows.filter(F.col("team").isNotNull() & (F.col("team") != UNDRAFTED) & F.col("round_no").isNotNull())
    return kept.groupBy("team", "round_no").agg(
        F.count(F.lit(1)).alias("players"), F.count("t").alias("timed"), F.avg("t").alias("mean_40yd")
    )


def draft_status_speed(raw: DataFrame) -> DataFrame:
    """Per trimmed position and draft status: athletes, timed athletes, mean and population deviation of the time.

    ``undrafted`` is a draft field of exactly ``NA``; anything else, malformed
    values included, is ``drafted``.
    """
    status = F.when(trim_ctl("drafted_tm_rnd_yr") == MISSING_TOKEN, F.lit("undrafted")).otherwise(F.lit("drafted"))
    rows = raw.select(trim_ctl("position").alias("position"), status.alias("status"), to_double("sprint_40yd").alias("t"))
    return rows.groupBy("position", "status").agg(
        F.count(F.lit(1)).alias("athletes"),
        F.count("t").alias("timed"),
        F.avg("t").alias("mean_40yd"),
        F.stddev_pop("t").alias("stddev_40yd"),
    )


def approx_numeric_medians(raw: DataFrame, relative_error: float = 0.002) -> DataFrame:
    """Approximate median of each historical measurement with rank error at most ``relative_error * present``.

    A fixed-size quantile sketch per column and task; suited to inputs too
    large for the exact median.
    """
    accuracy = int(round(1.0 / relative_error))
    return hist_measurements(raw).groupBy("column_name").agg(
        F.count("value").alias("present"),
        F.percentile_approx("value", 0.5, accuracy).alias("approx_median"),
    )


def approx_distinct_counts(raw: DataFrame, columns: tuple[str, ...] = HIST_COLUMNS, exact_below: int = 1000) -> DataFrame:
    """Estimated distinct trimmed values per column, with the exact row count.

    One pass builds an HLL sketch per column (``lgConfigK`` 14, relative
    standard error about 0.8%), a fixed few kilobytes per column and task.
    The estimates (one number per column) then decide which columns are small
    enough to count exactly: only those are reshaped and deduplicated (raw
    texts first, then trimmed, so trimming runs once per distinct text), so
    columns with few values get exact answers while a near-unique column is
    never shuffled. NULLs are not counted.
    """
    spark = raw.sparkSession
    trimmed = {name: trim_ctl(name) for name in columns}
    sketch = raw.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.hll_sketch_estimate(F.hll_sketch_agg(expr, 14)).alias(name) for name, expr in trimmed.items()],
    ).first()
    estimates = spark.createDataFrame(
        [(name, sketch["__rows"], sketch[name]) for name in columns],
        "column_name string, row_count bigint, estimate bigint",
    )
    small = [name for name in columns if sketch[name] <= exact_below]
    if not small:
        return estimates.select("column_name", "row_count", F.col("estimate").alias("approx_distinct"))
    raw_texts = unpivot_columns(raw, small).filter(F.col("value").isNotNull()).distinct()
    exact = (
        raw_texts.select("column_name", trim_ctl("value").alias("value"))
        .distinct()
        .groupBy("column_name")
        .agg(F.count(F.lit(1)).alias("exact"))
    )
    out = join_on_keys(estimates, exact, ["column_name"], "left")
    return out.select(
        "column_name",
        "row_count",
        F.when(F.col("column_name").isin(small), F.coalesce(F.col("exact"), F.lit(0)))
        .otherwise(F.col("estimate"))
        .cast("bigint")
        .alias("approx_distinct"),
    )

def position_code_variants(raw: DataFrame) -> DataFrame:
    """Every stored spelling of each position code, with its rows.

    ``position_code`` is the trimmed, upper-cased position; ``variant`` the
    position exactly as stored (padding and case kept); ``variants`` how many
    spellings the code has. Codes with more than one spelling are the ones a
    case-sensitive cleaner would split or drop.
    """
    counted = raw.groupBy(F.col("position").alias("variant")).agg(F.count(F.lit(1)).alias("rows"))
    coded = counted.withColumn("position_code", F.upper(trim_ctl("variant")))
    spellings = coded.groupBy("position_code").agg(F.count(F.lit(1)).alias("variants"))
    return join_on_keys(coded, spellings, ["position_code"]).select("position_code", "variant", "rows", "variants")
