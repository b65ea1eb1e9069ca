"""Grouped aggregates built from Spark's declarative aggregate functions.

Every aggregate here is algebraic (count, sum, min, max, avg, population
variance), so Spark computes it as a partial aggregate before the shuffle and
a final one after it. A hot group key therefore costs one partial row per
task, not a third of the table in one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sprintlake.functions.text import col_of


def row_count(df: DataFrame, name: str = "row_count") -> DataFrame:
    """One row holding the number of rows."""
    return df.agg(F.count(F.lit(1)).alias(name))


def group_count(df: DataFrame, keys: Sequence[Column | str], name: str = "rows") -> DataFrame:
    """Rows per group, NULL keys forming their own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def measure_columns(value: Column | str, prefix: str = "", suffix: str = "") -> list[Column]:
    """Mean, population standard deviation, minimum and maximum of the non-NULL values.

    ``stddev_pop`` divides by n, so a single value gives 0.0; all four are
    NULL when the group has no value.
    """
    v = col_of(value)
    return [
        F.avg(v).alias(f"{prefix}mean{suffix}"),
        F.stddev_pop(v).alias(f"{prefix}stddev{suffix}"),
        F.min(v).alias(f"{prefix}min{suffix}"),
        F.max(v).alias(f"{prefix}max{suffix}"),
    ]


def missing_count(value: Column | str, name: str) -> Column:
    """Rows whose value is NULL; 0 when none are."""
    return F.count_if(col_of(value).isNull()).alias(name)


def group_summary(
    df: DataFrame,
    keys: Sequence[Column | str],
    value: Column | str,
    count_name: str = "players",
    label: str = "40yd",
) -> DataFrame:
    """Rows per group plus mean, population deviation, min, max and missing count of ``value``.

    Rows with a NULL value count in ``count_name`` and in the missing count but
    not in the four statistics. NULL keys are group values of their own.
    Columns: keys, ``count_name``, ``mean_<label>``, ``stddev_<label>``,
    ``min_<label>``, ``max_<label>``, ``missing_values_<label>``.
    """
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_name),
        *measure_columns(value, suffix=f"_{label}"),
        missing_count(value, f"missing_values_{label}"),
    )


def distinct_values(df: DataFrame, columns: Sequence[str], name_col: str = "column_name", value_col: str = "value") -> DataFrame:
    """Distinct values of several columns as one long table, in one scan.

    Spark deduplicates each task's rows before the shuffle, so the exchange
    carries at most one row per distinct value and task.
    """
    from sprintlake.operators.reshape import unpivot_columns

    return unpivot_columns(df, columns, name_col=name_col, value_col=value_col).distinct()


def frequencies(
    df: DataFrame,
    keys: Sequence[Column | str],
    value: Column | str,
    name: str = "frequency",
    value_name: str = "value",
    drop_nulls: bool = True,
) -> DataFrame:
    """How many rows hold each value within each group, NULL values dropped by default."""
    v = col_of(value)
    src = df.filter(v.isNotNull()) if drop_nulls else df
    return src.groupBy(*keys, v.alias(value_name)).agg(F.count(F.lit(1)).alias(name))
