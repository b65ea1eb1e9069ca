"""Projections, filters and reshaping of DataFrames by column name.

All of these are narrow transformations: they add no shuffle, and Catalyst
pushes plain column predicates down to the Parquet scan.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sprintlake.functions.text import col_of, split_all, trim_ctl


def quoted(name: str) -> Column:
    """Column reference that tolerates dots and spaces in the name."""
    return F.col("`" + name.replace("`", "``") + "`")


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Keep and reorder columns by exact name."""
    return df.select(*[quoted(n) for n in names])


def conform_columns(df: DataFrame, mapping: Mapping[str, Column | str]) -> DataFrame:
    """Project onto a target schema: ``{target_name: source column or expression}``, in order."""
    return df.select(*[(quoted(src) if isinstance(src, str) else src).alias(dst) for dst, src in mapping.items()])


def filter_in(df: DataFrame, column: Column | str, values: Iterable[str], trim: bool = True) -> DataFrame:
    """Keep rows whose value (trimmed by default) is exactly one of ``values``; case matters."""
    c = trim_ctl(column) if trim else col_of(column)
    return df.filter(c.isin(list(values)))


def filter_present(df: DataFrame, column: Column | str, tokens: Iterable[str] = ("", "N/A")) -> DataFrame:
    """Drop rows whose trimmed value is NULL or one of the missing ``tokens``.

    This is a presence test, not a numeric one: other text passes.
    """
    c = trim_ctl(column)
    return df.filter(c.isNotNull() & ~c.isin(list(tokens)))


def filter_min_fields(lines: DataFrame, n: int, line_col: str = "line", sep: str = ",") -> DataFrame:
    """Keep lines holding at least ``n`` fields; longer lines and an empty last field pass."""
    return lines.filter(F.size(split_all(line_col, sep)) >= n)


def drop_header_rows(df: DataFrame, column: Column | str, header_name: str) -> DataFrame:
    """Remove header lines left inside merged data, matching the header's trimmed field name."""
    return df.filter(~trim_ctl(column).eqNullSafe(F.lit(header_name)))


def unpivot_columns(
    df: DataFrame,
    columns: Mapping[str, Column] | Sequence[str],
    ids: Sequence[Column | str] = (),
    name_col: str = "column_name",
    value_col: str = "value",
) -> DataFrame:
    """Long form: one row per input row and listed column, NULL values kept.

    ``columns`` is either a list of names or ``{name: expression}`` so values
    can be parsed on the way; all values must share one type.
    """
    if not isinstance(columns, Mapping):
        columns = {name: quoted(name) for name in columns}
    staged = df.select(*[col_of(i) for i in ids], *[expr.alias(name) for name, expr in columns.items()])
    id_names = [c for c in staged.columns[: len(ids)]]
    return staged.unpivot(id_names, list(columns), name_col, value_col)


def trim_fields(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Trim spaces and control characters at both ends of the listed columns, keeping the others."""
    wanted = set(columns)
    return df.select(*[trim_ctl(c).alias(c) if c in wanted else quoted(c) for c in df.columns])


def split_fields(
    df: DataFrame, column: str, names: Sequence[str], sep: str = ",", keep_trailing_empty: bool = True
) -> DataFrame:
    """Split a delimited text column into named fields by position.

    Missing trailing fields are NULL and extra fields are ignored. With
    ``keep_trailing_empty`` false, empty fields at the end of the text are
    dropped before binding, as a split that discards trailing empties does.
    """
    text = quoted(column)
    if not keep_trailing_empty:
        text = F.regexp_replace(text, f"({re.escape(sep)})+\\z", "")
    parts = split_all(text, sep)
    return df.select("*", *[F.get(parts, i).alias(n) for i, n in enumerate(names)])
