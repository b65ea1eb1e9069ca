"""Parsing numbers held as text.

A value counts as a number only when it is a plain decimal: optional sign,
digits, optional fraction (``5``, ``4.52``, ``.5``, ``-1.``). Spark's own cast
also accepts ``NaN``, ``Infinity``, exponents and ``d``/``f`` suffixes, which
hand-typed measurement feeds never mean, so the pattern is checked first.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from sprintlake.functions.text import col_of, trim_ctl

# A plain decimal number, the only text read as a measurement.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# Token that marks a missing measurement in the historical feed.
MISSING_TOKEN = "NA"


def is_decimal(c: Column | str) -> Column:
    """True when the text is a plain decimal number; NULL for NULL input."""
    return col_of(c).rlike(DECIMAL_PATTERN)


def to_double(c: Column | str, trim: bool = True) -> Column:
    """Lenient parse: the number as a double, NULL for anything else.

    With ``trim`` the value is first trimmed of spaces and control characters.
    """
    text = trim_ctl(c) if trim else col_of(c)
    return F.when(is_decimal(text), text.cast("double"))


def to_double_strict(c: Column | str, name: str, missing: Iterable[str] = (MISSING_TOKEN,)) -> Column:
    """Strict parse: a missing token gives NULL, a number its value, anything else fails the job.

    The failure is raised inside the task with ``raise_error``, so a bad value
    aborts the whole job before any output is written, and the message names
    the column and the offending text.
    """
    text = trim_ctl(c)
    tokens = list(missing)
    return (
        F.when(text.isNull() | text.isin(tokens), F.lit(None).cast("double"))
        .when(is_decimal(text), text.cast("double"))
        .otherwise(
            F.raise_error(F.concat(F.lit(f"not a number in column {name}: '"), text, F.lit("'"))).cast("double")
        )
    )


def is_missing_token(c: Column | str, tokens: Iterable[str]) -> Column:
    """True when the trimmed value is NULL or one of ``tokens``."""
    text = trim_ctl(c)
    return text.isNull() | text.isin(list(tokens))
