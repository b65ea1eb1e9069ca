"""Column transforms for raw delimited text.

Every function here takes and returns ``Column`` expressions built from
``pyspark.sql.functions``, so they run inside whole-stage codegen on the
executors and compose into a single projection.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by ``trim_ctl``: every code point from U+0000 to U+0020
# (control characters, tab, CR, LF and the space).
CONTROL_AND_SPACE = "".join(chr(code) for code in range(0x21))

# The byte-order mark that may open a file exported by a spreadsheet.
BYTE_ORDER_MARK = "\ufeff"

# Token written for a NULL field in exported text.
NULL_TOKEN = "\\N"


def col_of(c: Column | str) -> Column:
    """Accept a column name or a ``Column``."""
    return F.col(c) if isinstance(c, str) else c


def trim_ctl(c: Column | str) -> Column:
    """Trim spaces, tabs, CR and other control characters at both ends.

    Plain ``trim`` removes only spaces, which leaves the tabs and carriage
    returns found in hand-edited feeds.
    """
    return F.trim(col_of(c), F.lit(CONTROL_AND_SPACE))


def strip_bom(c: Column | str) -> Column:
    """Drop one leading byte-order mark."""
    return F.regexp_replace(col_of(c), "^" + BYTE_ORDER_MARK, "")


def strip_cr(c: Column | str) -> Column:
    """Drop one carriage return that ends a line written with CRLF endings."""
    return F.regexp_replace(col_of(c), "\r\\z", "")


def split_all(c: Column | str, sep: str = ",") -> Column:
    """Split on every separator, keeping trailing empty fields.

    ``sep`` is a literal string, not a pattern.
    """
    return F.split(col_of(c), re.escape(sep), -1)


def field(parts: Column, index: int) -> Column:
    """Zero-based element of an array, NULL when the array is too short."""
    return F.get(parts, index)


def digits(c: Column | str) -> Column:
    """Keep only the ASCII digits of a string."""
    return F.regexp_replace(col_of(c), "[^0-9]", "")


def strip_leading_zeros(c: Column | str) -> Column:
    """Write a digit string as an integer without leading zeros ('007' -> '7', '00' -> '0').

    Works on digit strings of any length, so no integer overflow is possible.
    """
    stripped = F.regexp_replace(col_of(c), "^0+", "")
    return F.when(stripped == "", F.lit("0")).otherwise(stripped)


def null_if_empty(c: Column | str) -> Column:
    """Map the empty string to NULL."""
    c = col_of(c)
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def join_fields(cols: Iterable[Column | str], sep: str = ",", null_token: str = NULL_TOKEN) -> Column:
    """Join fields into one unquoted line, writing NULL as ``null_token``.

    ``concat_ws`` alone skips NULL fields, which would shift later fields left.
    """
    return F.concat_ws(sep, *[F.coalesce(col_of(c).cast("string"), F.lit(null_token)) for c in cols])


def label_missing(c: Column | str, tokens: Iterable[str], label: str) -> Column:
    """Replace a missing-value token (compared after trimming), or NULL, with ``label``."""
    c = col_of(c)
    return F.when(c.isNull() | trim_ctl(c).isin(list(tokens)), F.lit(label)).otherwise(c)
