"""Column transforms for the packed text fields of athlete feeds.

The draft field packs ``team / round / pick / year`` (for example
``Bay Owls / 2nd / 40th pick / 2010``), or holds a missing token when the
athlete was not drafted. The historical player field packs ``name\\id``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sprintlake.functions.text import col_of, digits, field, split_all, strip_leading_zeros, trim_ctl

# Label given to athletes with no draft record.
UNDRAFTED = "Undrafted"

# Number of '/'-separated tokens in a well-formed draft field.
DRAFT_TOKENS = 4


def strip_id_suffix(c: Column | str) -> Column:
    """``name\\id`` -> ``name``: the trimmed text before the first backslash.

    Values without a backslash pass through trimmed; a trailing or repeated
    backslash keeps only the text before the first one.
    """
    return trim_ctl(F.substring_index(trim_ctl(c), "\\", 1))


def draft_tokens(c: Column | str) -> Column:
    """The trimmed draft field split on every '/'."""
    return split_all(trim_ctl(c), "/")


def is_four_token_draft(c: Column | str) -> Column:
    """True when the trimmed draft field has exactly four '/'-separated tokens."""
    return F.size(draft_tokens(c)) == DRAFT_TOKENS


def ordinal_to_number(c: Column | str) -> Column:
    """``3rd`` -> ``3``, ``02nd`` -> ``2``: all digits read as an integer; text without digits is unchanged."""
    c = col_of(c)
    d = digits(c)
    return F.when(d == "", c).otherwise(strip_leading_zeros(d))


def draft_round_historical(c: Column | str, missing: str = "NA") -> Column:
    """Round of the historical draft field, as text.

    ``NA`` gives ``Undrafted``; four tokens give the second token trimmed and
    turned into its number when it holds a digit (``supp`` stays ``supp``);
    any other shape (empty, two or five tokens) gives NULL.
    """
    text = trim_ctl(c)
    parts = split_all(text, "/")
    second = trim_ctl(field(parts, 1))
    return (
        F.when(text == missing, F.lit(UNDRAFTED))
        .when(F.size(parts) == DRAFT_TOKENS, ordinal_to_number(second))
        .otherwise(F.lit(None).cast("string"))
    )


def draft_round_yearly(c: Column | str) -> Column:
    """Round of the yearly draft field, as text.

    Empty gives ``Undrafted``; otherwise the digits of the second
    '/'-separated token, leading zeros kept (``02nd`` -> ``02``), empty when
    that token has no digit; NULL when the field holds no '/'.
    """
    text = trim_ctl(c)
    parts = split_all(text, "/")
    return (
        F.when(text == "", F.lit(UNDRAFTED))
        .when(F.size(parts) >= 2, digits(field(parts, 1)))
        .otherwise(F.lit(None).cast("string"))
    )


def draft_team(c: Column | str, missing: str = "NA") -> Column:
    """Drafting team: ``Undrafted`` for ``NA``, the first of exactly four tokens trimmed, else NULL."""
    text = trim_ctl(c)
    parts = split_all(text, "/")
    return (
        F.when(text == missing, F.lit(UNDRAFTED))
        .when(F.size(parts) == DRAFT_TOKENS, trim_ctl(field(parts, 0)))
        .otherwise(F.lit(None).cast("string"))
    )


def _token_number(parts: Column, index: int) -> Column:
    d = digits(field(parts, index))
    return F.when(d != "", d.try_cast("int"))


def draft_round_number(c: Column | str) -> Column:
    """Integer round of a four-token draft field (all digits of the second token), else NULL."""
    parts = draft_tokens(c)
    return F.when(F.size(parts) == DRAFT_TOKENS, _token_number(parts, 1))


def draft_overall_pick(c: Column | str) -> Column:
    """Integer overall pick of a four-token draft field (all digits of the third token), else NULL."""
    parts = draft_tokens(c)
    return F.when(F.size(parts) == DRAFT_TOKENS, _token_number(parts, 2))
