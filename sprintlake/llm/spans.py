"""Places in texts, found and replaced with column functions.

A span has ``start`` and ``end`` (code points, end exclusive), the position of
its kind in a list of kinds, and the text found there. Patterns match leftmost
and without overlap; all quantified groups in them should be possessive, so
that long texts can't exhaust the stack.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<start:int,kind:int,end:int,found:string,value:string>>"


def find_spans(text: Column, pattern: str | Column, kind: int, group: int = 0, keep: Callable[[Column], Column] | None = None) -> Column:
    """All matches of the pattern as an array of spans; ``value`` is what the group holds, and ``keep`` may reject spans."""
    regex = F.lit(pattern) if isinstance(pattern, str) else pattern
    gaps, found = F.split(text, regex, -1).alias("gap"), F.regexp_extract_all(text, regex, F.lit(0)).alias("found")
    # Starts are gathered as text: growing an array by one element copies all of it, which takes long for many matches.
    none = F.struct(F.lit(0).alias("at"), F.lit("").alias("starts"))

    def add(done: Column, piece: Column) -> Column:
        start = done["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["found"]), F.lit(0))
        return F.struct(end.alias("at"), F.concat(done["starts"], start, F.lit(",")).alias("starts"))

    starts = F.split(F.aggregate(F.arrays_zip(gaps, found), none, add, lambda done: done["starts"]), ",").alias("start")
    pieces = F.arrays_zip(starts, found, F.regexp_extract_all(text, regex, F.lit(group)).alias("value"))

    def span(piece: Column) -> Column:
        start = piece["start"].cast("int")
        return F.struct(
            start.alias("start"), F.lit(kind).alias("kind"), (start + F.length(piece["found"])).alias("end"), piece["found"].alias("found"),
            piece["value"].alias("value"),
        )

    spans = F.transform(F.filter(pieces, lambda piece: piece["found"].isNotNull()), span)
    spans = F.filter(spans, keep) if keep else spans
    return F.when(F.regexp_like(text, regex), spans).otherwise(F.array().cast(SPANS))


def in_order(*spans: Column) -> Column:
    """Several arrays of spans as one, by start and then kind."""
    return F.sort_array(F.concat(*spans))


def without_overlap(spans: Column, others: Column) -> Column:
    """The spans that share no character with any of the others."""
    return F.filter(spans, lambda s: ~F.exists(others, lambda o: (o["start"] < s["end"]) & (s["start"] < o["end"])))


def listed(spans: Column, kinds: tuple[str, ...]) -> Column:
    """The spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, kinds))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def number_of(spans: Column, kind: int) -> Column:
    """How many of the spans are of that kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def replaced(text: Column, spans: Column, kinds: tuple[str, ...]) -> Column:
    """The text with each span, in order, replaced by its kind in brackets; of overlapping ones the first is."""
    names = F.array(*map(F.lit, kinds))
    none = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def add(done: Column, s: Column) -> Column:
        between = text.substr(done["at"] + 1, s["start"] - done["at"])
        out = F.concat(done["out"], between, F.lit("["), F.upper(F.get(names, s["kind"])), F.lit("]"))
        return F.when(s["start"] < done["at"], done).otherwise(F.struct(s["end"].alias("at"), out.alias("out")))

    def finish(done: Column) -> Column:
        return F.concat(done["out"], text.substr(done["at"] + 1, F.length(text)))

    return F.when(F.size(spans) > 0, F.aggregate(spans, none, add, finish)).otherwise(text)
