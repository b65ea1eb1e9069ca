"""Landed delimited files held as line tables.

A landed file is a set of rows ``(file_name, line_no, line)``; ``line_no``
counts from 1 and line 1 is the file's header. The helpers here undo the
two transport artifacts of such files — a byte-order mark opening the file
and a carriage return ending each line of a CRLF file — bind each file's
fields by its own header, and split lines on every separator.

Per-file information (the header) is one row per file, so joining it back
to the lines moves only the lines' own shuffle; with adaptive execution the
header side is broadcast once its measured size is known to be small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sprintlake.functions.text import NULL_TOKEN, field, split_all, strip_bom, strip_cr, trim_ctl

FILE = "file_name"
LINE_NO = "line_no"
LINE = "line"
ARRIVED = "arrived_at"
TEXT = "text"


def normalize_lines(lines: DataFrame) -> DataFrame:
    """Add ``text``: the line without its ending CR and, on line 1, without a leading byte-order mark."""
    text = strip_cr(LINE)
    return lines.withColumn(TEXT, F.when(F.col(LINE_NO) == 1, strip_bom(text)).otherwise(text))


def files_with_prefix(lines: DataFrame, prefix: str) -> DataFrame:
    """Lines of the files whose name starts with ``prefix`` (pushed down to the scan)."""
    return lines.filter(F.col(FILE).startswith(prefix))


def file_headers(normalized: DataFrame, sep: str = ",", *keep: str) -> DataFrame:
    """One row per file: its header text and its header fields, trimmed, and the columns to ``keep``."""
    first = normalized.filter(F.col(LINE_NO) == 1)
    return first.select(
        F.col(FILE),
        F.col(TEXT).alias("header"),
        F.transform(split_all(TEXT, sep), lambda x: trim_ctl(x)).alias("header_fields"),
        *keep,
    )


def header_position(header_fields: Column, name: str) -> Column:
    """Zero-based position of field ``name`` in a header, NULL when absent."""
    pos = F.array_position(header_fields, name)
    return F.when(pos > 0, pos - 1).cast("int")


def bind_by_header(normalized: DataFrame, names: Sequence[str], sep: str = ",", most_apart: str | None = None) -> DataFrame:
    """Data lines (line 2 on) with ``parts`` (all fields) and ``at_<name>`` positions from the file's header.

    With ``most_apart``, an interval such as ``1 day``, lines and header may
    arrive that long after each other, in any order. A stream with a watermark
    on ``arrived_at`` then keeps either no longer than it can still be needed.
    """
    positions = [header_position(F.col("header_fields"), n).alias(position_column(n)) for n in names]
    data = normalized.filter(F.col(LINE_NO) > 1).withColumn("parts", split_all(TEXT, sep))
    if most_apart is None:
        return data.join(file_headers(normalized, sep).select(FILE, *positions), FILE, "inner")
    headers = file_headers(normalized, sep, ARRIVED).select(
        F.col(FILE).alias("_header_file"), F.col(ARRIVED).alias("_header_arrived"), *positions
    )
    span = F.expr(f"INTERVAL {most_apart}")
    near = F.col(ARRIVED).between(F.col("_header_arrived") - span, F.col("_header_arrived") + span)
    return data.join(headers, (F.col(FILE) == F.col("_header_file")) & near).drop("_header_file", "_header_arrived")


def position_column(name: str) -> str:
    """Name of the column holding the header position of field ``name``."""
    return "at_" + "".join(ch if ch.isalnum() else "_" for ch in name)


def field_at(parts: Column, position: Column) -> Column:
    """Field at a zero-based position held in a column; NULL when out of range."""
    return F.get(parts, position)


def positional_fields(parts: Column, names: Sequence[str], empty_as_null: bool = True) -> list[Column]:
    """Fields bound by position: missing trailing fields NULL, extra fields ignored.

    With ``empty_as_null`` an empty field is NULL too.
    """
    out = []
    for i, name in enumerate(names):
        v = field(parts, i)
        if empty_as_null:
            v = F.when(v != "", v)
        out.append(v.alias(name))
    return out


def null_token_to_null(c: Column) -> Column:
    """An empty field or ``\\N`` as NULL."""
    return F.when(~c.isin("", NULL_TOKEN), c)
