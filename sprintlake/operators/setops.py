"""Unions that keep every row."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame


def union_all(a: DataFrame, b: DataFrame, by_name: bool = True) -> DataFrame:
    """All rows of both inputs, duplicates kept; by column name unless ``by_name`` is false (then by position)."""
    return a.unionByName(b) if by_name else a.union(b)


def union_many(frames: Sequence[DataFrame], by_name: bool = True) -> DataFrame:
    """All rows of several inputs, duplicates kept and no source column added.

    Catalyst flattens the chain into one ``Union`` node, so the inputs are
    read side by side in one stage with no shuffle.
    """
    if not frames:
        raise ValueError("union_many needs at least one input")
    return reduce(lambda a, b: union_all(a, b, by_name), frames)
