"""Rows that no other row beats in all measures together, also called a skyline.

A row beats another if it is at least as good in every measure and better in one.
Most rows are beaten by one nearby, so each block of rows first keeps those that
nothing in it beats. The few that are left are dealt into blocks once more, and
each block is checked against every block, so no task ever holds a whole group.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sprintlake.sources.workspace import written_table

#: Rows of a block, and rows compared at once.
BLOCK = 20_000
_AT_ONCE = 256
#: Rows among which a task looks for beaten ones before any are moved.
NEARBY = 100_000


def unbeaten(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Which rows are not beaten by any of the others; higher is better."""
    good = np.ones(len(rows), bool)
    for low in range(0, len(others), _AT_ONCE):
        left = np.flatnonzero(good)
        for part in np.array_split(left, len(left) // 4096 + 1):
            pairs = [(a[:, None], b[None]) for a, b in zip(rows[part].T, others[low : low + _AT_ONCE].T)]
            # One measure after the other: NumPy is slow at summing up many short rows.
            no_worse = reduce(np.logical_and, [b >= a for a, b in pairs])
            good[part] = ~(no_worse & reduce(np.logical_or, [b > a for a, b in pairs])).any(axis=1)
    return good


def unbeaten_among(rows: np.ndarray) -> np.ndarray:
    """The places of the rows that no other row beats.

    Whoever beats a row ranks higher on the whole. So rows are taken from the
    highest on, and each is compared with those kept so far and its neighbours.
    """
    ranks = sum(np.unique(column, return_inverse=True)[1] for column in rows.T)
    order = np.argsort(-ranks, kind="stable")
    kept = np.zeros(0, np.int64)
    for low in range(0, len(order), _AT_ONCE):
        some = order[low : low + _AT_ONCE]
        some = some[unbeaten(rows[some], rows[some])]
        kept = np.r_[kept, some[unbeaten(rows[some], rows[kept])]]
    return kept


def _matrix(rows: pa.Table, measures: Sequence[str]) -> np.ndarray:
    return np.column_stack([np.nan_to_num(rows[m].to_numpy().astype(float), nan=-np.inf, posinf=np.inf) for m in measures])


def _nearby(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The batches of a task, put together to tables of about ``NEARBY`` rows."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= NEARBY:
            yield pa.Table.from_batches(held)
            held = []
    if held:
        yield pa.Table.from_batches(held)


def drop_beaten_nearby(rows: DataFrame, group: str, measures: Sequence[str]) -> DataFrame:
    """The rows without those that a row of their ``group`` beats which the same task reads close by.

    This moves no rows. It leaves all that nothing beats, repeated rows too, and
    some others, so a search for unbeaten rows finds the same in what is left.
    """
    def left(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _nearby(batches):
            values = _matrix(table, measures)
            groups = table[group].combine_chunks().dictionary_encode("encode").indices.to_numpy()
            order = np.argsort(groups, kind="stable")
            members = np.split(order, np.flatnonzero(np.diff(groups[order])) + 1)
            kept = np.concatenate([own[unbeaten_among(values[own])] for own in members])
            yield from table.take(pa.array(np.sort(kept))).to_batches()

    return rows.mapInArrow(left, rows.schema)


def skyline(points: DataFrame, group: str, measures: Sequence[str]) -> DataFrame:
    """The distinct points that no other point of their ``group`` beats, higher being better and NULL worst.

    Measures are doubles; a NULL group is a group of its own.
    """
    columns = [group, *measures]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in points.select(*columns).schema)

    def of_block(rows: pa.Table) -> pa.Table:
        return rows.select(columns).take(pa.array(unbeaten_among(_matrix(rows, measures))))

    def dealt(rows: DataFrame) -> DataFrame:
        size = rows.groupBy(F.col(group).alias("_group")).agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("_blocks"))
        return rows.join(size, F.col(group).eqNullSafe(F.col("_group"))).withColumn("_block", F.pmod(F.xxhash64(*measures), "_blocks")).drop("_group")

    local = dealt(points.select(*columns).distinct()).groupBy(group, "_block").applyInArrow(of_block, schema)
    left = dealt(written_table(local, "skyline"))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1))
    # Each row is a candidate in its own block and an opponent in all blocks.
    meetings = left.select("*", every.alias("_with"))

    def of_meeting(rows: pa.Table) -> pa.Table:
        own = rows.filter(pc.equal(rows["_block"], rows["_with"]))
        return own.select(columns).filter(pa.array(unbeaten(_matrix(own, measures), _matrix(rows, measures))))

    return meetings.groupBy(group, "_with").applyInArrow(of_meeting, schema)
