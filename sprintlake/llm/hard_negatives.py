"""Hard negatives for contrastive training: close to an anchor, but of another label, and not too close.

An anchor's positives are the rows of its label with the highest scores. A
negative suits a positive if its score is within a range of shares of the
positive's; below it is easy, above it may be a positive with a wrong label.

Anchors meet all rows in blocks. A task keeps of each anchor only what may be in
the result: first the best few rows of its label, then, once the positives are
known, the best few negatives in the range of each. Both go through a shuffle by
anchor that sorts each partition by anchor, falling score and id, so that one pass
over a partition is enough: a positive opens its range, negatives within reach
are given to the open ranges, and a range closes when it is full. The pass holds a
handful of open positives, never an anchor's rows.

* Vectors that are null or hold a null or non-finite component take no part, nor do rows without a label or an id. Those of
  different dimensions don't meet.
* Rows with the same id count as one, the one with the smallest label and then the smallest vector.
* Equal scores: the smaller id first. An anchor without positives, or without negatives in range, gives no rows.
* Scores of zero or less open no range, except that a score of 0 admits negatives with 0.
* An empty table gives an empty result; other columns of the input are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sprintlake.sources.workspace import written_table

SCALE = 256
POSITIVES = 5
NEGATIVES = 10
#: A negative's score, in hundredths of the positive's.
LEAST_PERCENT, MOST_PERCENT = 30, 90
#: Rows of a block, anchors of a block, and blocks that a task compares with a block of anchors.
BLOCK = 2_000
ANCHORS = 1_000
BLOCKS_PER_TASK = 8
#: Anchors whose scores are held at once.
_AT_ONCE = 100

_BLOCK = "dimensions int, block long, ids binary, labels binary, coordinates binary, positives array<array<long>>"
_FOUND = "anchor_id long, score long, is_negative boolean, id long"
_RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def labelled_vectors(rows: DataFrame, scale: int = SCALE) -> DataFrame:
    """``(vec_id, label, coordinates)`` of the usable rows, one for each id, with vectors as integers."""
    numbers = F.transform("embedding", lambda x: x.cast("double"))
    usable = F.forall(numbers, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & (F.size("embedding") > 0)
    whole = F.transform(numbers, lambda x: F.floor(x * scale))
    known = rows.select("vec_id", "label", "embedding").filter(usable & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    one = F.min(F.struct(F.col("label").cast("long").alias("label"), whole.alias("coordinates"))).alias("v")
    return known.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(one).select("vec_id", "v.*")


def _blocks(vectors: DataFrame, size: int) -> DataFrame:
    """About ``size`` vectors of one dimension in each row, with the scores of their positives as far as these are known."""
    vectors = vectors.withColumn("dimensions", F.size("coordinates"))
    many = vectors.groupBy("dimensions").agg(F.ceil(F.count(F.lit(1)) / size).alias("blocks"))
    dealt = vectors.join(many, "dimensions").withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks"))

    def gather(rows: pa.Table) -> pa.Table:
        return pa.table({
            "dimensions": rows["dimensions"][:1],
            "block": rows["block"][:1],
            "ids": [rows["vec_id"].to_numpy().tobytes()],
            "labels": [rows["label"].to_numpy().tobytes()],
            "coordinates": [rows["coordinates"].combine_chunks().flatten().to_numpy().tobytes()],
            "positives": pa.array([rows["positives"].to_pylist()], pa.list_(pa.list_(pa.int64()))),
        })

    packed = dealt.groupBy("dimensions", "block").applyInArrow(gather, _BLOCK)
    return written_table(packed, "hard_negatives")


def _meetings(anchors: DataFrame, blocks: DataFrame) -> DataFrame:
    """Blocks of anchors and of rows, dealt out so that each two of one dimension meet in one task."""
    task = F.floor(F.col("block") / BLOCKS_PER_TASK)
    sides = anchors.groupBy("dimensions").agg(F.max("block").alias("last"))
    parts = blocks.groupBy("dimensions").agg(F.max(task).alias("last"))
    upto = F.explode(F.sequence(F.lit(0).cast("long"), F.col("last")))
    return blocks.withColumn("part", task).join(sides, "dimensions").select("*", upto.alias("side"), F.lit(False).alias("is_anchor")).unionByName(
        anchors.withColumn("side", F.col("block")).join(parts, "dimensions").select("*", upto.alias("part"), F.lit(True).alias("is_anchor"))
    ).drop("last")


def _scores(anchors: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact integer products; floating point is used where it is exact too, as it is faster."""
    most = float(np.abs(anchors).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * anchors.shape[1]
    if most < 2**53:
        return (anchors.astype(np.float64) @ vectors.T.astype(np.float64)).astype(np.int64)
    return anchors @ vectors.T


def _best(scores: np.ndarray, ids: np.ndarray, among: np.ndarray, k: int) -> np.ndarray:
    """The places of the k highest scores, ties by id."""
    here = np.flatnonzero(among)
    if len(here) > k:
        here = here[scores[here] >= np.partition(scores[here], -k)[-k]]
    return here[np.lexsort((ids[here], -scores[here]))[:k]]


def _in_range(positive: int, negatives: np.ndarray) -> np.ndarray:
    return (LEAST_PERCENT * positive <= 100 * negatives) & (100 * negatives <= MOST_PERCENT * positive)


def _compare(rows: pa.Table, negatives: bool) -> pa.Table:
    """What one task contributes: the best rows of each anchor's label, or the best negatives for each of its positives."""
    rows = rows.to_pylist()
    side, blocks = next(r for r in rows if r["is_anchor"]), [r for r in rows if not r["is_anchor"]]
    ids, labels, anchors = (np.frombuffer(side[c], np.int64) for c in ("ids", "labels", "coordinates"))
    there, labels_there, vectors = (np.frombuffer(b"".join(b[c] for b in blocks), np.int64) for c in ("ids", "labels", "coordinates"))
    anchors, vectors = anchors.reshape(len(ids), -1), vectors.reshape(len(there), -1)
    found = []
    for low in range(0, len(ids), _AT_ONCE):
        for a, scores in enumerate(_scores(anchors[low : low + _AT_ONCE], vectors), low):
            alike = labels_there == labels[a]
            if negatives:
                best = [_best(scores, there, ~alike & _in_range(p, scores), NEGATIVES) for p in side["positives"][a]]
            else:
                best = [_best(scores, there, alike & (there != ids[a]), POSITIVES)]
            best = np.unique(np.concatenate([*best, np.zeros(0, np.int64)]))
            found.append((there[best], scores[best]))
    counts = [len(f[0]) for f in found]
    return pa.table({
        "anchor_id": np.repeat(ids, counts),
        "score": np.concatenate([f[1] for f in found]),
        "is_negative": np.full(sum(counts), negatives),
        "id": np.concatenate([f[0] for f in found]),
    })


def _by_anchor(found: DataFrame) -> DataFrame:
    """The secondary sort: anchors dealt out, and each partition in order of anchor, falling score and id, positives first."""
    return found.repartition("anchor_id").sortWithinPartitions("anchor_id", F.desc("score"), "is_negative", "id")


def _first_positives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first few rows of each anchor, from batches in order of anchor."""
    last, n = None, 0
    for batch in batches:
        keep = []
        for anchor in batch["anchor_id"].to_pylist():
            last, n = anchor, n + 1 if anchor == last else 1
            keep.append(n <= POSITIVES)
        yield batch.filter(pa.array(keep, pa.bool_()))


def _open_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Give each anchor's negatives, which come in falling order, to the positives before them."""
    last, open_ = None, []
    for batch in batches:
        out = []
        for anchor, score, is_negative, row in zip(*(batch[c].to_pylist() for c in ("anchor_id", "score", "is_negative", "id"))):
            if anchor != last:
                last, open_ = anchor, []
            if not is_negative:
                open_.append([row, score, 0])
                continue
            for positive in open_:
                if positive[2] < NEGATIVES and _in_range(positive[1], score):
                    positive[2] += 1
                    out.append((anchor, positive[0], positive[2], row, positive[1], score))
        columns = list(zip(*out)) or [()] * 6
        types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], [c.split()[0] for c in _RESULT.split(", ")])


def hard_negatives(rows: DataFrame, is_anchor: Column, scale: int = SCALE) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``: the best negatives in range of each positive.

    ``is_anchor`` picks the anchors by their ``vec_id`` or ``label``.
    """
    vectors = written_table(labelled_vectors(rows, scale), "hard_negatives")
    anchors, unknown = vectors.filter(is_anchor), F.array().cast("array<bigint>").alias("positives")
    blocks = _blocks(vectors.select("*", unknown), BLOCK)

    def compared(anchors: DataFrame, negatives: bool) -> DataFrame:
        met = _meetings(_blocks(anchors, ANCHORS), blocks).groupBy("dimensions", "side", "part")
        return met.applyInArrow(lambda rows: _compare(rows, negatives), _FOUND)

    positives = _by_anchor(compared(anchors.select("*", unknown), False)).mapInArrow(_first_positives, _FOUND)
    positives = written_table(positives, "hard_negatives")
    known = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list("score").alias("positives"))
    return _by_anchor(positives.unionByName(compared(anchors.join(known, "vec_id"), True))).mapInArrow(_open_ranges, _RESULT)

