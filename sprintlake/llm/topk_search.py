"""Exact top-k search by inner product with vectors grouped by length.

Components are scaled and cut to integers, so products are exact. Vectors of
about equal length form blocks of a bounded size. A task takes a block of
queries through some blocks, longest vectors first, and keeps each query's k
best so far. The worst of these, divided by the query's length and that of the
block's longest vector, is the cosine which anything better must reach there:

* above 1, the block is skipped for that query;
* if it is high, only vectors are looked at whose component along the query's
  largest one is within the range such an angle allows;
* else only those long enough to reach the score at all.

What remains is verified by whole products. Queries meet every block, but
blocks of queries and vectors are dealt out in pairs, so no task holds either
side whole.

* Vectors that are null or hold a null or non-finite component take no part; those of different dimensions don't meet.
* Rows with the same id count as one, the one with the smallest vector, so a repeated row searches and is found once.
* A query is not its own result. Equal scores: the smaller id first. With fewer than k candidates all are returned.
* Products must fit in 64 bits: with the usual scale, components of up to about a million.
* An empty table gives an empty result; other columns of the input are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sprintlake.sources.workspace import written_table

SCALE = 1024
#: Vectors of one block, queries of one block, and blocks that a task goes through.
BLOCK = 2_000
QUERIES = 1_000
BLOCKS_PER_TASK = 8
#: From this cosine on, a block's vectors are picked by a component rather than by length.
HIGH_COSINE = 0.7

_BLOCK_TYPE = "is_query boolean, ids binary, coordinates binary, longest double"
_FOUND = "query_id long, vec_id long, score long"


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``(vec_id, coordinates, length)`` of the usable vectors, as integers."""
    numbers = F.transform("embedding", lambda x: x.cast("double"))
    usable = F.forall(numbers, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    whole = F.transform(numbers, lambda x: F.floor(x * scale))
    return vectors.select("vec_id", "embedding").filter(usable & (F.size("embedding") > 0)).groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min(whole).alias("coordinates")
    ).withColumn("length", F.sqrt(F.aggregate("coordinates", F.lit(0.0), lambda a, x: a + x.cast("double") * x)))


def _blocks(vectors: DataFrame, level: Column, size: int, is_query: bool) -> DataFrame:
    """The vectors as one row per block of about ``size``, blocks with one dimension and level each."""
    vectors = vectors.select("*", F.size("coordinates").alias("dimensions"), level.alias("level"))
    many = vectors.groupBy("dimensions", "level").agg(F.ceil(F.count(F.lit(1)) / size).alias("blocks"))
    dealt = vectors.join(many, ["dimensions", "level"]).withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks"))

    def gather(rows: pa.Table) -> pa.Table:
        length = rows["length"].to_numpy()
        order = np.argsort(-length, kind="stable")
        coordinates = rows["coordinates"].combine_chunks().flatten().to_numpy().reshape(len(order), -1)[order]
        ids = rows["vec_id"].to_numpy()[order]
        return pa.table({
            "is_query": [is_query], "ids": [ids.tobytes()], "coordinates": [coordinates.tobytes()], "longest": [float(length.max())],
            "dimensions": pa.array([coordinates.shape[1]], pa.int32()),
        })

    packed = dealt.groupBy("dimensions", "level", "block").applyInArrow(gather, _BLOCK_TYPE + ", dimensions int")
    return written_table(packed.withColumn("id", F.monotonically_increasing_id()), "topk_search")


def _numbered(blocks: DataFrame) -> DataFrame:
    """Blocks of each dimension numbered from 0; there is one row per block."""
    place = Window.partitionBy("dimensions").orderBy("id")
    return blocks.join(blocks.select("id", "dimensions").select("id", (F.row_number().over(place) - 1).alias("number")), "id").drop("id")


class Best:
    """The k best results of each query so far."""

    def __init__(self, n: int, k: int):
        self.k = k
        self.ids = [np.zeros(0, np.int64)] * n
        self.scores = [np.zeros(0, np.int64)] * n
        self.least = np.full(n, -np.inf)

    def add(self, query: int, ids: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self.least[query]
        if not good.any():
            return
        ids, scores = np.r_[self.ids[query], ids[good]], np.r_[self.scores[query], scores[good]]
        if len(ids) > self.k:
            some = scores >= np.partition(scores, -self.k)[-self.k]
            ids, scores = ids[some], scores[some]
        order = np.lexsort((ids, -scores))[: self.k]
        self.ids[query], self.scores[query] = ids[order], scores[order]
        if len(order) == self.k:
            self.least[query] = scores[order[-1]]


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact integer products; floating point is used where it is exact too, as it is faster."""
    most = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * queries.shape[1]
    if most < 2**53:
        return (queries.astype(np.float64) @ vectors.T.astype(np.float64)).astype(np.int64)
    return queries @ vectors.T


def _component_range(along: float, cosine: float) -> tuple[float, float]:
    """Within which bounds a unit vector's component lies if its angle to a unit vector with component ``along`` is small enough."""
    own, most = np.arccos(np.clip(along, -1, 1)), np.arccos(cosine)
    return np.cos(min(np.pi, own + most)) - 1e-9, np.cos(max(0.0, own - most)) + 1e-9


def _search_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, longest: float, best: Best) -> None:
    length = np.sqrt((queries.astype(float) ** 2).sum(axis=1))
    lengths = np.sqrt((vectors.astype(float) ** 2).sum(axis=1))
    with np.errstate(divide="ignore", invalid="ignore"):
        cosine = np.where(best.least > 0, best.least / (length * longest), -1.0) - 1e-9
    cosine[np.isnan(cosine)] = -1.0
    for q in np.flatnonzero((cosine > HIGH_COSINE) & (cosine <= 1)):
        axis = int(np.abs(queries[q]).argmax())
        low, high = _component_range(queries[q, axis] / length[q], cosine[q])
        here = np.flatnonzero((vectors[:, axis] >= low * lengths) & (vectors[:, axis] <= high * lengths))
        here = here[ids[here] != query_ids[q]]
        best.add(q, ids[here], _products(queries[q : q + 1], vectors[here])[0])
    others = np.flatnonzero(cosine <= HIGH_COSINE)
    if len(others):
        reach = max(0.0, float((np.maximum(cosine[others], 0) * longest).min()))
        vectors, ids = vectors[lengths >= reach], ids[lengths >= reach]
        for q, scores in zip(others, _products(queries[others], vectors)):
            mine = ids != query_ids[q]
            best.add(q, ids[mine], scores[mine])


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = SCALE) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the k vectors with the highest products for each query."""
    whole = written_table(whole_vectors(vectors, scale), "topk_search")
    level = F.when(F.col("length") > 0, F.ceil(2 * F.log2("length"))).otherwise(-1)
    blocks = _numbered(_blocks(whole, level, BLOCK, is_query=False))
    queries = _numbered(_blocks(whole.filter(is_query), F.lit(0), QUERIES, is_query=True))
    parts = blocks.groupBy("dimensions").agg((F.max("number") / BLOCKS_PER_TASK).cast("long").alias("last"))
    sides = queries.groupBy("dimensions").agg(F.max("number").alias("last"))
    upto = F.explode(F.sequence(F.lit(0).cast("long"), F.col("last").cast("long")))
    blocks = blocks.withColumn("part", (F.col("number") / BLOCKS_PER_TASK).cast("long"))
    dealt = blocks.join(sides, "dimensions").select("*", upto.alias("side")).unionByName(
        queries.withColumn("side", F.col("number").cast("long")).join(parts, "dimensions").select("*", upto.alias("part"))
    )

    def search(rows: pa.Table) -> pa.Table:
        found = sorted(rows.select(["is_query", "longest", "ids", "coordinates"]).to_pylist(), key=lambda r: (not r["is_query"], -r["longest"]))
        found = [(np.frombuffer(r["ids"], np.int64), np.frombuffer(r["coordinates"], np.int64), r["longest"]) for r in found]
        query_ids, queries = found[0][0], found[0][1].reshape(len(found[0][0]), -1)
        best = Best(len(query_ids), k)
        for ids, coordinates, longest in found[1:]:
            _search_block(queries, query_ids, coordinates.reshape(len(ids), -1), ids, longest, best)
        return pa.table({
            "query_id": np.repeat(query_ids, [len(i) for i in best.ids]), "vec_id": np.concatenate(best.ids), "score": np.concatenate(best.scores),
        })

    found = dealt.select("dimensions", "side", "part", "is_query", "ids", "coordinates", "longest")
    found = found.groupBy("dimensions", "side", "part").applyInArrow(search, _FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def run_topk_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten best matches of every hundredth one."""
    return top_k(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
