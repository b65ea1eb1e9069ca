"""Top-k search against products of all pairs, with vectors of many lengths, ties and unusable rows."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from sprintlake.llm import topk_search
from sprintlake.llm.topk_search import run_topk_search, top_k


def _expected(rows, is_query, k, scale=1024):
    whole = {i: [math.floor(scale * x) for x in v] for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)}
    found = set()
    for q, a in whole.items():
        if is_query(q):
            scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in whole.items() if i != q and len(a) == len(b))
            found |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    return found


@pytest.mark.parametrize("size", ["odd", "sf0.01"])
def test_embeddings_match_all_pairs(spark, data_root, size):
    folder = f"{data_root}/{size}"
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding").collect()]
    assert {tuple(r) for r in run_topk_search(spark, folder).collect()} == _expected(rows, lambda i: i % 100 == 0, 10)


def test_many_lengths_ties_and_unusable_vectors(spark, monkeypatch):
    monkeypatch.setattr(topk_search, "BLOCK", 40)
    monkeypatch.setattr(topk_search, "QUERIES", 7)
    monkeypatch.setattr(topk_search, "BLOCKS_PER_TASK", 5)
    rng = random.Random(5)
    centres = [[rng.gauss(0, 1) for _ in range(5)] for _ in range(6)]
    rows = [(i, [x * 4 ** rng.uniform(-2, 2) + rng.gauss(0, 0.05) for x in rng.choice(centres)]) for i in range(900)]
    rows += [(i, [1.0, 2.0, 0.0, 0.0, -1.0]) for i in range(900, 940)]
    rows += [(940, None), (941, []), (942, [1.0, None, 0.0, 0.0, 0.0]), (943, [math.nan] * 5), (944, [math.inf] * 5), (945, [0.0] * 5),
             (946, [-0.0001] * 5), (947, [1.0, 2.0]), (948, [3.0, 1.0]), (950, [1e5] * 5), (951, [2e5] * 5), (960, [7.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "1 as length", "2 as level")
    found = {tuple(r) for r in top_k(vectors, F.col("vec_id") % 10 < 9, 4).collect()}
    assert found == _expected(rows, lambda i: i % 10 < 9, 4)
    assert top_k(vectors.limit(0), F.col("vec_id") == 0).collect() == []


def test_repeated_rows_search_and_are_found_once(spark):
    rows = [(i, [float(i), 1.0]) for i in range(8)]
    vectors = spark.createDataFrame(rows + rows[:3] + rows[:1], "vec_id long, embedding array<double>")
    assert sorted(tuple(r)[:3] for r in top_k(vectors, F.col("vec_id") == 0, 3).collect()) == [(0, 1, 1), (0, 2, 2), (0, 3, 3)]
