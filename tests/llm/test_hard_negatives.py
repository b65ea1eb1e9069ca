"""Hard negatives, compared with a plain ranking of all rows for each anchor."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from sprintlake.llm import hard_negatives as mining
from sprintlake.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain(rows, scale=256):
    rows = [(i, [int(np.floor(float(x) * scale)) for x in v], l) for i, v, l in rows]
    out = []
    for anchor, v, label in rows:
        if anchor % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), i, l) for i, w, l in rows if i != anchor)
        for p, positive, _ in [r for r in scored if r[2] == label][:5]:
            fit = [(i, n) for n, i, l in scored if l != label and 30 * -p <= 100 * -n <= 90 * -p][:10]
            out += [(anchor, positive, rank, i, -p, -n) for rank, (i, n) in enumerate(fit, 1)]
    return sorted(out)


def made_up_vectors(seed, n, dimensions=6):
    rng = np.random.default_rng(seed)
    vectors = (rng.normal(size=(n, dimensions)) + 0.6).round(1).astype(np.float32)
    return [(i, v.tolist(), int(rng.integers(0, 3))) for i, v in enumerate(vectors)]


def mined(df):
    return sorted(tuple(r) for r in df.collect())


def test_same_as_ranking_all_rows(spark, monkeypatch):
    monkeypatch.setattr(mining, "BLOCK", 30)
    monkeypatch.setattr(mining, "ANCHORS", 7)
    monkeypatch.setattr(mining, "BLOCKS_PER_TASK", 3)
    rows = made_up_vectors(1, 300)
    expected = plain(rows)
    assert len(expected) > 500 and mined(hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)) == expected


def test_unusable_rows_repeated_rows(spark):
    rows = made_up_vectors(2, 60)
    odd = [(100, None, 1), (110, [float("nan")] * 6, 1), (120, [None] * 6, 1), (130, [], 1), (140, [1.0] * 6, None), (None, [1.0] * 6, 1), (150, [1.0], 1)]
    df = spark.createDataFrame(rows + rows[:20] + odd, SCHEMA).withColumn("positives", F.lit("other"))
    assert mined(hard_negatives(df, F.col("vec_id") % 10 == 0)) == plain(rows)


def test_no_rows_and_no_anchors(spark):
    assert mined(hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0)) == []
    assert mined(hard_negatives(spark.createDataFrame(made_up_vectors(3, 9)[1:], SCHEMA), F.col("vec_id") % 10 == 0)) == []
