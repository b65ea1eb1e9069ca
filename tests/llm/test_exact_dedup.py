"""Exact deduplication against SQL, and with a weak hash under which different texts collide."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sprintlake.llm import sql_text
from sprintlake.llm.exact_dedup import exact_duplicates, run_exact_dedup
from tests.conftest import assert_same_rows, duck


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_matches_sql(spark, data_root, size):
    folder = f"{data_root}/{size}"
    assert_same_rows(run_exact_dedup(spark, folder).collect(), duck(folder).sql(sql_text("exact_dedup")).fetchall())


def test_odd_rows_and_colliding_hashes(spark):
    rows = [(5, "a  b"), (3, "a\tb"), (4, "a b "), (9, None), (8, ""), (7, "ab"), (None, "ab"), (6, "x" * 100_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("hash", F.lit(1)).withColumn("body", F.lit(2))
    expected = {(5, 3, 2, False), (3, 3, 2, True), (4, 4, 1, True), (9, 8, 2, False), (8, 8, 2, True), (7, 7, 2, True),
                (None, 7, 2, False), (6, 6, 1, True)}
    for weak in (F.md5, lambda c: F.length(c) % 2):
        assert {tuple(r)[:4] for r in exact_duplicates(docs, content_hash=weak).collect()} == expected
    assert exact_duplicates(docs.limit(0)).collect() == []
