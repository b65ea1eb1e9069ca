"""Columns of landed files recognised by their values, also after headers are renamed and columns moved."""

from __future__ import annotations

import os
import random
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from sprintlake.plans.feeds import YEARLY_COLUMNS, YEARLY_HEADER
from sprintlake.plans.unnamed_columns import best_assignment, name_columns


@pytest.fixture(scope="module")
def tables(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    lines = spark.read.parquet(f"{folder}/feed_lines.parquet").filter(F.col("file_name").startswith("combine_"))
    return lines, spark.read.parquet(f"{folder}/combine_yearly.parquet")


def _names(df):
    return {(r.file_name, r.column_no): r.column_name for r in df.collect()}


def test_names_match_the_headers(tables):
    lines, named = tables
    found, total, wrong = _names(name_columns(lines, named)), 0, 0
    sizes = {r.file_name: r["count"] for r in lines.groupBy("file_name").count().collect()}
    for r in lines.filter("line_no = 1").collect():
        header = [h.strip("\ufeff\r\t ") for h in r.line.split(",")]
        names = [found[r.file_name, i] for i in range(1, 14)]
        assert sorted(names) == sorted(YEARLY_COLUMNS)
        if sizes[r.file_name] >= 200:
            total += 13
            wrong += sum(n != YEARLY_COLUMNS[YEARLY_HEADER.index(h)] for n, h in zip(names, header))
    assert total and wrong <= total / 100, f"{wrong} of {total}"


def test_renamed_headers_and_moved_columns(tables):
    lines, named = tables
    order = list(range(13))
    random.Random(8).shuffle(order)
    large = lines.groupBy("file_name").count().filter("count >= 200").select("file_name")
    lines = lines.join(large, "file_name").filter(~F.col("line").contains('"') & (F.size(F.split("line", ",", -1)) == 13))
    parts = F.split(F.regexp_replace("line", "[\ufeff\r]", ""), ",", -1)
    is_header = parts[1] == "Pos"
    moved = F.array_join(F.array(*[F.when(is_header, F.lit(f"Unknown {i}")).otherwise(parts[i]) for i in order]), ",")
    before, after = _names(name_columns(lines, named)), _names(name_columns(lines.withColumn("line", moved), named))
    assert before and all(after[file, place + 1] == before[file, order[place] + 1] for file, _ in before for place in range(13))


def test_assignment_is_the_best_of_all():
    rng = np.random.default_rng(9)
    for n in range(1, 6):
        scores = rng.normal(size=(n, n))
        best = max(permutations(range(n)), key=lambda p: scores[range(n), p].sum())
        assert best_assignment(scores) == list(best)
