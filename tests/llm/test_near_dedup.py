"""Near duplicates against a brute-force comparison of all pairs, and the sketches against the sets they stand for."""

from __future__ import annotations

import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from sprintlake.llm import near_dedup
from sprintlake.llm.near_dedup import min_hashes, near_duplicates, odd_sketch, rows_per_band, sketch_limit
from sprintlake.llm.shingles import shingle_set


def _shingles(text, words):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    found = re.findall(r"[^\x20\x09-\x0D]+", low)
    return {tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()


def _expected(rows, words, percent):
    sets = sorted((i, _shingles(t, words)) for i, t in rows)
    root = {i: i for i, _ in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for k, (i, a) in enumerate(sets):
        for j, b in sets[:k]:
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                x, y = find(i), find(j)
                root[max(x, y)] = min(x, y)
    return {(i, len(s), find(i), find(i) == i) for i, s in sets}


def _copies(seed, n):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(3000)]
    base = [rng.choice(vocabulary) for _ in range(150)]
    for _ in range(n):
        yield " ".join(rng.choice(vocabulary) if rng.random() < 0.02 * rng.random() else w for w in base)


@pytest.mark.parametrize(("words", "percent"), [(3, 85), (5, 80)])
@pytest.mark.parametrize("size", ["odd", "sf0.001"])
def test_documents_match_brute_force(spark, data_root, size, words, percent):
    docs = spark.read.parquet(f"{data_root}/{size}/documents.parquet").select("doc_id", "text").limit(1000)
    rows = [tuple(r) for r in docs.collect()]
    assert {tuple(r) for r in near_duplicates(docs, words, percent).collect()} == _expected(rows, words, percent)


@pytest.mark.parametrize("bits", [0, near_dedup.BITMAP_BITS])
def test_odd_texts_and_large_groups_in_blocks(spark, monkeypatch, bits):
    monkeypatch.setattr(near_dedup, "BITMAP_BITS", bits)
    monkeypatch.setattr(near_dedup, "BUCKET_BLOCK", 20)
    monkeypatch.setattr(near_dedup, "FAMILY_BLOCK", 3000)
    texts = [None, "", " \n", "a", "A", "a b", "B a", "a\x0bb", "É b c", "é b c", "same " * 50_000, "same same same", *_copies(1, 150), *_copies(2, 60)]
    rows = [(i * 7 % 1009, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as family", "2 as n_shingles", "3 as component")
    found = {tuple(r) for r in near_duplicates(docs, 3, 85).collect()}
    assert found == _expected(rows, 3, 85)
    assert len({r[2] for r in found}) < 150
    assert near_duplicates(docs.limit(0)).collect() == []


def test_memory_of_many_short_texts_with_many_shared_shingles():
    # 20,000 sets of 25 shingles, each a little different from the one before it.
    values = np.random.default_rng(4).integers(0, 1 << 63, 100_000, np.uint64)
    sets = [np.sort(values[5 * k : 5 * k + 25]).tobytes() for k in range(19_990)] + [np.sort(values[:25]).tobytes()] * 10
    same = np.zeros(len(sets), np.int64)
    rows = pa.table({"family": same, "one": same, "two": same, "doc_id": np.arange(len(sets)), "shingles": pa.array(sets, pa.binary())})
    tracemalloc.start()
    links = near_dedup._linked_in_families(85)(rows)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 200e6
    assert sorted(zip(links["b"].to_pylist(), links["a"].to_pylist())) == [(0, k) for k in range(19_990, 20_000)]


def test_sketches_and_samples_bound_the_difference():
    sets = [shingle_set(t, 3) for t in _copies(3, 40)]
    samples = [min_hashes(s) for s in sets]
    for a in range(40):
        for b in range(a):
            common = len(np.intersect1d(sets[a], sets[b]))
            similar = common / (len(sets[a]) + len(sets[b]) - common)
            differ = int((samples[a] != samples[b]).sum())
            bits = int(np.bitwise_count((odd_sketch(samples[a]) ^ odd_sketch(samples[b])).view(np.uint64)).sum())
            assert bits <= 2 * differ and abs(differ / near_dedup.SAMPLES - (1 - similar)) < 0.25
            assert similar < 0.85 or bits <= sketch_limit(85)
    assert (rows_per_band(85), rows_per_band(80)) == (5, 4)
