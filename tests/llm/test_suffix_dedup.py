"""Repeated byte strings, compared with a plain search of every string of every text."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from sprintlake.llm import suffix_dedup
from sprintlake.llm.suffix_dedup import LENGTH, cut_repeated_strings
from sprintlake.llm.suffix_order import sorted_suffixes


def plain(docs):
    seen, out = set(), {}
    for doc_id, text in sorted(docs, key=lambda d: d[0]):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for i in range(len(raw) - LENGTH + 1):
            if raw[i : i + LENGTH] in seen:
                gone[i : i + LENGTH] = b"\x01" * LENGTH
            seen.add(raw[i : i + LENGTH])
        spans = sum(gone[i] and (i == 0 or not gone[i - 1]) for i in range(len(raw)))
        out[doc_id] = (len(raw), sum(gone), spans, bytes(b for b, g in zip(raw, gone) if not g))
    return out


def found(df):
    return {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept or b"")) for r in df.collect()}


def made_up_documents(seed, n):
    """Documents that share passages of many lengths, some changed in one place, with copies and runs of one letter."""
    rng = random.Random(seed)
    words = ["ab", "cé", "def", "语言", "g", "hij klm", "no"]
    passages = ["".join(rng.choice(words) + " " for _ in range(rng.randint(5, 120))) for _ in range(12)] + ["a" * 300, "xy" * 90]
    docs = []
    for i in range(n):
        parts = [rng.choice(passages) if rng.random() < 0.6 else str(rng.random()) * rng.randint(1, 4) for _ in range(rng.randint(0, 6))]
        text = "".join(p[rng.randint(0, 20) :] if rng.random() < 0.5 else p for p in parts)
        if text and rng.random() < 0.3:
            at = rng.randrange(len(text))
            text = text[:at] + "?" + text[at + 1 :]
        docs.append((i * 3, text))
    return docs + [(1, None), (2, ""), (4, docs[5][1]), (5, docs[5][1])]


def test_same_bytes_as_a_plain_search(spark):
    docs = made_up_documents(1, 150)
    assert found(cut_repeated_strings(spark.createDataFrame(docs, "doc_id long, text string").repartition(5))) == plain(docs)


def test_frequent_anchors_are_dealt_out_over_groups(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "SORTED_TOGETHER", 8)
    docs = made_up_documents(2, 120)
    assert found(cut_repeated_strings(spark.createDataFrame(docs, "doc_id long, text string").repartition(7))) == plain(docs)


def test_repeated_rows_ids_and_clashing_columns(spark):
    passage = "".join(f"{i} made up " for i in range(40))
    rows = [(1, passage, "a"), (1, passage, "a"), (1, "other " + passage, "b"), (None, "new " + passage, "c"), (None, None, "d")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, start string").withColumn("n_bytes", F.lit("old"))
    out = cut_repeated_strings(docs)
    assert out.columns == ["doc_id", "text", "start", "n_bytes", "n_removed", "n_spans", "kept"]
    got = sorted((r.start, bytes(r.kept).decode() if r.kept is not None else None) for r in out.collect())
    # The document without an id comes first, and its text has the blank before the passage, too.
    assert got == [("a", ""), ("a", ""), ("b", "other"), ("c", "new " + passage), ("d", None)]


def test_empty_table(spark):
    assert cut_repeated_strings(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_suffixes_are_sorted_with_equal_ones_together():
    rng = np.random.default_rng(3)
    for _ in range(100):
        depth = int(rng.integers(17, 60))
        parts = [rng.integers(97, 97 + rng.integers(1, 4), rng.integers(1, 80)).astype(np.uint8) for _ in range(4)]
        text = np.concatenate([parts[i] for i in rng.integers(0, 4, 12)] + [np.zeros(depth, np.uint8)])
        starts = rng.permutation(len(text) - depth)[: rng.integers(0, 400)]
        order, group = sorted_suffixes(text, starts, depth)
        strings = [text[i : i + depth].tobytes() for i in starts[order]]
        assert strings == sorted(strings) and sorted(order) == list(range(len(starts)))
        assert all((a == b) == (g == h) for a, b, g, h in zip(strings, strings[1:], group, group[1:]))
