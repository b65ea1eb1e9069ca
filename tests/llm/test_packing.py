"""Packing: ids equal the tokenizer's own, places are gapless, and sequences are few."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from sprintlake.llm.packing import Plan, pack, word_tokenizer_file


def _check(rows, texts, capacity):
    tokenizer = Tokenizer.from_file(word_tokenizer_file())
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert set(pieces) == set(texts)
    for doc_id, text in texts.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        found = sorted(pieces[doc_id], key=lambda r: r["piece"])
        assert [(r["piece"], r["start"]) for r in found] == [(i, a) for i, a in enumerate(range(0, len(ids), capacity))]
        for r in found:
            part = ids[r["start"] : r["start"] + capacity]
            assert (r["length"], r["ids_crc32"]) == (len(part), zlib.crc32(part.tobytes()))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences), sum(r["length"] for r in rows)


def test_documents_are_packed_whole(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet").select("doc_id", "text")
    n, tokens = _check(pack(docs, word_tokenizer_file()).collect(), {r[0]: r[1] for r in docs.collect()}, 4096)
    assert n <= 1.02 * tokens / 4096 + 1


def test_odd_texts_and_short_sequences(spark):
    texts = ["", None, "a", "don't <|endoftext|>\x1c　x\x85y", "word " * 3000, "İ Å Σ Σ", "\n", "a", "a\tb 12"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as length", "2 as task")
    _check(pack(docs, word_tokenizer_file(), 16).collect(), dict(enumerate(texts)), 16)
    assert pack(docs.limit(0), word_tokenizer_file()).collect() == []


def _fewest(length, capacity):
    """A lower bound for bins: with pieces under ``k`` left out, those over ``capacity - k`` have a bin to themselves."""
    best = 0
    for k in range(capacity // 2 + 1):
        alone, halves = (length > capacity - k).sum(), length[(length > capacity / 2) & (length <= capacity - k)]
        small = length[(length <= capacity / 2) & (length >= k)].sum()
        best = max(best, alone + len(halves) + max(0, np.ceil((small - (capacity * len(halves) - halves.sum())) / capacity)))
    return best


def test_plan_places_every_piece_once():
    rng = np.random.default_rng(2)
    for capacity, most in ((1, 5), (12, 40), (60, 3), (200, 2000)):
        counts = np.concatenate([[0], rng.integers(0, most, capacity)])
        plan = Plan(counts)
        length = np.repeat(np.arange(capacity + 1), counts)
        nth = np.concatenate([np.arange(n) for n in counts])
        sequence, offset = plan.places(length, nth)
        assert len(np.unique(sequence)) == plan.sequences <= _fewest(length, capacity) * 1.02 + 2
        order = np.lexsort((offset, sequence))
        s, o, n = sequence[order], offset[order], length[order]
        first = np.r_[True, s[1:] != s[:-1]]
        assert (o[first] == 0).all() and (o[1:][~first[1:]] == (o + n)[:-1][~first[1:]]).all() and (o + n).max() <= capacity
