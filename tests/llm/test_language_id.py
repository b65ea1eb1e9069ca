"""Language identification: held-out accuracy, agreement with a plain count, and texts without letters."""

from __future__ import annotations

import numpy as np
import pytest

from sprintlake.llm import language_id
from sprintlake.llm.language_id import identify, run_language_id, train


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.01"
    truth = dict(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").collect())
    rows = run_language_id(spark, folder).collect()
    assert {r["doc_id"] for r in rows} == set(truth) and all(0 <= r["score"] <= 1 for r in rows)
    unseen = [r for r in rows if r["held_out"] and truth[r["doc_id"]]]
    assert len(unseen) > 150
    assert np.mean([r["lang_pred"] == truth[r["doc_id"]] for r in unseen]) > 0.98


def test_odd_texts(spark):
    rows = [(1, "the cat and the dog", "en"), (2, "le chat et le chien", "fr"), (3, None, "en"), (4, "12 .. \n", "fr"), (5, "", None),
            (6, "the dog", None), (6, "the dog", None), (7, "le chien " * 100_000, None), (8, "LE CHAT", None), (9, "😀", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "1 as score", "2 as bucket")
    found = sorted(tuple(r)[:2] for r in identify(docs, *train(docs)).collect())
    assert found == [(1, "en"), (2, "fr"), (3, "und"), (4, "und"), (5, "und"), (6, "en"), (6, "en"), (7, "fr"), (8, "fr"), (9, "und")]
    assert identify(docs.limit(0), *train(docs)).collect() == []
    nothing = identify(docs, *train(docs.limit(0))).collect()
    assert {(r["lang_pred"], r["score"]) for r in nothing} == {("und", 0.0)}


@pytest.mark.parametrize("piece", [3, 50, 1 << 19])
def test_texts_in_pieces_give_the_same_ngrams(monkeypatch, piece):
    monkeypatch.setattr(language_id, "PIECE", piece)
    texts = ["Abc, déf  ghi", None, "x", "", "1", "one two three four"]
    found = [[] for _ in texts]
    for owner, starts, letters in language_id._pieces(texts):
        own, by = language_id._own_grams(starts, letters), np.repeat(owner, np.diff(np.r_[starts, len(letters)]))
        for grams in language_id._buckets(letters):
            for i, g in zip(by[: len(grams)][own[: len(grams)]], grams[own[: len(grams)]]):
                found[i].append(int(g))
    expected = []
    for text in texts:
        clean = "".join(c.lower() if c.isalpha() else " " for c in text or "") + "  "
        at = [i for i in range(len(clean) - 2) if clean[i : i + 2] != "  "]
        grams = [list(language_id._buckets(np.array([ord(c) for c in clean[i : i + 3]], np.uint32))) for i in at]
        expected.append(sorted(int(g[0]) for pair in grams for g in pair))
    assert [sorted(f) for f in found] == expected
