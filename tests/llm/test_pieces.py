"""Piece encoding against the library that defines it, and exact round trips."""

from __future__ import annotations

import pytest
import sentencepiece

from sprintlake.llm.pieces import encode, piece_model_file, run_pieces


def _check(rows, texts):
    model = sentencepiece.SentencePieceProcessor(model_file=piece_model_file())
    assert len(rows) == len(texts)
    for r in rows:
        assert r["ids"] == model.encode(texts[r["doc_id"]] or ""), r["doc_id"]
        assert r["same"] and r["n_pieces"] == len(r["ids"])


@pytest.mark.parametrize("size", ["odd", "sf0.001"])
def test_documents_match_the_library(spark, data_root, size):
    docs = spark.read.parquet(f"{data_root}/{size}/documents.parquet")
    _check(encode(docs, piece_model_file()).collect(), dict(docs.select("doc_id", "text").collect()))


def test_odd_texts(spark):
    texts = [None, "", " ", "   ", "a", " a  b   c    ", "\n\n", "x\n y", "aaaaaaaaaaaaaaaaaaa aaa", "😀 é́ 漢字かな交じり文", "<s></s><unk><0x0A>", "1234567",
             "\t\r\x00z", "▁a▁", "the " * 20_000, "antidisestablishmentarianism " * 3, "b" * 3_000, "-" * 40 + "=" * 40, "def f(x):\n        return x"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts) if t is None or "▁" not in t], "doc_id long, text string").selectExpr("*", "1 as ids", "2 as same")
    _check(encode(docs, piece_model_file()).collect(), {i: t for i, t in enumerate(texts) if t is None or "▁" not in t})
    assert encode(docs.limit(0), piece_model_file()).collect() == []


def test_the_encoding_itself_is_returned(spark, data_root):
    texts = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text")
    _check(run_pieces(spark, f"{data_root}/sf0.001").collect(), dict(texts.collect()))
