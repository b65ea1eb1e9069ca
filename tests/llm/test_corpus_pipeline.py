"""The corpus pipeline, stage by stage, on documents built for the test. The personal data is made up."""

from __future__ import annotations

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _text(seed, n=60):
    return " ".join(f"wort{chr(97 + (i * seed) % 23)}{chr(97 + i * i * seed % 19)}{chr(97 + i % 7)}" for i in range(n))


def test_stages_keep_clean_documents(spark):
    near = _text(3).split(" ")
    rows = [(1, _text(1), "de"), (2, _text(5), None), (3, "12 -- 34", "en"), (4, None, "en"), (5, "", None), (6, _text(1), "de"),
            (7, " ".join(near), "de"), (8, " ".join([*near[:59], "anders"]), "de"), (9, f"{_text(11)}\nwrite to a.b@example.org", "de")]
    docs = spark.createDataFrame([(i, t, lang, "made up", len(t or "")) for i, t, lang in rows], SCHEMA)
    expected = [{1, 2, 6, 7, 8, 9}, {1, 2, 7, 9}, {1, 2, 7, 9}, {1, 2, 7, 9}]
    for (name, stage), ids in zip(corpus_pipeline.STAGES, expected):
        docs = corpus_pipeline.written_table(stage(spark, docs, ""), "test")
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
        found = {r["doc_id"]: r for r in docs.collect()}
        assert set(found) == ids, name
        assert found[1]["text"] == rows[0][1] and all(r["n_chars"] == len(r["text"]) for r in found.values())
    assert found[9]["text"].endswith("write to [EMAIL]") and found[2]["lang"] == "de"
    packed = corpus_pipeline.pack_sequences(spark, docs, "").collect()
    assert {r["doc_id"] for r in packed} == {1, 2, 7, 9} and len({r["sequence_id"] for r in packed}) == 1


def test_near_duplicates_leave_one(spark):
    near = _text(3).split(" ")
    texts = [" ".join(near), " ".join([*near[:59], "anders"]), _text(5)]
    docs = spark.createDataFrame([(i, t, "de", "made up", len(t)) for i, t in enumerate(texts)], SCHEMA)
    assert {r["doc_id"] for r in corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()} == {0, 2}


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
        assert docs.collect() == []


def test_documents_without_an_id_and_other_columns_stay(spark):
    texts = [_text(1), _text(3), _text(5), _text(7)]
    docs = spark.createDataFrame([(i, t, "de", "made up", len(t)) for i, t in zip([1, None, None, 4], texts)], SCHEMA)
    docs = docs.selectExpr("*", "7 as id", "8 as _id", "9 as lang_pred")
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = corpus_pipeline.written_table(stage(spark, docs, ""), "test")
        assert sorted((r["text"], r["id"], r["_id"], r["lang_pred"]) for r in docs.collect()) == sorted((t, 7, 8, 9) for t in texts)
