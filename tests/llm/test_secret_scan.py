"""Secret scanning against the plain patterns, and how well random strings are told from words. All secrets are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import string

import pytest
from pyspark.sql import functions as F

from sprintlake.llm.secret_scan import find_secrets, log_ratio, run_secret_scan, train

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def _expected(text):
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6 and m[1].isascii()]
    spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    listed = ",".join(f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in sorted(spans))
    return [sum(k == i for _, k, _ in spans) for i in range(3)] + [hashlib.sha256(listed.encode()).hexdigest()]


@pytest.mark.parametrize("size", ["odd", "sf0.01"])
def test_fixed_forms_match_the_patterns(spark, data_root, size):
    folder = f"{data_root}/{size}"
    texts = dict(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect())
    rows = run_secret_scan(spark, folder).collect()
    assert len(rows) == len(texts)
    assert all(list(r)[1:5] == _expected(texts[r["doc_id"]] or "") for r in rows)
    assert sum(r["spans"].count("random:") for r in rows) < 0.02 * len(rows)


def test_odd_texts(spark):
    texts = [None, "", "😀 PassWord= abcdef", "secret=token: abcdef", 'api_key"  :  "x_1.=-', "token=abc token=abcdefg", "AKIA" + "A" * 15,
             "xAKIAAKIA" + "B" * 14, "a" * 23 + "g" + "a" * 24, "f" * 100_000, "secret" + " " * 100_000, "password=" * 2_000, "Aa1/" * 30_000,
             "é" * 30 + "token='" + "9" * 100_000, "a\nsecret = \"q\"", "1 " * 50_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as known", "2 as spans", "3 as value")
    for r in find_secrets(docs, [0.0] * 128**2).collect():
        assert ",".join(f"{s['kind']}:{s['start']}:{s['end']}" for s in r["known"]) == ",".join(
            f"{'assign access hex'.split().index(k)}:{a}:{b}" for k, a, b in _plain(texts[r["doc_id"]] or ""))
        assert r["spans"] == r["known"]
    assert find_secrets(docs.limit(0), [0.0] * 128**2).collect() == []


def _plain(text):
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(("assign", "access", "hex")[k], a, b) for a, k, b in sorted(spans)]


def test_models_tell_random_strings_from_identifiers(spark):
    rng = random.Random(3)
    words = "read write user account total number session value index cluster filter stream output column table record update".split()
    ordinary = ["_".join(rng.choice(words) for _ in range(4)) for _ in range(600)]
    chaotic = ["".join(rng.choice(string.ascii_letters + string.digits) for _ in range(30)) for _ in range(600)]
    rows = [(v, r) for values, r in ((ordinary, False), (chaotic, True)) for v in values]
    model = train(spark.createDataFrame(rows[:500] + rows[600:1100] + [(None, True)], "value string, random boolean"))
    unseen = spark.createDataFrame(rows[500:600] + rows[1100:], "value string, random boolean")
    scored = unseen.select("random", (log_ratio(F.col("value"), model) >= 12).alias("found")).collect()
    assert sum(r["random"] == r["found"] for r in scored) >= 0.98 * len(scored)
    hidden = spark.createDataFrame([(1, f"see {chaotic[0]} and {ordinary[0]}")], "doc_id long, text string")
    assert [(s["kind"], s["found"]) for s in find_secrets(hidden, model).first()["spans"]] == [(3, chaotic[0])]
