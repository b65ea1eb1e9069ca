"""Names a few edits apart, compared with all pairs."""

from __future__ import annotations

import os
import random

from sprintlake.operators.similarity import close_texts
from sprintlake.plans import jobs


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def changed(rng, text, times):
    for _ in range(times):
        i = rng.randint(0, len(text))
        text = rng.choice([text[:i] + text[i + 1 :], text[:i] + rng.choice("abé") + text[i:], text[:i] + rng.choice("abé") + text[i + 1 :]])
    return text


def test_close_texts_of_all_lengths(spark):
    rng = random.Random(4)
    base = ["".join(rng.choice("abécd") for _ in range(n)) for n in [0, 1, 2, 3, 5, 8, 13, *range(20, 32), 60, 90] for _ in range(4)]
    left = {("x", t) for t in base} | {("y", t) for t in base[:30]} | {(None, "abc")}
    right = {("x", changed(rng, t, rng.randint(0, 4))) for t in base for _ in range(3)} | {("y", "a"), ("z", "b"), (None, "abc")}
    found = close_texts(spark.createDataFrame(list(left), "k string, a string"), spark.createDataFrame(list(right), "k string, b string"), "k", "a", "b")
    expected = {(k, a, b, edits(a, b)) for k, a in left for j, b in right if k and k == j and edits(a, b) <= 2}
    assert sorted(map(tuple, found.collect())) == sorted(expected) and len(expected) > 100


def test_misspelt_athletes_of_the_feeds(spark, data_root):
    for name in ("sf0.001", "odd"):
        folder = os.path.join(data_root, name)
        keys = []
        for feed in ("cleaned_hist", "cleaned_combine"):
            times = {}
            for r in spark.read.parquet(f"{folder}/{feed}.parquet").collect():
                strip = "".join(map(chr, range(33)))
                key = times.setdefault((r.pos.strip(strip), r.player.strip(strip)), set())
                if (r.forty_yd or "").strip(strip).replace(".", "", 1).isdigit():
                    key.add(float(r.forty_yd))
            keys.append(times)
        hist, new = ({k: v for k, v in a.items() if k not in b} for a, b in (keys, keys[::-1]))
        expected = [
            (p, a, b, edits(a, b), bool(s & t))
            for (p, a), s in hist.items() for (q, b), t in new.items() if p == q and abs(len(a) - len(b)) < 3 and edits(a, b) <= 2
        ]
        assert sorted(map(tuple, jobs.run_misspelt_athletes(spark, folder).collect())) == sorted(expected)


def test_names_are_never_sent_whole_to_every_task(spark, data_root, capsys):
    jobs.run_misspelt_athletes(spark, os.path.join(data_root, "sf0.001")).explain()
    assert "SortMergeJoin" in (plan := capsys.readouterr().out) and "Broadcast" not in plan
