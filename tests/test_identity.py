"""Identity resolution: components against a union-find on the same edges, and a hand-built linked case."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from sprintlake.plans import identity
from sprintlake.plans.feeds import read_table


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for record, key in edges:
        find(record)
        if key in by_key:
            a, b = find(record), find(by_key[key])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            by_key[key] = record
    return {r: find(r) for r in parent}


def test_components_match_union_find(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    records = identity.identity_records(
        read_table(spark, root, "draft_history"),
        read_table(spark, root, "combine_yearly"),
        read_table(spark, root, "cleaned_hist"),
        read_table(spark, root, "cleaned_combine"),
    )
    edges = identity.record_keys(records)
    labels = {r["record_id"]: r["identity"] for r in identity.connected_components(edges, records).collect()}
    all_records = [r["record_id"] for r in records.select("record_id").collect()]
    expected = _union_find([(r["record_id"], r["key"]) for r in edges.collect()])
    for rid in all_records:
        root_id = expected.get(rid, rid)
        members = [k for k, v in expected.items() if v == root_id] if rid in expected else [rid]
        assert labels[rid] == min(members)


def test_links_are_transitive_across_feeds(spark):
    # Invented athletes. Ann's two historical rows share an id and name; her second
    # row shares name, position and year with a yearly row; the cleaned yearly row
    # shares name, position, time and round with that yearly row.
    hist = spark.createDataFrame(
        [
            ("Ann Lee\\LeeAn01", "2010", "QB", "4.50", "Gulls / 1st / 5th pick / 2010"),
            ("Ann Lee\\LeeAn01", "2011", "WR", "4.55", "NA"),
            ("Bob Roe\\RoeBo01", "2012", "RB", "4.40", "Hawks / 3rd / 70th pick / 2012"),
            ("Bob Roe\\RoeBo01", "2012", "RB", "4.40", "Hawks / 3rd / 70th pick / 2012"),
        ],
        "player string, year string, position string, sprint_40yd string, drafted_tm_rnd_yr string",
    )
    yearly = spark.createDataFrame(
        [("Ann  Lee", "WR", "4.61", "", 2011), ("Player", "Pos", "40yd", "Drafted (tm/rnd/yr)", 2011)],
        "player string, pos string, forty_yd string, drafted_tm_rnd_yr string, combine_year int",
    )
    cleaned_hist = spark.createDataFrame([("Bob Roe", "RB", "4.40", "3")], "player string, pos string, forty_yd string, round string")
    cleaned_yearly = spark.createDataFrame(
        [("ann lee", "WR", "4.61", "Undrafted"), ("Dee Fox", "QB", "4.70", "2")],
        "player string, pos string, forty_yd string, round string",
    )
    out = identity.resolve_identities(hist, yearly, cleaned_hist, cleaned_yearly).collect()
    groups = {}
    for r in out:
        groups.setdefault(r["identity"], set()).add((r["feed"], r["player"], r["pos"]))
    assert sorted(sorted(g) for g in groups.values()) == sorted(
        [
            sorted([("historical_raw", "Ann Lee", "QB"), ("historical_raw", "Ann Lee", "WR"),
                    ("yearly_raw", "Ann  Lee", "WR"), ("yearly_cleaned", "ann lee", "WR")]),
            sorted([("historical_raw", "Bob Roe", "RB"), ("historical_cleaned", "Bob Roe", "RB")]),
            [("yearly_cleaned", "Dee Fox", "QB")],
        ]
    )
    bob = [r for r in out if r["feed"] == "historical_raw" and r["player"] == "Bob Roe"]
    assert len(bob) == 1 and bob[0]["rows"] == 2


def test_hot_key_links_without_pairs(spark):
    # Invented: 600 yearly rows of one common name, position and year, plus one historical row.
    yearly = spark.createDataFrame(
        [("Sam Lee", "WR", f"4.{i:03d}", "", 2015) for i in range(600)],
        "player string, pos string, forty_yd string, drafted_tm_rnd_yr string, combine_year int",
    )
    hist = spark.createDataFrame(
        [("Sam Lee\\LeeSa01", "2015", "WR", "4.50", "NA")],
        "player string, year string, position string, sprint_40yd string, drafted_tm_rnd_yr string",
    )
    empty = spark.createDataFrame([], "player string, pos string, forty_yd string, round string")
    records = identity.identity_records(hist, yearly, empty, empty)
    edges = identity.record_keys(records)
    # One name-position-year key per record plus its own time key: edges grow with records, not pairs.
    assert edges.count() <= 3 * records.count()
    out = identity.resolve_identities(hist, yearly, empty, empty)
    assert out.select("identity").distinct().count() == 1
    assert out.first()["identity_records"] == 601


def test_no_identity_mixes_athletes(spark, data_root):
    tables = (read_table(spark, os.path.join(data_root, "sf0.1"), t) for t in ("draft_history", "combine_yearly", "cleaned_hist", "cleaned_combine"))
    found = identity.resolve_identities(*tables).groupBy("identity").agg(
        F.count_distinct("player_id").alias("ids"), (F.max("year") - F.min("year")).alias("years"), F.count_distinct("feed").alias("feeds")
    ).agg(F.max("ids"), F.max("years"), F.count_if(F.col("feeds") > 1)).first()
    assert found[0] == 1 and found[1] <= 2 and found[2] > 0
