"""Generic operators on small invented rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sprintlake.functions.text import label_missing
from sprintlake.operators.aggregate import group_count, distinct_values, row_count
from sprintlake.operators.ranking import preview
from sprintlake.operators.reshape import (
    conform_columns,
    drop_header_rows,
    filter_in,
    filter_min_fields,
    filter_present,
    select_columns,
    split_fields,
    trim_fields,
    unpivot_columns,
)
from sprintlake.operators.setops import union_all, union_many
from sprintlake.sources.tables import create_table, load_into_table


@pytest.fixture
def feed(spark):
    return spark.createDataFrame(
        [(" QB", "4.5", "x"), ("WR\t", "N/A", "y"), ("wr", "", "z"), ("Pos", "40yd", "h"), ("TE", None, "w")],
        "pos string, t string, other string",
    )


def test_filters(feed):
    assert sorted(r.pos for r in filter_in(feed, "pos", ["QB", "WR", "TE"]).collect()) == [" QB", "TE", "WR\t"]
    assert sorted(r.pos for r in filter_present(feed, "t").collect()) == [" QB", "Pos"]
    assert drop_header_rows(feed, "pos", "Pos").count() == 4


def test_projection_helpers(spark, feed):
    assert select_columns(feed, ["other", "pos"]).columns == ["other", "pos"]
    conformed = conform_columns(feed, {"Pos": "pos", "40yd": F.col("t")})
    assert conformed.columns == ["Pos", "40yd"]
    trimmed = trim_fields(feed, ["pos"]).collect()
    assert [r.pos for r in trimmed][:2] == ["QB", "WR"] and trimmed[0].other == "x"


def test_min_fields_and_split(spark):
    lines = spark.createDataFrame([("a,b,c",), ("a,b",), ("a,b,",), ("a,b,c,d",)], "line string")
    assert filter_min_fields(lines, 3).count() == 3
    split = split_fields(lines, "line", ["f1", "f2", "f3"]).collect()
    assert [(r.f1, r.f2, r.f3) for r in split] == [("a", "b", "c"), ("a", "b", None), ("a", "b", ""), ("a", "b", "c")]
    dropped = split_fields(lines, "line", ["f1", "f2", "f3"], keep_trailing_empty=False).collect()
    assert dropped[2].f3 is None


def test_unpivot_keeps_nulls(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, 3.0)], "a double, b double")
    long = unpivot_columns(df, ["a", "b"]).collect()
    assert len(long) == 4 and sum(r.value is None for r in long) == 1


def test_counts_and_distinct(spark, feed):
    assert row_count(feed).first()[0] == 5
    assert {r.pos: r.rows for r in group_count(feed, ["pos"]).collect()}["TE"] == 1
    d = distinct_values(feed, ["pos", "t"]).collect()
    assert len(d) == 10 and ("t", None) in {(r.column_name, r.value) for r in d}


def test_unions_keep_duplicates(spark):
    a = spark.createDataFrame([("x", 1)], "k string, n int")
    assert union_all(a, a).count() == 2
    assert union_many([a, a, a]).count() == 3
    with pytest.raises(ValueError):
        union_many([])


def test_preview(spark):
    df = spark.createDataFrame([(i, f"r{i}") for i in range(30)], "k int, v string")
    assert [r.k for r in preview(df, 3, [F.col("k").desc()]).collect()] == [29, 28, 27]
    assert preview(df).count() == 10


def test_label_missing(spark):
    df = spark.createDataFrame([("NA",), (" NA ",), ("Gulls",), (None,)], "d string")
    assert [r[0] for r in df.select(label_missing("d", ["NA"], "Undrafted")).collect()] == [
        "Undrafted", "Undrafted", "Gulls", "Undrafted"
    ]


def test_load_into_table_appends_and_keeps_source(spark, tmp_path):
    src = tmp_path / "in"
    src.mkdir()
    (src / "f.csv").write_text("Player,Pos,40yd,Round\nAnn,QB,4.5,1\nBo,WR,NA,\\N\n", encoding="utf-8")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS load_test LOCATION '{tmp_path / 'wh'}'")
    create_table(spark, "load_test.feed", "player string, pos string, `40yd` double, round string")
    load_into_table(spark, str(src), "load_test.feed")
    load_into_table(spark, str(src), "load_test.feed")
    rows = sorted(tuple(r) for r in spark.table("load_test.feed").collect())
    assert rows == [("Ann", "QB", 4.5, "1"), ("Ann", "QB", 4.5, "1"), ("Bo", "WR", None, None), ("Bo", "WR", None, None)]
    assert (src / "f.csv").exists()
