"""Column transforms on small invented rows, odd values included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sprintlake.functions.draft import (
    draft_overall_pick,
    draft_round_historical,
    draft_round_number,
    draft_round_yearly,
    draft_team,
    strip_id_suffix,
)
from sprintlake.functions.numbers import to_double, to_double_strict
from sprintlake.functions.text import join_fields, strip_bom, strip_cr, trim_ctl

DRAFT_CASES = [
    # value, yearly round, historical round, team, overall pick
    ("Harbor Gulls / 1st / 31st pick / 2009", "1", "1", "Harbor Gulls", 31),
    ("Bay 88ers / 6th / 187th pick / 2022", "6", "6", "Bay 88ers", 187),
    ("NA", None, "Undrafted", "Undrafted", None),
    ("", "Undrafted", None, None, None),
    ("Gulls / 02nd / 40th pick / 2010", "02", "2", "Gulls", 40),
    ("Gulls / supp / 5th pick / 2011", "", "supp", "Gulls", 5),
    ("Gulls / 3rd", "3", None, None, None),
    ("Gulls", None, None, None, None),
    ("A/B / 1st / 2nd pick / 2012", "", None, None, None),
    ("\tGulls / 1st / 9th pick / 2015\r", "1", "1", "Gulls", 9),
    ("Gulls / 00th / 1st pick / 2016", "00", "0", "Gulls", 1),
]


def test_draft_field_parsers(spark):
    df = spark.createDataFrame([(c[0],) for c in DRAFT_CASES], "d string")
    rows = df.select(
        "d",
        draft_round_yearly("d"),
        draft_round_historical("d"),
        draft_team("d"),
        draft_overall_pick("d"),
    ).collect()
    got = {r[0]: tuple(r[1:]) for r in rows}
    for value, yearly, hist, team, pick in DRAFT_CASES:
        assert got[value] == (yearly, hist, team, pick), value


def test_round_number_of_supplemental_pick_is_null(spark):
    df = spark.createDataFrame([("Gulls / supp / 5th pick / 2011",), ("Gulls / 4th / 100th pick / 2011",)], "d string")
    assert [r[0] for r in df.select(draft_round_number("d")).collect()] == [None, 4]


@pytest.mark.parametrize(
    "value, expected",
    [
        ("Ana Reed\\ReedAn00", "Ana Reed"),
        ("Ana Reed \\ x", "Ana Reed"),
        ("Ana Reed", "Ana Reed"),
        ("Ana Reed\\", "Ana Reed"),
        ("A\\B\\id", "A"),
        ("  José Núñez\\NuneJo01\t", "José Núñez"),
        ("", ""),
    ],
)
def test_strip_id_suffix(spark, value, expected):
    df = spark.createDataFrame([(value,)], "p string")
    assert df.select(strip_id_suffix("p")).first()[0] == expected


def test_trim_removes_control_characters_only(spark):
    df = spark.createDataFrame([("\t WR \r",), ("\x01QB\x00",), (" TE",), (None,), ("W R",)], "s string")
    assert [r[0] for r in df.select(trim_ctl("s")).collect()] == ["WR", "QB", "TE", None, "W R"]


def test_lenient_double(spark):
    values = ["4.52", " 4.5 ", "5", ".5", "-1.", "NA", "", "4.6o", "4.5s", "1e3", "NaN", "Infinity", "4.5d", None]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(to_double("s")).collect()]
    assert got == [4.52, 4.5, 5.0, 0.5, -1.0, None, None, None, None, None, None, None, None, None]


def test_strict_double_fails_on_text(spark):
    ok = spark.createDataFrame([("NA",), (" 4.5",)], "s string")
    assert [r[0] for r in ok.select(to_double_strict("s", "s")).collect()] == [None, 4.5]
    bad = spark.createDataFrame([("NA",), ("fast",)], "s string")
    with pytest.raises(Exception, match="not a number in column s"):
        bad.select(to_double_strict("s", "s")).collect()


def test_line_artifacts(spark):
    df = spark.createDataFrame([("\ufeffPlayer,Pos\r",), ("a\r\r",), ("b",)], "s string")
    got = [r[0] for r in df.select(strip_cr(strip_bom("s"))).collect()]
    assert got == ["Player,Pos", "a\r", "b"]


def test_join_fields_writes_null_token(spark):
    df = spark.createDataFrame([("a", None, 4.5), ("x,y", "", 5.0)], "p string, q string, t double")
    got = [r[0] for r in df.select(join_fields(["p", "q", F.col("t")])).collect()]
    assert got == ["a,\\N,4.5", "x,y,,5.0"]
