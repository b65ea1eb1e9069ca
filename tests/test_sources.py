"""Readers, writers and catalog tables: round trips in fresh folders, with invented rows."""

from __future__ import annotations

import glob
import os

import pytest

from sprintlake.plans import jobs, landed
from sprintlake.plans.feeds import CLEANED_HEADER, CLEANED_SCHEMA
from sprintlake.sources.files import compact_parts, export_directory, export_single_csv, in_one_part, scan_csv, scan_raw, scan_typed
from sprintlake.sources.tables import create_table, external_table, insert_into


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _write(path, text, encoding="utf-8"):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding=encoding, newline="") as fh:
        fh.write(text)


def test_single_csv_fails_rather_than_replace(spark, tmp_path):
    df = spark.createDataFrame([("Ann Lee", "QB", 4.5, "1"), ("B, Jr.", "WR", None, "Undrafted")], CLEANED_SCHEMA)
    out = str(tmp_path / "clean")
    export_single_csv(df, out, CLEANED_HEADER, null_value="NA")
    parts = glob.glob(out + "/part-*.csv")
    assert len(parts) == 1
    lines = open(parts[0], encoding="utf-8").read().splitlines()
    assert lines[0] == "Player,Pos,40yd,Round"
    assert sorted(lines[1:]) == ['"B, Jr.",WR,NA,Undrafted', "Ann Lee,QB,4.5,1"]
    with pytest.raises(Exception):
        export_single_csv(df, out, CLEANED_HEADER)
    export_single_csv(df, out, CLEANED_HEADER, mode="overwrite")
    assert len(glob.glob(out + "/part-*.csv")) == 1


def test_export_replaces_and_external_table_reads_back(spark, tmp_path):
    df = spark.createDataFrame([("A", "QB", 4.5, None), ("B", None, None, "2")], CLEANED_SCHEMA)
    out = str(tmp_path / "export")
    export_directory(df, out)
    with pytest.raises(Exception):
        export_directory(df, out)
    export_directory(df, out, mode="overwrite")
    text = sorted(line for f in glob.glob(out + "/part-*") for line in open(f).read().splitlines())
    assert text == ["A,QB,4.5,\\N", "B,\\N,\\N,2"]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS src_test LOCATION '{tmp_path / 'wh'}'")
    external_table(spark, "src_test.exported", out, CLEANED_SCHEMA)
    assert _rows(spark.table("src_test.exported")) == _rows(df)


def test_append_twice_doubles_rows(spark, tmp_path):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS app_test LOCATION '{tmp_path / 'wh'}'")
    create_table(spark, "app_test.t", "k string, n int")
    df = spark.createDataFrame([("a", 1), ("b", 2)], "k string, n bigint")
    insert_into(df, "app_test.t")
    insert_into(df, "app_test.t")
    assert spark.table("app_test.t").count() == 4
    assert dict(spark.table("app_test.t").dtypes)["n"] == "int"


def test_file_readers_on_dirty_file(spark, tmp_path):
    # Invented rows: BOM, CRLF endings, a header repeated mid-file, a short line and a long line.
    text = "\ufeffPlayer,Pos,40yd,Round\r\nAnn,QB,4.5,1\r\nPlayer,Pos,40yd,Round\r\nBo,WR,\\N\r\nCy,TE,4.6s,2,extra\r\n"
    path = str(tmp_path / "landed" / "f1.csv")
    _write(path, text)
    typed = scan_typed(spark, os.path.dirname(path), CLEANED_SCHEMA)
    assert _rows(typed) == sorted(
        [("Ann", "QB", 4.5, "1"), ("Player", "Pos", None, "Round"), ("Bo", "WR", None, None), ("Cy", "TE", None, "2")],
        key=repr,
    )
    raw = scan_raw(spark, os.path.dirname(path), ["player", "pos", "t", "round"])
    assert raw.count() == 5
    headed = scan_csv(spark, os.path.dirname(path))
    assert headed.columns == ["Player", "Pos", "40yd", "Round"]


def test_merge_is_byte_exact(spark, tmp_path):
    src = str(tmp_path / "parts")
    first = "\ufeffPlayer,Pos\r\nA,QB\r\n"
    second = "\nB,WR\n"
    _write(src + "/part-0.txt", first)
    _write(src + "/part-1.txt", second)
    _write(src + "/part-2.txt", "")
    target = str(tmp_path / "merged")
    compact_parts(spark, src, target, 1)
    merged = glob.glob(target + "/part-*")
    assert len(merged) == 1
    body = open(merged[0], encoding="utf-8", newline="").read()
    assert body in (first + second, second + first)


@pytest.mark.parametrize("files", [1, 2])
def test_compaction_keeps_files_whole_and_ordered(spark, monkeypatch, files):
    # Invented line table: unique texts, gaps in line numbers, one large file.
    monkeypatch.setattr(landed, "LINE_BUCKET", 3)
    rows = []
    for f, numbers in {"a.csv": [1, 2, 5, 9], "b.csv": [1], "c.csv": list(range(1, 40, 2)), "d.csv": [3, 4]}.items():
        rows += [(f, n, f"{f}:{n}\r") for n in numbers]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string").repartition(4)
    out = landed.compact_lines(lines, files).collect()
    assert sorted(r["line"] for r in out) == sorted(r[2] for r in rows)
    assert {r["file_no"] for r in out} == set(range(files))
    for f in range(files):
        ordered = [r["line"] for r in sorted((r for r in out if r["file_no"] == f), key=lambda r: r["line_index"])]
        assert [r["line_index"] for r in out if r["file_no"] == f] and sorted(
            r["line_index"] for r in out if r["file_no"] == f
        ) == list(range(1, len(ordered) + 1)) or not ordered
        sources = [line.split(":")[0] for line in ordered]
        runs = [s for k, s in enumerate(sources) if k == 0 or sources[k - 1] != s]
        assert len(runs) == len(set(runs)), "a source file is split"
        for name in set(sources):
            numbers = [int(line.split(":")[1]) for line in ordered if line.startswith(name + ":")]
            assert numbers == sorted(numbers)


def test_compact_job_writes_k_files(spark, data_root):
    result = jobs.run_compact_feed_files(spark, os.path.join(data_root, "sf0.001"), files=2)
    assert result.select("file_no").distinct().count() == 2
    assert result.count() == spark.read.parquet(os.path.join(data_root, "sf0.001", "feed_lines.parquet")).count()


def test_single_csv_is_written_without_a_shuffle(spark, tmp_path):
    rows = str(tmp_path / "rows")
    spark.range(100, numPartitions=4).selectExpr("id", "id % 3 AS third").write.parquet(rows)
    stored, jobs_before = spark.read.parquet(rows), set(spark.sparkContext.statusTracker().getJobIdsForGroup(None))
    export_single_csv(stored, str(tmp_path / "out"), ["Id", "Third"])
    tracker = spark.sparkContext.statusTracker()
    stages = [s for job in set(tracker.getJobIdsForGroup(None)) - jobs_before for s in tracker.getJobInfo(job).stageIds]
    assert len(stages) == 1 and len(glob.glob(f"{tmp_path}/out/part-*")) == 1


def test_the_writer_of_one_file_need_not_sort(spark, capsys):
    rows = spark.range(5000, numPartitions=7).selectExpr("5000 - id AS at", "id % 7 AS value")
    found = in_one_part(rows, "at")
    found.explain()
    assert "Sort" not in capsys.readouterr().out
    assert found.rdd.getNumPartitions() == 1 and [r["at"] for r in found.collect()] == list(range(1, 5001))
