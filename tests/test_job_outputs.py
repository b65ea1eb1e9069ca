"""The files and tables the jobs leave behind in their run folders."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.errors import AnalysisException

from sprintlake.plans import jobs
from sprintlake.plans.feeds import CLEANED_SCHEMA
from sprintlake.sources.files import scan_typed
from sprintlake.sources.workspace import output_root
from tests.conftest import assert_same_rows


def _latest_run(spark, job: str) -> str:
    runs = sorted(glob.glob(os.path.join(output_root(spark), "sprintlake", job, "*")))
    assert runs, f"no run folder for {job}"
    return runs[-1]


def _lines(pattern: str) -> list[str]:
    out = []
    for path in sorted(glob.glob(pattern)):
        with open(path, encoding="utf-8", newline="") as fh:
            out += fh.read().split("\n")[:-1]
    return out


def test_flagship_exports_summary_and_combined_feed(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    summary = jobs.run_round_position_analysis(spark, root).collect()
    run = _latest_run(spark, "round_position_analysis")
    exported = _lines(os.path.join(run, "export", "round_position_analysis", "part-*"))
    assert len(exported) == len(summary)
    assert all(len(line.split(",")) >= 8 for line in exported)
    combined = _lines(os.path.join(run, "export", "combined_data", "part-*"))
    rows = spark.read.parquet(os.path.join(root, "cleaned_hist.parquet")).count()
    rows += spark.read.parquet(os.path.join(root, "cleaned_combine.parquet")).count()
    assert len(combined) == rows
    assert any("\\N" in line for line in combined)  # missing times are written as \N


def test_cleaned_feed_is_one_headed_csv(spark, data_root):
    cleaned = jobs.run_clean_historical(spark, os.path.join(data_root, "sf0.001"))
    run = _latest_run(spark, "clean_historical")
    parts = glob.glob(os.path.join(run, "clean_historical", "part-*.csv"))
    assert len(parts) == 1
    lines = _lines(parts[0])
    assert lines[0] == "Player,Pos,40yd,Round"
    assert len(lines) - 1 == cleaned.count()


def test_yearly_assembly_merges_into_one_file(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    result = jobs.run_yearly_feed_assembly(spark, root)
    run = _latest_run(spark, "yearly_feed_assembly")
    merged = glob.glob(os.path.join(run, "merged", "part-*"))
    assert len(merged) == 1
    lines = sorted(r["line"] for r in result.collect())
    assert sorted(_lines(merged[0])) == lines
    assert any("\ufeff" in line for line in lines)
    years = {r[0] for r in spark.read.parquet(os.path.join(root, "combine_yearly.parquet")).select("combine_year").distinct().collect()}
    database = [d.name for d in spark.catalog.listDatabases() if d.locationUri and run in d.locationUri][0]
    tables = {t.name for t in spark.catalog.listTables(database)}
    assert len(years) == 5 and tables == {"yearly_union"} | {f"yearly_{y}" for y in years}


@pytest.mark.parametrize("files", [2, 8, 16])
def test_compaction_writes_k_files_of_similar_size(spark, data_root, files):
    root = os.path.join(data_root, "sf0.1")
    placed = jobs.run_compact_feed_files(spark, root, files=files)
    sizes = [n for _, n in placed.groupBy("file_no").count().collect()]
    largest = spark.read.parquet(os.path.join(root, "feed_lines.parquet")).groupBy("file_name").count().agg({"count": "max"}).first()[0]
    assert len(sizes) == files and max(sizes) - min(sizes) <= largest
    run = _latest_run(spark, "compact_feed_files")
    folders = glob.glob(os.path.join(run, "compacted", "file_no=*"))
    assert len(folders) == files
    assert all(len(glob.glob(os.path.join(f, "part-*"))) == 1 for f in folders)
    written = _lines(os.path.join(run, "compacted", "file_no=*", "part-*"))
    assert len(written) == spark.read.parquet(os.path.join(root, "feed_lines.parquet")).count()


def test_categorical_extract_is_one_headed_csv(spark, data_root):
    extract = jobs.run_categorical_extract(spark, os.path.join(data_root, "sf0.001"))
    run = _latest_run(spark, "categorical_extract")
    parts = glob.glob(os.path.join(run, "categorical_extract", "part-*.csv"))
    assert len(parts) == 1
    lines = _lines(parts[0])
    assert lines[0] == "School,Player_Type,Position_Type,Position,Drafted,Team"
    assert len(lines) - 1 == extract.count()


def test_cleaned_historical_writer_never_replaces(spark, data_root, tmp_path):
    from sprintlake.plans.cleaning import clean_historical
    from sprintlake.plans.feeds import read_table

    cleaned = clean_historical(read_table(spark, os.path.join(data_root, "sf0.001"), "draft_history"))
    path = str(tmp_path / "clean_historical")
    jobs.write_cleaned_historical(cleaned, path)
    before = sorted(os.listdir(path))
    with pytest.raises(Exception):
        jobs.write_cleaned_historical(cleaned, path)
    assert sorted(os.listdir(path)) == before


def test_cleaned_files_read_back_as_they_were_written(spark, tmp_path):
    # Invented athletes: without a round, with an empty one, with commas, quotes and a backslash.
    rows = spark.createDataFrame(
        [("Ann Lee", "QB", 4.5, None), ("Bob Roe, Jr.", "WR", None, "3"), ('Cy "Dash", Poe\\', "TE", 4.71, ""), (" Di", "RB", 4.4, "\\")],
        CLEANED_SCHEMA,
    )
    spark.sql(f"CREATE DATABASE IF NOT EXISTS read_back LOCATION '{tmp_path / 'wh'}'")
    jobs.write_cleaned_historical(rows, str(tmp_path / "historical"))
    jobs.write_cleaned_yearly(rows, str(tmp_path / "yearly"))
    for feed in ("historical", "yearly"):
        table = jobs.cleaned_file_table(spark, f"read_back.{feed}", str(tmp_path / feed))
        assert_same_rows(table.collect(), rows.collect())
        assert_same_rows(scan_typed(spark, str(tmp_path / feed), CLEANED_SCHEMA, quote='"').collect(), rows.collect())


@pytest.mark.parametrize("job", [jobs.run_clean_historical, jobs.run_categorical_extract])
def test_named_outputs_are_never_replaced(spark, data_root, tmp_path, job):
    root, output = os.path.join(data_root, "sf0.001"), str(tmp_path / "output")
    job(spark, root, output)
    before = sorted(os.listdir(output))
    with pytest.raises(AnalysisException):
        job(spark, root, output)
    assert sorted(os.listdir(output)) == before


def test_summaries_of_several_runs_are_appended_to_a_named_database(spark, data_root, tmp_path):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS all_runs LOCATION '{tmp_path / 'wh'}'")
    root = os.path.join(data_root, "sf0.001")
    once = jobs.run_round_position_analysis(spark, root, "all_runs").collect()
    twice = jobs.run_round_position_analysis(spark, root, "all_runs")
    assert_same_rows(twice.collect(), once * 2)
