"""Streaming jobs over small invented uploads: final results equal the batch jobs, across a stop and restart."""

from __future__ import annotations

import datetime as dt
import os
import time

from pyspark.sql import functions as F

from sprintlake.plans.cleaning import clean_yearly
from sprintlake.plans.landed import clean_yearly_lines
from sprintlake.streaming import yearly
from sprintlake.streaming.yearly import YEARLY_UPLOAD_SCHEMA
from tests.conftest import assert_same_rows

HEADER = ("Player", "Pos", "School", "College", "Ht", "Wt", "40yd", "Vertical", "Bench", "Broad Jump", "3Cone", "Shuttle", "Drafted (tm/rnd/yr)")


def _upload_rows(year: int, minute: int, n: int):
    """Invented combine rows for one upload: a header row, odd rows and ordinary ones."""
    at = dt.datetime(year, 3, 1, 12, minute)
    rows = [("\ufeffPlayer", "Pos", *HEADER[2:12], "Drafted (tm/rnd/yr)\r", year, at)]
    for i in range(n):
        pos = ["QB", "WR", " te", "RB\t", "CB"][i % 5]
        time_text = ["4.5", "", "N/A", "NA", "4.61"][i % 5]
        draft = ["Gulls / 2nd / 40th pick / {}", "\r", "Gulls / 02nd / 41st pick / {}", "Gulls", None][i % 5]
        rows.append((f"Player {year}-{i}", pos, "State", "", "6-1", "200", time_text, "", "", "", "", "", draft and draft.format(year), year, at))
    return rows


def _land(spark, folder: str, uploads):
    for k, rows in enumerate(uploads):
        path = f"{folder}/upload={k}"
        spark.createDataFrame(rows, YEARLY_UPLOAD_SCHEMA).coalesce(1).write.parquet(path)
        stamp = rows[0][-1].replace(tzinfo=dt.timezone.utc).timestamp()
        for name in os.listdir(path):
            os.utime(os.path.join(path, name), (stamp, stamp))


def test_clean_stream_survives_stop_and_restart(spark, tmp_path):
    uploads = [_upload_rows(2019 + k % 3, k, 25) for k in range(6)]
    uploads.append(uploads[1])  # a re-upload of the same rows
    landing, sink, ckpt = str(tmp_path / "landing"), str(tmp_path / "sink"), str(tmp_path / "ckpt")
    _land(spark, landing, uploads)
    query = yearly.start_yearly_clean(spark, landing, sink, ckpt, trigger="200 milliseconds", files_per_batch=1)
    deadline = time.time() + 120
    while time.time() < deadline and len([p for p in query.recentProgress if p["numInputRows"] > 0]) < 2:
        time.sleep(0.2)
    query.stop()
    yearly.start_yearly_clean(spark, landing, sink, ckpt, files_per_batch=2).awaitTermination()
    everything = spark.createDataFrame([r for u in uploads for r in u], YEARLY_UPLOAD_SCHEMA)
    expected = clean_yearly(everything, keep=("combine_year", "loaded_at"))
    actual = spark.read.parquet(sink)
    assert_same_rows(actual.collect(), expected.collect())


def test_summary_stream_matches_batch_summary(spark, tmp_path):
    uploads = [_upload_rows(2020, k, 30) for k in range(4)]
    landing, summary, ckpt = str(tmp_path / "landing"), str(tmp_path / "summary"), str(tmp_path / "ckpt")
    _land(spark, landing, uploads[:2])
    yearly.start_yearly_round_position(spark, landing, summary, ckpt).awaitTermination()
    _land(spark, landing + "/later", uploads[2:])
    yearly.start_yearly_round_position(spark, landing, summary, ckpt).awaitTermination()
    everything = spark.createDataFrame([r for u in uploads for r in u], YEARLY_UPLOAD_SCHEMA)
    cleaned = clean_yearly(everything)
    expected = cleaned.groupBy("round", "pos").agg(
        F.count(F.lit(1)), F.avg("40yd"), F.stddev_pop("40yd"), F.min("40yd"), F.max("40yd"),
        F.count_if(F.col("40yd").isNull()),
    )
    assert_same_rows(yearly.read_published_summary(spark, summary).collect(), expected.collect())


def test_state_has_at_most_one_partition_for_each_core(spark, tmp_path):
    landing, usual = str(tmp_path / "landing"), spark.conf.get("spark.sql.shuffle.partitions")
    _land(spark, landing, [_upload_rows(2020, 0, 5)])
    cores = spark.sparkContext.defaultParallelism
    spark.conf.set("spark.sql.shuffle.partitions", 3 * cores)
    try:
        query = yearly.start_yearly_round_position(spark, landing, str(tmp_path / "summary"), str(tmp_path / "ckpt"))
        query.awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(3 * cores)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    assert [s["numShufflePartitions"] for s in query.lastProgress["stateOperators"]] == [cores]


def test_file_stream_cleans_each_file_by_its_own_header(spark, tmp_path):
    # Invented files: one with a BOM, CRLF endings and a repeated header; one with reordered columns.
    files = {
        "combine_2021_a.csv": ["\ufeff" + ",".join(HEADER) + "\r", "Ann,QB,S,,6-1,200,4.5,,,,,,Gulls / 1st / 2nd pick / 2021\r",
                               ",".join(HEADER) + "\r", "", "Bo,WR,S,,6-1,200,N/A,,,,,,\r", "Cy,TE,S,,6-1,200,NA,,,,,,\r"],
        "combine_2022_b.csv": ["Pos,Player," + ",".join(h for h in HEADER if h not in ("Player", "Pos")),
                               "RB,Di,S,,6-1,200,4.4,,,,,,Gulls / 3rd / 80th pick / 2022", "RB,Ed,S,,6-1,200,4.4,,,,,"],
    }
    rows = [(name, i + 1, line, dt.datetime(2022, 1, 1)) for name, lines in files.items() for i, line in enumerate(lines)]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string, arrived_at timestamp")
    landing, sink, ckpt = str(tmp_path / "landing"), str(tmp_path / "sink"), str(tmp_path / "ckpt")
    lines.repartition(len({r[0] for r in rows}), "file_name").write.partitionBy("arrived_at").parquet(landing)
    yearly.start_file_clean(spark, landing, sink, ckpt).awaitTermination()
    yearly.start_file_clean(spark, landing, sink, ckpt).awaitTermination()  # nothing new: nothing repeated
    actual = yearly.read_file_clean_sink(spark, sink)
    assert_same_rows(actual.collect(), clean_yearly_lines(lines).collect())
    assert sorted(r["player"] for r in actual.collect()) == ["Ann", "Cy", "Di"]


def test_file_stream_survives_stop_and_restart(spark, tmp_path):
    # Invented combine files, one per upload, each with its own header line.
    rows = []
    for k in range(6):
        name = f"combine_2020_{k:03d}.csv"
        lines = [",".join(HEADER)] + [
            f"Runner {k}-{i},{['QB', 'WR', 'TE', 'RB', 'CB'][i % 5]},S,,6-1,200,4.{40 + i},,,,,,"
            + ("Gulls / 2nd / 40th pick / 2020" if i % 2 else "")
            for i in range(8)
        ]
        rows += [(name, n + 1, line, dt.datetime(2020, 3, 1 + k)) for n, line in enumerate(lines)]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string, arrived_at timestamp")
    landing, sink, ckpt = str(tmp_path / "landing"), str(tmp_path / "sink"), str(tmp_path / "ckpt")
    lines.repartition(len({r[0] for r in rows}), "file_name").write.partitionBy("arrived_at").parquet(landing)
    query = yearly.start_file_clean(spark, landing, sink, ckpt, trigger="200 milliseconds", files_per_batch=1)
    deadline = time.time() + 120
    while time.time() < deadline and len([p for p in query.recentProgress if p["numInputRows"] > 0]) < 2:
        time.sleep(0.2)
    query.stop()
    yearly.start_file_clean(spark, landing, sink, ckpt, files_per_batch=2).awaitTermination()
    assert_same_rows(yearly.read_file_clean_sink(spark, sink).collect(), clean_yearly_lines(lines).collect())


def test_lines_and_headers_that_arrive_apart(spark, tmp_path):
    # Invented combine files in parts: headers first, last and never; one part lands twice.
    def lines_of(k: int) -> list[str]:
        return [",".join(HEADER)] + [f"Thrower {k}-{i},QB,S,,6-1,200,4.{40 + i},,,,,," for i in range(6)]

    start = dt.datetime(2022, 3, 1)
    parts = []
    for k in range(4):
        rows = [(f"combine_2022_{k}.csv", n + 1, line) for n, line in enumerate(lines_of(k))]
        halves = [rows[:3], rows[3:]] if k % 2 else [rows[3:], rows[:3]]
        parts += [(start + dt.timedelta(hours=5 * h + k), half) for h, half in enumerate(halves)]
    parts.append((start + dt.timedelta(hours=10), parts[0][1]))
    parts.append((start + dt.timedelta(hours=11), [("combine_2022_9.csv", 2, lines_of(9)[1])]))
    parts = [[(*row, when) for row in rows] for when, rows in sorted(parts)]
    landing, sink, ckpt = str(tmp_path / "landing"), str(tmp_path / "sink"), str(tmp_path / "ckpt")

    def land(some, folder):
        for k, rows in enumerate(some):
            spark.createDataFrame(rows, yearly.LANDED_PART_SCHEMA).coalesce(1).write.parquet(f"{landing}/{folder}/{k}")

    land(parts[:4], "early")  # the stream stops between lines and their headers
    yearly.start_part_clean(spark, landing, sink, ckpt, files_per_batch=2).awaitTermination()
    assert 0 < spark.read.parquet(sink).count() < 24
    land(parts[4:], "late")
    yearly.start_part_clean(spark, landing, sink, ckpt, files_per_batch=2).awaitTermination()
    whole = spark.createDataFrame([row for rows in parts for row in rows], yearly.LANDED_PART_SCHEMA).dropDuplicates(["file_name", "line_no"])
    actual = spark.read.parquet(sink).collect()
    assert_same_rows(actual, clean_yearly_lines(whole).collect())
    assert len(actual) == 24
