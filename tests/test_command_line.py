"""The command-line entry runs a named job and can write its rows."""

from __future__ import annotations

import os

import pytest

from sprintlake.__main__ import available_jobs, main


def test_every_job_is_reachable():
    jobs = available_jobs()
    assert {"round_position_analysis", "numeric_profile", "clean_yearly_files", "player_identity_resolution"} <= set(jobs)


def test_runs_a_job_and_writes_its_rows(spark, data_root, tmp_path):
    out = str(tmp_path / "summary")
    assert main(["round_position_analysis", os.path.join(data_root, "sf0.001"), "--show", "0", "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0
    with pytest.raises(Exception):
        main(["round_position_analysis", os.path.join(data_root, "sf0.001"), "--show", "0", "--output", out])
