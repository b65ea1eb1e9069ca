"""Output locations: which shared folder jobs write to, and fresh folders per run."""

from __future__ import annotations

from sprintlake.sources import workspace


def test_output_root_prefers_the_library_setting(spark, tmp_path):
    before = spark.conf.get(workspace.OUTPUT_DIR_CONF, None)
    try:
        spark.conf.set(workspace.OUTPUT_DIR_CONF, str(tmp_path / "shared") + "/")
        assert workspace.output_root(spark) == str(tmp_path / "shared")
        spark.conf.unset(workspace.OUTPUT_DIR_CONF)
        expected = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
        assert workspace.output_root(spark) == expected.rstrip("/")
    finally:
        if before is not None:
            spark.conf.set(workspace.OUTPUT_DIR_CONF, before)


def test_run_folders_and_databases_are_fresh(spark, tmp_path):
    first, second = workspace.new_run_dir(spark, "job"), workspace.new_run_dir(spark, "job")
    assert first != second and "/sprintlake/job/" in first
    db = workspace.new_database(spark, "job", str(tmp_path / "db"))
    assert spark.catalog.databaseExists(db)


def test_checkpointed_reads_back_the_same_rows(spark):
    df = spark.range(100).selectExpr("id", "id % 7 AS k")
    again = workspace.checkpointed(df)
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in df.collect())
    assert workspace.checkpoint_root(spark)
