"""End-to-end jobs over a folder of input tables.

Each ``run_*`` function takes a session and the folder holding the input
Parquet tables, performs the job's side effects (stored tables, exported
files) under a fresh run folder of the shared output root, and returns the
job's result as a DataFrame. The library functions they call are plain
DataFrame-to-DataFrame transforms, usable on their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprintlake.functions.text import trim_ctl
from sprintlake.operators.aggregate import row_count
from sprintlake.operators.dependencies import column_dependencies
from sprintlake.operators.reshape import trim_fields
from sprintlake.operators.setops import union_all
from sprintlake.plans import (
    analysis, athletes, identity, intervals, landed, model, profiling, spelling, standouts, test_ranking, unnamed_columns, uploads,
    yearly,
)
from sprintlake.plans.analysis import combine_feeds, round_position_summary, typed_feed
from sprintlake.plans.cleaning import clean_historical, clean_yearly
from sprintlake.plans.feeds import CATEGORICAL_HEADER, CLEANED_COLUMNS, CLEANED_HEADER, CLEANED_SCHEMA, HIST_COLUMNS, read_table
from sprintlake.sources.files import export_directory, export_single_csv
from sprintlake.sources.tables import create_table, create_table_as, external_table, insert_into, table_name
from sprintlake.sources.workspace import new_database, new_run_dir, stored

# Stored schema of the round-and-position summary table (counts narrowed to INT).
SUMMARY_TABLE_SCHEMA = (
    "round string, pos string, players int, mean_40yd double, stddev_40yd double, "
    "min_40yd double, max_40yd double, missing_values_40yd int"
)


class Run:
    """A fresh output folder and catalog database for one job run."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.dir = new_run_dir(spark, job)
        self.database = new_database(spark, job, f"{self.dir}/warehouse")

    def table(self, name: str) -> str:
        return table_name(self.database, name)

    def path(self, *parts: str) -> str:
        return "/".join([self.dir, *parts])


def write_cleaned_historical(cleaned: DataFrame, path: str) -> None:
    """Write the cleaned historical rows as one headed CSV file; fail if the output exists."""
    export_single_csv(cleaned, path, CLEANED_HEADER, mode="errorifexists", null_value="\\N")


def write_cleaned_yearly(cleaned: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the cleaned yearly rows as one headed CSV file; ``mode='overwrite'`` replaces an earlier one."""
    export_single_csv(cleaned, path, CLEANED_HEADER, mode=mode, null_value="\\N")


def cleaned_file_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Name a cleaned feed's CSV file as a table; its rows are those that were written."""
    return external_table(spark, name, path, CLEANED_SCHEMA, header=True, quote='"')


def run_clean_historical(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Clean the historical feed and write it as one CSV file in ``output``, by default in the new run folder.

    Fails if ``output`` exists.
    """
    run_dir = new_run_dir(spark, "clean_historical")
    cleaned = stored(clean_historical(read_table(spark, data_dir, "draft_history")), f"{run_dir}/rows")
    write_cleaned_historical(cleaned, output or f"{run_dir}/clean_historical")
    return cleaned


def run_clean_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the yearly feed of all combine years and write it as ``clean_yearly`` CSV."""
    run_dir = new_run_dir(spark, "clean_yearly")
    cleaned = stored(clean_yearly(read_table(spark, data_dir, "combine_yearly")), f"{run_dir}/rows")
    write_cleaned_yearly(cleaned, f"{run_dir}/clean_yearly")
    return cleaned


def store_combined(spark: SparkSession, combined: DataFrame, table: str) -> DataFrame:
    """Store the combined feed as a table, replacing an earlier version, and read it back.

    Reading the stored table cuts the lineage: every later summary scans the
    table instead of recomputing the union.
    """
    combined.write.format("parquet").mode("overwrite").saveAsTable(table)
    return spark.table(table)


def summarize_and_publish(
    spark: SparkSession, combined_table: str, summary_table: str, export_dir: str
) -> DataFrame:
    """Append the round-and-position summary of a stored combined feed and export both tables.

    The summary table is created (INT counts) if missing and always
    appended to, never replaced; the two exports replace their directories,
    which must belong to the caller's run.
    """
    create_table(spark, summary_table, SUMMARY_TABLE_SCHEMA, if_not_exists=True)
    combined = spark.table(combined_table)
    insert_into(round_position_summary(combined), summary_table)
    export_directory(spark.table(summary_table), f"{export_dir}/round_position_analysis", mode="overwrite")
    export_directory(combined, f"{export_dir}/combined_data", mode="overwrite")
    return spark.table(summary_table)


def widen_counts(summary: DataFrame) -> DataFrame:
    """Stored summary rows with their INT counts read back as BIGINT."""
    return summary.select(
        "round",
        "pos",
        F.col("players").cast("bigint").alias("players"),
        "mean_40yd",
        "stddev_40yd",
        "min_40yd",
        "max_40yd",
        F.col("missing_values_40yd").cast("bigint").alias("missing_values_40yd"),
    )


def flagship(
    spark: SparkSession, historical: DataFrame, yearly: DataFrame, run: Run, database: str | None = None
) -> DataFrame:
    """Store the union of both cleaned feeds, append its summary, export both; return the stored summary."""
    store_combined(spark, combine_feeds(historical, yearly), run.table("combined_data"))
    summary_table = table_name(database or run.database, "round_position_analysis")
    return summarize_and_publish(spark, run.table("combined_data"), summary_table, run.path("export"))


def run_round_position_analysis(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """The flagship summary over ``cleaned_hist`` and ``cleaned_combine``, stored and exported.

    With an existing ``database`` its table ``round_position_analysis`` takes the
    summaries of all runs, each appended to those before it.
    """
    run = Run(spark, "round_position_analysis")
    hist = read_table(spark, data_dir, "cleaned_hist")
    yearly = read_table(spark, data_dir, "cleaned_combine")
    return widen_counts(flagship(spark, hist, yearly, run, database))


def run_round_position_append_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the flagship twice into one database: the appended summary table holds every row twice."""
    run = Run(spark, "round_position_append_rerun")
    hist = read_table(spark, data_dir, "cleaned_hist")
    yearly = read_table(spark, data_dir, "cleaned_combine")
    flagship(spark, hist, yearly, run)
    return flagship(spark, hist, yearly, run)


def run_round_position_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean both raw feeds into CSV files, lay a table over each, store their union and append its summary."""
    run = Run(spark, "round_position_from_raw")
    cleaned = stored(clean_historical(read_table(spark, data_dir, "draft_history")), run.path("rows", "historical"))
    write_cleaned_historical(cleaned, run.path("clean_historical"))
    cleaned = stored(clean_yearly(read_table(spark, data_dir, "combine_yearly")), run.path("rows", "yearly"))
    write_cleaned_yearly(cleaned, run.path("clean_yearly"))
    hist, yearly = (cleaned_file_table(spark, run.table(name), run.path(name)) for name in ("clean_historical", "clean_yearly"))
    combined = store_combined(spark, union_all(hist, yearly), run.table("combined_data"))
    summary_table = run.table("round_position_analysis")
    create_table(spark, summary_table, SUMMARY_TABLE_SCHEMA, if_not_exists=True)
    insert_into(round_position_summary(combined), summary_table)
    return widen_counts(spark.table(summary_table))


def run_study_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole study in one run, from the historical feed and the latest upload of each yearly file.

    Cleans both into CSV files, lays a table over each, stores their union,
    appends its summary and exports both.
    """
    run = Run(spark, "study_refresh")
    current = stored(uploads.current_snapshot(read_table(spark, data_dir, "yearly_uploads")), run.path("current_uploads"))
    yearly_rows = yearly.union_of_inputs(spark, current, run.database, run.path("inputs"))
    cleaned = stored(clean_historical(read_table(spark, data_dir, "draft_history")), run.path("rows", "historical"))
    write_cleaned_historical(cleaned, run.path("clean_historical"))
    write_cleaned_yearly(stored(clean_yearly(yearly_rows), run.path("rows", "yearly")), run.path("clean_yearly"))
    hist, current_yearly = (cleaned_file_table(spark, run.table(name), run.path(name)) for name in ("clean_historical", "clean_yearly"))
    store_combined(spark, union_all(hist, current_yearly), run.table("combined_data"))
    summary = summarize_and_publish(spark, run.table("combined_data"), run.table("round_position_analysis"), run.path("export"))
    return widen_counts(summary)


def run_combined_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the typed union of both cleaned feeds as ``combined_data`` and export it."""
    run = Run(spark, "combined_feed")
    combined = store_combined(spark, _combined(spark, data_dir), run.table("combined_data"))
    export_directory(combined, run.path("export", "combined_data"))
    return combined


def run_load_cleaned_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both cleaned feeds into typed tables, store their union, and count the rows of all three."""
    run = Run(spark, "load_cleaned_feeds")
    feeds = {"historical": "cleaned_hist", "yearly": "cleaned_combine"}
    tables = {}
    for feed, source in feeds.items():
        name = run.table(f"{feed}_feed")
        create_table(spark, name, CLEANED_SCHEMA)
        insert_into(typed_feed(read_table(spark, data_dir, source)), name)
        tables[feed] = spark.table(name)
    combined = run.table("combined_data")
    create_table_as(tables["historical"].unionByName(tables["yearly"]), combined)
    counts = [
        row_count(tables["historical"]).select(F.lit("historical").alias("feed"), "row_count"),
        row_count(tables["yearly"]).select(F.lit("yearly").alias("feed"), "row_count"),
        row_count(spark.table(combined)).select(F.lit("combined").alias("feed"), "row_count"),
    ]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


def _cleaned_feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "cleaned_hist"), read_table(spark, data_dir, "cleaned_combine")


def _combined(spark: SparkSession, data_dir: str) -> DataFrame:
    return combine_feeds(*_cleaned_feeds(spark, data_dir))


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "draft_history")


def _yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "combine_yearly")


def _landed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_lines")


# Profiles of the historical feed.


def run_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, exact median, mode and population deviation of the eleven historical measurements."""
    return profiling.numeric_profile(_history(spark, data_dir))


def run_numeric_profile_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numeric profile per position code."""
    return profiling.numeric_profile_by_position(_history(spark, data_dir))


def run_yearly_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profile of the yearly feed's test columns over all combine years."""
    return profiling.yearly_numeric_profile(_yearly(spark, data_dir))


def run_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of every present value of each historical measurement."""
    return profiling.value_counts(_history(spark, data_dir))


def run_unpivot_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """The historical measurements in long form."""
    return profiling.unpivot_measurements(_history(spark, data_dir))


def run_missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """NA, empty and NULL counts of every historical column."""
    return profiling.missing_value_report(_history(spark, data_dir))


def run_categorical_extract(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Project the categorical columns and team, and write them as one headed CSV file.

    The file goes to ``output``, by default in the new run folder; fails if ``output`` exists.
    """
    run_dir = new_run_dir(spark, "categorical_extract")
    extract = stored(profiling.categorical_extract(_history(spark, data_dir)), f"{run_dir}/rows")
    export_single_csv(extract, output or f"{run_dir}/categorical_extract", CATEGORICAL_HEADER)
    return extract


def run_categorical_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the categorical extract as a table and list the distinct values of its five columns."""
    run = Run(spark, "categorical_profile")
    create_table_as(profiling.categorical_extract(_history(spark, data_dir)), run.table("categorical_extract"))
    return profiling.categorical_profile(spark.table(run.table("categorical_extract")))


def run_categorical_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of every value of the categorical columns and of the team."""
    return profiling.categorical_value_counts(_history(spark, data_dir))


def run_draft_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct draft value split into team, round and overall pick, with its row count."""
    return profiling.draft_parts(_history(spark, data_dir))


def run_malformed_draft_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write historical rows with an unparseable draft field to a quarantine table and return them."""
    run = Run(spark, "malformed_draft_rows")
    create_table_as(profiling.malformed_draft_rows(_history(spark, data_dir)), run.table("draft_quarantine"))
    return spark.table(run.table("draft_quarantine"))


def run_top_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten schools with most athletes, ties at the cut kept."""
    return profiling.top_schools(_history(spark, data_dir))


def run_school_draft_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Athletes, drafted and timed athletes and mean time per school."""
    return profiling.school_draft_summary(_history(spark, data_dir))


def run_fastest_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten fastest times per position, ties at the cut kept."""
    return profiling.fastest_by_position(_history(spark, data_dir))


def run_draft_team_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drafted athletes and mean time per team and round."""
    return profiling.draft_team_counts(_history(spark, data_dir))


def run_draft_status_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Times of drafted and undrafted athletes per position."""
    return profiling.draft_status_speed(_history(spark, data_dir))


def run_approx_numeric_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate medians of the historical measurements."""
    return profiling.approx_numeric_medians(_history(spark, data_dir))


def run_approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct values of every historical column."""
    return profiling.approx_distinct_counts(_history(spark, data_dir))


def run_round_position_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship measures by draft-class year, round and position of the cleaned historical rows."""
    raw = _history(spark, data_dir)
    year = trim_ctl("year")
    with_year = raw.withColumn("__year", F.when(year.rlike(r"^[+-]?[0-9]+$"), year.try_cast("int")))
    cleaned = clean_historical(with_year, keep=("__year",)).withColumnRenamed("__year", "year")
    return analysis.round_position_by_year(cleaned)


# Summaries over the cleaned feeds.


def run_round_position_by_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship summary per source feed."""
    return analysis.round_position_by_feed(*_cleaned_feeds(spark, data_dir))


def run_round_position_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median time per round and position."""
    return analysis.round_position_median(_combined(spark, data_dir))


def run_round_position_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship summary with per-round subtotals and a grand total."""
    return analysis.round_position_rollup(_combined(spark, data_dir))


def run_approx_round_position_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of the time per round and position."""
    return analysis.round_position_quantiles(_combined(spark, data_dir))


def run_preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten combined rows in a fixed order."""
    return analysis.preview(_combined(spark, data_dir))


def run_feed_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players present in both cleaned feeds with their row counts and round agreement."""
    return analysis.feed_overlap(*_cleaned_feeds(spark, data_dir))


def run_cleaned_feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write unusable cleaned rows to a quarantine table, leaving the feeds unchanged, and return them."""
    run = Run(spark, "cleaned_feed_quarantine")
    create_table_as(analysis.cleaned_feed_quarantine(*_cleaned_feeds(spark, data_dir)), run.table("feed_quarantine"))
    return spark.table(run.table("feed_quarantine"))


def run_combined_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the combined feed as unquoted text part files and return the lines written."""
    run_dir = new_run_dir(spark, "combined_feed_lines")
    combined = stored(_combined(spark, data_dir), f"{run_dir}/rows")
    export_directory(combined, f"{run_dir}/combined_data")
    return analysis.combined_lines(combined)


# The yearly feed.


def run_yearly_players_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept athletes and mean time per combine year and position."""
    return analysis.players_by_year(clean_yearly(_yearly(spark, data_dir), keep=("combine_year",)))


def run_yearly_input_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and header rows of each yearly input and of their union."""
    return yearly.input_counts(_yearly(spark, data_dir))


def run_yearly_feed_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the yearly inputs and their union, export the union as text and merge it into one file."""
    run = Run(spark, "yearly_feed_assembly")
    return yearly.assemble(
        spark, _yearly(spark, data_dir), run.database, run.path("inputs"), run.path("export"), run.path("merged")
    )


def run_yearly_current_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of each yearly file's latest upload."""
    return uploads.current_snapshot(read_table(spark, data_dir, "yearly_uploads"))


def run_yearly_upload_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Athlete rows added and removed by each repeated upload of a yearly file."""
    return uploads.upload_changes(read_table(spark, data_dir, "yearly_uploads"))


# Landed files.


def run_scan_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed combine files as thirteen text columns, registered as a table."""
    run = Run(spark, "scan_raw_lines")
    create_table_as(landed.scan_raw_lines(_landed(spark, data_dir)), run.table("combine_raw"))
    return spark.table(run.table("combine_raw"))


def run_scan_typed_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed cleaned files bound to the typed schema, registered as a table."""
    run = Run(spark, "scan_typed_cleaned")
    create_table_as(landed.scan_typed_cleaned(_landed(spark, data_dir)), run.table("cleaned_typed"))
    return spark.table(run.table("cleaned_typed"))


def run_round_position_from_cleaned_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship summary over landed cleaned files read with the typed schema."""
    return round_position_summary(landed.scan_typed_cleaned(_landed(spark, data_dir)))


def run_clean_yearly_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean landed combine files by their own headers and write one headed CSV file."""
    run_dir = new_run_dir(spark, "clean_yearly_files")
    cleaned = stored(landed.clean_yearly_lines(_landed(spark, data_dir)), f"{run_dir}/rows")
    write_cleaned_yearly(cleaned.select(*CLEANED_COLUMNS), f"{run_dir}/clean_yearly")
    return cleaned


def run_unnamed_file_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which column is which in landed combine files, told from their values."""
    return unnamed_columns.name_columns(_landed(spark, data_dir), _yearly(spark, data_dir))


def run_feed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header, blank, short, long and well-formed line counts of every landed file."""
    return landed.feed_file_audit(_landed(spark, data_dir))


def run_compact_feed_files(spark: SparkSession, data_dir: str, files: int = 1) -> DataFrame:
    """Compact the landed files into ``files`` text files and return where each line went."""
    run_dir = new_run_dir(spark, "compact_feed_files")
    compacted = stored(landed.compact_lines(_landed(spark, data_dir), files), f"{run_dir}/rows")
    landed.write_compacted(compacted, f"{run_dir}/compacted", files)
    return compacted


# Athletes compared with each other.


def run_athletic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentiles of every athlete's tests within the position, and their mean."""
    return athletes.athletic_scores(_history(spark, data_dir))


def run_similar_athletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most similar earlier athletes for everyone in the newest draft class."""
    return athletes.similar_athletes(_history(spark, data_dir))


def run_round_speed_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether 40-yard times differ between draft rounds by more than chance, per position."""
    return analysis.round_speed_effect(_combined(spark, data_dir))


def run_unbeaten_athletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Athletes whom nobody of the position beats in all six tests together."""
    return standouts.unbeaten_athletes(_history(spark, data_dir))


def run_implausible_athletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Athletes whose measurements hardly go together for the position."""
    return standouts.implausible_athletes(_history(spark, data_dir))


def run_misspelt_athletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names that the two cleaned feeds probably spell differently."""
    return spelling.misspelt_athletes(*_cleaned_feeds(spark, data_dir))


def run_round_position_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confidence intervals of the mean and median time per round and position."""
    return intervals.round_position_intervals(_combined(spark, data_dir))


def run_draft_test_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the tested athletes of both raw feeds and rank the tests by how far they tell draft rounds apart."""
    run = Run(spark, "draft_test_ranking")
    current = uploads.current_snapshot(read_table(spark, data_dir, "yearly_uploads"))
    create_table_as(test_ranking.tested_athletes(_history(spark, data_dir), current), run.table("tested_athletes"))
    return test_ranking.draft_test_ranking(spark.table(run.table("tested_athletes")))


# Identities and models.


def run_player_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of all four feeds with the athlete identity each belongs to."""
    return identity.resolve_identities(
        _history(spark, data_dir), _yearly(spark, data_dir), *_cleaned_feeds(spark, data_dir)
    )


def run_draft_outcome_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the draft-outcome model on the historical feed and score every athlete."""
    return model.draft_outcome_scores(_history(spark, data_dir))


# Checks of the feeds' consistency.


def run_column_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which columns of the historical feed determine which others, exactly or almost."""
    return column_dependencies(trim_fields(_history(spark, data_dir), HIST_COLUMNS))


def run_feed_time_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per position, how far the two cleaned feeds' times disagree for players present in both."""
    return analysis.feed_time_agreement(*_cleaned_feeds(spark, data_dir))


def run_position_code_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored spellings of each historical position code."""
    return profiling.position_code_variants(_history(spark, data_dir))
