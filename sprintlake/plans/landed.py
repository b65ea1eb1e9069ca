"""Jobs over landed feed files held as line tables.

Landed yearly combine files (``combine_*``, thirteen fields) and cleaned
files (``cleaned_*``, four fields) arrive as raw text with a header line,
possibly a byte-order mark, CRLF endings, repeated headers, blank lines,
short and long lines, and unquoted commas inside names. These jobs read
them the way a warehouse table or a cleaner would, audit them, and compact
them, each as a scan plus narrow transforms and at most one aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sprintlake.functions.draft import draft_round_yearly
from sprintlake.functions.numbers import is_decimal, to_double
from sprintlake.functions.text import split_all, trim_ctl
from sprintlake.plans.feeds import (
    CLEANED_FILE_PREFIX,
    COMBINE_FILE_PREFIX,
    EXPECTED_FIELDS,
    SKILL_POSITIONS,
    YEARLY_COLUMNS,
    YEARLY_DRAFT_FIELD,
    YEARLY_PLAYER_FIELD,
    YEARLY_POS_FIELD,
    YEARLY_TIME_FIELD,
    YEARLY_TIME_MISSING,
)
from sprintlake.sources.files import deal_out, in_one_part
from sprintlake.sources.lines import (
    FILE,
    LINE,
    LINE_NO,
    TEXT,
    bind_by_header,
    field_at,
    files_with_prefix,
    normalize_lines,
    null_token_to_null,
    position_column,
    positional_fields,
)

# Lines per ranking bucket when numbering lines within a file.
LINE_BUCKET = 1 << 16


def scan_raw_lines(lines: DataFrame) -> DataFrame:
    """Yearly combine files bound by position to thirteen text columns, headers kept as rows.

    Every non-blank line gives a row; fields are split on every comma and
    kept as they are; an empty or missing field is NULL; fields past the
    thirteenth are ignored.
    """
    norm = normalize_lines(files_with_prefix(lines, COMBINE_FILE_PREFIX)).filter(F.col(TEXT) != "")
    parts = split_all(TEXT)
    return norm.select(FILE, LINE_NO, *positional_fields(parts, YEARLY_COLUMNS))


def scan_typed_cleaned(lines: DataFrame) -> DataFrame:
    """Cleaned-format files bound to ``player, pos, 40yd double, round``, skipping each file's line 1.

    Repeated header lines inside a file are rows (with a NULL time). An empty
    field or ``\\N`` is NULL; a time that is not a number is NULL; text fields
    are not trimmed.
    """
    norm = normalize_lines(files_with_prefix(lines, CLEANED_FILE_PREFIX))
    rows = norm.filter((F.col(LINE_NO) > 1) & (F.col(TEXT) != "")).withColumn("parts", split_all(TEXT))
    f = [null_token_to_null(F.get(F.col("parts"), i)) for i in range(4)]
    return rows.select(
        FILE,
        LINE_NO,
        f[0].alias("player"),
        f[1].alias("pos"),
        F.when(is_decimal(f[2]), f[2].cast("double")).alias("40yd"),
        f[3].alias("round"),
    )


def clean_yearly_lines(lines: DataFrame, most_apart: str | None = None) -> DataFrame:
    """The yearly cleaner over landed combine files, each file bound by its own header.

    A data line is kept when it has more fields than the draft column's
    position, its trimmed position field is a skill position, and its
    trimmed time field is neither empty nor ``N/A``. Blank lines, short lines
    and repeated headers drop out this way. Player, position, time and round
    are then parsed as the yearly cleaner does. ``most_apart`` is how long
    after each other a file's header and lines may arrive in a stream.
    """
    names = (YEARLY_PLAYER_FIELD, YEARLY_POS_FIELD, YEARLY_TIME_FIELD, YEARLY_DRAFT_FIELD)
    bound = bind_by_header(normalize_lines(files_with_prefix(lines, COMBINE_FILE_PREFIX)), names, most_apart=most_apart)
    parts = F.col("parts")
    player, pos, time, draft = (field_at(parts, F.col(position_column(n))) for n in names)
    t = trim_ctl(time)
    keep = (
        (F.size(parts) > F.col(position_column(YEARLY_DRAFT_FIELD)))
        & trim_ctl(pos).isin(list(SKILL_POSITIONS))
        & t.isNotNull()
        & ~t.isin(list(YEARLY_TIME_MISSING))
    )
    return bound.filter(keep).select(
        FILE,
        LINE_NO,
        trim_ctl(player).alias("player"),
        trim_ctl(pos).alias("pos"),
        to_double(time).alias("40yd"),
        draft_round_yearly(draft).alias("round"),
    )


def feed_file_audit(lines: DataFrame) -> DataFrame:
    """Per landed file: all, header, blank, short, long and well-formed lines, and arrival time.

    A header line equals the file's line 1; a blank line is empty; the
    field count is commas plus one, compared with 13 for combine files and 4
    for cleaned files. Each line falls in exactly one class, in that order.
    """
    norm = normalize_lines(lines)
    headers = norm.filter(F.col(LINE_NO) == 1).select(FILE, F.col(TEXT).alias("header"))
    expected = F.lit(None).cast("int")
    for prefix, n in EXPECTED_FIELDS.items():
        expected = F.when(F.col(FILE).startswith(prefix), F.lit(n)).otherwise(expected)
    fields = F.size(split_all(TEXT))
    is_header = F.coalesce(F.col(TEXT) == F.col("header"), F.lit(False))
    is_blank = ~is_header & (F.col(TEXT) == "")
    other = ~is_header & ~is_blank
    is_short = other & F.coalesce(fields < expected, F.lit(False))
    is_long = other & F.coalesce(fields > expected, F.lit(False))
    return (
        norm.join(headers, FILE, "left")
        .groupBy(FILE)
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(is_header).alias("header_lines"),
            F.count_if(is_blank).alias("blank_lines"),
            F.count_if(is_short).alias("short_lines"),
            F.count_if(is_long).alias("long_lines"),
            F.count_if(other & ~is_short & ~is_long).alias("data_lines"),
            F.max("arrived_at").alias("arrived_at"),
        )
    )


def number_lines_within_files(lines: DataFrame) -> DataFrame:
    """Add ``line_rank``: 1-based position of each line within its file in ``line_no`` order.

    Lines are grouped into fixed ranges of ``line_no``; a running total over
    the per-range counts (a few rows per file) gives each range's offset, and
    only the lines of one range are sorted together. No file is sorted whole
    in one task.
    """
    bucket = F.floor(F.col(LINE_NO) / LINE_BUCKET).alias("__bucket")
    staged = lines.withColumn("__bucket", bucket)
    counts = staged.groupBy(FILE, "__bucket").agg(F.count(F.lit(1)).alias("__bn"))
    before = Window.partitionBy(FILE).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__offset", F.coalesce(F.sum("__bn").over(before), F.lit(0))).drop("__bn")
    within = Window.partitionBy(FILE, "__bucket").orderBy(LINE_NO)
    return (
        staged.join(offsets, [FILE, "__bucket"])
        .withColumn("line_rank", F.col("__offset") + F.row_number().over(within))
        .drop("__bucket", "__offset")
    )


def compact_lines(lines: DataFrame, files: int = 1) -> DataFrame:
    """Place every landed line into one of ``files`` output files, keeping each source file whole and in order.

    Source files are dealt out by their number of lines, so output files are of
    similar size and none is missing unless there are fewer source files.
    Within an output file, source files follow each other by name, each
    contiguous and in ``line_no`` order. Returns ``file_no, line_index, line``
    with the line text unchanged.
    """
    ranked = number_lines_within_files(lines.select(FILE, LINE_NO, LINE))
    per_file = deal_out(lines.groupBy(FILE).agg(F.count(F.lit(1)).alias("__n")), "__n", files)
    ahead = Window.partitionBy("file_no").orderBy(FILE).rowsBetween(Window.unboundedPreceding, -1)
    per_file = per_file.withColumn("__start", F.coalesce(F.sum("__n").over(ahead), F.lit(0))).drop("__n")
    return ranked.join(per_file, FILE).select(
        "file_no", (F.col("__start") + F.col("line_rank")).alias("line_index"), LINE
    )


def write_compacted(compacted: DataFrame, path: str, files: int) -> None:
    """Write compacted lines as one text file per ``file_no`` folder, lines in ``line_index`` order.

    All lines of an output file are brought to one task (one writer per
    file is inherent to a single file) and written with ``\\n`` endings so
    data carriage returns stay in the text. Several files are each sorted by
    their writer; the lines of a single one are in order before.
    """
    if files == 1:
        lines = in_one_part(compacted, "line_index").select(F.col(LINE).alias("value"))
        lines.write.mode("errorifexists").text(f"{path}/file_no=0", lineSep="\n")
        return
    (
        compacted.repartitionById(files, F.col("file_no"))
        .sortWithinPartitions("file_no", "line_index")
        .select("file_no", F.col(LINE).alias("value"))
        .write.mode("errorifexists")
        .partitionBy("file_no")
        .text(path, lineSep="\n")
    )
