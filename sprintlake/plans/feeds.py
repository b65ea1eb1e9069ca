"""Names and shapes of the athlete feeds.

Three forms of the same data reach the jobs:

* the historical feed (``draft_history``): one text row per athlete and
  draft class, missing values spelled ``NA``;
* the yearly combine feed (``combine_yearly``): the thirteen text fields of
  each yearly combine file, header rows included, with its combine year and
  upload time;
* the landed files themselves (``feed_lines``): one row per text line;
* the two cleaned feeds (``cleaned_hist``, ``cleaned_combine``): player,
  position, 40-yard time and draft round as text.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Positions kept by the cleaners: quarterback, wide receiver, tight end, running back.
SKILL_POSITIONS = ("QB", "WR", "TE", "RB")

# Rounds the analysis can use as stored in the cleaned feeds.
VALID_ROUNDS = ("1", "2", "3", "4", "5", "6", "7", "Undrafted")

# Missing-value tokens: the historical feed's token, and the yearly feed's time tokens.
HIST_MISSING = "NA"
YEARLY_TIME_MISSING = ("", "N/A")

# The historical feed's eleven numeric columns, in profile order.
HIST_NUMERIC_COLUMNS = (
    "year",
    "age",
    "height",
    "weight",
    "sprint_40yd",
    "vertical_jump",
    "bench_press_reps",
    "broad_jump",
    "agility_3cone",
    "shuttle",
    "bmi",
)

# The historical feed's categorical columns, profiled as text.
HIST_CATEGORICAL_COLUMNS = ("school", "player_type", "position_type", "position", "drafted")

# All eighteen historical columns in table order.
HIST_COLUMNS = (
    "player",
    "year",
    "age",
    "height",
    "weight",
    "sprint_40yd",
    "vertical_jump",
    "bench_press_reps",
    "broad_jump",
    "agility_3cone",
    "shuttle",
    "bmi",
    "drafted_tm_rnd_yr",
    "school",
    "player_type",
    "position_type",
    "position",
    "drafted",
)

# The thirteen text fields of a yearly combine file, in file order.
YEARLY_COLUMNS = (
    "player",
    "pos",
    "school",
    "college",
    "ht",
    "wt",
    "forty_yd",
    "vertical",
    "bench",
    "broad_jump",
    "three_cone",
    "shuttle",
    "drafted_tm_rnd_yr",
)

# The yearly feed's numeric test columns.
YEARLY_NUMERIC_COLUMNS = ("wt", "forty_yd", "vertical", "bench", "broad_jump", "three_cone", "shuttle")

# Header names of the yearly combine file, in file order.
YEARLY_HEADER = (
    "Player",
    "Pos",
    "School",
    "College",
    "Ht",
    "Wt",
    "40yd",
    "Vertical",
    "Bench",
    "Broad Jump",
    "3Cone",
    "Shuttle",
    "Drafted (tm/rnd/yr)",
)

# Header fields the yearly cleaner binds by name.
YEARLY_PLAYER_FIELD = "Player"
YEARLY_POS_FIELD = "Pos"
YEARLY_TIME_FIELD = "40yd"
YEARLY_DRAFT_FIELD = "Drafted (tm/rnd/yr)"

# Shared schema of the cleaned feeds and of their union.
CLEANED_COLUMNS = ("player", "pos", "40yd", "round")
CLEANED_SCHEMA = "player string, pos string, `40yd` double, round string"

# Header written on the cleaned CSV files.
CLEANED_HEADER = ("Player", "Pos", "40yd", "Round")

# Header written on the categorical extract.
CATEGORICAL_HEADER = ("School", "Player_Type", "Position_Type", "Position", "Drafted", "Team")

# File-name prefixes of landed files and the field count each format expects.
COMBINE_FILE_PREFIX = "combine_"
CLEANED_FILE_PREFIX = "cleaned_"
EXPECTED_FIELDS = {COMBINE_FILE_PREFIX: 13, CLEANED_FILE_PREFIX: 4}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))
