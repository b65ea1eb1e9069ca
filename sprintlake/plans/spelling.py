"""Athletes whose names are spelt differently in the two cleaned feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sprintlake.functions.numbers import to_double
from sprintlake.functions.text import trim_ctl
from sprintlake.operators.similarity import close_texts
from sprintlake.sources.workspace import written_table


def _players(feed: DataFrame) -> DataFrame:
    """Each name and position of a feed once, with all its different 40-yard times."""
    return feed.select(trim_ctl("player").alias("player"), trim_ctl("pos").alias("pos"), to_double("forty_yd").alias("time")).groupBy(
        "player", "pos"
    ).agg(F.collect_set("time").alias("times"))


def misspelt_athletes(historical: DataFrame, yearly: DataFrame) -> DataFrame:
    """Pairs of names, one from each feed, with the same position and at most two edits apart.

    Names that both feeds have are spelt alike and take no part. ``same_time``
    tells whether the two also share a 40-yard time, which makes it likelier
    that they are one athlete.
    """
    hist, new = (written_table(_players(feed), "misspelt_athletes") for feed in (historical, yearly))
    # Names take far less room in a file than in memory, so both sides are dealt out by name, however small the files.
    only_hist = hist.join(new.hint("merge"), ["player", "pos"], "left_anti").select("pos", F.col("player").alias("hist_player"), F.col("times").alias("hist_times"))
    only_new = new.join(hist.hint("merge"), ["player", "pos"], "left_anti").select("pos", F.col("player").alias("yearly_player"), F.col("times").alias("yearly_times"))
    pairs = close_texts(only_hist, only_new, "pos", "hist_player", "yearly_player")
    return pairs.join(only_hist.hint("merge"), ["pos", "hist_player"]).join(only_new.hint("merge"), ["pos", "yearly_player"]).select(
        "pos", "hist_player", "yearly_player", "edits", F.arrays_overlap("hist_times", "yearly_times").alias("same_time")
    )
