"""Cleaners that turn the raw athlete feeds into ``player, pos, 40yd, round``.

Both cleaners are one filter and one projection over the scan: no shuffle,
no Python, nothing collected. They deliberately differ on missing times:
the historical cleaner keeps an athlete whose time is ``NA`` (the time
becomes NULL), while the yearly cleaner drops rows whose time is empty or
``N/A``, so later missing-time counts come from the historical side and from
``NA`` times in the yearly feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sprintlake.functions.draft import draft_round_historical, draft_round_yearly, strip_id_suffix
from sprintlake.functions.numbers import to_double
from sprintlake.functions.text import trim_ctl
from sprintlake.plans.feeds import SKILL_POSITIONS, YEARLY_TIME_MISSING


def clean_historical(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Skill-position athletes of the historical feed, rows without a time kept.

    Keeps a row when its trimmed ``position`` is exactly QB, WR, TE or RB
    (case matters). ``player`` loses its ``\\id`` suffix, ``40yd`` is the
    trimmed sprint time as a double (NULL for ``NA`` or other text), and
    ``round`` is parsed from the draft field: ``Undrafted`` for ``NA``, the
    round number for a four-token value, NULL for a malformed one.
    ``keep`` names extra input columns to carry through.
    """
    pos = trim_ctl("position")
    return raw.filter(pos.isin(list(SKILL_POSITIONS))).select(
        strip_id_suffix("player").alias("player"),
        pos.alias("pos"),
        to_double("sprint_40yd").alias("40yd"),
        draft_round_historical("drafted_tm_rnd_yr").alias("round"),
        *[F.col(k) for k in keep],
    )


def yearly_keep_condition(pos: str = "pos", time: str = "forty_yd", draft: str = "drafted_tm_rnd_yr"):
    """Row filter of the yearly cleaner.

    A row is kept when its draft field exists (the line was long enough to
    hold it), its trimmed position is a skill position, and its trimmed time
    is neither NULL, empty nor ``N/A``. ``NA`` passes and becomes a NULL time.
    Header rows drop out because their position reads ``Pos``.
    """
    t = trim_ctl(time)
    return (
        F.col(draft).isNotNull()
        & trim_ctl(pos).isin(list(SKILL_POSITIONS))
        & t.isNotNull()
        & ~t.isin(list(YEARLY_TIME_MISSING))
    )


def yearly_projection(player: str = "player", pos: str = "pos", time: str = "forty_yd", draft: str = "drafted_tm_rnd_yr"):
    """Output columns of the yearly cleaner: trimmed player and position, time as a double, round as text."""
    return [
        trim_ctl(player).alias("player"),
        trim_ctl(pos).alias("pos"),
        to_double(time).alias("40yd"),
        draft_round_yearly(draft).alias("round"),
    ]


def clean_yearly(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Timed skill-position athletes of the yearly feed, all combine years together.

    ``round`` is ``Undrafted`` for an empty draft field, else the digits of its
    second '/'-separated token with leading zeros kept (``02nd`` -> ``02``),
    empty when that token has no digit, NULL when the field has no '/'.
    ``keep`` names extra input columns to carry through (such as the combine
    year).
    """
    return raw.filter(yearly_keep_condition()).select(*yearly_projection(), *[F.col(k) for k in keep])
