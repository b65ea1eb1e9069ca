"""How far the mean and median 40-yard time of a draft round and position can be trusted."""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Samples drawn for each group, and those drawn at once.
SAMPLES = 4_000
_AT_ONCE = 500
#: Percentiles between which 95 of 100 samples lie.
LIMITS = (2.5, 97.5)

_MEASURES = ("mean_40yd", "mean_low", "mean_high", "median_40yd", "median_low", "median_high")


def _medians(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The median of each row's sample, given how often it has each of the rising values."""
    upto = counts.cumsum(axis=1)
    n = upto[:, -1]
    low, high = ((upto < rank[:, None]).sum(axis=1) for rank in ((n + 1) // 2, n // 2 + 1))
    return (values[low] + values[high]) / 2


def resampled(values: np.ndarray, counts: np.ndarray, seed: int) -> tuple[float, ...]:
    """Mean and median of a frequency table, each with the limits that drawing samples of the same size from it gives."""
    n, random = int(counts.sum()), np.random.default_rng(seed)
    mean, median = float(values @ counts / n), float(_medians(values, counts[None])[0])
    means, medians = [], []
    for _ in range(0, SAMPLES, _AT_ONCE):
        drawn = random.multinomial(n, counts / n, _AT_ONCE)
        means.append(drawn @ values / n)
        medians.append(_medians(values, drawn))
    out = []
    for estimate, samples in ((mean, means), (median, medians)):
        estimate = min(max(estimate, values[0]), values[-1])
        low, high = np.percentile(np.concatenate(samples), LIMITS).clip(values[0], values[-1])
        out += [estimate, min(low, estimate), max(high, estimate)]
    return tuple(out)


def round_position_intervals(combined: DataFrame) -> DataFrame:
    """Mean and median time of each round and position with 95 percent confidence intervals.

    The intervals are what resampling the group's times with replacement gives.
    How often a sample has each time follows from how often the group has it, so
    samples are drawn from a frequency table: a few hundred different times,
    however many athletes run. The draws depend only on the group's name, so the
    same rows give the same intervals.
    """
    times = combined.groupBy("round", "pos", "40yd").agg(F.count(F.lit(1)).alias("n"))

    def of_group(rows: pd.DataFrame) -> pd.DataFrame:
        timed = rows[rows["40yd"].notna()].sort_values("40yd")
        out = rows.iloc[:1][["round", "pos"]].assign(timed=int(timed["n"].sum()), **dict.fromkeys(_MEASURES))
        if len(timed):
            seed = zlib.crc32(repr(tuple(out.iloc[0][["round", "pos"]])).encode())
            out[list(_MEASURES)] = resampled(timed["40yd"].to_numpy(), timed["n"].to_numpy(), seed)
        return out

    schema = "round string, pos string, timed long, " + ", ".join(f"{m} double" for m in _MEASURES)
    return times.groupBy("round", "pos").applyInPandas(of_group, schema)
