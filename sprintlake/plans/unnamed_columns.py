"""Telling from the values alone which column is which in landed yearly files.

Files come with renamed headers or moved columns. What a named column holds is
known from the yearly feed: every value is reduced to two traits, its coarse value
and its shape, and a file's column is likelier to be a name the more its traits are
common there. Each name is then given once per file, so that the whole fits best.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sprintlake.functions.numbers import to_double
from sprintlake.functions.text import split_all, strip_bom, trim_ctl
from sprintlake.operators.reshape import unpivot_columns
from sprintlake.plans.feeds import COMBINE_FILE_PREFIX, YEARLY_COLUMNS
from sprintlake.sources.lines import FILE, LINE, LINE_NO

#: A trait that a column never had counts as if it had been there so often.
UNSEEN = 0.5


def traits(value: Column) -> Column:
    """A value's coarse value, numbers to about a fiftieth, and its shape: which kinds of characters follow each other."""
    text, number = trim_ctl(value), to_double(value)
    size = F.when(F.abs(number) < 10, 0.1).when(F.abs(number) < 60, 1.0).otherwise(5.0)
    coarse = F.coalesce(F.concat(F.lit("number "), F.floor(number / size).cast("string"), F.lit(" of "), size.cast("string")), text)
    shape = text
    for kind, sign in (("[0-9]+", "0"), (r"\p{Lu}", "A"), (r"\p{Ll}+", "a"), ("(Aa? )+", "A ")):
        shape = F.regexp_replace(shape, kind, sign)
    return F.array(F.concat(F.lit("value "), coarse), F.concat(F.lit("shape "), shape))


def _body(lines: DataFrame) -> DataFrame:
    """The lines of each file without its header, which may come again further on."""
    text = trim_ctl(strip_bom(LINE))
    headers = lines.filter(F.col(LINE_NO) == 1).select(FILE, text.alias("header"))
    return lines.join(headers, FILE, "left").filter((F.col(LINE_NO) > 1) & ~text.eqNullSafe(F.col("header")))


def best_assignment(scores: np.ndarray) -> list[int]:
    """Which column to give each row of a square matrix, each once, so that the sum of scores is greatest."""
    n = len(scores)
    sets = np.arange(1 << n)
    best, choice = np.where(sets == 0, 0.0, -np.inf), np.zeros((n, 1 << n), np.int64)
    for row in range(n):
        after = np.full(1 << n, -np.inf)
        for column in range(n):
            free = sets[sets >> column & 1 == 0]
            total = best[free] + scores[row, column]
            better = total > after[free | 1 << column]
            after[free[better] | 1 << column], choice[row, free[better] | 1 << column] = total[better], column
        best = after
    out, left = [], (1 << n) - 1
    for row in reversed(range(n)):
        out.append(int(choice[row, left]))
        left ^= 1 << out[-1]
    return out[::-1]


def name_columns(lines: DataFrame, named: DataFrame) -> DataFrame:
    """``(file_name, column_no, column_name)`` for the first thirteen columns of each landed combine file.

    Neither headers nor the columns' places decide. Columns that hold the same
    values can't be told apart and share their names in any way.
    """
    known = unpivot_columns(named, list(YEARLY_COLUMNS)).filter("value IS NOT NULL")
    known = known.select("column_name", F.explode(traits(F.col("value"))).alias("trait")).groupBy("trait", "column_name").agg(F.count(F.lit(1)).alias("often"))

    files = lines.filter(F.col(FILE).startswith(COMBINE_FILE_PREFIX))
    fields = _body(files).select(FILE, F.posexplode(F.slice(split_all(LINE), 1, len(YEARLY_COLUMNS))).alias("place", "value"))
    held = fields.select(FILE, "place", F.explode(traits(F.col("value"))).alias("trait")).groupBy(FILE, "place", "trait").agg(F.count(F.lit(1)).alias("n"))
    likely = F.sum(F.col("n") * F.log1p(F.col("often") / UNSEEN)).alias("score")
    scores = held.join(known, "trait").groupBy(FILE, "place", "column_name").agg(likely)
    # Files without any line below the header are named, too.
    scores = scores.unionByName(files.select(FILE).distinct().select(FILE, F.lit(0).alias("place"), F.lit(YEARLY_COLUMNS[0]).alias("column_name"), F.lit(0.0).alias("score")))

    def assign(file: pd.DataFrame) -> pd.DataFrame:
        matrix = np.zeros((len(YEARLY_COLUMNS),) * 2)
        np.add.at(matrix, (file["place"], [YEARLY_COLUMNS.index(c) for c in file["column_name"]]), file["score"])
        names = [YEARLY_COLUMNS[c] for c in best_assignment(matrix)]
        return pd.DataFrame({FILE: file[FILE].iloc[0], "column_no": range(1, len(names) + 1), "column_name": names})

    return scores.groupBy(FILE).applyInPandas(assign, f"{FILE} string, column_no int, column_name string")
