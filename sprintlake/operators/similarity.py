"""Joining texts that are a few edits apart, without comparing all of them.

If one text turns into another by at most two edits, taking out the right two
characters or fewer from each leaves the same. So each short text is listed under
all that remains after taking out up to two characters, and texts listed under the
same entry are compared. Long texts would have very many entries. They are cut
into three parts instead: two edits leave one part as it is, at most two places
further on, and a long part has few others like it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_EDITS = 2
#: Texts of up to so many characters are found by what remains of them, longer ones by their parts.
SHORT = 24


def _without_one(texts: Column) -> Column:
    def each(text: Column) -> Column:
        places = F.filter(F.sequence(F.lit(1), F.greatest(F.char_length(text), F.lit(1))), lambda _: F.char_length(text) > 0)
        return F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.char_length(text))))

    return F.array_distinct(F.flatten(F.transform(texts, each)))


def remainders(text: Column) -> Column:
    """What is left of a text after taking out no, one or two characters."""
    def both(one: Column) -> Column:
        return F.concat(one, _without_one(one))

    return F.array_distinct(F.concat(F.array(text), F.flatten(F.transform(F.array(_without_one(F.array(text))), both))))


def _parts(text: Column, length: Column, moved: Column) -> Column:
    """The three parts of texts of this length as they are found in ``text``, each moved by a number of places."""
    size = F.floor(length / 3).cast("int")
    starts = F.array(F.lit(0), size, 2 * size)
    found = F.transform(starts, lambda start, i: F.struct(
        length.alias("length"), i.alias("part"),
        F.substring(text, start + moved + 1, F.when(i < 2, size).otherwise(length - 2 * size)).alias("text"),
        (start + moved >= 0).alias("inside"),
    ))
    return F.transform(F.filter(found, lambda p: p["inside"]), lambda p: F.xxhash64(p["length"], p["part"], p["text"]))


def _entries(text: Column, moves: bool) -> Column:
    """Hashes under which a text is listed. ``moves``: look for the parts of texts up to two characters shorter or longer."""
    length, none = F.char_length(text), F.array().cast("array<bigint>")
    short = F.transform(remainders(text), lambda t: F.xxhash64(t))
    if moves:
        steps = F.sequence(F.lit(-MOST_EDITS), F.lit(MOST_EDITS))
        parts = F.flatten(F.transform(steps, lambda more: F.flatten(F.transform(steps, lambda moved: _parts(text, length + more, moved)))))
    else:
        parts = _parts(text, length, F.lit(0))
    # Texts just above the limit may be close to one below it, so they are listed in both ways.
    return F.array_distinct(F.concat(F.when(length <= SHORT + MOST_EDITS, short).otherwise(none), F.when(length > SHORT, parts).otherwise(none)))


def close_texts(left: DataFrame, right: DataFrame, key: str, left_text: str, right_text: str) -> DataFrame:
    """``(key, left_text, right_text, edits)``: all pairs with equal ``key`` whose texts are at most ``MOST_EDITS`` edits apart.

    An edit inserts, deletes or replaces one character. Both sides should hold
    each text once for a key; nulls match nothing.
    """
    known = F.col(key).isNotNull()
    # A text has a hundred entries or more, so even a small input is worth dealing out first.
    tasks = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left, right = left.repartition(tasks, left_text), right.repartition(tasks, right_text)
    a = left.filter(known).select(key, left_text, F.explode(_entries(F.col(left_text), False)).alias("entry"))
    b = right.filter(known).select(key, right_text, F.explode(_entries(F.col(right_text), True)).alias("entry"))
    edits = F.levenshtein(F.col(left_text), F.col(right_text), MOST_EDITS)
    # Spark takes the entries for as small as their texts, and would send them all to every task.
    return a.join(b.hint("merge"), [key, "entry"]).select(key, left_text, right_text).distinct().withColumn("edits", edits).filter("edits >= 0")
