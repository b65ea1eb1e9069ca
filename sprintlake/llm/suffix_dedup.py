"""Cut long byte strings that the corpus already has, found by sorting suffixes.

A string of ``LENGTH`` bytes is repeated if it also starts earlier: in a document
with a smaller id, or further ahead in the same document. Every byte that a
repeated string covers is cut; all strings are judged on the input.

Sorting the suffixes of the whole corpus would move each byte a hundred times, so
most strings are told apart before:

1. Of all short runs of bytes in a string, the one with the smallest hash is its
   anchor. Equal strings have equal anchors in the same place. Neighbouring
   strings mostly share an anchor and form a stretch, some 35 strings long.
2. A stretch that occurs as a whole earlier is repeated, without looking inside.
   Each batch compares its own stretches first, so a passage in very many
   documents reaches the shuffle once for each batch.
3. Only the first of equal stretches is left, and only where its anchor occurs
   in other stretches too can some of its strings be repeated. The suffixes that
   start there are sorted, and those equal over the whole length stand together.
   Anchors with very many stretches are dealt out over several groups, whose
   first strings then meet in a window of their own.

* A null text counts as empty, is returned as null and loses nothing.
* Documents with the same id and text count as one and lose the same. Those with the same id and different
  texts, or without an id, are documents of their own, in an order of their own.
* Matches are found in UTF-8, so what is left may hold a broken character and is returned as bytes.
* An empty table gives an empty result. Other columns stay as they are, except that n_bytes, n_removed, n_spans and kept
  are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sprintlake.llm.suffix_order import sorted_suffixes
from sprintlake.sources.workspace import written_table

#: Strings of so many bytes are compared.
LENGTH = 100
#: An anchor has so many bytes, and this is how many of them a string holds.
ANCHOR = 32
ANCHORS = LENGTH - ANCHOR + 1
#: Starts that are looked at together, few enough for the processor's cache.
_SLICE = 1 << 14
_PLACE_BITS = np.uint64(15)
#: Stretches whose suffixes are sorted together.
SORTED_TOGETHER = 10_000

_KEY = ("doc", "copy")
_STRETCHES = "doc long, copy long, start int, starts int, anchor long, stretch long"
_ADDED = ("n_bytes", "n_removed", "n_spans", "kept")
_BYTE_HASHES = np.random.default_rng(0).integers(0, 2**64, 256, np.uint64)
_FACTOR = 0x9FB21C651E98DF25


def _anchor_hashes(text: np.ndarray) -> np.ndarray:
    """A hash of the ``ANCHOR`` bytes from every place on, built from those of half as many."""
    hashes, size, factor = _BYTE_HASHES[text], 1, _FACTOR
    while size < ANCHOR:
        hashes = hashes[:-size] * np.uint64(factor) + hashes[size:]
        size, factor = 2 * size, factor * factor % 2**64
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    hashes ^= hashes >> np.uint64(32)
    return hashes


def _least_in_window(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    rest = width - size
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def _stretches(text: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """First place, number of strings, document and anchor of each stretch in joined documents that end at ``ends``."""
    found = []
    for low in range(0, len(text) - LENGTH + 1, _SLICE):
        part = text[low : low + _SLICE + LENGTH - 1]
        hashes = _anchor_hashes(part)
        ranked = hashes >> _PLACE_BITS << _PLACE_BITS | np.arange(len(hashes), dtype=np.uint64)
        places = (_least_in_window(ranked, ANCHORS) & np.uint64((1 << 15) - 1)).astype(np.int64)
        begins = np.flatnonzero(np.diff(places, prepend=-1))
        here = ends[np.searchsorted(ends, low, "right") : np.searchsorted(ends, low + len(places), "left")] - low
        begins = np.union1d(begins, here[here < len(places)])
        found.append((begins + low, np.diff(np.r_[begins, len(places)]), hashes[places[begins]]))
    start, starts, anchor = (np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, np.int64),) * 3
    document = np.searchsorted(ends, start, "right")
    # Strings must not reach into the next document.
    starts = np.minimum(starts, ends[document] - LENGTH + 1 - start) if len(start) else starts
    whole = starts > 0
    return start[whole], starts[whole], document[whole], anchor.astype(np.uint64)[whole]


def _runs(document: np.ndarray, start: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Stretches in order of place, joined where one begins at the end of the one before."""
    order = np.lexsort((start, document))
    document, start, end = document[order], start[order], (start + starts)[order]
    new = np.flatnonzero(np.r_[True, (document[1:] != document[:-1]) | (start[1:] != end[:-1])][: len(start)])
    last = np.r_[new[1:], len(start)][: len(new)] - 1
    return document[new], start[new], end[last] - start[new]


def _first_and_again(string: np.ndarray, *place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which places are the first to hold their string, and which hold one that an earlier place has.

    A place that comes twice, from a repeated row, counts once.
    """
    order = np.lexsort((*place[::-1], string))
    new = np.r_[True, string[order][1:] != string[order][:-1]][: len(order)]
    head = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    again = np.zeros(len(order), bool)
    again[order] = reduce(np.logical_or, [p[order] != p[head] for p in place])
    return order[new], np.flatnonzero(again)


def _joined_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values in a row, and where each begins and the last ends."""
    column = column.cast(pa.binary())
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = column.buffers()[2]
    return np.frombuffer(raw or b"", np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def _stretches_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The stretches of each batch. Those repeated within it come joined and without hashes."""
    for batch in batches:
        if not batch.num_rows:
            continue
        text, offsets = _joined_bytes(batch["bytes"])
        begin, starts, row, anchor = _stretches(text, offsets[1:])
        view = memoryview(text)
        ends = begin + starts + LENGTH - 1
        stretch = np.fromiter((xxhash.xxh3_64_intdigest(view[i:j]) for i, j in zip(begin.tolist(), ends.tolist())), np.uint64, len(begin))
        doc, copy, start = batch["doc"].to_numpy()[row], batch["copy"].to_numpy()[row], begin - offsets[row]
        first, again = _first_and_again(stretch, doc, copy, start)
        row_again, start_again, starts_again = _runs(row[again], start[again], starts[again])
        hashed = np.r_[np.zeros(len(first), bool), np.ones(len(row_again), bool)]
        none = np.zeros(len(row_again), np.int64)
        yield pa.record_batch({
            "doc": np.r_[doc[first], batch["doc"].to_numpy()[row_again]],
            "copy": np.r_[copy[first], batch["copy"].to_numpy()[row_again]],
            "start": np.r_[start[first], start_again].astype(np.int32),
            "starts": np.r_[starts[first], starts_again].astype(np.int32),
            "anchor": pa.array(np.r_[anchor[first].view(np.int64), none], mask=hashed),
            "stretch": pa.array(np.r_[stretch[first].view(np.int64), none], mask=hashed),
        })


def _sort_strings(rows: pa.Table) -> pa.Table:
    """The repeated strings in a group of stretches as runs; from anchors dealt out over several groups also the first ones, with their bytes."""
    text, offsets = _joined_bytes(rows["piece"].combine_chunks())
    starts = rows["starts"].to_numpy()
    stretch = np.repeat(np.arange(len(starts)), starts)
    within = np.arange(len(stretch)) - np.repeat(np.cumsum(starts) - starts, starts)
    places = offsets[stretch] + within
    order, equal = sorted_suffixes(text, places, LENGTH)
    string = np.empty(len(order), np.int64)
    string[order] = equal
    doc, copy, start = (rows[c].to_numpy() for c in (*_KEY, "start"))
    first, again = _first_and_again(string, doc[stretch], copy[stretch], start[stretch] + within)
    run_of, run, length = _runs(stretch[again], within[again], np.ones(len(again), np.int64))
    first = first[rows["groups"].to_numpy()[stretch[first]] > 1]
    strings = [text[i : i + LENGTH].tobytes() for i in places[first].tolist()]
    of = np.r_[run_of, stretch[first]]
    return pa.table({
        "doc": doc[of], "copy": copy[of],
        "start": (start[of] + np.r_[run, within[first]]).astype(np.int32),
        "starts": np.r_[length, np.ones(len(first), np.int64)].astype(np.int32),
        "string": pa.array([None] * len(run) + strings, pa.binary()),
    })


def _documents(docs: DataFrame) -> DataFrame:
    """``(row, doc, copy, bytes)``: each row with the key that its document is compared by."""
    alone = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1 or doc_id is null").isEmpty()
    content = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return docs.select(
        F.struct(*[F.col(c) for c in docs.columns if c not in _ADDED]).alias("row"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("doc"),
        (F.lit(0).cast("long") if alone else F.xxhash64(content)).alias("copy"),
        content.alias("bytes"),
    )


def _repeated_stretches(stretches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stretches that an earlier place has, and first ones whose anchor other stretches have, too, with the number of these."""
    top = stretches.agg(F.expr("approx_top_k(anchor, 1000, 10000)").alias("top")).select(F.explode("top").alias("t"))
    often = top.select(F.col("t.item").alias("anchor"), F.col("t.count").alias("often")).filter(F.col("often") > SORTED_TOGETHER)
    # At most a thousand anchors are this frequent; equal stretches stay together.
    dealt = stretches.join(F.broadcast(often), "anchor", "left").withColumn(
        "part", F.when(F.col("often").isNull(), 0).otherwise(F.pmod("stretch", F.ceil(F.col("often") / SORTED_TOGETHER)))
    )
    dealt = dealt.repartition("anchor", "part").sortWithinPartitions("anchor", "part", "stretch", *_KEY, "start")
    alike, around = Window.partitionBy("anchor", "part", "stretch").orderBy(*_KEY, "start"), Window.partitionBy("anchor", "part")
    ranked = dealt.select("*", F.rank().over(alike).alias("rank")).select(
        *_KEY, "start", "starts", "anchor", "rank",
        F.when(F.col("often").isNotNull(), F.col("often")).when(
            F.min("stretch").over(around) < F.max("stretch").over(around), F.count(F.lit(1)).over(around)
        ).alias("others"),
    )
    seen = written_table(ranked.filter("rank > 1 or others is not null"), "suffix_dedup")
    return seen.filter("rank > 1"), seen.filter("rank = 1")


def _repeated_strings(documents: DataFrame, firsts: DataFrame) -> DataFrame:
    """The strings in these stretches that an earlier place has."""
    together = F.ceil(F.lit(firsts.count() / SORTED_TOGETHER)) + 1
    groups = F.ceil(F.col("others") / SORTED_TOGETHER)
    group = F.pmod(F.xxhash64("anchor", F.pmod(F.xxhash64(*_KEY, "start"), groups)), together)
    wanted = firsts.groupBy(*_KEY).agg(F.collect_list(F.struct("start", "starts", groups.alias("groups"), group.alias("group"))).alias("wanted"))

    def pieces(both: Column) -> Column:
        return F.transform(both["wanted"], lambda w: F.struct(
            w["start"].alias("start"), w["starts"].alias("starts"), w["groups"].alias("groups"), w["group"].alias("group"),
            F.substring(both["bytes"], w["start"] + 1, w["starts"] + (LENGTH - 1)).alias("piece"),
        ))

    cut = documents.select(*_KEY, "bytes").join(wanted, list(_KEY)).select(
        *_KEY, F.explode(F.flatten(F.transform(F.array(F.struct("bytes", "wanted")), pieces))).alias("p")
    )
    found = cut.select(*_KEY, "p.*").groupBy("group").applyInArrow(_sort_strings, "doc long, copy long, start int, starts int, string binary")
    found = written_table(found, "suffix_dedup")
    alike = Window.partitionBy("string").orderBy(*_KEY, "start")
    later = found.filter("string is not null").withColumn("rank", F.rank().over(alike)).filter("rank > 1")
    return found.filter("string is null").drop("string").unionByName(later.drop("string", "rank"))


def _spans(repeated: DataFrame) -> DataFrame:
    """``(doc, copy, spans)``: for each document what its repeated strings cover, as separate spans in order."""
    covered = repeated.select(*_KEY, F.col("start").alias("from"), (F.col("start") + F.col("starts") + (LENGTH - 1)).alias("to"))
    in_order = Window.partitionBy(*_KEY).orderBy("from", "to")
    before = F.max("to").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = covered.repartition(*_KEY).withColumn("new", F.coalesce((F.col("from") > before).cast("int"), F.lit(1)))
    joined = apart.withColumn("span", F.sum("new").over(in_order)).groupBy(*_KEY, "span").agg(F.min("from").alias("from"), F.max("to").alias("to"))
    return joined.groupBy(*_KEY).agg(F.sort_array(F.collect_list(F.struct("from", "to"))).alias("spans"))


def _outside(content: Column, spans: Column) -> Column:
    """The bytes outside of the spans. They are joined as text of a character each, since Spark joins no lists of bytes."""
    def join(both: Column) -> Column:
        content, spans = both["content"], both["spans"]
        begins = F.concat(F.array(F.lit(0)), spans["to"])
        ends = F.concat(spans["from"], F.array(F.length(content)))
        kept = F.zip_with(begins, ends, lambda a, b: F.decode(F.substring(content, a + 1, b - a), "ISO-8859-1"))
        return F.encode(F.array_join(kept, ""), "ISO-8859-1")

    return F.transform(F.array(F.struct(content.alias("content"), spans.alias("spans"))), join)[0]


def cut_repeated_strings(docs: DataFrame) -> DataFrame:
    """The documents with ``kept``, the bytes of their text outside of repeated strings.

    Also adds n_bytes, the length of the text, n_removed, the bytes cut, and
    n_spans, the separate places where bytes were cut.
    """
    documents = _documents(docs)
    stretches = written_table(documents.select(*_KEY, "bytes").mapInArrow(_stretches_of, _STRETCHES), "suffix_dedup")
    again, firsts = _repeated_stretches(stretches.filter("stretch is not null"))
    strings = _repeated_strings(documents, firsts)
    repeated = reduce(DataFrame.unionByName, [rows.select(*_KEY, "start", "starts") for rows in (stretches.filter("stretch is null"), again, strings)])
    removed = F.aggregate("spans", F.lit(0), lambda n, s: n + s["to"] - s["from"])
    return documents.join(_spans(repeated), list(_KEY), "left").select(
        "row.*",
        F.length("bytes").cast("long").alias("n_bytes"),
        F.coalesce(removed, F.lit(0)).cast("long").alias("n_removed"),
        F.when(F.col("spans").isNull(), 0).otherwise(F.size("spans")).cast("long").alias("n_spans"),
        F.when(F.col("row.text").isNotNull(), F.when(F.col("spans").isNull(), F.col("bytes")).otherwise(_outside(F.col("bytes"), F.col("spans")))).alias("kept"),
    )


def run_suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut strings of 100 bytes that the documents already have; what is left is given by its digest."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    digest = F.sha2(F.coalesce("kept", F.lit("").cast("binary")), 256).alias("kept_sha256")
    return cut_repeated_strings(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", digest)
