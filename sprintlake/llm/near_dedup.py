"""Near-duplicate documents by MinHash, odd sketches and a final check on whole shingle sets.

1. Every text becomes a set of word shingles and a MinHash sample of it.
   Documents with equal sets are one from here on, whatever their number.
2. Bands of the sample bring similar sets into common buckets. Each sample is
   also folded into an odd sketch, a bitmap of parities: the bits in which two
   sketches differ are at most the sampled values in which the sets differ, so
   counting them rules out pairs that share a bucket by chance.
3. What hangs together by sketches is a family. Only within families are whole
   sets compared, and a pair is linked if they are as similar as asked.
4. Groups are the connected components of the links.

Tasks compare pairs but pass on only enough links to hold each group together,
so rows grow with documents and never with pairs. Large buckets and families
are dealt out in blocks, every pair of blocks to a task of its own.

Bands are chosen so that a pair at the threshold misses all common buckets
with a chance below one in a million; the sketch limit leaves five standard
deviations.

* A null, empty or blank text has no shingles and is linked with nothing. A text shorter than a shingle is one by itself.
* Repeated rows are linked; of a group the smallest id stays. Rows must have an id.
* An empty table gives an empty result; other columns of the input are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprintlake.llm.shingles import shingle_set
from sprintlake.operators.components import connected_components
from sprintlake.sources.workspace import written_table

SAMPLES = 120
SKETCH_WORDS = 8
#: Rows of a bucket, and shingles of a family, that one block holds.
BUCKET_BLOCK = 2_000
FAMILY_BLOCK = 1_000_000
#: Bits that the bitmaps of one comparison may take; many short texts with many different shingles are compared by lists.
BITMAP_BITS = 1 << 30
#: Rows, and shingles, that a task compares at a time besides one pair of blocks.
TASK_ROWS = 20_000
TASK_SHINGLES = 1_000_000

_RANDOM = np.random.default_rng(20_240_229)
_XOR = _RANDOM.integers(0, 1 << 32, (SAMPLES, 1), np.uint32)
_TIMES = _RANDOM.integers(0, 1 << 32, (SAMPLES, 1), np.uint32) | np.uint32(1)


def rows_per_band(percent: int) -> int:
    """The longest bands with which a pair at the threshold misses all buckets at most once in a million."""
    return max(r for r in range(1, SAMPLES) if r == 1 or (1 - (percent / 100) ** r) ** (SAMPLES // r) <= 1e-6)


def sketch_limit(percent: int) -> int:
    """The most bits in which the sketches of a linked pair differ: two for each sampled value that differs."""
    differ = 1 - percent / 100
    return int(2 * (SAMPLES * differ + 5 * (SAMPLES * differ * (1 - differ)) ** 0.5)) + 1


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of ``SAMPLES`` hash functions."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(SAMPLES, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(low), 4096):
        np.minimum(least, ((low[at : at + 4096] ^ _XOR) * _TIMES).min(axis=1), out=least)
    return least


def odd_sketch(sample: np.ndarray) -> np.ndarray:
    """The sample folded into a bitmap: each value, with its position, flips one bit."""
    value = (sample.astype(np.uint64) + np.arange(SAMPLES, dtype=np.uint64) * np.uint64(1 << 32)) * np.uint64(0x9E3779B97F4A7C15)
    bits = np.bincount((value >> np.uint64(55)).astype(np.int64), minlength=64 * SKETCH_WORDS) & 1
    return np.packbits(bits.astype(bool)).view(np.int64)


def fingerprints(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``(doc_id, n_shingles, set_hash, bands, sketch)`` of every document."""
    rows = rows_per_band(percent)
    bands = SAMPLES // rows

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, hashes, keys, sketches = [], [], [], []
            for text in batch["text"]:
                shingles = shingle_set(text.as_py(), words)
                sample = min_hashes(shingles)
                n.append(len(shingles))
                hashes.append(hashlib.md5(shingles.tobytes()).digest())
                keys.append(sample[: rows * bands].reshape(bands, rows))
                sketches.append(odd_sketch(sample))
            if not n:
                continue
            keys, mixed = np.array(keys, np.uint64), np.arange(bands, dtype=np.uint64)
            for k in range(rows):
                mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + keys[:, :, k]
            keys = (mixed * np.uint64(0x94D049BB133111EB)).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n, pa.int64()), pa.array(hashes, pa.binary()), _lists(keys), _lists(np.array(sketches))],
                ["doc_id", "n_shingles", "set_hash", "bands", "sketch"],
            )

    schema = "doc_id long, n_shingles long, set_hash binary, bands array<long>, sketch array<long>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(prints, schema)


def _lists(values: np.ndarray) -> pa.ListArray:
    ends = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel()))


class Groups:
    """Items joined into groups; ``root`` names the first item of each one's group."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        root = self.root
        while len(a):
            x, y = root[a], root[b]
            apart = x != y
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
            while (root[root] != root).any():
                root[:] = root[root]


def _runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that puts rows with equal keys together, and where in it each run starts, with the end last."""
    order = np.lexsort(keys)
    new = np.zeros(len(order), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[order][1:] != key[order][:-1]
    return order, np.r_[np.flatnonzero(new), len(order)]


def _links(ids: np.ndarray, root: np.ndarray) -> pa.Table:
    joined = root != np.arange(len(root))
    return pa.table({"a": ids[joined], "b": ids[root[joined]]})


def _alike_in_buckets(limit: int):
    """Compares sketches within each bucket; from a pair of different blocks only across them."""

    def compare(rows: pa.Table) -> pa.Table:
        bucket, one, two, block, doc = (rows[c].to_numpy() for c in ("bucket", "one", "two", "block", "doc_id"))
        sketch = rows["sketch"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(-1, SKETCH_WORDS)
        order, starts = _runs(bucket, one, two)
        ids, item = np.unique(doc[order], return_inverse=True)
        sketch, block, across = sketch[order], block[order], (one != two)[order]
        end, groups = np.repeat(starts[1:], np.diff(starts)), Groups(len(ids))
        a = np.arange(len(order))
        for distance in range(1, int(np.diff(starts).max()) if len(order) else 0):
            a = a[a + distance < end[a]]
            b = a + distance
            ask = (groups.root[item[a]] != groups.root[item[b]]) & (~across[a] | (block[a] != block[b]))
            x, y = a[ask], b[ask]
            near = np.bitwise_count(sketch[x] ^ sketch[y]).sum(axis=1, dtype=np.int64) <= limit
            groups.join(item[x[near]], item[y[near]])
        return _links(ids, groups.root)

    return compare


def _common_by_bitmaps(owner: np.ndarray, column: np.ndarray, members: int, width: int):
    """How many shingles a member has in common with others, from a bitmap for each."""
    ends = np.searchsorted(owner, np.arange(members + 1))
    bits = np.zeros((members, -(-width // 64)), np.uint64)
    for k in range(members):
        row = np.zeros(64 * bits.shape[1], bool)
        row[column[ends[k] : ends[k + 1]]] = True
        bits[k] = np.packbits(row).view(np.uint64)
    return lambda k, others: np.bitwise_count(bits[others] & bits[k]).sum(axis=1, dtype=np.int64)


def _common_by_lists(owner: np.ndarray, column: np.ndarray, members: int, width: int):
    """The same with earlier members, from the list of members that each shingle has."""
    ends = np.searchsorted(owner, np.arange(members + 1))
    order = np.argsort(column, kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    listed, first = owner[order], np.searchsorted(column[order], np.arange(width))[column]

    def common(k: int, others: np.ndarray) -> np.ndarray:
        own = slice(ends[k], ends[k + 1])
        earlier = [listed[a:b] for a, b in zip(first[own], place[own])]
        return np.bincount(np.concatenate([listed[:0], *earlier]), minlength=k)[others]

    return common


def _linked_in_families(percent: int):
    """Compares whole shingle sets within each family."""

    def compare(rows: pa.Table) -> pa.Table:
        family, one, two, doc = (rows[c].to_numpy() for c in ("family", "one", "two", "doc_id"))
        sets = [np.frombuffer(s.as_py(), np.uint64) for s in rows["shingles"]]
        ids, item = np.unique(doc, return_inverse=True)
        groups = Groups(len(ids))
        order, starts = _runs(family, one, two)
        for start, end in zip(starts[:-1], starts[1:]):
            members = order[start:end]
            size = np.array([len(sets[m]) for m in members])
            _, column, times = np.unique(np.concatenate([sets[m] for m in members]), return_inverse=True, return_counts=True)
            shared = times[column] > 1  # only shingles that some other member has too
            owner, column = np.repeat(np.arange(len(members)), size)[shared], (np.cumsum(times > 1) - 1)[column[shared]]
            width = int((times > 1).sum())
            by = _common_by_bitmaps if len(members) * width <= BITMAP_BITS else _common_by_lists
            common_with = by(owner, column, len(members), width)
            for k in range(1, len(members)):
                b = item[members[k]]
                others = np.flatnonzero(groups.root[item[members[:k]]] != groups.root[b])
                common = common_with(k, others)
                near = others[100 * common >= percent * (size[others] + size[k] - common)]
                groups.join(item[members[near]], np.full(len(near), b))
        return _links(ids, groups.root)

    return compare


def _in_blocks(rows: DataFrame, key: str, blocks: str, tasks: int) -> DataFrame:
    """Each row once for every pair of blocks that its own block is in: adds block, one, two and task."""
    own = F.pmod(F.xxhash64("doc_id"), F.col(blocks)).alias("block")
    rows = rows.select("*", own).select("*", F.explode(F.sequence(F.lit(0), F.col(blocks) - 1)).alias("other"))
    return rows.select(
        "*", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two")
    ).withColumn("task", F.pmod(F.xxhash64(key, "one", "two"), F.lit(tasks)))


def _families(sets: DataFrame, percent: int) -> DataFrame:
    """``(node, component)`` of sets that hang together by buckets and sketches."""
    in_band = sets.select("doc_id", F.explode("bands").alias("bucket"))
    shared = in_band.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    blocks = F.ceil(F.col("n") / BUCKET_BLOCK).alias("blocks")
    members = written_table(in_band.join(shared.select("bucket", blocks), "bucket"), "near_dedup")
    tasks = members.count() // TASK_ROWS + 1
    dealt = _in_blocks(members.join(sets.select("doc_id", "sketch"), "doc_id"), "bucket", "blocks", tasks)
    alike = dealt.groupBy("task").applyInArrow(_alike_in_buckets(sketch_limit(percent)), "a long, b long")
    return connected_components(alike, "a", "b")


def _links_in_families(docs: DataFrame, sets: DataFrame, families: DataFrame, words: int, percent: int) -> DataFrame:
    """Enough links between sets of one family to hold its groups together."""
    members = families.join(sets, F.col("node") == F.col("doc_id")).select("doc_id", F.col("component").alias("family"), "n_shingles")
    size = members.groupBy("family").agg(F.ceil(F.sum("n_shingles") / FAMILY_BLOCK).alias("blocks"), F.sum("n_shingles").alias("n"))
    size = written_table(size, "near_dedup")
    tasks = (size.agg(F.sum("n")).first()[0] or 0) // TASK_SHINGLES + 1
    members = members.join(size, "family").select("doc_id", "family", "blocks")

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                sets = pa.array([shingle_set(t.as_py(), words).tobytes() for t in part["text"]], pa.binary())
                yield pa.RecordBatch.from_arrays([*part.columns[:3], sets], ["doc_id", "family", "blocks", "shingles"])

    texts = docs.select(F.col("doc_id").cast("long"), "text").join(members, "doc_id")
    found = texts.select("doc_id", "family", "blocks", "text").mapInArrow(
        shingles, "doc_id long, family long, blocks long, shingles binary"
    )
    dealt = _in_blocks(found, "family", "blocks", tasks)
    return dealt.groupBy("task").applyInArrow(_linked_in_families(percent), "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every document.

    Two documents are linked if they share at least ``percent`` percent of all
    their shingles of ``words`` words. The component is named after its
    smallest id, which is the one that stays.
    """
    prints = written_table(fingerprints(docs, words, percent), "near_dedup")
    by_set = prints.filter("n_shingles > 0").groupBy("set_hash").agg(F.min("doc_id").alias("first_id"))
    by_set = written_table(by_set, "near_dedup")
    sets = prints.join(by_set.select(F.col("first_id").alias("doc_id")).distinct(), "doc_id", "left_semi")
    links = _links_in_families(docs, sets, _families(sets, percent), words, percent)
    groups = connected_components(links, "a", "b")
    named = by_set.join(groups, F.col("first_id") == F.col("node"), "left").select(
        "set_hash", F.coalesce("component", "first_id").alias("component_id")
    )
    empty = prints.filter("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    found = prints.filter("n_shingles > 0").join(named, "set_hash").select("doc_id", "n_shingles", "component_id")
    return found.unionByName(empty).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def run_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents that share at least 85 percent of their three-word shingles."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), words=3, percent=85)
