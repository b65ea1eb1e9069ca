"""Pack tokenized documents into as few fixed-length training sequences as possible.

Every document is tokenized, ends with an end mark and is cut only if it is
longer than a sequence. How pieces combine depends on their lengths alone, so
the plan is made from the number of pieces of each length: at most one count
per possible length, whatever the size of the corpus.

For each length, longest first, the planner looks for one, two or three other
lengths that fill the rest of the sequence exactly, and uses that combination
as often as the counts allow. An index of pair sums that shrinks as lengths
run out tells which triples exist. Pieces of that length without an exact
complement are packed by best fit before shorter ones use up what fits them.
A piece then finds its place from its length and its number among
the pieces of that length; those numbers come from counts per task, so no
length is ever gathered or sorted in one place.

* A null or empty text is a document of just its end mark. Repeated rows are packed as often as they occur.
* An empty table gives an empty result; other columns of the input are ignored.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sprintlake.sources.workspace import written_table

SEQUENCE_LENGTH = 4096
END_ID = 1
#: Characters of words whose ids a Python worker remembers before it starts afresh.
REMEMBERED_CHARS = 12_000_000

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, nth long"
_PLACED = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"


class WordIds:
    """Token ids of words, as little-endian 32-bit integers in bytes.

    For tokenizers that lower-case texts, split them at white space and drop
    it: a text's ids are then those of its words in turn, and most words come
    again and again.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.known: dict[str, bytes] = {}
        self.chars = 0

    def learn(self, words: set[str]) -> None:
        if self.chars > REMEMBERED_CHARS:
            self.known.clear()
            self.chars = 0
        if new := list(words.difference(self.known)):
            self.chars += sum(map(len, new))
            found = self.tokenizer.encode(new, is_pretokenized=True, add_special_tokens=False)
            ids = np.array(found.ids, "<u4").tobytes()
            ends = 4 * np.searchsorted(np.array(found.word_ids, np.int64), np.arange(len(new) + 1))
            self.known.update((w, ids[a:b]) for w, a, b in zip(new, ends[:-1].tolist(), ends[1:].tolist()))

    def text(self, text: str) -> bytes:
        words = text.replace("\n", " ").split(" ")
        self.learn(set(words))
        return b"".join(map(self.known.__getitem__, words))


@lru_cache(maxsize=1)
def remembered_ids(tokenizer_json: str) -> WordIds:
    """The ids known so far in this Python worker: the tasks it runs one after the other share them."""
    return WordIds(tokenizer_json)


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, sequence_length: int = SEQUENCE_LENGTH, end_id: int = END_ID) -> DataFrame:
    """Pieces of at most ``sequence_length`` tokens, each with its number among its task's pieces of that length."""
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()
    end = np.array([end_id], "<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, seen = remembered_ids(tokenizer_json), np.zeros(sequence_length + 1, np.int64)
        task = TaskContext.get().partitionId()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = words.text(text.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * sequence_length)):
                    part = ids[at : at + 4 * sequence_length]
                    length = len(part) // 4
                    rows.append((doc_id.as_py(), piece, at // 4, length, zlib.crc32(part), task, int(seen[length])))
                    seen[length] += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), *[pa.int64()] * 3, pa.int32(), pa.int64()))],
                ["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth"],
            ) if rows else pa.RecordBatch.from_pylist([], _schema(_PIECES))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pieces, _PIECES)


def _schema(columns: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "int": pa.int32()}
    return pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in columns.split(", "))])


class Plan:
    """Which sequence and offset the n-th piece of each length gets.

    ``counts[n]`` is the number of pieces of length n. A run stands for
    ``times`` like sequences that each hold ``each`` pieces of one length side
    by side; it covers consecutive pieces of that length.
    """

    def __init__(self, counts: np.ndarray):
        self.capacity = len(counts) - 1
        self.left = counts.astype(np.int64).copy()
        self.there = self.left > 0
        #: Number of ordered pairs of lengths still there, by their sum.
        self.pair_sums = np.rint(np.convolve(self.there.astype(float), self.there)).astype(np.int64)[: self.capacity + 1]
        self.placed = np.zeros_like(self.left)
        self.sequences = 0
        self.runs: list[tuple[int, int, int, int, int]] = []
        for length in range(self.capacity, 0, -1):
            for fill in (self._exact, self._best):
                while self.left[length] and (rest := fill(length)) is not None:
                    self._use([length, *rest])
        self.length, self.first, self.sequence, self.offset, self.each = np.array(sorted(self.runs), np.int64).reshape(-1, 5).T

    def _use(self, lengths: list[int]) -> None:
        parts, each = np.unique(lengths, return_counts=True)
        times = int((self.left[parts] // each).min())
        offset = 0
        for length, n in zip(parts[::-1].tolist(), each[::-1].tolist()):
            self.runs.append((length, int(self.placed[length]), self.sequences, offset, n))
            self.placed[length] += n * times
            self.left[length] -= n * times
            offset += n * length
            if not self.left[length]:
                self.there[length] = False
                self.pair_sums[length:] -= 2 * self.there[: self.capacity + 1 - length]
                if 2 * length <= self.capacity:
                    self.pair_sums[2 * length] -= 1
        self.sequences += times

    def _pair(self, total: int) -> list[int] | None:
        """The two lengths of that sum of which most are left."""
        if total < 2:
            return None
        either = np.minimum(self.left[1:total], self.left[total - 1 : 0 : -1])
        if total % 2 == 0:
            either[total // 2 - 1] //= 2
        a = int(either.argmax())
        return [a + 1, total - a - 1] if either[a] > 0 else None

    def _exact(self, length: int) -> list[int] | None:
        """Up to three lengths that fill the sequence exactly, with this piece set aside."""
        gap = self.capacity - length
        if not gap:
            return []
        self.left[length] -= 1
        try:
            if self.left[gap] > 0:
                return [gap]
            if pair := self._pair(gap):
                return pair
            thirds = np.flatnonzero((self.left[:gap] > 0) & (self.pair_sums[gap:0:-1] > 0))
            for third in thirds[np.argsort(-self.left[thirds], kind="stable")].tolist():
                self.left[third] -= 1
                pair = self._pair(gap - third)
                self.left[third] += 1
                if pair:
                    return [third, *pair]
            return None
        finally:
            self.left[length] += 1

    def _best(self, length: int) -> list[int]:
        """Again and again the longest piece that still fits."""
        gap, rest, free = self.capacity - length, [], self.left.copy()
        free[length] -= 1
        while gap and len(fits := np.flatnonzero(free[: gap + 1] > 0)):
            longest = int(fits[-1])
            n = int(min(gap // longest, free[longest]))
            rest += [longest] * n
            free[longest] -= n
            gap -= n * longest
        return rest

    def places(self, length: np.ndarray, nth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the ``nth`` pieces of the given lengths."""
        starts = np.searchsorted(self.length, np.arange(self.capacity + 2))
        run = np.empty(len(length), np.int64)
        for one in np.unique(length):
            here = length == one
            a, b = starts[one], starts[one + 1]
            run[here] = a + np.searchsorted(self.first[a:b], nth[here], side="right") - 1
        within = nth - self.first[run]
        return self.sequence[run] + within // self.each[run], self.offset[run] + within % self.each[run] * length


def pack(docs: DataFrame, tokenizer_file: str, sequence_length: int = SEQUENCE_LENGTH, end_id: int = END_ID) -> DataFrame:
    """Every piece with its place: doc_id, piece, start, length, ids_crc32, sequence_id, offset."""
    pieces = written_table(tokenized_pieces(docs, tokenizer_file, sequence_length, end_id), "packing")
    by_task = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = by_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))

    counts = np.zeros(sequence_length + 1, np.int64)
    for length, n in by_task.groupBy("length").agg(F.sum("n")).collect():  # at most sequence_length rows
        counts[length] = n
    plan = Plan(counts)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nth = batch["nth"].to_numpy() + batch["before"].to_numpy()
            places = plan.places(batch["length"].to_numpy(), nth)
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], *map(pa.array, places)], schema=_schema(_PLACED))

    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "nth", "before"]
    return pieces.join(firsts, ["length", "task"]).select(*columns).mapInArrow(place, _PLACED)


def word_tokenizer_file() -> str:
    """The word tokenizer in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def run_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences."""
    return pack(spark.read.parquet(f"{data_dir}/documents.parquet"), word_tokenizer_file())
