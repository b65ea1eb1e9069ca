"""Language identification by multinomial naive Bayes over hashed character n-grams.

Letters are lower-cased, everything else counts as a space, and each run of
two and three characters falls into one of a fixed number of buckets. Training
counts buckets per language on a bounded number of labelled rows; scoring adds
up the log probabilities of every n-gram of the whole text. The matrix sent to
the tasks has one row per language and one column per bucket, whatever the
size of the corpus.

* ``und`` is predicted, with score 0, where a text is null or has no letter, and everywhere if no row is labelled.
* Equally likely languages: the first in alphabetical order. Repeated rows get the same prediction.
* An empty table gives an empty result; other columns of the input are ignored.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNKNOWN = "und"
BUCKETS = 1 << 16
SIZES = (2, 3)
#: At most about so many labelled rows of each language are learned from, picked by a hash of their id.
ROWS_PER_LANGUAGE = 5_000
#: Characters handled at a time; longer texts are taken in pieces.
PIECE = 1 << 19

_SPACE = 32


@cache
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or a space if it is no letter."""
    table = np.full(sys.maxunicode + 1, _SPACE, np.uint32)
    for c in range(sys.maxunicode + 1):
        if (s := chr(c)).isalpha():
            low = s.lower()
            table[c] = ord(low) if len(low) == 1 else c
    return table


def _pieces(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The texts' letters piled up to about ``PIECE`` characters: text numbers, where each starts, and the letters.

    Every piece ends in as many spaces or following characters as the longest n-gram looks ahead.
    """
    ahead = max(SIZES) - 1
    owner, starts, parts, size = [], [], [], 0
    for i, text in enumerate(texts):
        for at in range(0, len(text or ""), PIECE):
            part = text[at : at + PIECE + ahead]
            own = min(PIECE, len(text) - at)
            part += " " * (own + ahead - len(part))
            owner.append(i)
            starts.append(size)
            parts.append(part)
            size += len(part)
            if size >= PIECE:
                yield _piled(owner, starts, parts)
                owner, starts, parts, size = [], [], [], 0
    if parts:
        yield _piled(owner, starts, parts)


def _piled(owner: list[int], starts: list[int], parts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    points = np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), "<u4")
    return np.array(owner), np.array(starts), _letters()[points]


def _buckets(letters: np.ndarray) -> Iterator[np.ndarray]:
    """The bucket of the n-gram that starts at each character, for each size."""
    value = letters * np.uint32(0x9E3779B1)
    for k in range(1, max(SIZES)):
        value = (value[:-1] ^ (value[:-1] >> np.uint32(15))) * np.uint32(0x85EBCA6B) + letters[k:]
        if k + 1 in SIZES:
            yield (value * np.uint32(0xC2B2AE35)) >> np.uint32(32 - BUCKETS.bit_length() + 1)


def _own_grams(starts: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """Which characters begin an n-gram: not the look-ahead at the end of a piece, and no run of spaces."""
    own = np.ones(len(letters), bool)
    for k in range(1, max(SIZES)):
        own[np.r_[starts[1:], len(letters)] - k] = False
    return own & ((letters != _SPACE) | np.r_[letters[1:] != _SPACE, False])


def train(labelled: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE) -> tuple[list[str], np.ndarray]:
    """Languages and their log probabilities by bucket, from ``(doc_id, text, lang)``; rows without a language are left out."""
    labelled = labelled.filter(F.col("lang").isNotNull())
    sizes = dict(labelled.groupBy("lang").count().collect())  # one row per language
    if not sizes:
        return [], np.zeros((0, BUCKETS), np.float32)
    languages = sorted(sizes)
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, rows_per_language / sizes[lang]))])
    picked = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.element_at(share, F.col("lang")) * 1_000_000

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), BUCKETS), np.int64)
        number = {lang: i for i, lang in enumerate(languages)}
        for batch in batches:
            langs = np.array([number[x] for x in batch["lang"].to_pylist()])
            for owner, starts, letters in _pieces(batch["text"].to_pylist()):
                by = np.repeat(langs[owner], np.diff(np.r_[starts, len(letters)]))
                own = _own_grams(starts, letters)
                for grams in _buckets(letters):
                    here = own[: len(grams)]
                    counts += np.bincount(by[: len(grams)][here] * BUCKETS + grams[here], minlength=counts.size).reshape(counts.shape)
        lang, bucket = counts.nonzero()
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (lang, bucket, counts[lang, bucket])], ["lang", "bucket", "n"])

    found = labelled.filter(picked).select("text", "lang").mapInArrow(count, "lang long, bucket long, n long")
    counts = np.full((len(languages), BUCKETS), 0.1)
    rows = found.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()  # at most languages x BUCKETS rows
    counts[rows["lang"], rows["bucket"]] += rows["n"]
    return languages, np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)


def identify(docs: DataFrame, languages: list[str], log_probability: np.ndarray) -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every row; the score is the language's posterior probability."""
    shared = docs.sparkSession.sparkContext.broadcast(log_probability)
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double"

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in batches:
            total = np.zeros((len(languages), batch.num_rows))
            letters_in = np.zeros(batch.num_rows)
            for owner, starts, letters in _pieces(batch["text"].to_pylist()):
                own = _own_grams(starts, letters)
                letters_in += np.bincount(owner, np.add.reduceat(letters != _SPACE, starts, dtype=np.int64), batch.num_rows)
                for grams in _buckets(letters):
                    here = own[: len(grams)]
                    for lang, by_bucket in enumerate(table):
                        found = np.zeros(len(letters), np.float32)
                        found[: len(grams)] = by_bucket[grams] * here
                        total[lang] += np.bincount(owner, np.add.reduceat(found, starts, dtype=np.float64), batch.num_rows)
            known = (letters_in > 0) & (len(languages) > 0)
            best = total.argmax(axis=0) if languages else np.zeros(batch.num_rows, np.int64)
            sure = 1 / np.exp(total - total.max(axis=0)).sum(axis=0) if languages else np.zeros(batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([languages[b] if k else UNKNOWN for b, k in zip(best, known)], pa.string()),
                 pa.array(np.where(known, sure, 0.0))],
                ["doc_id", "lang_pred", "score"],
            )

    return docs.select("doc_id", "text").mapInArrow(score, schema)


def held_out(doc_id: Column | str) -> Column:
    """Whether a document is kept from training, by a checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def run_language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, having learned from three quarters of the labelled ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    model = train(docs.filter(~F.coalesce(held_out("doc_id"), F.lit(False))))
    return identify(docs, *model).select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")
