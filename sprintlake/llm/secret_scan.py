"""Find secrets: by known forms, and by how random a string looks.

Assignments to names such as ``token``, cloud access keys and long hex strings
have fixed forms. Other strings of 20 characters or more are judged by two character Markov
models, one of random strings and one of ordinary words and identifiers: the
logarithm of the ratio of their likelihoods must exceed a limit. Both are
trained from labelled samples; by default those are the values that the fixed
forms find and the other long words of a bounded number of documents.

* A null text counts as empty and has no secrets. Repeated rows get the same result.
* Without samples of either sort both models are alike, and only fixed forms are found.
* An empty table gives an empty result; other columns of the input are ignored.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sprintlake.llm.spans import SPANS, find_spans, in_order, listed, number_of, without_overlap

KINDS = ("assign", "access", "hex", "random")
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}+"
#: What the models judge, and what ordinary samples look like.
LONG_STRING = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"
ORDINARY = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{8,}+"
#: Documents that samples are taken from.
SAMPLE_DOCUMENTS = 10_000
#: By how many e-folds a string must be likelier as a random one, in all and per character.
LEAST_RATIO = 12.0
LEAST_RATIO_PER_CHARACTER = 0.4

_CHARACTERS = 128


def known_secrets(text: Column) -> Column:
    """Spans of the fixed forms."""
    return in_order(
        find_spans(text, ASSIGN, 0, group=1, keep=lambda s: F.length(s["value"]) >= 6), find_spans(text, ACCESS, 1), find_spans(text, HEX, 2)
    )


def labelled_strings(docs: DataFrame, documents: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """``(value, random)`` from about so many documents: values of known secrets, and long words outside them."""
    share = documents / max(documents, docs.count())
    some = docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    text = F.coalesce("text", F.lit(""))
    found = some.select(known_secrets(text).alias("secrets"), find_spans(text, ORDINARY, 3).alias("words"))
    values = F.concat(
        F.transform("secrets", lambda s: F.struct(s["value"].alias("value"), F.lit(True).alias("random"))),
        F.transform(without_overlap(F.col("words"), F.col("secrets")), lambda s: F.struct(s["value"].alias("value"), F.lit(False).alias("random"))),
    )
    return found.select(F.explode(values).alias("v")).select("v.value", "v.random").distinct()


def _pairs(value: Column) -> Column:
    """Each two neighbouring characters as one number; those beyond ASCII count as one character."""
    codes = F.transform(F.filter(F.split(value, ""), lambda c: c != ""), lambda c: F.least(F.ascii(c), F.lit(_CHARACTERS - 1)))
    return F.zip_with(F.slice(codes, 1, F.greatest(F.size(codes) - 1, F.lit(0))), F.slice(codes, 2, F.size(codes)), lambda a, b: a * _CHARACTERS + b)


def train(samples: DataFrame) -> list[float]:
    """For each pair of characters the log ratio of its probabilities under the two models, from ``(value, random)``."""
    pairs = samples.filter(F.col("value").isNotNull()).select("random", F.explode(_pairs(F.col("value"))).alias("pair"))
    counts = {True: [0.0] * _CHARACTERS**2, False: [0.0] * _CHARACTERS**2}
    for random, pair, n in pairs.groupBy("random", "pair").count().collect():  # at most two rows per pair of characters
        counts[bool(random)][pair] += n
    if not any(counts[True]) or not any(counts[False]):
        return [0.0] * _CHARACTERS**2


    def log_probability(n: list[float]) -> np.ndarray:
        n = np.array(n).reshape(_CHARACTERS, _CHARACTERS)
        prior = (n.sum(axis=0) + 0.5) / (n.sum() + 0.5 * _CHARACTERS)
        return np.log((n + 10 * prior) / (n.sum(axis=1, keepdims=True) + 10))

    return (log_probability(counts[True]) - log_probability(counts[False])).round(4).ravel().tolist()


def log_ratio(value: Column, model: list[float]) -> Column:
    """How many e-folds likelier the string is as a random one than as an ordinary one."""
    table = F.split(F.lit(",".join(map(str, model))), ",").cast("array<double>")  # a constant, worked out once
    return F.aggregate(_pairs(value), F.lit(0.0), lambda total, pair: total + F.get(table, pair))


def find_secrets(docs: DataFrame, model: list[float]) -> DataFrame:
    """``(doc_id, known, spans)``: the spans of fixed forms, and all spans."""

    def looks_random(s: Column) -> Column:
        return log_ratio(s["value"], model) >= F.greatest(F.lit(LEAST_RATIO), F.length(s["value"]) * LEAST_RATIO_PER_CHARACTER)

    text = F.coalesce("text", F.lit(""))
    found = docs.select("doc_id", known_secrets(text).alias("known"), find_spans(text, LONG_STRING, 3).alias("long"))
    random = F.when(
        F.size("long") > 0, F.filter(without_overlap(F.col("long"), F.col("known")), looks_random)
    ).otherwise(F.array().cast(SPANS))
    return found.select("doc_id", "known", in_order(F.col("known"), random).alias("spans"))


def run_secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the secrets in all documents and digest where they are."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_secrets(docs, train(labelled_strings(docs)))
    return found.select(
        "doc_id",
        *[number_of(F.col("known"), i).alias(f"n_{kind}") for i, kind in enumerate(KINDS[:3])],
        F.sha2(listed(F.col("known"), KINDS), 256).alias("base_sha256"),
        listed(F.col("spans"), KINDS).alias("spans"),
    )
