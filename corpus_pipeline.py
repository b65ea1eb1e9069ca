"""Prepare a document table for training: identify languages, drop repeats, remove personal data and pack.

Each stage is a function of (spark, docs, folder) that works on all documents
which the stage before it kept. Every result is written as Parquet and read
again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprintlake.llm import language_id, line_dedup, near_dedup, packing, pii
from sprintlake.sources.workspace import written_table


def keep_identified_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents whose language is recognised; texts without letters go. ``lang`` gets the language where it is null.

    Documents without an id can't be told apart and stay.
    Without a single labelled document there is nothing to recognise, and every text that has a letter stays.
    """
    languages, model = language_id.train(docs)
    if not languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = language_id.identify(docs, languages, model).filter(F.col("lang_pred") != language_id.UNKNOWN)
    found = written_table(found.select(F.col("doc_id").alias("id"), "lang_pred").distinct(), "pipeline")
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id")).join(found, "id")
    lang = F.coalesce("row.lang", "lang_pred").alias("lang")
    identified = rows.select(*[lang if c == "lang" else F.col("row")[c].alias(c) for c in docs.columns])
    return identified.unionByName(docs.filter("doc_id is null"))


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out lines and passages that an earlier document has; documents of which nothing else is left go."""
    found = line_dedup.drop_recurring_lines(docs)
    changed = F.col("n_dropped") + F.col("n_cut") > 0
    n_chars = F.when(changed, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType).alias("n_chars")
    stay = ~changed | F.col("text").rlike(r"[^\x20\x09-\x0D]")
    return found.filter(stay).select(*[n_chars if c == "n_chars" else F.col(c) for c in docs.columns])


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares most of its five-word shingles, and all documents without an id.

    Rows with the same id are one document and stay or go together.
    """
    kept = near_dedup.near_duplicates(docs).filter("kept").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns).unionByName(docs.filter("doc_id is null"))


def remove_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data, and words that disclose it, by their kind."""
    clean = pii.sanitised(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and place them in training sequences."""
    return packing.pack(docs, packing.word_tokenizer_file())


STAGES = [
    ("language ID", keep_identified_languages),
    ("line dedup", drop_recurring_lines),
    ("near dedup", keep_one_of_near_duplicates),
    ("personal data", remove_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return where each piece of them is packed."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written_table(stage(spark, docs, data_dir), f"pipeline/{name.replace(' ', '_')}")
    return docs
