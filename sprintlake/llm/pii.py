"""Find and remove personal data, and the words that give it away.

E-mail addresses, network addresses, payment cards and phone numbers have fixed
forms. A word can disclose one of them even when it is removed: a name that
only occurs in documents with the same address. How much a word discloses is measured over
the whole corpus, as the information that it gives on the entity relative to
all there is to know about it:

    log(p(entity | word) / p(entity)) / -log(p(entity))

1 means that the word only occurs with the entity, 0 that it says nothing.
Words beyond a limit are removed, too, in the documents that hold the entity.

A word counts as evidence if it stands near the entity in three different
surroundings, or anywhere in documents with it, of which three differ around the
entity or around the word. So copies of a document don't turn its words into
evidence, nor do they hide them: how much a word gives away is worked out from
numbers of documents alone.

* Words of two or three letters count as disclosing only where they start with a capital or have no case; single letters never do.
* In scripts without spaces, a name counts only where spaces or punctuation set it apart.
* A null text counts as empty. Repeated rows get the same result.
* An empty table gives an empty result; other columns of the input are ignored, or kept as they are by ``sanitised``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sprintlake.llm.spans import SPANS, find_spans, in_order, listed, number_of, replaced, without_overlap
from sprintlake.sources.workspace import written_table

KINDS = ("email", "ip", "card", "phone", "term")
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){13,18}+(?![\x20-]?[0-9])"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

#: Characters on either side of an entity that count as its surroundings.
NEAR = 80
#: Words on either side of a word that count as its surroundings.
WORDS_NEAR = 5
#: In how many different surroundings a word must occur with an entity, and what share of it a word may disclose.
LEAST_SURROUNDINGS = 3
MOST_DISCLOSED = 0.9

_BETWEEN_WORDS = r"[^\p{L}\p{N}]+"
_SHORT_NAME = r"^[\p{Lu}\p{Lt}\p{Lo}]"


def _digits(s: Column) -> Column:
    return F.regexp_replace(s["found"], "[^0-9]", "")


def _passes_luhn(s: Column) -> Column:
    digits = F.filter(F.split(F.reverse(_digits(s)), ""), lambda d: d != "")
    doubled = F.transform(digits, lambda d, i: d.cast("int") * (1 + i % 2))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + F.when(d > 9, d - 9).otherwise(d)) % 10 == 0


def known_forms(text: Column) -> Column:
    """Spans of the fixed forms."""
    return in_order(
        find_spans(text, EMAIL, 0),
        find_spans(text, IP, 1, keep=lambda s: F.forall(F.split(s["found"], r"\."), lambda part: part.cast("double") <= 255)),
        find_spans(text, CARD, 2, keep=_passes_luhn),
        find_spans(text, PHONE, 3, keep=lambda s: F.length(_digits(s)).between(10, 15)),
    )


def _all_words(text: Column) -> Column:
    """The words that can be names, in lower case."""
    can_be_name = lambda w: (F.length(w) > 3) | ((F.length(w) > 1) & w.rlike(_SHORT_NAME))
    return F.transform(F.filter(F.split(text, _BETWEEN_WORDS), can_be_name), F.lower)


def _words(text: Column) -> Column:
    return F.array_distinct(_all_words(text))


def _words_in_place(text: Column) -> Column:
    """Each word with a hash of the words around it."""
    def around(words: Column) -> Column:
        near = lambda i: F.slice(words, F.greatest(i - WORDS_NEAR, F.lit(0)) + 1, 2 * WORDS_NEAR + 1)
        return F.transform(words, lambda word, i: F.struct(word.alias("word"), F.xxhash64(near(i)).alias("around")))

    return F.transform(F.array(_all_words(text)), around)[0]


def _surroundings(text: Column, s: Column) -> Column:
    """The whole words on either side of a span."""
    before = text.substr(F.greatest(s["start"] - NEAR, F.lit(0)) + 1, F.least(s["start"], F.lit(NEAR)))
    after = text.substr(s["end"] + 1, F.lit(NEAR))
    cut = s["start"] > NEAR
    before = F.when(cut, F.regexp_replace(before, r"^[\p{L}\p{N}]+", "")).otherwise(before)
    after = F.when(F.length(after) == NEAR, F.regexp_replace(after, r"[\p{L}\p{N}]++$", "")).otherwise(after)
    return _words(F.concat_ws(" ", before, after))


def disclosing_words(docs: DataFrame) -> DataFrame:
    """``(doc_id, words)``: for documents with personal data, the words in them that disclose too much of it."""
    text = F.coalesce("text", F.lit(""))
    found = docs.select("doc_id", text.alias("text"), known_forms(text).alias("known")).filter(F.size("known") > 0)
    near = F.transform("known", lambda s: F.struct(s["found"].alias("entity"), F.array_sort(_surroundings(F.col("text"), s)).alias("near")))
    found = written_table(found.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text", near.alias("entities")), "pii")
    entities = found.select("row", "doc_id", F.xxhash64("text").alias("text_hash"), F.explode("entities").alias("e")).select("*", "e.*").drop("e")

    # Only entities that recur in different texts or surroundings can have evidence, and these are few.
    often = entities.groupBy("entity").agg(
        F.count_distinct("row").alias("holding"), F.count_distinct("text_hash").alias("texts"), F.count_distinct("near").alias("places"),
    )
    often = written_table(often.filter(F.greatest("texts", "places") >= LEAST_SURROUNDINGS).select("entity", "holding"), "pii")
    held = entities.join(often, "entity").groupBy("row", "doc_id", "entity", "holding").agg(F.min(F.xxhash64("near")).alias("near"))
    held = written_table(held, "pii")

    different = entities.join(often, "entity", "left_semi").select("entity", "near").distinct()
    together = different.select("entity", F.explode("near").alias("word")).groupBy("entity", "word").agg(F.count(F.lit(1)).alias("together"))
    together = together.filter(F.col("together") >= LEAST_SURROUNDINGS)

    anywhere = F.array_distinct(F.filter(F.split(F.lower("text"), _BETWEEN_WORDS), lambda w: F.length(w) > 1))
    with_word = docs.select(F.explode(anywhere).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("documents"))
    # A word in more documents than this can't disclose the entity, even if all that hold the entity have it.
    total = F.lit(float(max(2, docs.count())))
    most = lambda holding: F.col(holding) * F.pow(total / F.col(holding), F.lit(1 - MOST_DISCLOSED))
    holders = held.groupBy("row").agg(F.max("holding").alias("largest"))
    words = found.join(holders, "row").select("row", "largest", F.explode(_words_in_place(F.col("text"))).alias("w")).select("row", "largest", "w.*")
    words = words.groupBy("row", "word", "largest").agg(F.min("around").alias("around")).join(with_word, "word")
    words = written_table(words.filter(F.col("documents") <= most("largest")).drop("largest"), "pii")

    # Words in one or two documents need evidence near the entity, so they are not paired with every entity of these.
    seldom = F.col("documents") < LEAST_SURROUNDINGS
    beside = words.filter(seldom).join(together.select("entity", "word"), "word").join(held, ["entity", "row"])
    pairs = held.join(words.filter(~seldom), "row").unionByName(beside)
    both = pairs.filter(F.col("documents") <= most("holding")).groupBy("entity", "word", "holding", "documents").agg(
        F.count_distinct("row").alias("both"), F.count_distinct("near").alias("nears"), F.count_distinct("around").alias("arounds"),
    )
    evidence = F.col("together").isNotNull() | ((F.col("both") >= LEAST_SURROUNDINGS) & (F.greatest("nears", "arounds") >= LEAST_SURROUNDINGS))
    known = -F.log(F.col("holding") / total)
    given = F.log(F.col("both") / F.col("documents")) + known
    telling = both.join(together, ["entity", "word"], "left").filter(evidence & (known > 0) & (given > MOST_DISCLOSED * known))
    telling = written_table(telling.select("entity", "word"), "pii")
    return held.select("doc_id", "entity").distinct().join(telling, "entity").groupBy("doc_id").agg(F.collect_set("word").alias("words"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """The documents with ``known``, the spans of fixed forms, and ``spans``, which also has disclosing words."""
    words = written_table(disclosing_words(docs).select(F.col("doc_id").alias("_id"), "words"), "pii")
    pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.array_join("words", "|"), F.lit(r")(?![\p{L}\p{N}])"))
    text = F.coalesce("text", F.lit(""))
    found = docs.join(words, F.col("doc_id") == F.col("_id"), "left").withColumn("known", known_forms(text))
    more = F.when(F.col("words").isNull(), F.array().cast(SPANS)).otherwise(without_overlap(find_spans(text, pattern, 4), F.col("known")))
    return found.withColumn("spans", in_order(F.col("known"), more)).drop("_id", "words")


def sanitised(docs: DataFrame) -> DataFrame:
    """The documents with personal data and disclosing words replaced by their kind in brackets."""
    rows = docs.select("doc_id", "text", F.struct(*docs.columns).alias("row"))
    text = replaced(F.col("text"), F.col("spans"), KINDS).alias("text")
    return find_personal_data(rows).select(*[text if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def run_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the personal data in all documents and digest where it is."""
    found = find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    return found.select(
        "doc_id",
        *[number_of(F.col("known"), i).alias(f"n_{kind}") for i, kind in enumerate(KINDS[:4])],
        F.sha2(listed(F.col("known"), KINDS), 256).alias("base_sha256"),
        listed(F.col("spans"), KINDS).alias("spans"),
    )
