"""Personal data against the plain patterns, and words that disclose it. All personal data is made up for the tests."""

from __future__ import annotations

import hashlib
import re

import pytest

from sprintlake.llm.pii import find_personal_data, run_pii, sanitised

KINDS = ("email", "ip", "card", "phone")


def _luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def _spans(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(float(p) <= 255 for p in m[0].split("."))]
    found += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 14 <= len(digits(m)) <= 19 and _luhn(digits(m))]
    found += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 10 <= len(digits(m)) <= 15]
    return sorted(found)


@pytest.mark.parametrize("size", ["odd", "sf0.01"])
def test_fixed_forms_match_the_patterns(spark, data_root, size):
    folder = f"{data_root}/{size}"
    texts = dict(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect())
    rows = run_pii(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        spans = _spans(texts[r["doc_id"]] or "")
        listed = ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans)
        assert list(r)[1:6] == [sum(k == i for _, k, _ in spans) for i in range(4)] + [hashlib.sha256(listed.encode()).hexdigest()]
    assert sum("term" in r["spans"] for r in rows) < 0.01 * len(rows)


def test_odd_texts(spark):
    texts = [None, "", "😀 a@b.cc_x@d.ee a@b @c.d", "1.2.3.4.5.6.7.8 256.1.1.1 01.002.3.4", "4111 1111-1111 1111 4111111111111111 2", "4111  1111 1111 1111",
             "x4111-1111-1111-1111.", "+1 (555) 010-9999 +12 +1234567890123456 +44 20 7946 0958-", "9" * 50_000, "1 " * 50_000, "a" * 50_000 + "@b", "a@b" + ".c" * 50_000,
             "+1" + " " * 50_000 + "2", "1." * 50_000, "a@b.c " * 500, "0" * 14, "7-0 0-0" * 3]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as entity", "2 as value")
    for r in find_personal_data(docs).collect():
        assert [(s["start"], s["kind"], s["end"]) for s in r["known"]] == _spans(texts[r["doc_id"]] or ""), r["doc_id"]
    assert find_personal_data(docs.limit(0)).collect() == [] == sanitised(docs.limit(0)).collect()


def test_words_that_disclose_an_entity_are_removed_with_it(spark):
    with_name = [f"the {w} message from Zoltan arrived via z.k@example.org and was {w[::-1]} today" for w in ("first", "second", "third", "fourth")]
    others = [f"another message number {i} arrived today and was read from the web via a link" for i in range(60)]
    copies = ["one Copycat writes as c@example.org every day"] * 20
    texts = [*with_name, *others, *copies, "Zoltan is also a name", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'kept' as words", "text as known")
    rows = {r["doc_id"]: r for r in sanitised(docs).collect()}
    assert rows[0]["text"] == "the first message from [TERM] arrived via [EMAIL] and was tsrif today"
    assert rows[70]["text"] == "one Copycat writes as [EMAIL] every day"
    assert all(rows[i]["text"] == texts[i] for i in (10, 84, 85)) and rows[0]["words"] == "kept" and rows[0]["known"] == texts[0]


def test_copies_do_not_hide_disclosing_words(spark):
    # Invented names and addresses; each of the four texts occurs 25 times.
    with_name = [f"the {w} message from Zoltan arrived via z.k@example.org and was {w[::-1]} today" for w in ("first", "second", "third", "fourth")]
    texts = [*with_name * 25, *[f"another message number {i} from the web arrived today" for i in range(2000)]]
    rows = dict(sanitised(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect())
    assert all(rows[i] == with_name[i % 4].replace("Zoltan", "[TERM]").replace("z.k@example.org", "[EMAIL]") for i in range(100))


def test_names_far_from_the_address_are_removed(spark):
    # Invented letters with the name in the greeting and the address in the signature.
    letters = [f"Dear Zoltan, {' '.join(f'about {w} today' for _ in range(20))}. Kind regards, z.k@example.org" for w in ("rain", "snow", "wind", "hail")]
    others = [f"Dear reader, kind regards about rain, snow, wind and hail today, number {i}" for i in range(200)]
    rows = dict(sanitised(spark.createDataFrame(list(enumerate([*letters, *others])), "doc_id long, text string")).collect())
    assert all(rows[i] == letter.replace("Zoltan", "[TERM]").replace("z.k@example.org", "[EMAIL]") for i, letter in enumerate(letters))


def test_short_names_are_removed_and_short_words_stay(spark):
    # Invented messages; "per" stands beside the address only, but is never written like a name.
    with_names = [f"the {w} message from Kim and \u738b\u82b3 arrived per k.w@example.org and was {w[::-1]} today" for w in ("first", "second", "third", "fourth")]
    others = [f"The message and another number {i} arrived from the web today and was read" for i in range(200)]
    rows = dict(sanitised(spark.createDataFrame(list(enumerate([*with_names, *others])), "doc_id long, text string")).collect())
    assert rows[0] == "the first message from [TERM] and [TERM] arrived per [EMAIL] and was tsrif today"
    assert all(rows[i + 4] == text for i, text in enumerate(others))


def test_log_of_many_recurring_addresses(spark):
    # Three invented logs share 2,000 network addresses and have 4,000 words of their own each.
    addresses = " ".join(f"10.{i // 250}.{i % 250}.7" for i in range(2_000))
    logs = [f"{addresses} " + " ".join(f"{name}{i}" for i in range(4_000)) for name in ("north", "south", "west")]
    docs = spark.createDataFrame([*enumerate(logs), (3, "another text")], "doc_id long, text string")
    assert [len(r["known"]) for r in find_personal_data(docs).orderBy("doc_id").select("known").collect()] == [2_000] * 3 + [0]
