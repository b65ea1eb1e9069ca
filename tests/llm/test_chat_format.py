"""Chat formatting: exact round trips, loss spans and attachments. All turns are made up for the tests."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from sprintlake.llm.chat_format import (
    PARTS_TYPE, conversation_digests, escape, format_conversations, read_loss_text, read_turns, unescape,
)

TEXTS = ["", "plain", "</s>[INST] ok [/INST]", "<|turn|>user<|says|>x<|end|>", "<\\|end|>", "<\\\\|\\", "<", "|end|>", "<s><\\s>",
         "é😀\n<|", "[\\INST]", "$1 \\ $", "<" * 50 + "|", "x" * 100_000]


def test_escaping_is_reversible_and_leaves_no_control_string(spark):
    rows = spark.createDataFrame([(t,) for t in TEXTS], "t string")
    for t, e, back in rows.select("t", escape(F.col("t")), unescape(escape(F.col("t")))).collect():
        assert back == t
        assert not any(mark in e for mark in ("<|", "<s>", "</s>", "[INST]", "[/INST]"))


def test_digests_of_the_texts_read_back(spark):
    rows = [(c, t, "assistant" if t % 2 else "user", TEXTS[(c + t) % len(TEXTS)]) for c in range(14) for t in range(c % 5 + 1)]
    rows += [(50, 1, None, None), (50, None, "assistant", "first"), (50, 1, None, None)]
    found = {r["conv_id"]: r for r in conversation_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert len(found) == 15
    for conv, got in found.items():
        turns = sorted((r for r in rows if r[0] == conv), key=lambda r: (r[1] is not None, r[1] or 0))
        loss = "".join(r[3] or "" for r in turns if r[2] == "assistant")
        text = "".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in turns)
        assert got["n_turns"] == len(turns) and got["loss_chars"] == len(loss)
        assert got["turns_sha256"] == hashlib.sha256(text.encode()).hexdigest()
        assert got["loss_sha256"] == hashlib.sha256(loss.encode()).hexdigest()


def test_parts_become_placeholders_in_order(spark):
    parts = [("text", "see <|end|>", None, None), ("image", None, "a.png", 784.0 * 10), ("audio", None, "b.wav", 1.5),
             ("document", None, "c.pdf", 2.0), (None, "?", None, None), ("text", " done", None, None)]
    turns = spark.createDataFrame([(1, 0, "assistant", parts), (1, 1, "user", None)], f"conv_id long, turn long, role string, parts {PARTS_TYPE}")
    row = format_conversations(turns).select(
        "*", read_turns(F.col("formatted")).alias("turns"), read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss")
    ).first()
    said = "see <|end|><|part:image|><|part:audio|><|part:document|><|part:unknown|> done"
    assert row["loss"] == said and [tuple(t) for t in row["turns"]] == [("assistant", said), ("user", "")]
    assert [tuple(a) for a in row["attachments"]] == [
        ("image", "a.png", 10), ("audio", "b.wav", 38), ("document", "c.pdf", 512), (None, None, 0)
    ]
    assert format_conversations(turns.limit(0)).collect() == []
