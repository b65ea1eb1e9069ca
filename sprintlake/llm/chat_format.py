"""Format chat conversations as training text that can be read back without loss.

A turn's content is a list of typed parts. A visitor flattens them in order:
text is written out, an image, audio clip or document becomes a placeholder,
and its reference and the number of tokens it will expand to are recorded.

    <|turn|>role<|says|>content<|end|>

Control strings inside roles and texts, both these and the ones that other
chat templates use, get a backslash after their first character; one that has
backslashes there already gets one more, so every text can be restored.

* A null role, text or part list counts as empty; unknown kinds of part get a placeholder too.
* Turns come in the order of ``turn`` (null first), equal ones in the order of role and content. Repeated rows stay.
* A formatted conversation is one row, so it must fit in one. Other columns of the input are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# What starts a control string, cut after its first character: own markers, sequence ends and instruction marks.
_MARKED = r"([<\[])(\\*)(?=\||/?s>|/?INST\])"
_ESCAPED = r"([<\[])\\(\\*)(?=\||/?s>|/?INST\])"
TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"

PARTS_TYPE = "array<struct<kind:string,text:string,reference:string,size:double>>"

# Tokens that one unit of a part's size expands to: pixels of an image, seconds of audio, pages of a document.
TOKENS_PER_UNIT = {"image": 1 / 784, "audio": 25.0, "document": 256.0}


def escape(text: Column) -> Column:
    """The text with its control strings disarmed."""
    return F.regexp_replace(text, _MARKED, r"$1$2\\")


def unescape(text: Column) -> Column:
    """The inverse of ``escape``."""
    return F.regexp_replace(text, _ESCAPED, "$1$2")


def text_parts(text: Column | str) -> Column:
    """A part list that holds one text."""
    part = F.struct(
        F.lit("text").alias("kind"), F.coalesce(text, F.lit("")).alias("text"),
        F.lit(None).cast("string").alias("reference"), F.lit(None).cast("double").alias("size"),
    )
    return F.array(part)


def _visit(part: Column) -> Column:
    kind = F.coalesce(part["kind"], F.lit("unknown"))
    return F.when(kind == "text", escape(F.coalesce(part["text"], F.lit("")))).otherwise(
        F.concat(F.lit("<|part:"), escape(kind), F.lit("|>"))
    )


def _attachment(part: Column, tokens_per_unit: dict[str, float]) -> Column:
    rate = F.lit(0.0)
    for kind, tokens in tokens_per_unit.items():
        rate = F.when(part["kind"] == kind, F.lit(tokens)).otherwise(rate)
    tokens = F.ceil(F.coalesce(part["size"], F.lit(0.0)) * rate)
    return F.struct(part["kind"].alias("kind"), part["reference"].alias("reference"), tokens.alias("tokens"))


def format_conversations(turns: DataFrame, tokens_per_unit: dict[str, float] = TOKENS_PER_UNIT) -> DataFrame:
    """One row per conversation from ``(conv_id, turn, role, parts)``.

    Columns: conv_id, formatted, loss_spans (start and length, in code points,
    of what the assistant says), attachments (kind, reference and expanded
    tokens in the order of their placeholders).
    """
    parts = F.coalesce("parts", F.array().cast(PARTS_TYPE))
    role = F.coalesce("role", F.lit(""))
    head = F.concat(F.lit(TURN), escape(role), F.lit(SAYS))
    turn = F.struct(
        F.col("turn"),
        role.alias("role"),
        F.array_join(F.transform(parts, _visit), "").alias("content"),
        F.length(head).alias("head"),
        F.transform(
            F.filter(parts, lambda p: ~p["kind"].eqNullSafe(F.lit("text"))), lambda p: _attachment(p, tokens_per_unit)
        ).alias("attachments"),
    )
    whole = turns.select("conv_id", turn.alias("t")).groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    text = F.transform(
        "t", lambda t: F.concat(F.lit(TURN), escape(t["role"]), F.lit(SAYS), t["content"], F.lit(END))
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def step(done: Column, t: Column) -> Column:
        said = F.length(t["content"])
        span = F.struct((done["at"] + t["head"]).alias("start"), said.alias("length"))
        return F.struct(
            (done["at"] + t["head"] + said + F.lit(len(END))).alias("at"),
            F.when(t["role"] == "assistant", F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"),
        )

    return whole.select(
        "conv_id",
        F.array_join(text, "").alias("formatted"),
        F.aggregate("t", start, step, lambda done: done["spans"]).alias("loss_spans"),
        F.flatten(F.transform("t", lambda t: t["attachments"])).alias("attachments"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of role and text, with placeholders left in place."""
    turns = F.filter(F.split(formatted, r"<\|turn\|>"), lambda t: t != "")

    def turn(t: Column) -> Column:
        said = F.split(F.regexp_replace(t, r"<\|end\|>$", ""), r"<\|says\|>", 2)
        return F.struct(unescape(said[0]).alias("role"), unescape(said[1]).alias("text"))

    return F.transform(turns, turn)


def read_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Everything under the loss mask, unescaped and joined without separators."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(formatted.substr(s["start"] + 1, s["length"]))), "")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format ``(conv_id, turn, role, text)`` rows and digest what can be read back from the result.

    Columns: conv_id, n_turns, turns_sha256 (role, newline, text, newline of
    each turn), loss_chars, loss_sha256, formatted_chars.
    """
    formatted = format_conversations(conversations.select("conv_id", "turn", "role", text_parts(F.col("text")).alias("parts")))
    back = formatted.select(
        "conv_id",
        read_turns(F.col("formatted")).alias("turns"),
        read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
