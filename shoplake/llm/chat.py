"""Format conversations for training: one text per conversation, with a loss mask.

Every turn becomes ``<|start|>role<|message|>content<|end|>``. Its content is a list of typed parts:
text is copied, an image, audio clip or document leaves a placeholder such as ``<|image|>``, whose
reference and number of model tokens are recorded in order. Control strings inside texts and roles,
of this template or other common ones, get a backslash after their first character, one more than
they had; taking one away restores the text exactly.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINED_ROLE = "assistant"
#: Strings that templates use as control tokens; "<|" begins all of this module's own.
CONTROL_STRINGS = ("<|", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<start_of_turn>", "<end_of_turn>")
#: A control string's first character and what follows it.
_FIRST = "[" + "".join(sorted({re.escape(c[0]) for c in CONTROL_STRINGS})) + "]"
_REST = "(?=" + "|".join(re.escape(c[1:]) for c in CONTROL_STRINGS) + ")"
#: The type of `parts`; `text` counts for the kind text, `ref` and `tokens` for the others.
PARTS_TYPE = "array<struct<kind:string,text:string,ref:string,tokens:int>>"


def escape(text: Column) -> Column:
    """Make control strings harmless; `unescape` is the exact inverse."""
    return F.regexp_replace(text, rf"({_FIRST}\\*){_REST}", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"({_FIRST}\\*)\\{_REST}", "$1")


def _visit(part: Column) -> Column:
    """One part as (is_text, text), with its placeholder as the text of other kinds."""
    is_text = F.coalesce(part["kind"], F.lit("text")) == "text"
    name = F.regexp_replace(F.regexp_replace(part["kind"], "[^A-Za-z0-9_]", "_"), "^(start|message|end)$", "$1_")
    text = F.when(is_text, F.coalesce(part["text"], F.lit(""))).otherwise(F.concat(F.lit("<|"), name, F.lit("|>")))
    return F.struct(is_text.alias("is_text"), text.alias("text"))


def _join_texts(parts: Column) -> Column:
    """Neighbouring texts become one, so that no control string can arise where two of them meet."""

    def add(done: Column, part: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        joined = F.struct(F.lit(True).alias("is_text"), F.concat(last["text"], part["text"]).alias("text"))
        together = F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined))
        return F.when(last["is_text"] & part["is_text"], together).otherwise(F.concat(done, F.array(part)))

    return F.aggregate(parts, F.array().cast("array<struct<is_text:boolean,text:string>>"), add)


def _segment(part: Column, trained: Column) -> Column:
    """(text, loss) of a visited part: only text of the trained role counts for the loss."""
    text = F.when(part["is_text"], escape(part["text"])).otherwise(part["text"])
    return F.struct(text.alias("text"), (part["is_text"] & trained).alias("loss"))


def format_chats(rows: DataFrame) -> DataFrame:
    """One row per conv_id with the columns

    - n_turns
    - text: the formatted conversation
    - segments: the same text in order as array<struct<text, loss>>, loss marking what is trained on
    - attachments: array<struct<turn, kind, ref, tokens>> in the order of their placeholders
    - attachment_tokens: the number of model tokens that the placeholders stand for.

    `rows` has conv_id, turn, role and parts (PARTS_TYPE). Turns come in the order of `turn`, NULL
    first, ties by role and content; repeated rows are repeated turns. A NULL role or text is empty,
    a NULL or empty list of parts an empty message, and a NULL conv_id a conversation of its own.
    Texts that follow each other in a message are one segment. A
    conversation is one text, so it is put together in one task.
    """
    role = F.coalesce("role", F.lit(""))
    mark = lambda *pieces: F.array(F.struct(F.concat(*pieces).alias("text"), F.lit(False).alias("loss")))
    parts = F.coalesce(F.col("parts"), F.array().cast(PARTS_TYPE))
    content = F.transform(_join_texts(F.transform(parts, _visit)), lambda p: _segment(p, role == TRAINED_ROLE))
    segments = F.concat(mark(F.lit("<|start|>"), escape(role), F.lit("<|message|>")), content, mark(F.lit("<|end|>")))
    others = F.filter(parts, lambda p: p["kind"] != "text")
    attached = F.transform(others, lambda p: F.struct(F.col("turn"), p["kind"].alias("kind"), p["ref"].alias("ref"), F.coalesce(p["tokens"], F.lit(0)).alias("tokens")))
    turns = rows.select("conv_id", F.struct("turn", role.alias("role"), segments.alias("segments"), attached.alias("attached")).alias("turn"))
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    flat = chats.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.flatten("turns.segments").alias("segments"), F.flatten("turns.attached").alias("attachments"),
    )
    tokens = F.aggregate("attachments", F.lit(0).cast("long"), lambda total, a: total + a["tokens"])
    return flat.select("conv_id", "n_turns", F.array_join("segments.text", "").alias("text"), "segments", "attachments", tokens.alias("attachment_tokens"))


def read_turns(text: Column) -> Column:
    """The turns of a formatted conversation as array<struct<role, text>>, unescaped."""
    turns = F.filter(F.split(text, r"<\|start\|>"), lambda t: t != "")
    pieces = F.transform(turns, lambda t: F.split(t, r"<\|(?:message|end)\|>"))
    return F.transform(pieces, lambda p: F.struct(unescape(p[0]).alias("role"), unescape(p[1]).alias("text")))


def text_chats(conversations: DataFrame) -> DataFrame:
    """`format_chats` of rows whose content is one plain `text`."""
    part = F.struct(F.lit("text").alias("kind"), F.col("text"), F.lit(None).cast("string").alias("ref"), F.lit(0).alias("tokens"))
    return format_chats(conversations.select("conv_id", "turn", "role", F.array(part).cast(PARTS_TYPE).alias("parts")))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Digests of all turns and of all trained text, both read back from the formatted chats."""
    chats = text_chats(conversations).withColumn("turns", read_turns(F.col("text")))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = unescape_each(F.filter("segments", lambda s: s["loss"]))
    return chats.withColumn("trained", trained).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
    )


def unescape_each(segments: Column) -> Column:
    """The segments' texts, each unescaped, joined."""
    return F.array_join(F.transform(segments, lambda s: unescape(s["text"])), "")
