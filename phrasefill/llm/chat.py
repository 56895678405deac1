"""Formatting conversations of typed content parts for training.

A turn's content is an ordered list of parts: text, or an image, audio clip or
document that is kept elsewhere. Text goes into the output with its control
strings escaped; any other part becomes a placeholder at its place, and its
reference and token count go into the list of attachments. A turn reads

    <|turn|>role
    content<|end|>

Escaping puts a backslash inside every control string and doubles every
backslash, so it can be undone and no text can end a turn or start one.

Defined cases: null content, parts, text or roles are empty; an unknown type of
part is an attachment. Turns come in order of ``turn`` (null first), then role
and content, so repeated turns stay and runs agree. Extra columns are ignored.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, END = "<|turn|>", "<|end|>"
# Strings that chat templates treat as control: openings of <|...|> marks and
# the marks of instruction templates. No end of one is the start of another.
CONTROL = ("<|", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
PART = "struct<type:string,text:string,ref:string,n_tokens:int>"


def escape(text: Column) -> Column:
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    first_characters = "|".join(f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in CONTROL)
    return F.regexp_replace(doubled, first_characters, r"$0\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def text_parts(text: Column) -> Column:
    """The content of a turn that is plain text: a single text part."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), F.lit(None).cast("string").alias("ref"),
                            F.lit(None).cast("int").alias("n_tokens"))).cast(f"array<{PART}>")


def _visit(done: Column, part: Column) -> Column:
    """Adds a part to the content so far: ``text`` is what is complete, ``open`` the text parts
    since the last placeholder, which are escaped as one, so that no control string can be
    put together from several."""
    kind = F.coalesce(part["type"], F.lit("unknown"))
    placeholder = F.concat(F.lit("<|part:"), F.regexp_replace(kind, r"[^A-Za-z0-9_]", "_"), F.lit("|>"))
    is_text = kind == "text"
    closed = F.concat(done["text"], escape(done["open"]), placeholder)
    return F.struct(
        F.when(is_text, done["text"]).otherwise(closed).alias("text"),
        F.when(is_text, F.concat(done["open"], F.coalesce(part["text"], F.lit("")))).otherwise("").alias("open"))


def flat_content(parts: Column) -> Column:
    """The content of a turn as text, with placeholders for other parts."""
    nothing = F.struct(F.lit("").alias("text"), F.lit("").alias("open"))
    return F.aggregate(parts, nothing, _visit, lambda done: F.concat(done["text"], escape(done["open"])))


def format_conversations(turns: DataFrame, learn: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One row per conversation from rows of ``conv_id, turn, role, parts``.

    ``formatted`` is the whole text. ``loss_mask`` has for each turn the start
    (from the turn's mark, counted from 0) and length of the characters to
    learn from; the length is 0 for roles outside ``learn``. ``attachments``
    lists turn, place, type, reference and token count in order, and
    ``attached_tokens`` is their sum.
    """
    parts = F.coalesce("parts", F.array().cast(f"array<{PART}>"))
    role = escape(F.replace(F.coalesce("role", F.lit("")), F.lit("\n"), F.lit(" ")))
    numbered = F.transform(parts, lambda p, i: F.struct(
        i.alias("place"), F.coalesce(p["type"], F.lit("unknown")).alias("type"), p["ref"].alias("ref"),
        F.coalesce(p["n_tokens"], F.lit(1)).alias("n_tokens")))
    rows = turns.select("conv_id", "turn", role.alias("role"),
                        flat_content(parts).alias("content"),
                        F.filter(numbered, lambda p: p["type"] != "text").alias("attached"))
    in_order = F.sort_array(F.collect_list(F.struct("turn", "role", "content", "attached")))
    head = F.lit(len(TURN) + 1)
    return (rows.groupBy("conv_id").agg(in_order.alias("turns")).select(
        "conv_id",
        F.array_join(F.transform("turns", lambda t: F.concat(
            F.lit(TURN), t["role"], F.lit("\n"), t["content"], F.lit(END))), "").alias("formatted"),
        F.transform("turns", lambda t: F.struct(
            (head + F.length(t["role"])).alias("start"),
            F.when(t["role"].isin(*learn), F.length(t["content"])).otherwise(0).alias("length"))).alias("loss_mask"),
        F.flatten(F.transform("turns", lambda t: F.transform(t["attached"], lambda p: F.struct(
            t["turn"].alias("turn"), p["place"].alias("place"), p["type"].alias("type"), p["ref"].alias("ref"),
            p["n_tokens"].alias("n_tokens"))))).alias("attachments"))
        .withColumn("attached_tokens", F.aggregate("attachments", F.lit(0).cast("long"),
                                                   lambda n, p: n + p["n_tokens"])))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, each from its mark to its end, still escaped."""
    return F.filter(F.split(formatted, r"(?<=<\|end\|>)(?=<\|turn\|>)"), lambda t: t != "")


def turn_role(turn: Column) -> Column:
    return unescape(F.substring(F.substring_index(turn, "\n", 1), len(TURN) + 1, 1 << 30))


def turn_content(turn: Column) -> Column:
    """A turn's content as it was before formatting; placeholders stay as they are."""
    start = F.length(F.substring_index(turn, "\n", 1)) + 2
    return unescape(F.substring(turn, start, F.length(turn) - start + 1 - len(END)))


def learned_text(formatted: Column, loss_mask: Column) -> Column:
    """All characters under the loss mask, unescaped, in order."""
    return F.array_join(F.transform(F.arrays_zip(read_turns(formatted).alias("turn"), loss_mask.alias("mask")),
                                    lambda z: unescape(F.substring(z["turn"], z["mask"]["start"] + 1,
                                                                   z["mask"]["length"]))), "")


def digest_conversations(chats: DataFrame) -> DataFrame:
    """Counts and digests of what formatted conversations say, read back from their text:
    ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``."""
    back = F.array_join(F.transform(read_turns(F.col("formatted")), lambda t: F.concat(
        turn_role(t), F.lit("\n"), turn_content(t), F.lit("\n"))), "")
    return (chats.withColumn("learned", learned_text(F.col("formatted"), F.col("loss_mask")))
            .select("conv_id", F.size(read_turns(F.col("formatted"))).cast("long").alias("n_turns"),
                    F.sha2(back, 256).alias("turns_sha256"), F.length("learned").cast("long").alias("loss_chars"),
                    F.sha2("learned", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
