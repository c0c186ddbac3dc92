"""Chats rebuilt from their event logs and rendered for training.

A log holds streamed pieces of messages, edits and regenerations.  Each conversation's events are put in sequence and
folded into final messages, which a template then marks up turn by turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .quality import let

TURN, END = "<|im_start|>", "<|im_end|>\n"
# Control strings of this and other common templates, without their first character and any backslashes after it.
ANGLE = r"\|[^|<>\s]+\|>|/?s>|<SYS>>|</SYS>>"
SQUARE = r"/?INST\]"


def escape(text: Column) -> Column:
    """Break control strings by a backslash after their first character; strings so broken already get one more."""
    return F.regexp_replace(text, rf"(<(?=\\*(?:{ANGLE}))|\[(?=\\*{SQUARE}))", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"(<(?=\\+(?:{ANGLE}))|\[(?=\\+{SQUARE}))\\", "$1")


def role_name(role: Column) -> Column:
    """A role as it stands in a turn's first line: escaped, and without line breaks."""
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages of each conversation: ``conv_id`` and ``turns``, an array of ``role`` and ``text``.

    ``events`` has ``conv_id``, ``seq``, ``message``, ``kind``, ``role`` and ``text``.  A ``delta`` adds to its message,
    an ``edit`` replaces all of it so far, and a ``restart`` drops it for a regeneration, whose deltas follow.  Messages
    follow each other by their first event.  Null texts and roles count as empty, a null ``seq`` comes first, and equal
    events count each.
    """
    parts = F.array_sort(F.collect_list(F.struct("seq", "kind", F.coalesce("role", F.lit("")).alias("role"),
                                                 F.coalesce("text", F.lit("")).alias("text"))))
    messages = events.groupBy("conv_id", "message").agg(parts.alias("parts"))
    renewed = F.array_max(F.transform("parts", lambda x, i: F.when(x["kind"].isin("edit", "restart"), i).otherwise(-1)))
    standing = let(renewed, lambda at: F.array_join(F.transform(
        F.filter("parts", lambda x, i: i >= at), lambda x: x["text"]), ""))
    messages = messages.select("conv_id", F.struct(
        F.get("parts", F.lit(0))["seq"].alias("seq"), "message",
        F.array_max(F.transform("parts", lambda x: x["role"])).alias("role"), standing.alias("text")).alias("turn"))
    turns = messages.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    return turns.select("conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def render(chats: DataFrame, learned: str = "assistant") -> DataFrame:
    """Add ``segments`` and ``formatted`` to ``conv_id`` and ``turns``.

    ``formatted`` is the marked-up chat.  ``segments`` are its pieces in order, each with ``loss``: true for the texts of
    the ``learned`` role, which training should predict.
    """
    pieces = F.flatten(F.transform("turns", lambda t: F.array(
        F.struct(F.concat(F.lit(TURN), role_name(t["role"]), F.lit("\n")).alias("text"), F.lit(False).alias("loss")),
        F.struct(escape(t["text"]).alias("text"), (t["role"] == learned).alias("loss")),
        F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")))))
    chats = chats.select("conv_id", "turns", pieces.alias("segments"))
    return chats.withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def read_turns(formatted: Column) -> Column:
    """The turns (``role``, ``text``) of a marked-up chat, as they were before escaping."""
    blocks = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda x: x != "")

    def turn(block: Column) -> Column:
        role = F.substring_index(block, "\n", 1)
        start = F.length(role) + 2
        text = F.substring(block, start, F.length(block) - F.length(role) - 1 - len(END))
        plain = F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))
        return F.struct(plain.alias("role"), unescape(text).alias("text"))

    return F.transform(blocks, turn)


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def format_chats(events: DataFrame) -> DataFrame:
    """One row per conversation of an event log: ``conv_id``, ``turns``, ``segments`` and ``formatted``."""
    return render(fold_events(events))


def chat_digests(chats: DataFrame) -> DataFrame:
    """Sizes and hashes of rendered chats, read back from their markup: one row per conversation."""
    read = chats.select("conv_id", read_turns(F.col("formatted")).alias("read"), learned_text(F.col("segments")).alias("learned"),
                        F.length("formatted").cast("long").alias("formatted_chars"))
    whole = F.array_join(F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("read").cast("long").alias("n_turns"), F.sha2(whole, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars")
