"""Chat formatting by prefix-target expansion.

Every assistant turn becomes an example of its own: all earlier turns are its context and only that reply is
trainable. Turns after the last reply (or a conversation without any) form one more example with nothing to learn,
so that the output holds every turn; ``keep_tail=False`` leaves it out.

The template is ``<|turn|>role<|text|>text<|end|>`` per turn. Strings that steer a model (the template's own marks,
``<s>``, ``</s>``, ``[INST]`` and their like) are escaped inside roles and texts with a backslash after their first
character. One more backslash is added to those already there, so unescaping restores every text exactly.

Turns are ordered by turn number (none first), then role and text. A null role or text counts as empty. A turn
without a conversation id stands alone. Repeated rows are turns of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: What follows the first character of a control string.
_REST = r"(?=\||/?s>|unk>|pad>|/?INST\]|/?SYS>)"


def escape(text: Column) -> Column:
    """Make control strings in a text harmless."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _REST, r"$1$2\\")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"([<\[])(\\*)\\" + _REST, "$1$2")


def expand_replies(turns: DataFrame, keep_tail: bool = True) -> DataFrame:
    """One row per example: ``conv_id``, ``example`` (from 0), ``context`` and ``target``.

    The text to train on is ``context`` followed by ``target``; the loss covers ``target`` up to its end mark.
    ``target`` is null for the tail. ``turns`` needs conv_id, turn, role and text.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    alone = F.when(F.col("conv_id").isNull(), F.xxhash64("turn", "role", "text"))
    conversations = (
        turns.select("conv_id", alone.alias("_alone"), F.struct(F.col("turn"), role.alias("role"), text.alias("text")).alias("t"))
        .groupBy("conv_id", "_alone")
        .agg(F.sort_array(F.collect_list("t")).alias("t"))
        .select(
            "conv_id",
            F.transform("t", lambda x: x["role"] == "assistant").alias("reply"),
            F.transform("t", lambda x: F.concat(F.lit(TURN), escape(x["role"]), F.lit(TEXT))).alias("head"),
            F.transform("t", lambda x: F.concat(escape(x["text"]), F.lit(END))).alias("body"),
        )
    )
    ends = F.filter(F.sequence(F.lit(1), F.size("reply")), lambda i: F.element_at("reply", i))
    if keep_tail:
        ends = F.when(F.element_at("reply", -1), ends).otherwise(F.array_append(ends, F.size("reply") + 1))
    before = F.zip_with(F.slice("head", 1, F.col("end") - 1), F.slice("body", 1, F.col("end") - 1), lambda h, b: F.concat(h, b))
    return conversations.select("conv_id", "head", "body", F.posexplode(ends).alias("example", "end")).select(
        "conv_id",
        F.col("example").cast("long").alias("example"),
        F.concat(F.array_join(before, ""), F.coalesce(F.get("head", F.col("end") - 1), F.lit(""))).alias("context"),
        F.get("body", F.col("end") - 1).alias("target"),
    )


def parse_turns(formatted: Column) -> Column:
    """Read an example back: an array of (role, text) structs, unescaped."""
    parts = F.slice(F.split(formatted, r"<\|turn\|>"), 2, F.greatest(F.size(F.split(formatted, r"<\|turn\|>")) - 1, F.lit(0)))
    return F.transform(
        parts,
        lambda p: F.struct(
            unescape(F.substring_index(p, TEXT, 1)).alias("role"),
            unescape(F.substring_index(F.substring_index(p, TEXT, -1), END, 1)).alias("text"),
        ),
    )


def read_back(examples: DataFrame) -> DataFrame:
    """Per conversation, what its examples hold: the turns' digest, and all text under the loss.

    The last example holds every turn. Only replies and digests are shuffled, never the contexts.
    """
    turns = parse_turns(F.concat("context", F.coalesce("target", F.lit(""))))
    whole = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = unescape(F.substring_index("target", END, 1))
    chars = F.length("context") + F.coalesce(F.length("target"), F.lit(0))
    per_example = examples.select(
        "conv_id", "example", loss.alias("loss"), chars.cast("long").alias("chars"),
        F.struct("example", F.size(turns).cast("long").alias("n"), F.sha2(whole, 256).alias("digest")).alias("last"),
        F.when(F.col("conv_id").isNull(), F.sha2(whole, 256)).alias("_alone"),
    )
    learned = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("example", F.coalesce("loss", F.lit("")).alias("loss")))), lambda x: x["loss"]), "")
    return (
        per_example.groupBy("conv_id", "_alone")
        .agg(F.max("last").alias("last"), learned.alias("learned"), F.sum("chars").alias("formatted_chars"), F.count("*").alias("n_examples"))
        .select(
            "conv_id",
            F.col("last.n").alias("n_turns"),
            F.col("last.digest").alias("turns_sha256"),
            F.length("learned").cast("long").alias("loss_chars"),
            F.sha2("learned", 256).alias("loss_sha256"),
            "formatted_chars",
            "n_examples",
        )
    )
