"""Chat conversations as training examples, one for every assistant turn.

An example is the conversation up to and including one reply; only the text of that reply is
trainable. Turns are marked ``<|turn|>role<|says|>text<|end|>``. Where a role or text itself holds
``<|``, a backslash goes between the two characters, and one more where there are some already, so
the marks stay unique and the texts can be restored exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.staging import stage

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def training_examples(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``example`` (from 0), ``text``, ``loss_start`` and ``loss_end`` (in characters).

    Turns are ordered by ``turn``, then role and text; null roles and texts are empty; rows without
    a conv_id form one conversation; repeated rows are repeated turns. Turns after the last reply
    are context for nothing: they come as one more example whose loss range is empty, so the
    output holds every conversation whole. Examples repeat their context, so a conversation's
    output grows with the square of its replies.
    """
    part = F.struct(
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    turns = F.transform(F.array_sort("parts"), lambda t: F.struct(
        (t["role"] == "assistant").alias("reply"),
        F.length(escape(t["text"])).alias("length"),
        F.concat(F.lit(TURN), escape(t["role"]), F.lit(SAYS), escape(t["text"]), F.lit(END)).alias("marked"),
    ))
    whole = conversations.groupBy("conv_id").agg(F.collect_list(part).alias("parts")).select("conv_id", turns.alias("turns"))
    each = whole.select("conv_id", "turns", F.posexplode("turns").alias("at", "last")).where(
        F.col("last.reply") | (F.col("at") == F.size("turns") - 1)
    )
    text = F.array_join(F.transform(F.slice("turns", F.lit(1), F.col("at") + 1), lambda t: t["marked"]), "")
    end = F.length("text") - len(END)
    return each.select("conv_id", F.col("at").alias("example"), text.alias("text"), "last").select(
        "conv_id", "example", "text",
        (end - F.when(F.col("last.reply"), F.col("last.length")).otherwise(0)).alias("loss_start"),
        end.alias("loss_end"),
    )


def read_turns(text: Column) -> Column:
    """The turns of an example's text as structs of ``role`` and ``text``."""
    marked = F.filter(F.split(text, r"<\|end\|>"), lambda t: t != "")
    return F.transform(marked, lambda t: F.struct(
        unescape(F.substring_index(F.substr(t, F.lit(len(TURN) + 1)), SAYS, 1)).alias("role"),
        unescape(F.substring_index(t, SAYS, -1)).alias("text"),
    ))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format all conversations, and describe each from what was written.

    ``turns_sha256`` is over role, line break, text, line break of every turn; ``loss_chars`` and
    ``loss_sha256`` are over the trainable texts in order; ``formatted_chars`` counts the output.
    """
    written = stage(training_examples(conversations), "chat-examples")
    trained = unescape(F.substr("text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")))
    grouped = written.groupBy("conv_id").agg(
        F.max_by("text", "example").alias("whole"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("example", trained.alias("text")))), lambda r: r["text"]), "").alias("trained"),
        F.sum(F.length("text")).alias("formatted_chars"),
    ).withColumn("turns", read_turns(F.col("whole")))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return grouped.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2(F.col("trained").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
