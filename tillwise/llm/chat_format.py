"""Turning conversations into training examples, one for each assistant turn.

An example holds all turns up to and including one assistant turn, and only the
text of that last turn is trained on.  A long conversation so teaches every one
of its replies, each with exactly the context it had.

Template: ``<|turn|>role<|text|>text<|end|>`` for each turn.  Roles and texts can
themselves hold such marks, or those of other common templates; these are
escaped with a backslash after their first character, and ``unescape`` gives
back the original.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm import tables

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: What follows the first character of a control string of this or another common chat template.
_REST = r"(\||/?s>|/?<?/?SYS>>|/?INST\])"


def escape(text: Column) -> Column:
    """``text`` without control strings: one more backslash after the first character of each."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _REST, r"$1$2\\$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)\\" + _REST, r"$1$2$3")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One example per assistant turn, from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``example`` (from 1 in each conversation), ``text``, and
    ``loss_start`` and ``loss_end``, the code points of ``text`` to train on.  What
    follows the last assistant turn makes one more example with nothing to train
    on, so that no turn is lost; ``complete`` marks the example that holds the
    whole conversation.

    Turns are ordered by ``turn``, nulls first; equal numbers by role and text.  A
    null role or text counts as empty.  Rows are never dropped, repeated ones
    neither.  A conversation has to fit into a task's memory, as its last example does.
    """
    text, role = (escape(F.coalesce(F.col(c), F.lit(""))) for c in ("text", "role"))
    whole = turns.select("conv_id", F.struct(
        F.col("turn"), role.alias("role"), text.alias("text")).alias("t")).groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    # The last turn of each example: all assistant turns, and the end of the conversation.
    last = F.filter(F.sequence(F.lit(1), F.size("turns")), lambda i: (
        (F.element_at("turns", i)["role"] == "assistant") | (i == F.size("turns"))))
    parts = F.transform("turns", lambda t: F.concat(F.lit(TURN), t["role"], F.lit(TEXT), t["text"], F.lit(END)))
    examples = whole.select("conv_id", parts.alias("parts"), "turns", F.posexplode(last).alias("n", "upto"))
    final = F.element_at("turns", F.col("upto"))
    end = F.char_length("text") - len(END)
    return examples.select(
        "conv_id", (F.col("n") + 1).alias("example"), F.array_join(F.slice("parts", 1, F.col("upto")), "").alias("text"),
        F.when(final["role"] == "assistant", F.char_length(final["text"])).otherwise(0).alias("trained"),
        (F.col("upto") == F.size("turns")).alias("complete"),
    ).select("conv_id", "example", "text", (end - F.col("trained")).cast("long").alias("loss_start"),
             end.cast("long").alias("loss_end"), "complete")


def parse_turns(text: Column) -> Column:
    """The turns of a formatted text, as an array of structs ``role`` and ``text``."""
    def turn(part: Column) -> Column:
        at = F.instr(part, TEXT)
        return F.struct(unescape(F.substring(part, F.lit(1), at - 1)).alias("role"),
                        unescape(F.substring(part, at + len(TEXT), F.length(part))).alias("text"))

    marked = F.split(text, r"<\|end\|>(?:<\|turn\|>|$)", -1)
    first = F.transform(F.slice(marked, 1, F.size(marked) - 1), lambda part, i: F.when(
        i == 0, F.substring(part, F.lit(len(TURN) + 1), F.length(part))).otherwise(part))
    return F.transform(first, turn)


def conversation_digests(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation hold, read back from their texts alone.

    ``turns_sha256`` covers role and text of every turn, each followed by a line
    feed; ``loss_chars`` and ``loss_sha256`` cover all trained text joined in order.
    """
    trained = unescape(F.substring("text", F.col("loss_start").cast("int") + 1,
                                   (F.col("loss_end") - F.col("loss_start")).cast("int")))
    turns = F.when(F.col("complete"), parse_turns(F.col("text")))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    read = examples.select("conv_id", "example", trained.alias("trained"), turns.alias("turns"),
                           F.char_length("text").cast("long").alias("chars"))
    read = read.select("conv_id", "example", "trained", "chars", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(lines.cast("binary"), 256).alias("digest"))
    loss = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("example", "trained"))), lambda e: e["trained"]), "")
    return read.groupBy("conv_id").agg(
        F.max(F.when(F.col("digest").isNotNull(), F.col("n_turns"))).alias("n_turns"), F.max("digest").alias("turns_sha256"),
        loss.alias("loss"), F.max("chars").alias("formatted_chars"), F.count("*").alias("n_examples"),
    ).select("conv_id", "n_turns", "turns_sha256", F.char_length("loss").cast("long").alias("loss_chars"),
             F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"), "formatted_chars", "n_examples")
