"""Chat transcripts as training text with a loss mask, in Spark expressions only.

A message is ``<|start|>role<|message|>text<|end|>``.  Adjacent turns of one role share a message and
are told apart by another ``<|message|>`` between their texts.  Wherever a role or text holds a control
string of this or another common chat template, a backslash after its first character disarms it;
``unescaped`` undoes that exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, MESSAGE, END = "<|start|>", "<|message|>", "<|end|>"
# What follows the first character of a control string: <|...|>, <s>, </s>, [INST], [/INST].
_CONTROL = r"(?=\||/?s>|/?INST\])"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2")


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, n_turns, formatted and loss.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.  Rows are ordered by turn,
    then role and text, nulls first; repeated rows stay.  A null role or text is empty, and rows with a
    null conv_id form one conversation.  ``loss`` lists the spans (first, length), in characters from 1,
    of the texts of ``trained_role``: the only characters to train on.  An empty table gives no rows.

    Offsets are running sums over rows that are already partitioned by conversation, so the whole
    job has one shuffle.
    """
    ordered = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.select(
        "conv_id",
        F.row_number().over(ordered).alias("n"),
        "role",
        escaped(F.col("role")).alias("name"),
        escaped(F.col("text")).alias("text"),
        (~F.lag("role").over(ordered).eqNullSafe(F.col("role"))).alias("opens"),
    )
    by_turn = Window.partitionBy("conv_id").orderBy("n")
    # What stands before a text: the end of the message before it, the start of its own, or a divider.
    lead = F.when(F.col("opens"), F.length("name") + len(START + MESSAGE) + F.when(F.col("n") > 1, len(END)).otherwise(0)).otherwise(len(MESSAGE))
    rows = rows.withColumn("lead", lead).select(
        "*",
        F.sum(F.col("opens").cast("int")).over(by_turn).alias("message"),
        (F.sum(F.col("lead") + F.length("text")).over(by_turn) - F.length("text") + 1).alias("first"),
    )
    spoken = F.struct("n", "text", F.struct(F.col("first").cast("int").alias("first"), F.length("text").alias("length")).alias("span"))
    messages = rows.groupBy("conv_id", "message", "role", "name").agg(F.array_sort(F.collect_list(spoken)).alias("spoken"))
    content = F.concat(F.lit(START), F.col("name"), F.lit(MESSAGE), F.array_join("spoken.text", MESSAGE), F.lit(END))
    trained = F.when(F.col("role") == trained_role, F.col("spoken.span")).otherwise(F.array().cast("array<struct<first:int,length:int>>"))
    messages = messages.select("conv_id", F.struct("message", content.alias("content"), F.size("spoken").alias("turns"), trained.alias("loss")).alias("m"))
    return messages.groupBy("conv_id").agg(F.array_sort(F.collect_list("m")).alias("m"), F.sum("m.turns").alias("n_turns")).select(
        "conv_id", "n_turns", F.array_join("m.content", "").alias("formatted"), F.flatten("m.loss").alias("loss")
    )


def parsed_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted conversation holds, in order."""
    messages = F.filter(F.split(formatted, r"<\|end\|>"), lambda m: m != "")

    def of_message(message: Column) -> Column:
        parts = F.split(message, r"<\|message\|>")
        role = unescaped(F.substring(parts[0], len(START) + 1, 1 << 30))
        return F.transform(F.slice(parts, F.lit(2), F.size(parts) - 1), lambda text: F.struct(role.alias("role"), unescaped(text).alias("text")))

    return F.flatten(F.transform(messages, of_message))


def trained_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    return F.array_join(F.transform(loss, lambda s: unescaped(F.substring(formatted, s["first"], s["length"]))), "")
