r"""Conversations as training text: a template with turn marks, and which turns are learned.

A turn is ``### role: text</turn>``. Marks inside roles and texts are escaped with a
backslash and a letter, so a formatted conversation can always be read back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

OPEN, BETWEEN, CLOSE = "### ", ": ", "</turn>"
# What is replaced inside texts, in this order; reading back goes the other way round.
ESCAPES = [("\\", "\\b"), ("###", "\\h"), ("</turn>", "\\t"), (": ", "\\c")]
# Turns of a conversation that are put together at first.
CHUNK = 256


def escaped(text: Column, role: bool = False) -> Column:
    """``text`` without marks; roles must not hold the mark that ends them either."""
    return reduce(lambda t, pair: F.replace(t, F.lit(pair[0]), F.lit(pair[1])), ESCAPES if role else ESCAPES[:3], text)


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return reduce(lambda t, pair: F.replace(t, F.lit(pair[1]), F.lit(pair[0])), reversed(ESCAPES), text)


def format_conversations(turns: DataFrame, learned: str = "assistant") -> DataFrame:
    """(conv_id, formatted, loss_turns): each conversation's text and its loss mask.

    ``turns`` has conv_id, turn, part, role and text. ``loss_turns`` tells for each turn in
    order whether its text counts for the loss, which is so for the role ``learned``. Turns
    go by turn and part, nulls first, and equal ones by role and text; repeated rows are
    repeated turns. Turns are written where they lie and joined in chunks first, so a
    conversation with very many turns is not put together turn by turn in one task.
    """
    text = F.concat(F.lit(OPEN), escaped(F.col("role"), role=True), F.lit(BETWEEN), escaped(F.col("text")), F.lit(CLOSE))
    one = F.struct("turn", "part", "role", text.alias("formatted"), (F.col("role") == learned).alias("loss"))
    chunk = F.floor(F.col("turn") / CHUNK)

    def joined(rows: str) -> list[Column]:
        in_order = F.sort_array(F.collect_list(rows))
        return [F.array_join(in_order["formatted"], "").alias("formatted"), in_order["loss"].alias("loss")]

    chunks = turns.select("conv_id", chunk.alias("chunk"), one.alias("one")).groupBy("conv_id", "chunk").agg(*joined("one"))
    whole = chunks.select("conv_id", F.struct("chunk", "formatted", "loss").alias("one")).groupBy("conv_id").agg(*joined("one"))
    return whole.select("conv_id", "formatted", F.flatten("loss").alias("loss_turns"))


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Add ``turns``, an array of (role, text, loss), read back from the formatted text and its mask."""
    parts = F.split("formatted", CLOSE)
    parts = F.slice(parts, 1, F.size(parts) - 1)

    def turn(part: Column, loss: Column) -> Column:
        end = F.instr(part, BETWEEN)
        role = F.substring(part, F.lit(len(OPEN) + 1), end - len(OPEN) - 1)
        text = F.substring(part, end + len(BETWEEN), F.length(part))
        return F.struct(unescaped(role).alias("role"), unescaped(text).alias("text"), loss.alias("loss"))

    return formatted.withColumn("turns", F.zip_with(parts, "loss_turns", turn))
