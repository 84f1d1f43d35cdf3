"""Format pairs of conversations for preference training.

A chosen and a rejected conversation mostly start alike. Their longest common
turn prefix is rendered once, as the prompt; what follows on either side is a
completion, where only the assistant's words count towards the loss.

The result has one row for each turn, so that a conversation of any length is
spread over tasks. Ordered by part and turn, the texts of a pair join to its
prompt and completions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def format_preferences(chosen: DataFrame, rejected: DataFrame, id_column: str = "conv_id", opening: str = "<|{role}|>\n", closing: str = "<|end|>\n") -> DataFrame:
    """Turns of the prompt, the chosen and the rejected completion of each pair.

    Both inputs have the columns id, turn, role and text; rows of one id form
    a pair. The result has id, part (prompt, chosen or rejected), turn, text
    (with its role marks), and the characters loss_begin to loss_end of it that
    count towards the loss (both equal: none).

    Turns are compared by role and text, null equal to null. Where an input has
    a turn several times, the smallest role and text stand for it. Rows without
    an id or turn are left out, as they belong nowhere. A pair with equal sides is all
    prompt; one with a single side has no prompt. A null text is empty, and a
    null role reads as user.
    """
    sides = [_turns(side, id_column).withColumnRenamed("said", name) for side, name in ((chosen, "chosen"), (rejected, "rejected"))]
    turns = sides[0].join(sides[1], ["id", "turn"], "full")
    differ = ~F.col("chosen").eqNullSafe(F.col("rejected"))
    parted = turns.groupBy("id").agg(F.min(F.when(differ, F.col("turn"))).alias("parted"))
    turns = turns.join(parted, "id")
    shared = F.col("parted").isNull() | (F.col("turn") < F.col("parted"))
    part = lambda name, said: F.struct(F.lit(name).alias("part"), F.col(said).alias("said"))
    parts = F.when(shared, F.array(part("prompt", "chosen"))).otherwise(F.array(part("chosen", "chosen"), part("rejected", "rejected")))
    rows = turns.select("id", "turn", F.explode(parts).alias("p")).select("id", "turn", "p.part", "p.said.role", "p.said.text", "p.said").where("said is not null")
    before, after = opening.split("{role}")
    role, text = F.coalesce("role", F.lit("user")), F.coalesce("text", F.lit(""))
    start = F.lit(len(before) + len(after)) + F.length(role)
    learnt = (F.col("part") != "prompt") & (role == "assistant")
    return rows.select(
        F.col("id").alias(id_column),
        "part",
        "turn",
        F.concat(F.lit(before), role, F.lit(after), text, F.lit(closing)).alias("text"),
        start.alias("loss_begin"),
        (start + F.when(learnt, F.length(text) + len(closing)).otherwise(0)).alias("loss_end"),
    )


def _turns(side: DataFrame, id_column: str) -> DataFrame:
    """One row for each turn."""
    said = F.struct(side["role"].cast("string").alias("role"), side["text"].cast("string").alias("text"))
    rows = side.select(side[id_column].alias("id"), side["turn"].cast("long").alias("turn"), said.alias("said"))
    return rows.where("id is not null and turn is not null").groupBy("id", "turn").agg(F.min("said").alias("said"))
