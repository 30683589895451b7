"""Training rows for preference learning from pairs of conversations.

A chosen and a rejected conversation that begin with the same turns become
one prompt and two completions.  The prompt is the longest common prefix of
turns, rendered once; each completion is what follows in its conversation, as
segments that say whether they count for the loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A turn is rendered as its role between these marks, its text and an end mark.
OPEN, CLOSE, END = "<|", "|>\n", "<|end|>\n"
LEARNED_ROLE = "assistant"


def conversations(turns: DataFrame) -> DataFrame:
    """One row for each ``conv_id`` with its ``turns`` in order, as structs (role, text).

    Turns with equal numbers follow the order of role and text; a null role or
    text counts as empty and an exactly repeated turn counts once.
    """
    clean = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    ordered = F.sort_array(F.array_distinct(F.collect_list(F.struct("turn", "role", "text"))))
    return clean.groupBy("conv_id").agg(F.transform(ordered, lambda t: F.struct(t["role"], t["text"])).alias("turns"))


def _plain(text: Column) -> Column:
    """Text in which nothing reads as a mark."""
    return F.replace(text, F.lit(OPEN), F.lit("< |"))


def _heading(turn: Column) -> Column:
    return F.concat(F.lit(OPEN), _plain(turn["role"]), F.lit(CLOSE))


def _body(turn: Column) -> Column:
    return F.concat(_plain(turn["text"]), F.lit(END))


def _completion(turns: Column, shared: Column) -> Column:
    """Segments (text, learned) after the shared turns; only what the assistant says is learned, its end mark included."""
    segments = F.transform(
        F.slice(turns, shared + 1, F.size(turns) - shared),
        lambda turn: F.array(
            F.struct(_heading(turn).alias("text"), F.lit(False).alias("learned")),
            F.struct(_body(turn).alias("text"), (turn["role"] == LEARNED_ROLE).alias("learned")),
        ),
    )
    return F.flatten(segments)


def format_preferences(pairs: DataFrame) -> DataFrame:
    """Add ``shared_turns``, ``prompt``, ``chosen_completion`` and ``rejected_completion``.

    ``pairs`` holds the turn arrays ``chosen`` and ``rejected`` (null counts as
    no turns); they are replaced and other columns stay.  Turns agree when role
    and text do.  Equal conversations leave two empty completions, and ones
    that differ from the first turn an empty prompt.
    """
    none = F.array().cast("array<struct<role:string,text:string>>")
    chosen, rejected = F.coalesce("chosen", none), F.coalesce("rejected", none)
    agree = F.zip_with(chosen, rejected, lambda a, b: F.coalesce(a == b, F.lit(False)))
    first_difference = F.array_position(agree, F.lit(False)).cast("int")
    shared = F.when(first_difference > 0, first_difference - 1).otherwise(F.size(agree))
    prompt = F.array_join(F.transform(F.slice(chosen, F.lit(1), F.col("shared_turns")), lambda turn: F.concat(_heading(turn), _body(turn))), "")
    return (
        pairs.withColumn("shared_turns", shared)
        .withColumns({
            "prompt": prompt,
            "chosen_completion": _completion(chosen, F.col("shared_turns")),
            "rejected_completion": _completion(rejected, F.col("shared_turns")),
        })
        .drop("chosen", "rejected")
    )
