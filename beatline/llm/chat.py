"""Render conversations for training, once from each participant's side.

In every rendering one participant speaks as the assistant, the others are
named users, and the mask covers what the assistant says.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _plain(text: Column) -> Column:
    """Text in which the marks of a turn's start and end are broken up, so it can't open or close a turn."""
    return F.regexp_replace(text, r"<\|(im_start|im_end)\|>", "< |$1|>")


def render_perspectives(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", speaker_col: str = "role", text_col: str = "text", system: str = "system") -> DataFrame:
    """The text and loss mask of each conversation for each of its participants.

    Returns ``conv_id``, ``speaker`` (who is the assistant), ``text``
    and ``masks``, an array of ``start`` and ``end`` in code points
    around each of the assistant's messages with its end mark.

    Turns go by number, then speaker and text; those with a null number come
    last, and repeated rows stay. Every rendering is a whole conversation,
    since what the assistant says depends on all that was said before.
    ``system`` takes no side. Turns with a null speaker come from a user
    without a name, and null texts are empty. Marks of turns that stand in a
    text or a name get a blank, as in ``< |im_end|>``. Turns without a conversation are left out, as are conversations in which nobody
    but the system speaks.
    """
    rows = turns.where(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).alias("conv_id"),
        F.struct(
            F.col(turn_col).isNull().alias("unnumbered"),
            F.col(turn_col).alias("turn"),
            F.col(speaker_col).alias("speaker"),
            F.coalesce(_plain(F.col(text_col)), F.lit("")).alias("text"),
        ).alias("message"),
    )
    speakers = rows.select("conv_id", F.col("message.speaker").alias("speaker")).where(F.col("speaker").isNotNull() & (F.col("speaker") != system)).distinct()
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("message")).alias("messages"))

    def head(message: Column) -> Column:
        name = F.coalesce(F.concat(F.lit("user name="), _plain(message["speaker"])), F.lit("user"))
        role = F.when(message["speaker"] == F.col("speaker"), "assistant").when(message["speaker"] == system, system).otherwise(name)
        return F.concat(F.lit("<|im_start|>"), role, F.lit("\n"))

    pieces = F.transform(
        "messages",
        lambda m: F.struct(
            head(m).alias("head"), F.concat(m["text"], F.lit("<|im_end|>")).alias("body"), F.coalesce(m["speaker"] == F.col("speaker"), F.lit(False)).alias("own")
        ),
    )

    def mask(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["head"])
        end = start + F.length(piece["body"])
        own = F.concat(state["masks"], F.array(F.struct(start.alias("start"), end.alias("end"))))
        return F.struct((end + 1).alias("at"), F.when(piece["own"], own).otherwise(state["masks"]).alias("masks"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("masks"))
    return whole.join(speakers, "conv_id").withColumn("pieces", pieces).select(
        "conv_id",
        "speaker",
        F.concat_ws("", F.transform("pieces", lambda p: F.concat(p["head"], p["body"], F.lit("\n")))).alias("text"),
        F.aggregate("pieces", start, mask, lambda s: s["masks"]).alias("masks"),
    )
