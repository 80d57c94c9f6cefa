"""Dialogues rendered once from the view of every participant.

For each speaker of a conversation, that speaker becomes the assistant, everyone
else a named user, and only the assistant's words are trained on. System
messages set the scene for all views and speak for nobody.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A rendered row is closed after so many characters, since Spark can't hold a row of over 2 GB.
PART_CHARS = 64_000_000
#: Turn numbers that are measured together to find where rows close.
BLOCK_TURNS = 256
START, END = "<|im_start|>", "<|im_end|>"


def rotate_perspectives(
    turns: DataFrame,
    conversation_col: str = "conv_id",
    turn_col: str = "turn",
    speaker_col: str = "role",
    text_col: str = "text",
    part_chars: int = PART_CHARS,
) -> DataFrame:
    """One row per conversation and participant.

    Columns: ``conversation``, ``perspective`` (the speaker who is the
    assistant), ``part``, ``n_turns``, ``text`` and ``mask``, the run lengths of
    ``text`` in characters with whether to train on them. ``part`` is 0; only a
    dialogue of over ``part_chars`` characters goes on in further rows, which in
    order are the whole dialogue. A null speaker is called ``unknown``, a null
    text is empty, turns without a number come last. Equal turn numbers are
    ordered by speaker and text, and repeated turns stay repeated. A
    conversation with system messages only has no participant and no row.
    """
    said = turns.select(
        F.col(conversation_col).alias("conversation"),
        F.col(turn_col).alias("turn"),
        F.coalesce(F.col(speaker_col).cast("string"), F.lit("unknown")).alias("speaker"),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("said"),
    ).withColumn("block", F.floor(F.col("turn") / BLOCK_TURNS))
    before = Window.partitionBy("_talk").orderBy(F.asc_nulls_last("_block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = said.groupBy(F.col("conversation").alias("_talk"), F.col("block").alias("_block")).agg(
        F.sum(F.length("speaker") + F.length("said")).alias("_chars")
    )
    further = blocks.select("_talk", "_block", F.floor(F.sum("_chars").over(before) / part_chars).alias("_part")).where("_part > 0")
    said = said.join(further, F.col("conversation").eqNullSafe(F.col("_talk")) & F.col("block").eqNullSafe(F.col("_block")), "left")
    participants = (
        said.where("speaker <> 'system'").select(F.col("conversation").alias("_of"), F.col("speaker").alias("perspective")).distinct()
    )
    views = said.join(participants, F.col("conversation").eqNullSafe(F.col("_of")))
    message = F.struct(F.col("turn").isNull().alias("last"), "turn", "speaker", "said")
    dialogues = views.groupBy("conversation", "perspective", F.coalesce("_part", F.lit(0)).alias("part")).agg(
        F.array_sort(F.collect_list(message)).alias("messages")
    )

    def opening(m: Column) -> Column:
        name = (
            F.when(m["speaker"] == F.col("perspective"), F.lit("assistant"))
            .when(m["speaker"] == "system", F.lit("system"))
            .otherwise(F.concat(F.lit("user name="), m["speaker"]))
        )
        return F.concat(F.lit(START), name, F.lit("\n"))

    def runs(m: Column) -> Column:
        """The opening is never trained on; what the assistant says is, up to the end mark."""
        return F.array(
            F.struct(F.length(opening(m)).alias("chars"), F.lit(False).alias("train")),
            F.struct((F.length(m["said"]) + len(END)).alias("chars"), (m["speaker"] == F.col("perspective")).alias("train")),
            F.struct(F.lit(1).alias("chars"), F.lit(False).alias("train")),
        )

    return dialogues.select(
        "conversation",
        "perspective",
        "part",
        F.size("messages").alias("n_turns"),
        F.array_join(F.transform("messages", lambda m: F.concat(opening(m), m["said"], F.lit(END + "\n"))), "").alias("text"),
        F.flatten(F.transform("messages", runs)).alias("mask"),
    )
