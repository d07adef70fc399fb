"""Render dialogues once for every participant, with that speaker as the assistant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Turns with numbers in one range of this width are rendered together.
TURNS_PER_PART = 256
#: Markers around each message.
START, END = "<|im_start|>", "<|im_end|>"


def _message(turn: Column, speaker: Column) -> Column:
    """One turn as a struct of the text before its content, and the content with its end marker."""
    name = F.regexp_replace(turn["role"], r"[\s<>|=]+", "_")
    head = (
        F.when(turn["role"] == speaker, "assistant")
        .when(turn["role"] == "system", "system")
        .when(turn["role"].isNull(), "user")
        .otherwise(F.concat(F.lit("user name="), name))
    )
    return F.struct(
        F.concat(F.lit(START), head, F.lit("\n")).alias("head"),
        F.concat(F.coalesce(turn["text"], F.lit("")), F.lit(f"{END}\n")).alias("body"),
        ((turn["role"] == speaker) & turn["text"].isNotNull()).alias("trained"),
    )


def rotate_perspectives(turns: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Render each dialogue of ``turns`` (conv_id, turn, role, text) from the view of each participant.

    A participant is a role that speaks in the dialogue, other than ``system``. The chosen speaker becomes
    the assistant, every other one a user under their own name, and system turns stay as they are. Returns
    conv_id, speaker, part, n_turns, text and ``trained``: the spans (start, end; in characters of text)
    to learn from, which are the speaker's own words with their end markers.

    Turns follow their number, then role and text. A dialogue longer than ``turns_per_part`` turns goes on
    in further parts, split by turn number; their texts joined in order give the whole. So no row or task
    grows with a dialogue. Turns without a number come last, in a part of their own. A turn without a role
    is an unnamed user; a null text is an empty message that is not learnt from. Exactly repeated rows are
    one turn. A dialogue in which nobody but the system speaks has no perspective and gives no row.
    """
    part = F.floor(F.col("turn") / turns_per_part)
    parts = (
        turns.select("conv_id", "turn", "role", "text")
        .distinct()
        .groupBy("conv_id", part.alias("block"))
        .agg(F.sort_array(F.collect_list(F.struct(F.col("turn"), "role", "text"))).alias("turns"))
    )
    speakers = (
        turns.where("role is not null and role <> 'system'").select("conv_id", F.col("role").alias("speaker")).distinct()
    )
    messages = F.transform("turns", lambda t: _message(t, F.col("speaker")))
    # Walk over the messages with the length so far, and note where each trained body starts and ends.
    spans = F.aggregate(
        "messages",
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans")),
        lambda s, m: F.struct(
            (s["at"] + F.length(m["head"]) + F.length(m["body"])).alias("at"),
            F.when(
                m["trained"],
                F.concat(
                    s["spans"],
                    F.array(
                        F.struct(
                            (s["at"] + F.length(m["head"])).alias("start"),
                            (s["at"] + F.length(m["head"]) + F.length(m["body"])).alias("end"),
                        )
                    ),
                ),
            )
            .otherwise(s["spans"])
            .alias("spans"),
        ),
        lambda s: s["spans"],
    )
    return (
        parts.join(speakers, "conv_id")
        .withColumn("messages", messages)
        .select(
            "conv_id",
            "speaker",
            F.col("block").alias("part"),
            F.size("messages").alias("n_turns"),
            F.array_join(F.transform("messages", lambda m: F.concat(m["head"], m["body"])), "").alias("text"),
            spans.alias("trained"),
        )
    )
