"""Training views of conversations: every participant in turn is the assistant.

For each participant the whole dialogue is rendered with that speaker as the
assistant and the others as named users; only the assistant's words are trained on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.functions.sequencing import running_sum
from stockroom.llm.common import materialize

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def _plain(text: Column) -> Column:
    """``text`` with any template marker inside it spaced out, so that it can't open or close a turn."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"<\|(im_start|im_end)\|>", "<| $1 |>")


def participant_views(turns: DataFrame) -> DataFrame:
    """One row per conversation, participant and turn: the dialogue as that participant's training example.

    ``turns`` needs ``conv_id, turn, role, text``; ``role`` names the speaker, and every
    speaker but ``system`` is a participant.  ``segment`` is the turn in the chat template;
    the segments of a view in the order of ``position``, joined, are its dialogue (see ``render_dialogues``).
    ``position`` counts a conversation's turns from 0, the same in all views: by ``turn`` (NULL first), then speaker and text.  Characters
    ``train_from`` up to ``train_to`` of a segment (counted from 0) are trained on, the end mark
    included; both are NULL in the turns of others.  A view is a set of rows and not one value,
    so a conversation may have any number of turns.

    A turn without speaker is a user without name in every view.  A NULL text is an empty
    message, repeated rows are repeated turns, and rows without ``conv_id`` are one conversation.
    Conversations in which only ``system`` or nobody speaks have no view.
    """
    rows = turns.select(F.col("conv_id").cast("bigint"), F.col("turn"), F.col("role").cast("string").alias("speaker"), _plain(F.col("text")).alias("message"))
    # a conversation is numbered in stretches, so that several tasks share a long one
    conv, order = F.coalesce(F.col("conv_id").cast("string"), F.lit("")), ["turn", "speaker", "message"]
    stretch = F.coalesce(F.floor(F.col("turn") / 1000), F.lit(-(2**62)))
    rows = running_sum(rows.withColumn("conv", conv), ["conv"], order, F.lit(1), stretch, "position", inclusive=False)
    speakers = rows.where("speaker is not null and speaker <> 'system'").select(F.col("conv_id").alias("of"), F.col("speaker").alias("participant"))
    speakers = materialize(speakers.distinct(), "participants")
    own = F.col("speaker").eqNullSafe(F.col("participant"))
    role = F.when(own, "assistant").when(F.col("speaker") == "system", "system").otherwise("user")
    name = F.when(F.col("role") == "user", F.col("speaker"))
    header = F.concat(F.lit(OPEN), "role", F.when(F.col("name").isNull(), "").otherwise(F.concat(F.lit(" name="), _plain(F.col("name")))), F.lit("\n"))
    return (
        rows.join(speakers, F.col("conv_id").eqNullSafe(F.col("of")))
        .withColumn("role", role)
        .withColumn("name", name)
        .withColumn("header", header)
        .select(
            "conv_id",
            "participant",
            "turn",
            "position",
            "role",
            "name",
            F.concat("header", "message", F.lit(CLOSE + "\n")).alias("segment"),
            F.when(own, F.char_length("header")).alias("train_from"),
            F.when(own, F.char_length("header") + F.char_length("message") + len(CLOSE)).alias("train_to"),
        )
    )


def render_dialogues(views: DataFrame) -> DataFrame:
    """One row per view with its whole ``dialogue`` and ``spans``, the stretches of characters to train on, as (start, end).

    For conversations that fit into one value each; ``views`` comes from ``participant_views``.
    """
    turn = F.struct("position", "segment", "train_from", "train_to")
    turns = views.groupBy("conv_id", "participant").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(done, t):
        span = F.struct((done["at"] + t["train_from"]).alias("start"), (done["at"] + t["train_to"]).alias("end"))
        spans = F.when(t["train_from"].isNull(), done["spans"]).otherwise(F.concat(done["spans"], F.array(span)))
        return F.struct((done["at"] + F.char_length(t["segment"])).alias("at"), spans.alias("spans"))

    return turns.select(
        "conv_id", "participant", F.array_join(F.transform("turns", lambda t: t["segment"]), "").alias("dialogue"), F.aggregate("turns", start, add)["spans"].alias("spans")
    )
