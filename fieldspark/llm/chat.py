"""Turn a dialogue into one training example for each participant.

Every participant's view of a dialogue shows their own turns as the assistant's and the others' as
turns of named users. A mask marks the characters that the model should learn to write: the
participant's own turns with their end marks. System turns belong to nobody and stand in each view.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def rotate_perspectives(turns: DataFrame) -> DataFrame:
    """Rendered views of dialogues given as rows of `conv_id, turn, role, text`.

    Returns `conv_id, speaker, n_turns, text, mask`, one row for each participant with the whole
    dialogue: `mask` lists the `start` and `length`, in characters of `text`, of what to learn. Turns
    follow their number, null first, then role and text. Repeated rows count once. A null role speaks
    as `unknown`; a null text is empty. A dialogue with system turns only has no participant and no row.
    """
    said = turns.select("conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("said")).distinct()
    speakers = said.filter("role <> 'system'").select(F.col("conv_id").alias("of"), F.col("role").alias("speaker")).distinct()
    views = said.join(speakers, F.col("conv_id").eqNullSafe(F.col("of")))

    own = F.col("role") == F.col("speaker")
    head = (F.when(own, "assistant").when(F.col("role") == "system", "system")
            .otherwise(F.concat(F.lit("user name="), "role")))
    head = F.concat(F.lit(START), head, F.lit("\n"))
    body = F.concat("said", F.lit(END))
    marked = views.select("conv_id", "speaker", "turn", "role", "said", own.alias("own"), F.length(head).alias("skip"),
                          F.length(body).alias("length"), F.concat(head, body, F.lit("\n")).alias("piece"))
    before = Window.partitionBy("conv_id", "speaker").orderBy("turn", "role", "said").rowsBetween(
        Window.unboundedPreceding, -1)
    placed = marked.withColumn("at", F.coalesce(F.sum(F.length("piece")).over(before), F.lit(0)))
    pieces = F.sort_array(F.collect_list(F.struct("at", "piece", "own", "skip", "length")))
    learnt = F.transform(F.filter("pieces", lambda p: p["own"]),
                         lambda p: F.struct((p["at"] + p["skip"]).alias("start"), p["length"].cast("long").alias("length")))
    return (placed.groupBy("conv_id", "speaker").agg(pieces.alias("pieces"))
            .select("conv_id", "speaker", F.size("pieces").alias("n_turns"),
                    F.array_join(F.transform("pieces", lambda p: p["piece"]), "").alias("text"), learnt.alias("mask")))
