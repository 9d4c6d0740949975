"""Training texts from conversations with any number of speakers.

Each conversation is told once from the view of every participant: that speaker becomes the
assistant whose words are learned, all others become named users. Only SQL functions are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def rotate_perspectives(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", speaker_col: str = "role",
                        text_col: str = "text", context_speaker: str = "system", part_turns: int = 128, part_rows: int = 1024) -> DataFrame:
    """Rows (conv_id, perspective, part, text, learned, n_turns): the dialogue as each participant sees it.

    ``learned`` lists the character spans (start, end) that the perspective's speaker says,
    each with its end marker; all else is masked. Turns of ``context_speaker`` are in the view of
    everyone and never learned; it is no participant, so a conversation of it alone
    gives no rows. A speaker that is null is called ``unknown``; a null text is an empty turn.
    Markers inside texts are broken up (``<|`` becomes ``< |``) so that no text can end its turn.

    Long conversations come in parts of ``part_turns`` turn numbers, so no row outgrows memory. The first turn
    of ``context_speaker`` opens each later part again, and counts there;
    rows of a null turn number come first. Repeated rows are repeated turns; a part with more than
    ``part_rows`` of them is split further, in the order of speaker and text. An empty table gives no rows.
    """
    speaker = F.coalesce(F.col(speaker_col).cast("string"), F.lit("unknown"))
    said = turns.select(
        F.col(conv_col).alias("conv_id"), F.coalesce(F.col(turn_col).cast("long"), F.lit(-1)).alias("turn"), speaker.alias("speaker"),
        F.replace(F.coalesce(F.col(text_col), F.lit("")), F.lit("<|"), F.lit("< |")).alias("said"))
    # Equal turns are counted before they meet, so a turn repeated without end is one row here.
    said = (said.groupBy("conv_id", "turn", "speaker", "said").agg(F.count("*").alias("n"))
            .withColumn("window", F.floor(F.col("turn") / part_turns)))
    before = Window.partitionBy("conv_id", "window").orderBy("turn", "speaker", "said")
    pieces = (said.withColumn("last", F.sum("n").over(before)).withColumn("first", F.col("last") - F.col("n"))
              .withColumn("slice", F.explode(F.expr(f"sequence(first DIV {part_rows}, (last - 1) DIV {part_rows})")))
              .withColumn("n", F.expr(f"int(least(last, (slice + 1) * {part_rows}) - greatest(first, slice * {part_rows}))")))
    parts = (pieces.groupBy("conv_id", "window", "slice")
             .agg(F.array_sort(F.collect_list(F.struct("turn", "speaker", "said", "n"))).alias("turns"))
             .withColumn("turns", F.expr("flatten(transform(turns, t -> array_repeat(struct(t.speaker, t.said), t.n)))")))
    opening = F.struct(F.lit(context_speaker).alias("speaker"), F.min(F.struct("turn", "said"))["said"].alias("said"))
    context = (said.where(F.col("speaker") == context_speaker).groupBy(F.col("conv_id").alias("of"))
               .agg(opening.alias("opening"), F.min("window").alias("opened")))
    parts = (parts.join(context, F.col("conv_id").eqNullSafe(F.col("of")), "left").drop("of")
             .withColumn("turns", F.expr("IF(window > opened, array_prepend(turns, opening), turns)")))
    people = (said.where(F.col("speaker") != context_speaker).select("conv_id", "speaker").distinct()
              .withColumnRenamed("conv_id", "of").withColumnRenamed("speaker", "perspective"))
    views = parts.join(people, F.col("conv_id").eqNullSafe(F.col("of")))
    heads = (f"transform(turns, t -> concat('{OPEN}', CASE WHEN t.speaker = perspective THEN 'assistant' WHEN t.speaker = '{context_speaker}'"
             f" THEN 'system' ELSE concat('user name=', replace(t.speaker, '<|', '< |')) END, '\\n'))")
    bodies = f"transform(turns, t -> concat(t.said, '{CLOSE}'))"
    ends = ("aggregate(zip_with(heads, bodies, (h, b) -> length(h) + length(b) + 1), CAST(array(0) AS ARRAY<INT>),"
            " (all, n) -> array_append(all, element_at(all, -1) + n))")
    spans = ("transform(filter(sequence(0, size(turns) - 1), i -> turns[i].speaker = perspective),"
             " i -> struct(ends[i] + length(heads[i]) AS start, ends[i + 1] - 1 AS end))")
    return (views.withColumn("heads", F.expr(heads)).withColumn("bodies", F.expr(bodies)).withColumn("ends", F.expr(ends))
            .select("conv_id", "perspective", F.struct("window", "slice").alias("part"),
                    F.expr("array_join(zip_with(heads, bodies, (h, b) -> concat(h, b, '\\n')), '')").alias("text"),
                    F.expr(spans).alias("learned"), F.size("turns").alias("n_turns")))
