"""Chat transcripts for training, without logged snapshots of longer chats.

A chat that is logged after every answer appears as many conversations, each a
prefix of the next. Hashes of all turn prefixes find them: a conversation is
dropped if its whole hash is a shorter prefix's hash of another one. Equal
conversations leave the one with the smallest id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def chat_transcripts(turns: DataFrame) -> DataFrame:
    """(conv_id, n_turns, transcript) of the maximal conversations in `turns` (conv_id, turn, role, text).

    Turns are in order of `turn`, null first, then role and text; repeated rows
    are repeated turns. A null role reads "unknown", a null text is empty. A turn
    without a conv_id belongs to no other, so it stands as a chat of its own, and
    takes no part in the search for snapshots. An empty table gives no rows."""
    every = turns.select("conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    rows = every.where("conv_id is not null")
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = rows.withColumn("place", F.row_number().over(order))
    # Sums of hashes of the turns with their place, 42 bits each, so that a million turns can't overflow.
    part = lambda salt: F.sum(F.shiftrightunsigned(F.xxhash64(F.lit(salt), "place", "role", "text"), 22)).over(
        order.rowsBetween(Window.unboundedPreceding, 0))
    prefixes = placed.select("conv_id", "place", part(1).alias("h1"), part(2).alias("h2"),
                             F.lead("place").over(order).isNull().alias("is_last"))
    key = ["place", "h1", "h2"]
    whole = prefixes.where("is_last").groupBy(*key).agg(F.min("conv_id").alias("conv_id"))
    inner = prefixes.where("not is_last").select(*key).distinct()
    longest = whole.join(inner, key, "left_anti").select("conv_id")
    said = F.concat(F.lit("<|"), "role", F.lit("|>\n"), "text", F.lit("\n"))
    texts = placed.select("conv_id", F.struct("place", said.alias("said")).alias("turn")).join(longest, "conv_id", "left_semi")
    chats = texts.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns")).select(
        "conv_id", F.size("turns").alias("n_turns"), F.array_join("turns.said", "").alias("transcript"))
    return chats.union(every.where("conv_id is null").select("conv_id", F.lit(1), said))
