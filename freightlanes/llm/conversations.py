"""Chat transcripts from conversation logs, without logs that a longer one continues.

Chat systems often log a conversation anew after every turn.  Such a snapshot holds the first turns
of a later one.  Every turn gets a rolling hash of the conversation up to it; a conversation whose last
hash is found inside a longer one is a snapshot.  Only the others are rendered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightlanes.llm.storage import stored


def _distinct_turns(turns: DataFrame) -> DataFrame:
    """``turns(conv_id, turn, role, text)`` with ``place`` (from 1), repeats of the same logged turn left out."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    same = F.lit(True)
    for name in ("turn", "role", "text"):
        same = same & F.lag(name).over(order).eqNullSafe(F.col(name))
    fresh = turns.withColumn("_again", same & (F.row_number().over(order) > 1)).where("not _again").drop("_again")
    return fresh.withColumn("place", F.row_number().over(order))


def _turn_hash(salt: int) -> Column:
    parts = [F.coalesce(c, F.lit("")) for c in ("role", "text")]
    return F.xxhash64(F.lit(salt), "place", F.isnull("role"), F.isnull("text"), *parts)


def maximal(turns: DataFrame) -> DataFrame:
    """``(conv_id, copies)`` of the conversations that no longer one begins with.

    Of equal conversations, the one with the smallest id stands for all ``copies``.
    The rolling hash of a conversation's first n turns combines the hashes of each turn with its
    place.  It has 128 bits, so that chance matches need not be expected.
    """
    upto = Window.partitionBy("conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("conv_id")
    rolling = stored(
        _distinct_turns(turns).select(
            "conv_id",
            "place",
            F.count(F.lit(1)).over(whole).alias("turns"),
            *[F.bit_xor(_turn_hash(salt)).over(upto).alias(name) for salt, name in ((1, "first_hash"), (2, "second_hash"))],
        ),
        "turn-hashes",
    )
    key = ["place", "first_hash", "second_hash"]
    complete = rolling.where("place = turns").groupBy(*key).agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("copies"))
    begun = rolling.where("place < turns").select(*key).distinct()
    return complete.join(begun, key, "left_anti").select("conv_id", "copies")


def rendered(conversations: DataFrame) -> DataFrame:
    """``(conv_id, turns, copies, text)``: every maximal conversation in ChatML.

    Turns stand in the order of their number, then role and text, if numbers repeat; a turn that was logged
    twice alike counts once.  A null role becomes ``unknown`` and a null text an empty one; a null number comes
    first.  Rows with a null conversation id belong to no conversation and are left out.  Control tokens inside
    a text are broken up with a space, so that they can't open or end a turn.
    """
    turns = conversations.select("conv_id", "turn", "role", "text").where("conv_id is not null")
    kept = maximal(turns)
    safe = F.regexp_replace(F.coalesce("text", F.lit("")), r"<\|(im_start|im_end)\|>", "< |$1| >")
    role = F.regexp_replace(F.coalesce("role", F.lit("unknown")), r"<\|(im_start|im_end)\|>", "< |$1| >")
    line = F.concat(F.lit("<|im_start|>"), role, F.lit("\n"), safe, F.lit("<|im_end|>\n"))
    # A set, as a turn that was logged twice alike counts once.
    logged = F.collect_set(F.struct("turn", F.isnotnull("role"), "role", F.isnotnull("text"), "text", line.alias("line")))
    return (
        turns.join(kept, "conv_id")
        .groupBy("conv_id", "copies")
        .agg(F.array_sort(logged).alias("logged"))
        .select("conv_id", F.size("logged").alias("turns"), "copies", F.array_join("logged.line", "").alias("text"))
    )
