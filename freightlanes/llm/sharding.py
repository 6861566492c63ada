"""Shards of nearly equal bytes by a histogram sort.

Rows are ordered by a hashed key.  To find where to cut that order, candidate keys are laid
between the bounds known so far, the exact bytes below each candidate are counted
over all partitions, and the bounds are drawn closer, until every cut is as near its
target as asked.  Then the rows are exchanged once, straight to their places.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightlanes.llm.storage import stored

#: Counted for each row besides its text.
ROW_BYTES = 16
#: Candidate keys between the bounds of each cut, per counting pass.
PROBES = 32
#: Low bits of a key that tell apart rows with the same text.
TIE_BITS = 24
#: A cut may be off by this share of a shard.
TOLERANCE = 0.001
#: Shards with more bytes are sorted by several tasks each.
BYTES_PER_TASK = 4 << 30
_LOW, _HIGH = -(1 << 63), (1 << 63) - 1


def sort_key(text: str, id_col: str) -> Column:
    """A hash of the text, then bits of a hash of the id: equal texts stand together."""
    group = F.shiftleft(F.shiftright(F.xxhash64(F.coalesce(F.col(text), F.lit(""))), TIE_BITS), TIE_BITS)
    return group.bitwiseOR(F.shiftrightunsigned(F.xxhash64(F.lit(1), F.col(id_col)), 64 - TIE_BITS))


def count_below(keys: DataFrame, candidates: np.ndarray) -> np.ndarray:
    """Exact bytes of all ``keys(key, size)`` below each of the sorted candidates."""

    def tally(parts):
        sums = np.zeros(len(candidates) + 1, np.int64)
        for part in parts:
            place = np.searchsorted(candidates, part["key"].to_numpy(np.int64), side="right")
            np.add.at(sums, place, part["size"].to_numpy(np.int64))
        found = np.flatnonzero(sums)
        yield pd.DataFrame({"place": found, "bytes": sums[found]})

    counted = keys.mapInPandas(tally, "place long, bytes long").groupBy("place").agg(F.sum("bytes").alias("bytes"))
    sums = np.zeros(len(candidates) + 1, np.int64)
    for row in counted.collect():  # one row per candidate at most
        sums[row["place"]] = row["bytes"]
    return np.cumsum(sums)[:-1]


def find_cuts(keys: DataFrame, pieces: int, tolerance: float = TOLERANCE) -> np.ndarray:
    """``pieces - 1`` keys that cut ``keys(key, size)`` into pieces of equal bytes.

    Each is within ``tolerance`` of a piece, or at the nearest key if a single key has more bytes.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    target = np.arange(1, pieces) * total / pieces
    low, high = np.full(len(target), _LOW, object), np.full(len(target), _HIGH, object)
    below_low, below_high = np.zeros(len(target)), np.full(len(target), float(total))
    best, miss = low.copy(), target.copy()
    open_cuts = np.flatnonzero(miss > tolerance * total / pieces)
    while len(open_cuts):
        spans = {i: sorted({int(low[i]) + (int(high[i]) - int(low[i])) * k // (PROBES + 1) for k in range(1, PROBES + 1)}) for i in open_cuts}
        candidates = np.array(sorted(set().union(*spans.values())), np.int64)
        below = count_below(keys, candidates)
        for i in open_cuts:
            mine = np.searchsorted(candidates, np.array(spans[i], np.int64))
            off = np.abs(below[mine] - target[i])
            if off.min() < miss[i]:
                best[i], miss[i] = int(candidates[mine[off.argmin()]]), off.min()
            under = mine[below[mine] <= target[i]]
            over = mine[below[mine] > target[i]]
            if len(under) and int(candidates[under[-1]]) > low[i]:
                low[i], below_low[i] = int(candidates[under[-1]]), below[under[-1]]
            if len(over) and int(candidates[over[0]]) < high[i]:
                high[i], below_high[i] = int(candidates[over[0]]), below[over[0]]
        open_cuts = np.array([i for i in open_cuts if miss[i] > tolerance * total / pieces and high[i] - low[i] > 1], int)
    return np.sort(best.astype(np.int64))


def sharded(
    docs: DataFrame, shards: int = 40, id_col: str = "doc_id", text: str = "text", tolerance: float = TOLERANCE
) -> DataFrame:
    """``docs`` plus ``size``, ``shard`` (0 to ``shards - 1``) and ``slot`` (its place there, from 0).

    ``size`` is the UTF-8 bytes of the text plus ``ROW_BYTES``; a null text has none.  The bytes of
    two shards differ by little more than ``tolerance``, or by one row if rows are larger than that.
    Equal texts stand together, and so in one shard unless a cut falls among them; a large group of
    copies is spread over as many shards as it fills.  Reruns give every row the same place.
    """
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES
    keyed = docs.withColumn("size", size).withColumn("_key", sort_key(text, id_col))
    keys = stored(keyed.select(F.col("_key").alias("key"), "size"), "shard-keys")
    total = keys.agg(F.sum("size")).first()[0] or 0
    parts = max(1, -(-total // (shards * BYTES_PER_TASK)))
    cuts = find_cuts(keys, shards * parts, tolerance)

    @F.pandas_udf("int")
    def piece(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, key.to_numpy(np.int64), side="right").astype(np.int32))

    rows = {r["piece"]: r["count"] for r in keys.groupBy(piece("key").alias("piece")).count().collect()}
    starts = []
    for i in range(shards * parts):
        starts.append(0 if i % parts == 0 else starts[-1] + rows.get(i - 1, 0))
    order = Window.partitionBy("_piece").orderBy("_key", id_col)
    start = F.array(*[F.lit(s) for s in starts]) if parts > 1 else None
    placed = keyed.withColumn("_piece", piece("_key")).withColumn("slot", F.row_number().over(order).cast("long") - 1)
    if start is not None:
        placed = placed.withColumn("slot", F.col("slot") + F.element_at(start, F.col("_piece") + 1))
    return placed.withColumn("shard", F.floor(F.col("_piece") / parts).cast("int")).drop("_piece", "_key")
