"""Exact top-k search by inner product, as a Voronoi join.

Vectors are grouped by their nearest pivot.  For each group a summary keeps the
pivot, the largest distance from it, and the distance within which k members
lie.  These give every query a score that k vectors surely reach, and every group a
score that none of its members can exceed.  A batch of queries is sent only to
bundles with a group that can still hold a result.  A bundle meets its queries in one
task, block by block, and passes over blocks that cannot beat what was found before.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightlanes.llm.storage import stored
from freightlanes.llm.vectors import is_finite, longest, matrix
from freightlanes.session import shuffle_partitions

VECTORS_PER_GROUP = 4096
#: Pivots at most; it bounds the summaries that each task gets.
MAX_PIVOTS = 512
#: A task compares so many queries with so many vectors at a time.
QUERIES_PER_BATCH = 1024
VECTORS_PER_BLOCK = 8192
#: About so many queries, and at most so many blocks of vectors, are in the memory of a task.
QUERIES_PER_TASK = 65_536
BLOCKS_PER_TASK = 32
_LOWEST = np.iinfo(np.int64).min


def scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products of integers, in the fastest type that holds them."""
    largest = [max(abs(int(m.min(initial=0))), abs(int(m.max(initial=0)))) for m in (queries, vectors)]
    bound = largest[0] * largest[1] * queries.shape[1]
    kind = np.float32 if bound < 2**24 else np.float64 if bound < 2**53 else np.int64
    return queries.astype(kind) @ vectors.astype(kind).T


def highest(row: np.ndarray, ids: np.ndarray, value: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` entries of each row with the highest values, in order, ties to smaller ids."""
    order = np.lexsort((ids, -value, row))
    row, ids, value = row[order], ids[order], value[order]
    top = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[top], ids[top], value[top]


def best(queries: np.ndarray, query_ids: np.ndarray, blocks: list[dict], k: int) -> pd.DataFrame:
    """The ``k`` best vectors of each query but itself, over all ``blocks``.

    A block has ``ids``, ``vectors``, and their ``centre`` with the ``radius`` that holds them all.
    """
    length = np.linalg.norm(queries.astype(np.float64), axis=1)
    row, ids, value = (np.empty(0, np.int64) for _ in range(3))
    least = np.full(len(queries), _LOWEST)
    for block in blocks:
        open_rows = np.flatnonzero(_ceiling(queries @ block["centre"], length, block["radius"]) >= least)
        if not len(open_rows):
            continue
        found = scores(queries[open_rows], block["vectors"])
        cut = least[open_rows]
        if found.shape[1] > k and (cut == _LOWEST).any():
            own = query_ids[open_rows, None] == block["ids"][None, :]
            others = np.where(own, np.array(_LOWEST, found.dtype), found)
            cut = np.maximum(cut, np.partition(others, -k, axis=1)[:, -k].astype(np.int64))
        r, c = np.nonzero(found >= cut[:, None].astype(found.dtype))
        other = query_ids[open_rows[r]] != block["ids"][c]
        r, c = r[other], c[other]
        parts = (row, open_rows[r]), (ids, block["ids"][c]), (value, found[r, c].astype(np.int64))
        row, ids, value = highest(*map(np.concatenate, parts), k)
        full = np.flatnonzero(np.arange(len(row)) - np.searchsorted(row, row) == k - 1)
        least[row[full]] = value[full]
    return pd.DataFrame({"query_id": query_ids[row], "vec_id": ids, "score": value})


def _group(vectors: DataFrame, pivots: np.ndarray, width: int) -> DataFrame:
    """``vectors`` plus the number of the nearest pivot and the distance from it."""
    squares = (pivots**2).sum(axis=1)

    @F.pandas_udf("pivot int, distance double")
    def nearest(column: pd.Series) -> pd.DataFrame:
        rows = matrix(column, width)
        pivot = np.argmin(squares - 2 * rows @ pivots.T, axis=1)
        return pd.DataFrame({"pivot": pivot.astype(np.int32), "distance": np.linalg.norm(rows - pivots[pivot], axis=1)})

    return vectors.withColumn("near", nearest("vector")).select("*", "near.pivot", "near.distance").drop("near")


def _integers(*vectors: DataFrame) -> type:
    """The narrowest type that holds every component."""
    ends = [v.agg(F.min(F.array_min("vector")), F.max(F.array_max("vector"))).first() for v in vectors]
    low, high = min(e[0] or 0 for e in ends), max(e[1] or 0 for e in ends)
    return next(t for t in (np.int16, np.int32, np.int64) if np.iinfo(t).min <= low and high <= np.iinfo(t).max)


def _packed(rows: DataFrame, rows_per_block: int, width: int, kind: type, k: int) -> DataFrame:
    """One row per block.  A group with many rows is dealt over several blocks by id."""
    sizes = {r["pivot"]: r["count"] for r in rows.groupBy("pivot").count().collect()}
    blocks = {pivot: -(-n // rows_per_block) for pivot, n in sizes.items()}

    @F.pandas_udf("int")
    def block_of(pivot: pd.Series, spread: pd.Series) -> pd.Series:
        return (spread % pivot.map(blocks).astype("int64")).astype("int32")

    def pack(part: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({
            "pivot": part["pivot"].iloc[:1].to_numpy(),
            "block": part["block"].iloc[:1].to_numpy(),
            "radius": [part["distance"].max()],
            "nearest": [np.sort(part["distance"].to_numpy())[: k + 1]],
            "ids": [part["id"].to_numpy(np.int64).tobytes()],
            "vectors": [matrix(part["vector"], width, kind).tobytes()],
        })

    schema = "pivot int, block int, radius double, nearest array<double>, ids binary, vectors binary"
    return rows.withColumn("block", block_of("pivot", F.xxhash64("id"))).groupBy("pivot", "block").applyInPandas(pack, schema)


def _ceiling(centre: np.ndarray, length: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """A score that no member of a group exceeds, with room for rounding errors."""
    return centre + length * radius + 1e-9 * (1 + np.abs(centre) + length * radius)


def needed(queries: np.ndarray, pivots: np.ndarray, radius: np.ndarray, within: np.ndarray) -> np.ndarray:
    """Whether any of the queries can have a result in each group.

    A member at distance d from its pivot p scores between ``q.p - |q|d`` and ``q.p + |q|d``.
    ``radius`` is the largest d of a group; enough members for a whole result lie ``within``,
    which is infinite for a group with too few members.  Such a group assures no score.
    """
    length = np.linalg.norm(queries, axis=1)[:, None]
    centre = queries @ pivots.T
    enough = np.isfinite(within)
    reached = (centre[:, enough] - length * within[enough]).max(axis=1, keepdims=True, initial=-np.inf)
    return (_ceiling(centre, length, radius) >= reached).any(axis=0)


def top_k(
    vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector: str = "embedding", scale: int = 256
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` vectors with the highest inner product.

    Components x become ``floor(scale * x)``, so scores are exact integers (they must fit
    a long).  Equal scores rank by smaller id.  A query never finds its own id; with fewer
    than ``k`` other vectors it finds them all.  Vectors that are null, empty or hold null or
    non-finite components take no part on either side, nor do rows with a null id.  A shorter
    vector counts as padded with zeros.  A repeated query row counts once; a repeated vector
    row is a result of its own.
    """

    def whole(df: DataFrame) -> DataFrame:
        good = df.select(F.col(id_col).alias("id"), F.col(vector).alias("vector")).where(
            F.col("id").isNotNull() & is_finite("vector")
        )
        return good.withColumn("vector", F.transform("vector", lambda x: F.floor(x.cast("double") * scale)))

    data, asked = stored(whole(vectors), "search-vectors"), whole(queries).distinct()
    count, width = data.count(), max(longest(data, "vector"), longest(asked, "vector"))
    chosen = data.orderBy(F.xxhash64("id"), "id").limit(max(1, min(MAX_PIVOTS, -(-count // VECTORS_PER_GROUP))))
    pivots = matrix(chosen.toPandas()["vector"], width)
    if not len(pivots):
        pivots = np.zeros((1, width))

    kind = _integers(data, asked)
    blocks = stored(_packed(_group(data, pivots, width), VECTORS_PER_BLOCK, width, kind, k), "search-blocks")
    groups = (
        blocks.groupBy("pivot")
        .agg(
            F.max("radius").alias("radius"),
            F.count(F.lit(1)).alias("blocks"),
            F.slice(F.array_sort(F.flatten(F.collect_list("nearest"))), 1, k + 1).alias("nearest"),
        )
        .toPandas()
    )
    centres = pivots[groups["pivot"].to_numpy(np.int64)]
    radius = groups["radius"].to_numpy(np.float64)
    # The query itself may be a member, so k + 1 members are needed.
    within = np.array([n[k] if len(n) > k else np.inf for n in groups["nearest"]])
    # Blocks are numbered group by group and dealt over the bundles.
    sizes = groups["blocks"].to_numpy(np.int64)
    number = np.zeros(len(pivots), np.int64)
    number[groups["pivot"].to_numpy(np.int64)] = np.cumsum(sizes) - sizes
    total = int(sizes.sum())
    bundles = max(1, -(-total // BLOCKS_PER_TASK), min(total, shuffle_partitions(vectors.sparkSession)))
    reached = [np.unique((number[p] + np.arange(n)) % bundles) for p, n in zip(groups["pivot"], sizes, strict=True)]
    shares = max(1, -(-asked.count() // QUERIES_PER_TASK))

    @F.pandas_udf("array<int>")
    def targets(batch: pd.Series) -> pd.Series:
        def of(packed: bytes) -> list:
            rows = np.frombuffer(packed, kind).reshape(-1, width).astype(np.float64)
            return sorted({int(b) for g in np.flatnonzero(needed(rows, centres, radius, within)) for b in reached[g]})

        return batch.map(of)

    @F.pandas_udf("int")
    def bundle_of(pivot: pd.Series, block: pd.Series) -> pd.Series:
        return pd.Series(((number[pivot.to_numpy(np.int64)] + block.to_numpy(np.int64)) % bundles).astype(np.int32))

    batches = _packed(_group(asked, pivots, width), QUERIES_PER_BATCH, width, kind, k)
    sent = batches.select(
        F.explode(targets("vectors")).alias("bundle"), F.pmod(F.xxhash64("pivot", "block"), F.lit(shares)).alias("share"), "ids", "vectors"
    )
    bundled = blocks.select(
        bundle_of("pivot", "block").alias("bundle"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shares - 1).cast("long"))).alias("share"),
        "pivot", "radius", "ids", "vectors",
    )

    def solve(asking: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        rows = np.frombuffer(b"".join(asking["vectors"]), kind).reshape(-1, width)
        ids = np.frombuffer(b"".join(asking["ids"]), np.int64)
        members = [
            {
                "ids": np.frombuffer(b.ids, np.int64), "vectors": np.frombuffer(b.vectors, kind).reshape(-1, width),
                "centre": pivots[b.pivot], "radius": b.radius,
            }
            for b in held.itertuples()
        ]
        starts = range(0, len(ids), QUERIES_PER_BATCH)
        found = [best(rows[i : i + QUERIES_PER_BATCH], ids[i : i + QUERIES_PER_BATCH], members, k) for i in starts]
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)

    keys = ["bundle", "share"]
    found = sent.groupBy(*keys).cogroup(bundled.groupBy(*keys)).applyInPandas(solve, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
