"""Near-duplicate embeddings by an epsilon grid order join.

For unit vectors, a cosine of at least c means a distance of at most
``sqrt(2 - 2c)``, epsilon.  Vectors are projected on their leading principal
directions and sorted by the grid cells of side epsilon that they fall into.
The sorted sequence is joined with itself by intervals.  Two intervals are
skipped when their bounding boxes are more than epsilon apart, linked whole when no
two members can be further apart than epsilon, and otherwise halved until
they are small enough to compare every pair.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlanes.llm.blocks import join_blocks, with_block
from freightlanes.llm.components import components, merge
from freightlanes.llm.storage import stored
from freightlanes.llm.vectors import is_finite, longest, matrix

VECTORS_PER_BLOCK = 4096
#: Vectors from which the principal directions are taken; they only steer the order.
SAMPLE_ROWS = 4096
DIRECTIONS = 8
#: Intervals of at most so many vectors are compared pair by pair.
LEAF = 512
#: Bounds are widened by this much, far above rounding errors of unit vectors.
SLACK = 1e-7


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; dividing by the largest part first avoids overflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def principal_directions(sample: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` orthonormal directions in which the rows vary most, as columns."""
    centred = sample - sample.mean(axis=0)
    return np.linalg.eigh(centred.T @ centred)[1][:, ::-1][:, :count]


def grid_order(projected: np.ndarray, epsilon: float, ties: np.ndarray) -> np.ndarray:
    """Sort keys: the grid cells of each row, leading direction first, then bits of ``ties``."""
    bits = max(1, math.ceil(math.log2(2 / epsilon + 1)))
    key = np.zeros(len(projected), np.int64)
    used = 0
    for column in projected.T:
        if used + bits > 46:
            break
        cell = np.clip((column + 1) / epsilon, 0, 2**bits - 1).astype(np.int64)
        key, used = (key << bits) | cell, used + bits
    return (key << 16) | (ties & 0xFFFF)


class _Sequence:
    """Vectors of one block in grid order, with the number of copies of each."""

    def __init__(self, block: dict, width: int, basis: np.ndarray):
        self.ids = np.frombuffer(block["ids"], np.int64)
        self.copies = np.frombuffer(block["copies"], np.int64).astype(np.float64)
        self.unit = unit(np.frombuffer(block["vectors"], np.float64).reshape(-1, width))
        self.projected = self.unit @ basis
        self.known: dict[tuple[int, int], tuple] = {}

    def bounds(self, start: int, end: int) -> tuple:
        """Bounding box of an interval, its centre, and its radius around that."""
        if (start, end) not in self.known:
            box, part = self.projected[start:end], self.unit[start:end]
            centre = part.mean(axis=0)
            radius = math.sqrt(((part - centre) ** 2).sum(axis=1).max())
            self.known[start, end] = box.min(axis=0), box.max(axis=0), centre, radius
        return self.known[start, end]


def join_sequences(a: _Sequence, b: _Sequence, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """How many vectors each member links with (copies counted), and its component.

    Members of ``a`` come first, then those of ``b``, unless both are the same sequence.
    """
    own = a is b
    shift = 0 if own else len(a.ids)
    epsilon = math.sqrt(max(0.0, 2 - 2 * cosine))
    counts = np.zeros(shift + len(b.ids))
    parent = np.arange(len(counts))
    todo = [(0, len(a.ids), 0, len(b.ids))]
    while todo:
        a0, a1, b0, b1 = todo.pop()
        low_a, high_a, centre_a, radius_a = a.bounds(a0, a1)
        low_b, high_b, centre_b, radius_b = b.bounds(b0, b1)
        gap = np.maximum(0, np.maximum(low_a - high_b, low_b - high_a))
        if math.sqrt(gap @ gap) > epsilon + SLACK:
            continue
        same = own and (a0, a1) == (b0, b1)
        furthest = np.linalg.norm(centre_a - centre_b) + radius_a + radius_b
        if furthest < epsilon - SLACK:
            counts[a0:a1] += b.copies[b0:b1].sum()
            if not same:
                counts[shift + b0 : shift + b1] += a.copies[a0:a1].sum()
            members = np.concatenate([np.arange(a0, a1), np.arange(b0, b1) + shift])
            parent = merge(parent, members[:-1], members[1:])
        elif max(a1 - a0, b1 - b0) <= LEAF:
            near = a.unit[a0:a1] @ b.unit[b0:b1].T >= cosine
            if same:
                np.fill_diagonal(near, True)
            counts[a0:a1] += near @ b.copies[b0:b1]
            if not same:
                counts[shift + b0 : shift + b1] += a.copies[a0:a1] @ near
            u, v = np.nonzero(near)
            parent = merge(parent, u + a0, v + b0 + shift)
        elif same:
            middle = (a0 + a1) // 2
            todo += [(a0, middle, a0, middle), (a0, middle, middle, a1), (middle, a1, middle, a1)]
        elif a1 - a0 >= b1 - b0:
            middle = (a0 + a1) // 2
            todo += [(a0, middle, b0, b1), (middle, a1, b0, b1)]
        else:
            middle = (b0 + b1) // 2
            todo += [(a0, a1, b0, middle), (a0, a1, middle, b1)]
    return counts, parent


def _links(distinct: DataFrame, width: int, cosine: float) -> DataFrame:
    """``(node, links, other)`` parts for vectors ``(id, copies, vector)`` without repeats:
    ``links`` add up to the linked vectors, and ``node`` is linked with ``other``."""
    epsilon = math.sqrt(max(1e-6, 2 - 2 * cosine))
    sample = distinct.select("vector").orderBy(F.xxhash64("id")).limit(SAMPLE_ROWS).toPandas()["vector"]
    basis = principal_directions(unit(matrix(sample, width)), DIRECTIONS) if len(sample) else np.zeros((width, 0))

    @F.pandas_udf("long")
    def order_key(vectors: pd.Series, ties: pd.Series) -> pd.Series:
        return pd.Series(grid_order(unit(matrix(vectors, width)) @ basis, epsilon, ties.to_numpy(np.int64)))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["position", "id"])
        vectors = matrix(rows["vector"], width)
        projected = unit(vectors) @ basis
        return pd.DataFrame({
            "block": rows["block"].iloc[:1].to_numpy(),
            "summary": [np.concatenate([projected.min(axis=0), projected.max(axis=0)])],
            "ids": [rows["id"].to_numpy(np.int64).tobytes()],
            "copies": [rows["copies"].to_numpy(np.int64).tobytes()],
            "vectors": [vectors.tobytes()],
        })

    keyed = distinct.withColumn("position", order_key("vector", F.xxhash64("id")))
    packed = stored(
        with_block(keyed, "position", VECTORS_PER_BLOCK)
        .groupBy("block")
        .applyInPandas(pack, "block int, summary array<double>, ids binary, copies binary, vectors binary"),
        "vector-blocks",
    )

    def may_match(boxes: np.ndarray) -> np.ndarray:
        low, high = np.split(boxes, 2, axis=1)
        apart = np.zeros((len(boxes), len(boxes)))
        for k in range(low.shape[1]):
            apart += np.maximum(0, np.maximum(low[:, None, k] - high[None, :, k], low[None, :, k] - high[:, None, k])) ** 2
        return np.sqrt(apart) <= epsilon + SLACK

    def solve(first: dict, second: dict) -> pd.DataFrame:
        a = _Sequence(first, width, basis)
        b = a if first["block"] == second["block"] else _Sequence(second, width, basis)
        counts, parent = join_sequences(a, b, cosine)
        ids = a.ids if a is b else np.concatenate([a.ids, b.ids])
        found = np.flatnonzero(counts)
        return pd.DataFrame({"node": ids[found], "links": counts[found].astype(np.int64), "other": ids[parent[found]]})

    return stored(join_blocks(packed, may_match, solve, "node long, links long, other long"), "vector-links")


def near_duplicates(
    vectors: DataFrame, id_col: str = "vec_id", vector: str = "embedding", cosine: float = 0.95
) -> DataFrame:
    """One row per vector: its id, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other vectors with a cosine of at least ``cosine`` (double
    precision); ``component_id`` is the smallest id that links reach, the vector's own
    included; ``kept`` marks the vector of that id.  Equal vectors are compared once and
    counted as often as they occur.  Vectors that are null, empty, zero or hold null or
    non-finite components link with nothing, nor do rows with a null id (``component_id``
    null, not kept).  A shorter vector counts as padded with zeros.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector).alias("vector"))
    usable = F.col("id").isNotNull() & is_finite("vector") & F.coalesce(F.exists("vector", lambda x: x != 0), F.lit(False))
    good = rows.where(usable)
    distinct = stored(good.groupBy("vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")), "vectors")
    parts = _links(distinct, longest(distinct, "vector"), cosine)
    totals = parts.groupBy("node").agg((F.sum("links") - 1).alias("n_links"))
    joined = components(parts.select("node", "other"))
    # A component of distinct vectors is named by the least id of each, so its least node is its least id.
    named = (
        distinct.join(totals, distinct["id"] == totals["node"])
        .drop("node")
        .join(joined, distinct["id"] == joined["node"], "left")
        .select("vector", "n_links", F.coalesce("component", "id").alias("component_id"))
    )
    linked = good.join(named, "vector").select("id", "n_links", "component_id")
    alone = rows.where(~usable).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.unionByName(alone).select(
        F.col("id").alias(id_col),
        "n_links",
        "component_id",
        F.coalesce(F.col("id") == F.col("component_id"), F.lit(False)).alias("kept"),
    )
