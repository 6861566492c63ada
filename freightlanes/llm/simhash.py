"""Near-duplicate documents by SimHash, found through a Gray-order index.

A document's fingerprint has 64 bits, each the majority vote of the hashes of
its word shingles.  Distinct fingerprints are sorted by their rank in the Gray
code.  In that order, fingerprints that share leading bits stand together, and
so form the nodes of a tree.  A node keeps the bits on which all its members agree.
Two nodes whose agreed bits differ in too many places have no links between
their members, and the whole pair is dropped at once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlanes.llm.blocks import join_blocks, with_block
from freightlanes.llm.components import components, merge
from freightlanes.llm.storage import stored

HASH_SEED = 42
#: Words hashed at a time, so that a very long text needs little memory.
CHUNK_WORDS = 50_000
#: Node pairs expanded at a time, for the same reason.
CHUNK_PAIRS = 1 << 20
#: Nodes with at most so many members are compared member by member.
LEAF = 8
FINGERPRINTS_PER_BLOCK = 32_768


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text as a signed 64-bit number.

    A-Z are lower-cased; words are what ASCII white space separates.  A text
    with fewer words than a shingle is one shingle; one without words has 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    total = len(words) - width + 1
    votes = np.zeros(64, np.int64)
    for start in range(0, total, CHUNK_WORDS):
        part = words[start : min(start + CHUNK_WORDS, total) + width - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(width)), strict=False))
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), np.uint64)
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > total, bitorder="little").view("<i8")[0])


def with_fingerprint(docs: DataFrame, text: str = "text", shingle_words: int = 3) -> DataFrame:
    """``docs`` plus ``fingerprint`` (long)."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.withColumn("fingerprint", simhash(text))


def gray_rank(fingerprints: np.ndarray) -> np.ndarray:
    """Position of each unsigned 64-bit pattern in the reflected Gray code."""
    rank = fingerprints.astype(np.uint64)
    for shift in (1, 2, 4, 8, 16, 32):
        rank = rank ^ (rank >> np.uint64(shift))
    return rank


class _Level:
    """Nodes of one tree level: runs of fingerprints with the same ``depth`` leading bits."""

    def __init__(self, fingerprints: np.ndarray, depth: int):
        lead = fingerprints >> np.uint64(64 - depth) if depth else np.zeros_like(fingerprints)
        self.start = np.flatnonzero(np.append(True, lead[1:] != lead[:-1]))
        self.size = np.diff(np.append(self.start, len(fingerprints)))
        self.ones = np.bitwise_and.reduceat(fingerprints, self.start)
        self.agreed = self.ones | ~np.bitwise_or.reduceat(fingerprints, self.start)


def _pairs(start_a, size_a, start_b, size_b):
    """Every (x, y) with x in ``start_a[i] + [0, size_a[i])`` and y likewise, for each i."""
    total = size_a * size_b
    group = np.repeat(np.arange(len(total)), total)
    within = np.arange(len(group)) - np.repeat(np.cumsum(total) - total, total)
    width = size_b[group]
    return start_a[group] + within // width, start_b[group] + within % width


def link_fingerprints(first: np.ndarray, second: np.ndarray | None, max_bits: int) -> np.ndarray:
    """Components of the links between two arrays (or within one, if ``second`` is None).

    Both hold distinct unsigned fingerprints in Gray order.  Links join members with at
    most ``max_bits`` differing bits.  Returns, for each member of ``first`` and then
    ``second``, the first member of its component.
    """
    own = second is None
    second = first if own else second
    shift = 0 if own else len(first)
    parent = np.arange(len(first) + (0 if own else len(second)))
    levels: list[tuple[_Level, _Level]] = []

    def level(k: int) -> tuple[_Level, _Level]:
        while len(levels) <= k:
            a = _Level(first, 2 * len(levels))
            levels.append((a, a if own else _Level(second, 2 * len(levels))))
        return levels[k]

    def settled(nodes: _Level, at: int) -> tuple[np.ndarray, np.ndarray]:
        """Smallest and largest component among each node's members."""
        part = parent[at : at + int(nodes.size.sum())]
        return np.minimum.reduceat(part, nodes.start), np.maximum.reduceat(part, nodes.start)

    todo = [(0, np.zeros(1, np.int64), np.zeros(1, np.int64))] if len(first) and len(second) else []
    while todo:
        depth, i, j = todo.pop()
        a, b = level(depth)
        apart = np.bitwise_count((a.ones[i] ^ b.ones[j]) & a.agreed[i] & b.agreed[j]) <= max_bits
        (low_a, high_a), (low_b, high_b) = settled(a, 0), settled(b, shift)
        joined = (low_a[i] == high_a[i]) & (low_b[j] == high_b[j]) & (low_a[i] == low_b[j])
        i, j = i[apart & ~joined], j[apart & ~joined]
        small = (np.maximum(a.size[i], b.size[j]) <= LEAF) | (depth == 32)
        for which, leaf in ((small, True), (~small, False)):
            x, y = i[which], j[which]
            if leaf:
                start_a, size_a, start_b, size_b = a.start[x], a.size[x], b.start[y], b.size[y]
            elif len(x):
                below_a, below_b = level(depth + 1)
                start_a = np.searchsorted(below_a.start, a.start[x])
                size_a = np.searchsorted(below_a.start, a.start[x] + a.size[x]) - start_a
                start_b = np.searchsorted(below_b.start, b.start[y])
                size_b = np.searchsorted(below_b.start, b.start[y] + b.size[y]) - start_b
            if not len(x):
                continue
            piece = np.cumsum(size_a * size_b) // CHUNK_PAIRS
            for part in np.split(np.arange(len(x)), np.flatnonzero(np.diff(piece)) + 1):
                u, v = _pairs(start_a[part], size_a[part], start_b[part], size_b[part])
                if own:
                    u, v = u[u <= v], v[u <= v]
                if leaf:
                    near = np.bitwise_count(first[u] ^ second[v]) <= max_bits
                    parent = merge(parent, u[near], v[near] + shift)
                else:
                    todo.append((depth + 1, u, v))
    return parent


def _pack(rows: pd.DataFrame) -> pd.DataFrame:
    prints = rows["fingerprint"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(gray_rank(prints))
    prints = prints[order]
    ones, either = np.bitwise_and.reduce(prints), np.bitwise_or.reduce(prints)
    bits = np.unpackbits(np.array([ones, either], np.uint64).view(np.uint8)).astype(float)
    return pd.DataFrame({"block": rows["block"].iloc[:1], "summary": [bits], "prints": [prints.tobytes()]})


def fingerprint_components(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """``(node, component)`` over distinct fingerprints, ``component`` the same for all linked ones.

    ``prints`` has the column ``fingerprint`` without repeats.  Fingerprints that link
    with nothing, and one of each component, are left out.
    """

    @F.pandas_udf("long")
    def rank_key(values: pd.Series) -> pd.Series:
        rank = gray_rank(values.to_numpy(np.int64).view(np.uint64))
        return pd.Series((rank ^ np.uint64(1 << 63)).view(np.int64))

    keyed = with_block(prints.select("fingerprint", rank_key("fingerprint").alias("rank")), "rank", FINGERPRINTS_PER_BLOCK)
    packed = stored(
        keyed.groupBy("block").applyInPandas(_pack, "block int, summary array<double>, prints binary"),
        "fingerprint-blocks",
    )

    def may_match(bits: np.ndarray) -> np.ndarray:
        ones, zeros = bits[:, :64], 1 - bits[:, 64:]
        return ones @ zeros.T + zeros @ ones.T <= max_bits

    def solve(a: dict, b: dict) -> pd.DataFrame:
        first, second = (np.frombuffer(x["prints"], np.uint64) for x in (a, b))
        own = a["block"] == b["block"]
        parent = link_fingerprints(first, None if own else second, max_bits)
        every = (first if own else np.concatenate([first, second])).view(np.int64)
        moved = np.flatnonzero(parent != np.arange(len(parent)))
        return pd.DataFrame({"node": every[moved], "other": every[parent[moved]]})

    return components(join_blocks(packed, may_match, solve, "node long, other long"))


def _least_of_components(prints: DataFrame, key: Column, max_bits: int) -> DataFrame:
    """``(fingerprint, component_id)``: the smallest ``key`` in the component of each fingerprint."""
    groups = prints.groupBy("fingerprint").agg(F.min(key).alias("_least"))
    joined = fingerprint_components(groups.select("fingerprint"), max_bits)
    named = groups.join(joined.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    least = named.groupBy("component").agg(F.min("_least").alias("component_id"))
    return named.join(least, "component").select("fingerprint", "component_id")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text: str = "text", shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents link when their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest id that links reach, the document's own included.
    Null and empty texts have fingerprint zero and link like any other.  Repeated rows
    each get a row.  Rows with a null id link others but give no component their name;
    a component of such rows alone has a null id.
    """
    prints = stored(
        with_fingerprint(docs.select(F.col(id_col).alias("_id"), F.col(text).alias("_text")), "_text", shingle_words)
        .drop("_text"),
        "fingerprints",
    )
    labels = _least_of_components(prints, F.col("_id"), max_bits)
    return prints.join(labels, "fingerprint").select(
        F.col("_id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_each(
    docs: DataFrame, id_col: str = "doc_id", text: str = "text", shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """``docs`` without near duplicates: one row of each component stays.

    It is the one with the smallest id, null ids last; of different texts with that id, the one
    with the smallest hash; of rows that agree in both, any one.
    """
    keyed = docs.withColumn("_hash", F.xxhash64(text))
    prints = stored(
        with_fingerprint(keyed.select(F.col(id_col).alias("_id"), F.col("_hash").alias("_text_hash"), F.col(text).alias("_text")), "_text", shingle_words)
        .drop("_text"),
        "fingerprints",
    )
    key = F.struct(F.col("_id").isNull().alias("unnamed"), F.col("_id").alias("id"), F.col("_text_hash").alias("hash"))
    first = F.col("_id").eqNullSafe(F.col("component_id.id")) & (F.col("_text_hash") == F.col("component_id.hash"))
    rows = prints.join(_least_of_components(prints, key, max_bits), "fingerprint").groupBy("_id", "_text_hash", first.alias("_first")).count()
    # Rows that stay as they are need no entry, so the list is short.
    listed = stored(rows.where(~F.col("_first") | (F.col("count") > 1)), "duplicate-rows")
    same = F.col(id_col).eqNullSafe(F.col("_id")) & (F.col("_hash") == F.col("_text_hash"))
    kept = keyed.join(listed, same, "left_anti")
    repeated = listed.where("_first")
    if not repeated.isEmpty():
        kept = kept.unionByName(keyed.join(repeated, same, "left_semi").dropDuplicates([id_col, "_hash"]))
    return kept.select(*docs.columns)
