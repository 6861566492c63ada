"""Quality scores by gradient-boosted trees over statistics of a text.

Every text is reduced to a few numbers, such as the share of symbols, of distinct words or of
repeated lines.  The trees are grown on histograms of those numbers and stored as arrays,
one slot per node of a complete tree, so that a batch of texts walks down a tree with
a few numpy operations.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlanes.llm.labelled import TRAINING_ROWS, held_out, training_rows

TREES = 120
DEPTH = 4
BINS = 64
LEARNING_RATE = 0.1
#: Least sum of second derivatives in a leaf, and the penalty on leaf values.
MIN_WEIGHT = 5.0
PENALTY = 5.0

_BYTE = np.arange(256)
_CLASSES = np.stack([
    (_BYTE >= 65) & (_BYTE <= 90),  # capitals
    (_BYTE >= 97) & (_BYTE <= 122),  # small letters
    (_BYTE >= 48) & (_BYTE <= 57),  # digits
    (_BYTE == 32) | ((_BYTE >= 9) & (_BYTE <= 13)),  # white space
    _BYTE >= 128,  # parts of other letters and signs
    np.isin(_BYTE, list(b".,;:'\"()?-")),  # marks of ordinary prose
    np.isin(_BYTE, list(b"#$%&*|!<>{}[]=+/\\^~_@`")),  # other symbols
]).astype(float)

STATISTICS = [
    "log_bytes", "log_words", "capitals", "small_letters", "digits", "space", "other_bytes", "prose_marks", "symbols",
    "word_length", "long_words", "short_words", "distinct_words", "top_word", "log_lines", "distinct_lines", "line_length",
    "distinct_triples", "sentence_length",
]


def statistics(text: str | None) -> list[float]:
    """The numbers named in ``STATISTICS``, over the whole text (null counts as empty)."""
    raw = (text or "").encode("utf-8", "replace")
    size = max(1, len(raw))
    words = raw.lower().split()
    count = max(1, len(words))
    lines = [x for x in raw.split(b"\n") if x.strip()]
    shares = _CLASSES @ np.bincount(np.frombuffer(raw, np.uint8), minlength=256) / size
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    codes: dict[bytes, int] = {}
    coded = np.fromiter((codes.setdefault(w, len(codes)) for w in words), np.int64, len(words))
    triples = (coded[:-2] * 1_000_003 + coded[1:-1]) * 1_000_003 + coded[2:]
    return [
        np.log1p(len(raw)), np.log1p(len(words)), *shares,
        lengths.sum() / count, (lengths > 12).sum() / count, (lengths <= 3).sum() / count,
        len(codes) / count, np.bincount(coded).max(initial=0) / count,
        np.log1p(len(lines)), len(set(lines)) / max(1, len(lines)), np.log1p(len(raw) / max(1, len(lines))),
        len(np.unique(triples)) / max(1, len(triples)), np.log1p(len(words) / (1 + raw.count(b". ") + raw.count(b".\n"))),
    ]


@dataclass
class BoostedTrees:
    """Trees as arrays: node i has the children 2i + 1 and 2i + 2; the last level holds the values."""

    base: float
    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray  # trees x inner nodes; larger values go right
    value: np.ndarray  # trees x leaves

    def margin(self, x: np.ndarray) -> np.ndarray:
        out, rows = np.full(len(x), self.base), np.arange(len(x))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value, strict=True):
            node = np.zeros(len(x), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            out += value[node - len(feature)]
        return out

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(x), -30, 30)))


def _grow(binned: np.ndarray, edges: np.ndarray, gradient: np.ndarray, weight: np.ndarray):
    """One tree, level by level, from sums per node, feature and bin."""
    rows, features = binned.shape
    inner = 2**DEPTH - 1
    feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
    node = np.zeros(rows, np.int64)
    for level in range(DEPTH):
        first, width = 2**level - 1, 2**level
        cell = ((node - first)[:, None] * features + np.arange(features)) * BINS + binned
        shape = (width, features, BINS)
        g, h = (
            np.bincount(cell.ravel(), np.repeat(v, features), width * features * BINS).reshape(shape).cumsum(axis=2)
            for v in (gradient, weight)
        )
        all_g, all_h = g[:, :, -1:], h[:, :, -1:]
        gain = g**2 / (h + PENALTY) + (all_g - g) ** 2 / (all_h - h + PENALTY) - all_g**2 / (all_h + PENALTY)
        gain[(h < MIN_WEIGHT) | (all_h - h < MIN_WEIGHT)] = 0
        best = gain.reshape(width, -1).argmax(axis=1)
        split = gain.reshape(width, -1).max(axis=1) > 1e-9
        chosen, at = best // BINS, best % BINS
        feature[first : first + width] = chosen
        threshold[first : first + width] = np.where(split, edges[chosen, np.minimum(at, BINS - 2)], np.inf)
        own = node - first
        node = 2 * node + 1 + (split[own] & (binned[np.arange(rows), chosen[own]] > at[own]))
    leaf = node - inner
    g, h = (np.bincount(leaf, v, inner + 1) for v in (gradient, weight))
    return feature, threshold, -LEARNING_RATE * g / (h + PENALTY), leaf


def fit(x: np.ndarray, labels: np.ndarray) -> BoostedTrees:
    """Boost ``TREES`` trees on the logistic loss."""
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    base = float(np.log(share / (1 - share)))
    margin = np.full(len(labels), base)
    if len(x):
        edges = np.quantile(x, np.arange(1, BINS) / BINS, axis=0).T
        binned = np.stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, x.T, strict=True)], axis=1)
    trees = []
    for _ in range(TREES if len(x) else 0):
        chance = 1 / (1 + np.exp(-margin))
        *tree, leaf = _grow(binned, edges, chance - labels, chance * (1 - chance))
        trees.append(tree)
        margin += tree[2][leaf]
    inner = 2**DEPTH - 1
    shapes = ((0, inner), (0, inner), (0, inner + 1))
    parts = [np.stack(p) for p in zip(*trees, strict=True)] if trees else [np.zeros(s) for s in shapes]
    return BoostedTrees(base, *parts)


def with_statistics(docs: DataFrame, text: str, out: str) -> DataFrame:
    """``docs`` plus the array of ``statistics``."""

    @F.pandas_udf("array<double>")
    def measure(texts: pd.Series) -> pd.Series:
        return texts.map(statistics)

    return docs.withColumn(out, measure(text))


def train(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text: str = "text", label: str = "quality",
    training_limit: int = TRAINING_ROWS,
) -> BoostedTrees:
    """Fit on at most ``training_limit`` labelled documents, none of them held out.

    Without labelled documents, every text scores one half.
    """
    known = training_rows(docs.select(id_col, F.col(text).alias("_text")), labels, label, id_col, training_limit)
    rows = with_statistics(known, "_text", "x").select(id_col, "_label", "x").toPandas().sort_values(id_col)
    x = np.stack(rows["x"].to_numpy()) if len(rows) else np.zeros((0, len(STATISTICS)))
    return fit(x, rows["_label"].to_numpy(np.float64))


def quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` plus ``held_out``, ``score`` (the chance of good quality) and ``predicted``.

    ``predicted`` is 1 from ``threshold`` on.  Null and empty texts are scored like any other,
    by statistics that are all zero.  Repeated rows each get the same score.
    """
    model = train(docs, labels, id_col, text)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([statistics(t) for t in texts]).reshape(-1, len(STATISTICS))))

    scored = docs.withColumn("held_out", held_out(id_col)).withColumn("score", score(text))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
