"""Toxicity scores by a factorization machine over hashed terms.

A text is the set of its terms, words and beginnings of words (an insult stays known when
it is inflected), each hashed to a bucket.  In scripts without spaces, each character is a word.  The model has a weight
for each bucket and a short vector for each; the product of two vectors is the
weight of that pair of terms.  So it can learn that an insult beside the mention of a
group counts for more than the two do alone.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlanes.llm.labelled import TRAINING_ROWS, held_out, training_rows
from freightlanes.llm.storage import stored

BUCKETS = 1 << 20
FACTORS = 8
STEPS = 150
LEARNING_RATE = 0.1
PENALTY = 2e-4
#: Terms in fewer training texts than this are left out.
MIN_TEXTS = 8
#: A term is used if its chi-squared statistic against the label reaches this, in all texts or in those with another term.
MIN_CHI_SQUARED = 30.0
#: So many terms that say little on their own, at most, are tried in pairs.
PAIRED_TERMS = 600
#: Characters of text split into terms at a time.
SLICE_CHARS = 8_000_000

_MARKS = string.punctuation + string.digits + "\u00a1\u00bf\u00ab\u00bb\u2026\u2013\u2014\u2018\u2019\u201c\u201d\u201e"
_UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"
#: A term's hash is a polynomial of its bytes in the first number, mixed by the second; its leading bits are the bucket.
_BASE, _MIX, _SHIFT = np.uint64(0x100000001B3), np.uint64(0x9E3779B97F4A7C15), np.uint64(44)

#: Besides the whole word, its beginnings of so many bytes are terms.
PREFIXES = (5, 6, 7, 8)


def buckets_of(words: pa.Array) -> np.ndarray:
    """A row of buckets for each word: of the word, in any case and without marks and digits at its ends,
    and of each of its beginnings.  -1 stands where there is none."""
    terms = pc.cast(pc.utf8_trim(pc.utf8_lower(words), characters=_MARKS), pa.large_string())
    start = np.frombuffer(terms.buffers()[1], np.int64)[terms.offset : terms.offset + len(terms) + 1]
    raw = np.frombuffer(terms.buffers()[2] or b"", np.uint8)[start[0] : start[-1]]
    length, start = np.diff(start), start[:-1] - start[0]
    out = np.full((len(terms), 1 + len(PREFIXES)), -1)
    whole = np.flatnonzero(length)
    if not len(whole):
        return out
    power = np.multiply.accumulate(np.full(length.max(), _BASE))
    place = np.arange(len(raw)) - np.repeat(start, length)
    value = (raw + np.uint64(1)) * power[place]

    def bucket(sums: np.ndarray, ends: np.ndarray | int) -> np.ndarray:
        mixed = (sums + np.uint64(1) * ends) * _MIX
        return ((mixed ^ (mixed >> np.uint64(32))) * _MIX) >> _SHIFT

    out[whole, 0] = bucket(np.add.reduceat(value, start[whole]), length[whole].astype(np.uint64))
    for column, size in enumerate(PREFIXES, 1):
        longer = np.flatnonzero(length > size)
        out[longer, column] = bucket(sum(value[start[longer] + i] for i in range(size)), np.uint64(1 << 40))
    return out


def slices(texts: pa.Array, size: int = SLICE_CHARS):
    """The texts in runs of about ``size`` bytes, with the place of each run's first text."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    piece = np.cumsum(sizes) // size
    edges = np.flatnonzero(np.diff(piece, prepend=-1))
    for start, end in zip(edges, np.append(edges[1:], len(texts)), strict=True):
        yield int(start), texts.slice(int(start), int(end - start))


def terms(texts: pa.Array, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """``(row, bucket)`` of every distinct term of every text, ordered by row.

    ``wanted`` maps buckets to model features; others are left out.
    """
    rows, found = [], []
    for start, part in slices(texts):
        part = pc.fill_null(part, "")
        words = pc.ascii_split_whitespace(part)
        coded = words.flatten().dictionary_encode()
        if pc.any(pc.match_substring_regex(coded.dictionary, _UNSPACED)).as_py():
            words = pc.ascii_split_whitespace(pc.replace_substring_regex(part, _UNSPACED, r" \1 "))
            coded = words.flatten().dictionary_encode()
        buckets = buckets_of(coded.dictionary)
        if wanted is not None:
            buckets = np.where(buckets >= 0, wanted[buckets], -1)
        used = np.flatnonzero((buckets >= 0).any(axis=1)[coded.indices.to_numpy()])
        row = np.repeat(np.arange(len(part)), np.diff(words.offsets.to_numpy()))[used]
        each = buckets[coded.indices.to_numpy()[used]]
        distinct = np.unique((row[:, None] * BUCKETS + each)[each >= 0])
        rows.append(distinct // BUCKETS + start)
        found.append(distinct % BUCKETS)
    return np.concatenate(rows or [np.zeros(0, int)]), np.concatenate(found or [np.zeros(0, int)])


@dataclass
class FactorizationMachine:
    """``bias + sum(weight[i]) + sum over pairs of factors[i] . factors[j]`` over a text's features."""

    feature: np.ndarray  # of each bucket, -1 if unused
    bias: float
    weight: np.ndarray
    factors: np.ndarray

    def margin(self, rows: np.ndarray, features: np.ndarray, count: int) -> np.ndarray:
        out = np.full(count, self.bias) + np.bincount(rows, self.weight[features], count)
        for factor in self.factors.T:
            value = factor[features]
            out += (np.bincount(rows, value, count) ** 2 - np.bincount(rows, value**2, count)) / 2
        return out

    def score(self, texts: pa.Array) -> np.ndarray:
        rows, features = terms(texts, self.feature)
        return 1 / (1 + np.exp(-np.clip(self.margin(rows, features, len(texts)), -30, 30)))


def chi_squared(seen: np.ndarray, positive: np.ndarray, texts: np.ndarray | float, share: np.ndarray | float) -> np.ndarray:
    """How strongly terms depend on the label; 0 for terms in too few texts.

    Each was in ``seen`` of the ``texts``, ``positive`` of them toxic, as is a ``share`` of all.
    """
    expected = seen * share
    spread = expected * (1 - share) * (1 - seen / np.maximum(1, texts))
    chi = np.divide((positive - expected) ** 2, spread, out=np.zeros(np.broadcast(seen, spread).shape), where=spread > 1e-9)
    return np.where(seen >= MIN_TEXTS, chi, 0)


def telling_pairs(rows: np.ndarray, features: np.ndarray, labels: np.ndarray, count: int) -> np.ndarray:
    """Which of ``count`` features matter beside another one: among the texts with either of
    the two, the label depends on whether the other is there too."""
    both, toxic = np.zeros((count, count)), np.zeros((count, count))
    for start in range(0, len(labels), 4096):
        mine = slice(*np.searchsorted(rows, [start, start + 4096]))
        here = np.zeros((min(4096, len(labels) - start), count), np.float32)
        here[rows[mine] - start, features[mine]] = 1
        both += here.T @ here
        toxic += here.T @ (here * labels[start : start + 4096, None].astype(np.float32))
    texts = np.diag(both)[:, None]
    chi = chi_squared(both, toxic, texts, np.diag(toxic)[:, None] / np.maximum(1, texts))
    return (np.minimum(chi, chi.T) >= MIN_CHI_SQUARED).any(axis=1)


def fit(rows: np.ndarray, features: np.ndarray, labels: np.ndarray, feature: np.ndarray) -> FactorizationMachine:
    """Fit by Adam over all rows at once: logistic loss and a squared penalty.

    Text ``rows[i]`` has the feature ``features[i]``; ``feature`` gives the feature of each bucket.
    """
    n, m = len(labels), int(feature.max()) + 1
    share = (labels.sum() + 0.5) / (n + 1)
    # One array holds the bias, the weights and the factors, which start small.
    value = np.concatenate([[np.log(share / (1 - share))], np.zeros(m), np.random.default_rng(0).normal(0, 0.05, m * FACTORS)])
    first, second = np.zeros_like(value), np.zeros_like(value)
    for step in range(1, (STEPS if n else 0) + 1):
        model = FactorizationMachine(feature, value[0], value[1 : m + 1], value[m + 1 :].reshape(m, FACTORS))
        error = 1 / (1 + np.exp(-np.clip(model.margin(rows, features, n), -30, 30))) - labels
        slope = [[error.sum()], np.bincount(features, error[rows], m)]
        factors = np.empty((m, FACTORS))
        for k, factor in enumerate(model.factors.T):
            own = factor[features]
            factors[:, k] = np.bincount(features, error[rows] * (np.bincount(rows, own, n)[rows] - own), m)
        gradient = np.concatenate([*slope, factors.ravel()]) / n + PENALTY * np.append(0, value[1:])
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient**2
        value = value - LEARNING_RATE * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return FactorizationMachine(feature, value[0], value[1 : m + 1], value[m + 1 :].reshape(m, FACTORS))


def train(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text: str = "text", label: str = "toxic",
    training_limit: int = TRAINING_ROWS,
) -> FactorizationMachine:
    """Fit on at most ``training_limit`` labelled documents, none of them held out.

    Without labelled documents, every text scores one half.
    """

    def encode(batches):
        for batch in batches:
            rows, buckets = terms(batch.column("_text"))
            parts = np.split(buckets.astype(np.int32), np.searchsorted(rows, np.arange(1, batch.num_rows)))
            yield pa.RecordBatch.from_pydict({
                "label": batch.column("_label"), "buckets": pa.array([p.tobytes() for p in parts], pa.binary()),
            })

    def count(batches):
        seen, positive = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for toxic, raw in zip(batch.column("label").to_pylist(), batch.column("buckets").to_pylist(), strict=True):
                found = np.frombuffer(raw, np.int32)  # each bucket once
                seen[found] += 1
                positive[found] += toxic
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_pydict({"bucket": used, "seen": seen[used], "positive": positive[used]})

    known = training_rows(docs.select(id_col, F.col(text).alias("_text")), labels, label, id_col, training_limit)
    encoded = stored(known.select("_text", "_label").mapInArrow(encode, "label int, buckets binary"), "terms")
    texts, share = encoded.agg(F.count("label"), F.coalesce(F.avg("label"), F.lit(0.0))).first()
    counts = (
        encoded.mapInArrow(count, "bucket long, seen long, positive long")
        .groupBy("bucket")
        .agg(F.sum("seen").alias("seen"), F.sum("positive").alias("positive"))
        .where(F.col("seen") >= MIN_TEXTS)
        .orderBy("bucket")
        .toPandas()  # one row per bucket at most
    )
    chi = chi_squared(counts["seen"].to_numpy(float), counts["positive"].to_numpy(float), texts, share)
    by_strength = np.argsort(-chi, kind="stable")
    alone = int((chi >= MIN_CHI_SQUARED).sum())
    used = counts["bucket"].to_numpy(np.int64)[by_strength[: alone + PAIRED_TERMS]]
    feature = np.full(BUCKETS, -1, np.int32)
    feature[used] = np.arange(len(used))

    def select(batches):
        for batch in batches:
            found = [feature[np.frombuffer(raw, np.int32)] for raw in batch.column("buckets").to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "label": batch.column("label"), "features": pa.array([f[f >= 0].tobytes() for f in found], pa.binary()),
            })

    examples = encoded.mapInArrow(select, "label int, features binary").toPandas()
    found, known_labels = np.frombuffer(b"".join(examples["features"]), np.int32), examples["label"].to_numpy(np.float64)
    rows = np.repeat(np.arange(len(examples), dtype=np.int32), examples["features"].map(len).to_numpy(np.int64) // 4)
    del examples
    kept = telling_pairs(rows, found, known_labels, len(used)) | (np.arange(len(used)) < alone)
    number = np.append(np.where(kept, np.cumsum(kept) - 1, -1), -1).astype(np.int32)
    found = number[found]
    return fit(rows[found >= 0], found[found >= 0], known_labels, number[feature])


def with_score(docs: DataFrame, model: FactorizationMachine, text: str = "text", out: str = "score") -> DataFrame:
    """``docs`` plus the probability that the text is toxic."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # one array of buckets and a few thousand weights

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(pa.array(texts, pa.large_string(), from_pandas=True)))

    return docs.withColumn(out, score(text))


def toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.5, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` plus ``held_out``, ``score`` and ``predicted`` (1 from ``threshold`` on).

    Null and empty texts have no terms and get the score of the bias alone.  Repeated
    rows each get the same score.
    """
    scored = with_score(docs.withColumn("held_out", held_out(id_col)), train(docs, labels, id_col, text), text)
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``, with the same columns."""
    scored = with_score(docs, train(docs, labels, id_col, text), text, "_toxicity")
    return scored.where(F.col("_toxicity") < threshold).select(*docs.columns)
