"""Short codes for vectors by product quantization, with equal-average search.

A vector is cut into equal parts, and each part is replaced by the number of the nearest entry
in the codebook of its position.  Codebooks are learned by rounds of assigning all parts and moving
each entry to the mean of its parts.

To find the nearest entry, the entries are sorted by the sum of their components.  The squared gap between two
sums, divided by the number of components, is never more than the squared distance.  So the
search starts at the part's own sum, goes outward, and ends when that bound is beyond the best distance found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlanes.llm.skew import attach
from freightlanes.llm.storage import stored
from freightlanes.llm.vectors import is_finite, longest

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096


def largest_component(parts: int, width: int) -> int:
    """A power of two; with components up to it, squared distances and their bounds fit a long."""
    return 1 << min(30 - width.bit_length(), (60 - (parts * width).bit_length()) // 2)


def nearest(values: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each row and its squared distance; of equal distances, the lower number wins."""
    sums = entries.sum(axis=1)
    order = np.argsort(sums, kind="stable")
    sums, own, width = sums[order], values.sum(axis=1), values.shape[1]
    beyond = 1 << 31  # a gap larger than any between two sums
    best, number = np.full(len(values), (1 << 62) // width), np.zeros(len(values), np.int64)
    row, right = np.arange(len(values)), np.searchsorted(sums, own)
    left = right - 1
    while len(row):
        below = np.where(left >= 0, own[row] - sums[left], beyond)
        above = np.where(right < len(sums), sums[np.minimum(right, len(sums) - 1)] - own[row], beyond)
        go = np.minimum(below, above) ** 2 <= width * best[row]
        row, left, right, down = row[go], left[go], right[go], (below <= above)[go]
        entry = order[np.where(down, left, right)]
        distance = ((values[row] - entries[entry]) ** 2).sum(axis=1)
        better = (distance < best[row]) | ((distance == best[row]) & (entry < number[row]))
        best[row[better]], number[row[better]] = distance[better], entry[better]
        left, right = left - down, right + ~down
    return number, best


class Codebooks:
    """``entries[p, e]`` is entry ``e`` for part position ``p``, a row of whole numbers."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Entry numbers and squared distances, a row per vector and a column per part."""
        cut = vectors.reshape(len(vectors), len(self.entries), -1)
        found = [nearest(cut[:, p], entries) for p, entries in enumerate(self.entries)]
        return np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)

    def sha256(self) -> str:
        """Digest of all components in order, as decimal numbers joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def _vectors(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy().astype(np.int64).reshape(batch.num_rows, -1)


def scaled(vectors: DataFrame, parts: int, scale: int, vector: str) -> DataFrame:
    """``vectors`` with a usable vector, which becomes whole numbers ``floor(scale * x)`` in the column ``vector``."""
    good = vectors.where(is_finite(vector))
    longest_vector = longest(good, vector)
    width = max(1, -(-longest_vector // parts)) * parts
    limit = largest_component(parts, width // parts)
    whole = F.transform(vector, lambda x: F.greatest(F.lit(-limit), F.least(F.lit(limit), F.floor(x.cast("double") * scale))).cast("int"))
    padded = F.concat(whole, F.array_repeat(F.lit(0), F.lit(width) - F.size(vector)))
    return stored(good.select(*[c for c in good.columns if c != vector], padded.alias("vector")), "whole-vectors")


def learn(whole: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, id_col: str = "vec_id") -> Codebooks:
    """Codebooks for the whole-number column ``vector``, from all rows.

    The first entries are the parts of the vectors with the smallest ids.  Only they and sums per entry reach the driver.
    """
    first = whole.orderBy(F.col(id_col).asc_nulls_last(), "vector").limit(entries).toPandas()["vector"]
    if not len(first):
        return Codebooks(np.zeros((parts, 0, 0), np.int64))
    books = Codebooks(np.stack([np.array(v, np.int64).reshape(parts, -1) for v in first], axis=1))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(books.entries.shape[:2], np.int64), np.zeros_like(books.entries)
        for batch in batches:
            vectors = _vectors(batch)
            numbers, _ = books.encode(vectors)
            for p, part in enumerate(np.split(vectors, parts, axis=1)):
                count[p] += np.bincount(numbers[:, p], minlength=count.shape[1])
                np.add.at(total[p], numbers[:, p], part)
        part, entry = np.nonzero(count)
        width = total.shape[2]
        yield pa.RecordBatch.from_pydict({
            "part": np.repeat(part, width), "entry": np.repeat(entry, width), "place": np.tile(np.arange(width), len(part)),
            "number": np.repeat(count[part, entry], width), "total": total[part, entry].ravel(),
        })

    for _ in range(rounds):
        found = (
            whole.select("vector").mapInArrow(sums, "part long, entry long, place long, number long, total long")
            .groupBy("part", "entry", "place").agg(F.sum("number").alias("number"), F.sum("total").alias("total"))
            .toPandas()  # one row per component of the codebooks
        )
        moved = books.entries.copy()
        moved[found["part"], found["entry"], found["place"]] = found["total"] // found["number"]
        books = Codebooks(moved)
    return books


def encoded(whole: DataFrame, books: Codebooks) -> DataFrame:
    """``whole`` with its column ``vector`` replaced by ``code`` (two hex digits for each part) and ``error``."""
    others = [c for c in whole.columns if c != "vector"]
    fields = [f"`{c}` {whole.schema[c].dataType.simpleString()}" for c in others]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers, distances = books.encode(_vectors(batch))
            code = [raw.tobytes().hex() for raw in numbers.astype(np.uint8)]
            columns = [batch.column(c) for c in others] + [pa.array(code, pa.string()), pa.array(distances.sum(axis=1))]
            yield pa.RecordBatch.from_arrays(columns, names=[*others, "code", "error"])

    return whole.mapInArrow(encode, ", ".join([*fields, "code string", "error long"]))


def compressed(
    vectors: DataFrame, id_col: str = "vec_id", vector: str = "embedding", label: str = "label",
    parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE,
) -> DataFrame:
    """``(id, code, error, label_error, codebooks_sha256)`` for every usable vector.

    ``error`` is the squared distance between the vector, as whole numbers, and its code;
    ``label_error`` adds it up over all rows with the same label (nulls together; null if it passes a long).

    Vectors that are null, empty or hold null or non-finite components are left out.  A shorter vector, or one that
    can't be cut into equal parts, counts as padded with zeros.  Components too large for exact distances are held at
    ``largest_component``.  Rows with a null id are coded too and come last when the first entries are chosen;
    repeated rows each count.  At most 256 entries fit a code.  Other columns are ignored.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label).alias("label"), F.col(vector).alias("embedding"))
    whole = scaled(rows, parts, scale, "embedding")
    books = learn(whole, parts, entries, rounds, "id")
    coded = stored(encoded(whole, books), "codes")
    per_label = coded.groupBy("label").agg(F.count(F.lit(1)).alias("rows"), F.try_sum("error").alias("label_error"))
    return attach(coded, stored(per_label, "label-errors"), "label", "rows").select(
        F.col("id").alias(id_col), "code", "error", "label_error", F.lit(books.sha256()).alias("codebooks_sha256")
    )
