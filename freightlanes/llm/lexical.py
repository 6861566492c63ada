"""Ranked search for words: the best documents for every query, by pair-bound MaxScore.

Documents are indexed in blocks.  A block lists, for each term of the queries, the documents that hold it and the
score it adds there (its impact).  Besides the largest impact of each term, a block keeps the largest joint impact of
pairs of terms, found by intersecting their lists.  Two frequent terms seldom peak in the same document, so a pair's
bound is lower than the sum of its two.

A query adds up these bounds from the smallest on.  Documents that hold only terms whose bounds together stay
below the score that the results surely reach are never looked at; whole blocks go the same way.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightlanes.llm.storage import stored

#: A block is closed at so many documents or entries in its lists.
BLOCK_DOCUMENTS, BLOCK_ENTRIES = 16_384, 1_000_000
#: Text is split into terms by so many bytes at a time.
SLICE_BYTES = 8_000_000
#: Queries are answered in groups of about so many characters, which bounds what every task gets.
QUERY_CHARS = 4_000_000
#: How much more slowly the score grows with repeats in longer documents, in percent.
LENGTH_SHARE = 25

#: Letters, digits and everything beyond ASCII stay, A-Z in lower case; other characters part terms.
_TERM_BYTES = bytes(ord(chr(c).lower()) if c < 128 and chr(c).isalnum() else c if c > 127 else 32 for c in range(256))


def terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, in order, in lists of bounded length."""
    start = 0
    while start < len(text):
        part = text[start : start + SLICE_BYTES].translate(_TERM_BYTES)
        if start + SLICE_BYTES < len(text):
            cut = part.rfind(b" ")
            while cut < 0:  # one term longer than a slice
                more = text[start + len(part) : start + len(part) + SLICE_BYTES].translate(_TERM_BYTES)
                part += more
                cut = part.rfind(b" ") if more else len(part)
            part = part[:cut]
        yield part.split()
        start += len(part) + 1


@dataclass
class Queries:
    """Queries as pairs of terms; an odd last term is paired with itself, its second count 0."""

    pairs: np.ndarray  # distinct (term, term)
    asked: list[tuple[np.ndarray, np.ndarray]]  # per query: numbers of pairs, and how often it has their two terms


def term_counts(queries: list[list[str]]) -> tuple[dict[bytes, int], list[dict[int, int]]]:
    """The vocabulary of queries, each a list of texts, and the number of times each query has each term."""
    vocabulary: dict[bytes, int] = {}
    counts = []
    for texts in queries:
        count: dict[int, int] = {}
        for text in texts:
            for part in terms(text.encode("utf-8", "replace")):
                for term in part:
                    number = vocabulary.setdefault(term, len(vocabulary))
                    count[number] = count.get(number, 0) + 1
        counts.append(count)
    return vocabulary, counts


def paired(counts: list[dict[int, int]], weight: np.ndarray) -> Queries:
    """Pair the terms of each query in the order of their weights, so that frequent terms meet."""
    known: dict[tuple[int, int], int] = {}
    asked = []
    for count in counts:
        order = sorted((t for t in count if weight[t] > 0), key=lambda t: (weight[t], t))
        pairs = list(zip(order[::2], order[1::2], strict=False)) + [(t, t) for t in order[len(order) & ~1 :]]
        times = [(count[a], count[b] if a != b else 0) for a, b in pairs]
        numbers = [known.setdefault(pair, len(known)) for pair in pairs]
        asked.append((np.array(numbers, np.int64), np.array(times, np.int64).reshape(-1, 2)))
    return Queries(np.array(list(known), np.int64).reshape(-1, 2), asked)


def index_blocks(batches: Iterator[pa.RecordBatch], vocabulary: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """Blocks of the documents ``(id, text)``, in the order of their ids, so that a place settles ties.

    Only terms of the vocabulary are listed; ``lengths`` counts all terms.
    """
    ids, lengths, entries, listed = [], [], [], 0

    def block() -> pa.RecordBatch:
        column, size = pa.concat_arrays(ids), np.array(lengths, np.int64)
        order = pc.sort_indices(column).to_numpy()
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        document = np.repeat(place, [len(e) for e in entries])
        found, times = np.unique(np.concatenate(entries) * len(order) + document, return_counts=True)
        term, count = np.unique(found // len(order), return_counts=True)
        return pa.RecordBatch.from_pydict({
            "ids": pa.ListArray.from_arrays(pa.array([0, len(order)], pa.int32()), column.take(pa.array(order))),
            "filled": [int((size > 0).sum())],
            "total": [int(size.sum())],
            "lengths": [size[order].tobytes()],
            "terms": pa.array([term.astype(np.int32)]),
            "documents": pa.array([count.astype(np.int64)]),
            "places": [(found % len(order)).astype(np.int32).tobytes()],
            "times": [times.astype(np.int64).tobytes()],
        })

    for batch in batches:
        column = batch.column("id")
        for i, text in enumerate(batch.column("text")):
            raw = text.as_buffer() if text.is_valid else None
            length, known = 0, [np.zeros(0, np.int64)]
            for part in terms(raw.to_pybytes()) if raw else ():
                length += len(part)
                known.append(np.array([n for n in map(vocabulary.get, part) if n is not None], np.int64))
            ids.append(column.slice(i, 1))
            lengths.append(length)
            entries.append(np.concatenate(known))
            listed += len(entries[-1])
            if len(ids) >= BLOCK_DOCUMENTS or listed >= BLOCK_ENTRIES:
                yield block()
                ids, lengths, entries, listed = [], [], [], 0
    if ids:
        yield block()


class Block:
    """The lists of one block, with impacts in place of counts."""

    def __init__(self, row: dict, weight: np.ndarray, documents: int, total: int):
        self.lengths = np.frombuffer(row["lengths"], np.int64)
        damp = 100 - LENGTH_SHARE + LENGTH_SHARE * self.lengths * documents // max(1, total)
        places, times = np.frombuffer(row["places"], np.int32), np.frombuffer(row["times"], np.int64)
        count = np.asarray(row["documents"], np.int64)
        impacts = np.repeat(weight[row["terms"]], count) * (1_000_000_000 * times // (1000 * times + 12 * damp[places]))
        self.lists = {}
        end = 0
        for term, n in zip(np.asarray(row["terms"]).tolist(), count.tolist(), strict=True):
            self.lists[term] = places[end : end + n], impacts[end : end + n]
            end += n
        self.sums = np.zeros(len(self.lengths), np.int64)

    def pair_maxima(self, pairs: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """For each pair: the largest impacts of the first term, of the second, and of both in one document;
        and the impact, of one term or both, that ``k`` documents reach."""
        highest = {t: int(impacts.max()) for t, (_, impacts) in self.lists.items()}
        kth = {t: int(np.partition(i, -k)[-k]) for t, (_, i) in self.lists.items() if len(i) >= k}
        most, reached = np.zeros((len(pairs), 3), np.int64), np.zeros(len(pairs), np.int64)
        for n, (a, b) in enumerate(pairs.tolist()):
            most[n, :2] = highest.get(a, 0), highest.get(b, 0)
            reached[n] = max(kth.get(a, 0), kth.get(b, 0))
            if a != b and a in self.lists and b in self.lists:
                (first, one), (second, other) = self.lists[a], self.lists[b]
                self.sums[first] = one
                both = self.sums[second]
                joint = (both + other)[both > 0]
                self.sums[first] = 0
                if len(joint):
                    most[n, 2] = joint.max()
                if len(joint) >= k:
                    reached[n] = max(reached[n], np.partition(joint, -k)[-k])
        return most, reached

    def best(self, pairs: np.ndarray, times: np.ndarray, most: np.ndarray, least: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the ``k`` best documents for a query, leaving out scores below ``least``.

        ``pairs`` has its pairs of terms, ``times`` how often it has each, and ``most`` the maxima of each pair.
        """
        both = times.min(axis=1)
        bound = both * most.max(axis=1) + ((times - both[:, None]) * most[:, :2]).sum(axis=1)
        order = np.argsort(bound, kind="stable")
        reach = np.cumsum(bound[order])  # what the terms of the weakest pairs can add up to
        if not len(reach) or reach[-1] < least:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        skipped = int(np.searchsorted(reach, least))
        for n in order[skipped:]:
            self._add(pairs[n], times[n])
        found = np.flatnonzero(self.sums)
        if len(found) >= k:
            least = max(least, int(np.partition(self.sums[found], -k)[-k]))
        for at in range(skipped - 1, -1, -1):
            found = found[self.sums[found] + reach[at] >= least]
            self._add(pairs[order[at]], times[order[at]], found)
        score = self.sums[found]
        top = np.lexsort((found, -score))[:k]
        top = top[score[top] >= least]
        found, score = found[top], score[top]
        self.sums[:] = 0
        return found, score

    def _add(self, pair: np.ndarray, times: np.ndarray, only: np.ndarray | None = None) -> None:
        """Add the impacts of a pair to the sums; with ``only``, at least for those documents."""
        for term, n in zip(pair.tolist(), times.tolist(), strict=True):
            if n and term in self.lists:
                places, impacts = self.lists[term]
                if only is not None and len(only) * 16 < len(places):
                    at = np.minimum(np.searchsorted(places, only), len(places) - 1)
                    here = places[at] == only
                    self.sums[only[here]] += n * impacts[at[here]]
                else:
                    self.sums[places] += n * impacts


_INDEX = "filled long, total long, lengths binary, terms array<int>, documents array<long>, places binary, times binary"


def _answered(docs: DataFrame, queries: list[list[str]], k: int) -> DataFrame:
    """``(query, id, score)`` for one group of queries; ``query`` is the place in ``queries``."""
    spark = docs.sparkSession
    vocabulary, counts = term_counts(queries)
    known = spark.sparkContext.broadcast(vocabulary)
    id_type = docs.schema["id"].dataType.simpleString()
    index = stored(docs.mapInArrow(lambda b: index_blocks(b, known.value), f"ids array<{id_type}>, {_INDEX}"), "term-lists")

    sizes = index.agg(F.sum("filled"), F.sum("total")).first()
    documents, total = sizes[0] or 0, sizes[1] or 0
    holding = np.zeros(len(vocabulary), np.int64)
    per_term = index.select(F.explode(F.arrays_zip("terms", "documents")).alias("t")).groupBy("t.terms").agg(F.sum("t.documents").alias("n")).toPandas()  # one row per term
    holding[per_term["terms"]] = per_term["n"]
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    shared = spark.sparkContext.broadcast((paired(counts, weight), weight))

    def bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, weights = shared.value
        for batch in batches:
            for i, row in enumerate(batch.to_pylist()):
                most, reached = Block(row, weights, documents, total).pair_maxima(asked.pairs, k)
                columns = [batch.column(c).slice(i, 1) for c in batch.schema.names]
                yield pa.RecordBatch.from_arrays([*columns, pa.array([most.tobytes()]), pa.array([reached])], names=[*batch.schema.names, "most", "reached"])

    bounded = stored(index.mapInArrow(bounds, f"ids array<{id_type}>, {_INDEX}, most binary, reached array<long>"), "term-bounds")
    surely = np.zeros(len(shared.value[0].pairs), np.int64)
    reached = bounded.select(F.posexplode("reached").alias("pair", "score")).where("score > 0").groupBy("pair").agg(F.max("score").alias("score")).toPandas()
    surely[reached["pair"]] = reached["score"]

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, weights = shared.value
        best = [np.zeros(0, np.int64)] * len(asked.asked)  # the scores of each query's best documents so far
        for batch in batches:
            for i, row in enumerate(batch.drop_columns(["ids", "reached"]).to_pylist()):
                block, most = Block(row, weights, documents, total), np.frombuffer(row["most"], np.int64).reshape(-1, 3)
                ids = batch.column("ids").slice(i, 1).flatten()
                query, places, scores = [], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
                for number, (pairs, times) in enumerate(asked.asked):
                    least = max(1, int(surely[pairs].max(initial=0)), int(best[number][-1]) if len(best[number]) == k else 0)
                    place, score = block.best(asked.pairs[pairs], times, most[pairs], least, k)
                    best[number] = np.sort(np.append(best[number], score))[::-1][:k]
                    query += [number] * len(place)
                    places.append(place)
                    scores.append(score)
                yield pa.RecordBatch.from_pydict({
                    "query": pa.array(query, pa.int32()), "id": ids.take(pa.array(np.concatenate(places))), "score": np.concatenate(scores),
                })

    return bounded.mapInArrow(answer, f"query int, id {id_type}, score long")


def top_documents(
    docs: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "doc_id", text: str = "text",
    query_id: str = "item_id", query: str = "text",
) -> DataFrame:
    """``(query id, rank, document id, score)``: the ``k`` best documents for each query, among those that score above 0.

    Terms are runs of letters, digits and characters beyond ASCII; only A-Z are lower-cased.  With N documents
    that have a term, L terms in all of them, n in one, and df documents that hold a term, which counts tf times:
    its weight w is ``floor(1000 ln((2N + 2) / (2df + 1)))``, a document's m is ``75 + 25nN div L``, and the score
    adds up ``w (10^9 tf div (1000 tf + 12m))`` over the query's terms, as often as it has them.  Equal scores rank by document id.

    Null and empty texts have no terms.  Repeated rows of ``docs`` are results of their own; those with a null id
    come last among equal scores.  Different texts under one query id, null included, are one query; equal ones count once.
    Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
    asked = queries.select(F.col(query_id).alias("name"), F.col(query).alias("text")).where("text is not null").distinct()
    asked = stored(asked.groupBy("name").agg(F.array_sort(F.collect_list("text")).alias("texts")), "queries")
    chars = asked.agg(F.sum(F.aggregate("texts", F.lit(0).cast("long"), lambda n, t: n + F.length(t)))).first()[0] or 0
    groups = chars // QUERY_CHARS + 1
    name = asked.schema["name"]
    answers = None
    for group in range(groups):
        part = asked.where(F.pmod(F.xxhash64("name"), F.lit(groups)) == group).orderBy("name")
        table = part.toArrow()  # bounded by the number of groups
        if not len(table):
            continue
        found = stored(_answered(rows, table.column("texts").to_pylist(), k), "answers")
        numbers = pa.array(range(len(table)), pa.int32())
        names = docs.sparkSession.createDataFrame(table.select(["name"]).append_column("query", numbers))
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.col("id").asc_nulls_last())
        ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).join(F.broadcast(names), "query")
        ranked = ranked.select(F.col("name").cast(name.dataType).alias(query_id), "rank", F.col("id").alias(id_col), "score")
        answers = ranked if answers is None else answers.unionByName(ranked)
    if answers is None:
        none = f"`{query_id}` {name.dataType.simpleString()}, rank int, `{id_col}` {rows.schema['id'].dataType.simpleString()}, score long"
        return docs.sparkSession.createDataFrame([], none)
    return answers
