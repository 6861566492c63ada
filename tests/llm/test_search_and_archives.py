"""Vector codes, ranked search and web archives against brute force and exact round trips.

All texts, pages and damaged archives here are made up for the tests.
"""

import gzip
import hashlib
import math
import random
import re
from base64 import b32encode

import numpy as np
import pytest

from freightlanes.llm import lexical, vector_codes, warc


def plain_codes(vectors, parts=8, entries=16, rounds=6):
    """Product quantization by comparing every part with every entry, in exact whole numbers."""
    width = len(vectors[0]) // parts
    cut = [[[math.floor(4096 * x) for x in v[p * width : (p + 1) * width]] for p in range(parts)] for v in vectors]
    books = [[list(v[p]) for v in cut[:entries]] for p in range(parts)]

    def assign():
        return [[min((sum((x - y) ** 2 for x, y in zip(part, e, strict=True)), i) for i, e in enumerate(books[p])) for p, part in enumerate(v)] for v in cut]

    for _ in range(rounds):
        chosen = assign()
        for p in range(parts):
            for e in range(len(books[p])):
                mine = [v[p] for v, c in zip(cut, chosen, strict=True) if c[p][1] == e]
                if mine:
                    books[p][e] = [sum(column) // len(mine) for column in zip(*mine, strict=True)]
    listed = ",".join(str(x) for book in books for entry in book for x in entry)
    return assign(), hashlib.sha256(listed.encode()).hexdigest()


def test_vector_codes_match_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = [[float(x) for x in v] for v in rng.normal(size=(300, 16))]
    vectors[20:40] = vectors[:20]
    vectors[50] = [0.0] * 16
    labels = [None if i % 5 == 0 else i % 3 for i in range(300)]
    odd = [(1000, None, 1), (1001, [float("nan")] * 16, 1), (1002, [1.0, None] * 8, 1), (1003, [], 1)]
    rows = [*zip(range(300), vectors, labels, strict=True), *odd]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(5)
    found = {r["vec_id"]: r for r in vector_codes.compressed(frame).collect()}
    expected, digest = plain_codes(vectors)
    assert set(found) == set(range(300))
    per_label = {}
    for i, parts in enumerate(expected):
        assert found[i]["code"] == "".join(f"{e:02x}" for _, e in parts)
        assert found[i]["error"] == sum(d for d, _ in parts)
        assert found[i]["codebooks_sha256"] == digest
        per_label[labels[i]] = per_label.get(labels[i], 0) + found[i]["error"]
    assert all(found[i]["label_error"] == per_label[labels[i]] for i in range(300))


def test_vector_codes_of_few_short_huge_and_no_vectors(spark):
    rows = [(1, [1.0, 2.0], 0), (None, [1.0], 0), (3, [1e300, -1e300, 0.5], None), (1, [1.0, 2.0], 0)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = vector_codes.compressed(frame).collect()
    assert len(found) == 4 and all(r["error"] == 0 for r in found)
    assert vector_codes.compressed(frame.limit(0)).count() == 0


def test_nearest_entry_search_keeps_ties_and_stops_early():
    rng = np.random.default_rng(2)
    values, entries = rng.integers(-4, 5, (2000, 3)), rng.integers(-4, 5, (40, 3))
    number, distance = vector_codes.nearest(values, entries)
    every = ((values[:, None] - entries[None]) ** 2).sum(axis=2)
    assert (number == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def split(text):
    return TERM.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def plain_ranking(docs, queries, k):
    """Every document scored for every query."""
    split_docs = {i: split(t) for i, t in docs.items()}
    n, total = sum(bool(t) for t in split_docs.values()), sum(map(len, split_docs.values()))
    found = {}
    for q, text in queries.items():
        scores = []
        for i, own in split_docs.items():
            m = 75 + (25 * len(own) * n) // max(1, total)
            score = 0
            for term in split(text):
                tf, df = own.count(term), sum(term in t for t in split_docs.values())
                score += math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) * ((10**9 * tf) // (1000 * tf + 12 * m))
            if score > 0:
                scores.append((-score, i))
        found[q] = sorted(scores)[:k]
    return found


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(3)
    known = [f"w{i}" for i in range(60)]
    rates = [1 / (i + 1) for i in range(60)]
    docs = {i: " ".join(rng.choices(known, rates, k=rng.choice([3, 30, 200]))) for i in range(300)}
    docs |= {300: None, 301: "", 302: " ,;. ", 303: "Été W1-w2 été", 304: docs[0], 305: docs[0]}
    queries = {i: " ".join(rng.choices(known, k=12)) for i in range(20)}
    queries |= {20: "Été! w1 w1 W1", 21: "unheard of", 22: None, 23: "", 24: docs[0]}
    return docs, queries


def test_search_matches_scoring_every_document(spark, corpus, monkeypatch):
    monkeypatch.setattr(lexical, "QUERY_CHARS", 300)  # several groups of queries
    docs, queries = corpus
    rows = [(i, t, "clash") for i, t in docs.items()]
    frame = spark.createDataFrame(rows, "doc_id long, text string, score string").repartition(4)
    asked = spark.createDataFrame([*queries.items(), (0, queries[0])], "item_id long, text string")
    found = {}
    for r in lexical.top_documents(frame, asked, k=7).orderBy("item_id", "rank").collect():
        found.setdefault(r["item_id"], []).append((-r["score"], r["doc_id"]))
        assert r["rank"] == len(found[r["item_id"]])
    assert found == {q: hits for q, hits in plain_ranking(docs, queries, 7).items() if hits}
    assert lexical.top_documents(frame.limit(0), asked).count() == 0
    assert lexical.top_documents(frame, asked.limit(0)).count() == 0


def test_bounds_of_pairs_skip_documents_and_blocks(corpus):
    import pyarrow as pa

    docs, queries = corpus
    asked = [[t] for t in queries.values() if t]
    vocabulary, counts = lexical.term_counts(asked)
    texts = pa.RecordBatch.from_pydict({"id": list(docs), "text": pa.array(docs.values(), pa.string())})
    (row,) = (r for b in lexical.index_blocks(iter([texts]), vocabulary) for r in b.to_pylist())
    weight = np.arange(1, len(vocabulary) + 1) * 10
    pairs = lexical.paired(counts, weight)
    block = lexical.Block(row, weight, 300, 20_000)
    most, _ = block.pair_maxima(pairs.pairs, 5)
    seen = []
    add = block._add
    block._add = lambda pair, times, only=None: seen.append(only) or add(pair, times, only)
    for numbers, times in pairs.asked:
        every = block.best(pairs.pairs[numbers], times, most[numbers], 1, 5)
        least = int(every[1].min(initial=1 << 60))
        again = block.best(pairs.pairs[numbers], times, most[numbers], least, 5)
        assert [x.tolist() for x in every] == [x.tolist() for x in again]
        assert not len(block.best(pairs.pairs[numbers], times, most[numbers], 1 << 61, 5)[0])
    assert sum(only is not None for only in seen) > 20  # weak pairs were looked up for candidates only
    joint = most[:, 2] > 0
    assert (most[joint, 2] < most[joint, 0] + most[joint, 1]).any()


def test_long_texts_are_cut_between_terms(monkeypatch):
    monkeypatch.setattr(lexical, "SLICE_BYTES", 7)
    text = "ab cd, ééééééééé x " + "y" * 40 + " Zz"
    assert [t.decode() for part in lexical.terms(text.encode()) for t in part] == split(text)


PAGES = "page_id long, url string, html string, record_type string"


@pytest.mark.parametrize("range_bytes", [100, 1000, 1 << 20])
def test_archives_are_an_exact_round_trip(spark, tmp_path, range_bytes):
    rng = random.Random(4)
    made = ["<p>" + "".join(rng.choices("abc é\n", k=rng.choice([5, 500, 5000]))) for _ in range(40)]
    made += [made[0], made[0], "", None, "short", "short", "x" * 300_000]
    rows = [(i, f"http://example.test/{i} \r\nX: y", t, "clash") for i, t in enumerate(made)]
    frame = spark.createDataFrame([*rows, rows[1], (None, None, made[1], None), (None, None, "lost", None), (None, None, "lost", None)], PAGES)
    files = warc.write(frame.repartition(3), str(tmp_path / "out"), least_revisit_bytes=6, archive_bytes=9000)
    found = warc.read(spark, files, range_bytes).where("record_type <> 'warcinfo'").withColumn("page_id", warc.page_of("record_id")).collect()
    assert len(found) == len(made) + 4 and files.count() > 3
    assert len({(r["path"], r["position"]) for r in found}) == len(found)
    for r in found:
        if r["page_id"] is None:
            continue
        payload = (made[r["page_id"]] or "").encode()
        same = [i for i, t in enumerate(made) if (t or "").encode() == payload]
        first = max(same) if len(payload) >= 6 else r["page_id"]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), b32encode(hashlib.sha1(payload).digest()).decode())
        assert r["record_type"] == ("response" if first == r["page_id"] else "revisit")
        assert r["refers_to"] == (None if first == r["page_id"] else warc.record_name(first))
        assert r["payload"] == (payload if first == r["page_id"] else None)
        assert r["url"] == f"http://example.test/{r['page_id']}%20%0D%0AX:%20y"
    assert sorted(r["record_type"] for r in found if r["page_id"] is None) == ["response", "response", "revisit"]


def test_archives_with_magic_in_payloads_and_damage(spark, tmp_path):
    # A payload that holds gzip members of its own, then a record with a broken checksum, then a good one.
    inner = b"\x1f\x8b\x08" * 50 + gzip.compress(b"no archive") * 20
    first = warc.record("resource", "urn:x-test:1", "2026-01-01T00:00:00Z", inner)
    broken = bytearray(warc.record("resource", "urn:x-test:2", "2026-01-01T00:00:00Z", b"lost"))
    broken[-8] ^= 1
    last = warc.record("resource", "urn:x-test:3", "2026-01-01T00:00:00Z", b"good")
    path = tmp_path / "made.warc.gz"
    path.write_bytes(first + bytes(broken) + last)
    files = spark.createDataFrame([(str(path), path.stat().st_size, 3)], "path string, bytes long, records long")
    for range_bytes in (10, 100, 1 << 20):
        rows = warc.read(spark, files, range_bytes).orderBy("position").collect()
        assert [(r["record_type"], r["payload"]) for r in rows] == [("resource", inner), ("damaged", None), ("resource", b"good")]
    assert warc.read(spark, files.limit(0)).count() == 0
    assert warc.write(spark.createDataFrame([], PAGES), str(tmp_path / "none")).count() == 0
