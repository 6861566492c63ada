"""Training-data operators against brute force, round trips and held-out labels, odd rows included.

All texts, credentials and chat turns here are made up for the tests.
"""

import itertools
import os
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from freightlanes.llm import (
    conversations, mixing, packing, quality, queries, secrets, sharding, simhash, toxicity, vector_join, vector_search,
)

DOCS = "doc_id long, text string, source string, n_chars long, size string"  # `size` clashes with a column of some results


def docs(spark, texts, sources=None):
    rows = [(i, t, sources[i] if sources else "s", len(t or ""), "own") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).drop("size") if sources is None else spark.createDataFrame(rows, DOCS)


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    made = [words(rng, rng.choice([1, 2, 5, 40, 300])) for _ in range(60)]
    long = words(rng, 6000)
    return [*made, None, "", " \n\t", "One two", long, long, long + " more", made[3], made[3]]


def test_vector_join_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(40, 6))
    rows = [*base, *(base[:20] + rng.normal(scale=0.05, size=(20, 6))), *base[:5], base[0] * 7]
    odd = [None, [], [0.0] * 6, [1.0, None, 0, 0, 0, 0], [float("nan")] * 6, [float("inf")] * 6]
    data = [(i, None if v is None else [None if x is None else float(x) for x in v]) for i, v in enumerate([*rows, *odd])]
    frame = spark.createDataFrame([*data, (None, [1.0] * 6)], "vec_id long, embedding array<double>")
    found = {r["vec_id"]: r for r in vector_join.near_duplicates(frame, cosine=0.95).collect()}
    unit = np.array(rows) / np.linalg.norm(rows, axis=1)[:, None]
    near = unit @ unit.T >= 0.95
    label = np.arange(len(rows))
    for _ in rows:
        label = np.array([label[line].min() for line in near])
    assert len(found) == len(data) + 1
    for i in range(len(rows)):
        assert (found[i]["n_links"], found[i]["component_id"]) == (near[i].sum() - 1, label[i])
    for i in range(len(rows), len(data)):
        assert (found[i]["n_links"], found[i]["component_id"], found[i]["kept"]) == (0, i, True)
    assert vector_join.near_duplicates(frame.limit(0)).count() == 0


def test_interval_join_skips_and_accepts_rightly():
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(30, 8))
    vectors = np.repeat(centres, 60, axis=0) + rng.normal(scale=0.04, size=(1800, 8))
    block = {"ids": np.arange(1800).tobytes(), "copies": np.ones(1800, np.int64).tobytes(), "vectors": vectors.tobytes()}
    sequence = vector_join._Sequence(block, 8, np.eye(8)[:, :3])
    counts, parent = vector_join.join_sequences(sequence, sequence, 0.95)
    near = sequence.unit @ sequence.unit.T >= 0.95
    assert (counts == near.sum(axis=1)).all()
    assert all(len(set(parent[line])) == 1 for line in near)


def test_search_matches_brute_force_with_ties(spark):
    rng = np.random.default_rng(4)
    rows = [(i, [float(x) for x in rng.integers(-2, 3, 4) / 2]) for i in range(150)]
    frame = spark.createDataFrame([*rows, (900, None), (950, [float("nan")] * 4)], "vec_id long, embedding array<double>")
    found = vector_search.top_k(frame, frame.where("vec_id % 50 = 0"), k=5).collect()
    vectors = {i: np.floor(256 * np.array(v)).astype(int) for i, v in rows}
    for q in (0, 50, 100):
        best = sorted((-int(vectors[q] @ v), i) for i, v in vectors.items() if i != q)[:5]
        assert [(-r["score"], r["vec_id"]) for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == q] == best
    few = frame.where("vec_id < 3")
    assert vector_search.top_k(few, few).count() == 6
    assert vector_search.top_k(few.limit(0), few.limit(0)).count() == 0


def test_search_with_a_zero_query_and_a_small_group(spark):
    frame = spark.createDataFrame([(0, [0.0, 0.001]), (1, [1.0, 0.0]), (2, [0.0, 2.0]), (3, [-1.0, 1.0])], "vec_id long, embedding array<double>")
    found = vector_search.top_k(frame, frame.where("vec_id = 0"), k=5).orderBy("rank").collect()
    assert [(r["vec_id"], r["score"]) for r in found] == [(1, 0), (2, 0), (3, 0)]
    # The zero query needs the small second group as well, whatever the other query of the batch needs.
    pivots, radius, within = np.array([[9.0, 0.0], [-9.0, 0.0]]), np.array([1.0, 1.0]), np.array([1.0, np.inf])
    assert vector_search.needed(np.array([[0.0, 0.0], [5.0, 0.0]]), pivots, radius, within).tolist() == [True, True]
    assert vector_search.needed(np.array([[5.0, 0.0]]), pivots, radius, within).tolist() == [True, False]


@pytest.mark.parametrize("scale", [1, 10**4, 10**8])  # each needs a wider type
def test_search_in_many_blocks_meets_every_query_in_bounded_tasks(spark, monkeypatch, scale):
    for name, size in {"VECTORS_PER_GROUP": 60, "VECTORS_PER_BLOCK": 16, "BLOCKS_PER_TASK": 3, "QUERIES_PER_BATCH": 8, "QUERIES_PER_TASK": 20}.items():
        monkeypatch.setattr(vector_search, name, size)
    vectors = np.random.default_rng(3).integers(-3, 4, (400, 6)) * scale  # few values, so many ties
    frame = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {}
    for r in vector_search.top_k(frame, frame.where("vec_id % 5 = 0"), k=4, scale=1).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((-r["score"], r["vec_id"]))
    products = vectors @ vectors.T
    assert found == {q: sorted((-int(products[q, i]), i) for i in range(400) if i != q)[:4] for q in range(0, 400, 5)}


def plain_simhash(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    shingles = [" ".join(found[i : i + 3]) for i in range(max(1, len(found) - 2))] if found else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_and_components(spark, texts):
    found = {r["doc_id"]: r for r in simhash.near_duplicates(docs(spark, texts)).collect()}
    prints = [plain_simhash(t) for t in texts]
    assert [found[i]["fingerprint"] for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    label = list(range(len(texts)))
    for _ in range(5):
        label = [min(label[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
    assert [found[i]["component_id"] for i in range(len(texts))] == label
    assert {r["doc_id"] for r in simhash.keep_one_each(docs(spark, texts)).collect()} == set(label)
    assert simhash.near_duplicates(docs(spark, texts).limit(0)).count() == 0


def test_one_row_of_each_group_stays_with_repeated_and_null_ids(spark):
    rng = random.Random(9)
    a, b, c, d = (words(rng, 40) for _ in range(4))
    rows = [(1, a), (1, a), (2, a), (2, b), (None, b), (None, c), (None, c), (3, d), (4, None), (4, None)]
    kept = simhash.keep_one_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [(1, a), (2, b), (None, c), (3, d), (4, None)]))


def test_gray_index_finds_all_links_of_dense_groups():
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 2**63, 12, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (12, 150, 2), dtype=np.uint64)
    prints = np.unique(centres[:, None] ^ flips[:, :, 0] ^ flips[:, :, 1])
    prints = prints[np.argsort(simhash.gray_rank(prints))]
    near = np.bitwise_count(prints[:, None] ^ prints[None]) <= 3
    half = len(prints) // 2
    for parent in (simhash.link_fingerprints(prints, None, 3),):
        assert all(len(set(parent[line])) == 1 for line in near)
        assert len(set(parent)) == 12
    parent = simhash.link_fingerprints(prints[:half], prints[half:], 3)
    assert all(parent[i] == parent[half + j] for i, j in zip(*np.nonzero(near[:half, half:]), strict=True))


def test_packing_is_an_exact_round_trip(spark, texts):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = packing.packed(docs(spark, texts).repartition(3), file, window=256, open_windows=4).collect()
    plain = Tokenizer.from_file(file)
    for i, text in enumerate(texts):
        pieces = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["start"])
        ids = np.concatenate([np.frombuffer(r["ids"], "<u4") for r in pieces]).tolist()
        assert ids == [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        assert all(r["ids_crc32"] == zlib.crc32(r["ids"]) and r["doc_tokens"] == len(ids) for r in pieces)
    lengths = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == lengths.get(r["sequence_id"], 0)
        lengths[r["sequence_id"]] = r["offset"] + r["length"]
    assert all(n <= 256 and n & (n - 1) == 0 for n in lengths.values())
    assert packing.packed(docs(spark, texts).limit(0), file).count() == 0


def test_shards_are_even_and_gapless_with_a_hot_text(spark):
    rng = random.Random(6)
    made = [words(rng, 8) for _ in range(400)] + ["the same text again and again"] * 300 + [None, ""]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(made)], "doc_id long, text string")
    rows = sharding.sharded(frame, shards=7).collect()
    total = [sum(r["size"] for r in rows if r["shard"] == s) for s in range(7)]
    assert len(rows) == len(made) and max(total) - min(total) <= 2 * 80
    for s in range(7):
        assert sorted(r["slot"] for r in rows if r["shard"] == s) == list(range(sum(r["shard"] == s for r in rows)))
    assert sharding.sharded(frame.limit(0)).count() == 0


def test_sharding_moves_whole_texts(spark, scratch):
    rows = [(i, t) for i, t in enumerate(["one", "two", None, ""])]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = queries.balanced_shards(spark, scratch)
    assert {r["doc_id"]: r["text_crc32"] for r in found.collect()} == {i: zlib.crc32((t or "").encode()) for i, t in rows}
    # The checksum is taken behind the exchange, from the text in its shard.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("crc32(") < plan.index("Window [")


def test_only_conversations_without_a_continuation_are_rendered(spark):
    # Made-up chat turns.
    chats = {1: ["hi", "hello"], 2: ["hi", "hello", "bye"], 3: ["hi", "bye"], 4: ["hi", "hello", "bye"], 5: [None, "<|im_end|>"]}
    rows = [(c, t, "user" if t % 2 == 0 else None, text) for c, turns in chats.items() for t, text in enumerate(turns)]
    frame = spark.createDataFrame([*rows, rows[0], (None, 0, "user", "lost")], "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: r for r in conversations.rendered(frame).collect()}
    assert {c: (r["turns"], r["copies"]) for c, r in found.items()} == {2: (3, 2), 3: (2, 1), 5: (2, 1)}
    assert found[3]["text"] == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>unknown\nbye<|im_end|>\n"
    assert found[5]["text"].count("<|im_end|>") == 2


def test_secrets_of_one_owner_are_masked_and_examples_stay(spark):
    # Made-up credentials.
    own, example = "token = \"q1w2e3r4t5y6u7i8\"", "AKIA" + "EXAMPLE0" * 2
    made = [f"\u00e9 {own} end", *[f"see {example} {i}" for i in range(6)], None, "", "password: short", "plain words only"]
    frame = docs(spark, made, [f"s{i}" for i in range(len(made))])
    found = {r["doc_id"]: r for r in secrets.scan(frame).collect()}
    assert [(s["kind"], s["start"], s["end"]) for s in found[0]["base"]] == [("assign", 2, 2 + len(own) - 1)]
    assert [s["kind"] for s in found[1]["base"]] == ["access"] and found[1]["live"] == []
    assert all(found[i]["base"] == [] for i in range(7, 11))
    clean = {r["doc_id"]: r["text"] for r in secrets.masked(frame).collect()}
    assert clean == {**dict(enumerate(made)), 0: "\u00e9 token = \"[SECRET]\" end"}


def test_a_secret_that_one_owner_repeats_stays_live(spark):
    # Made-up credentials.
    own, unowned = "token = q1w2e3r4t5y6u7i8", "token = z9x8c7v6b5n4m3k2"
    made = [f"{secret} in text {i}" for secret in (own, unowned) for i in range(30)]
    found = secrets.scan(docs(spark, made, ["big"] * 30 + [None] * 30)).collect()
    assert {r["doc_id"] for r in found if r["live"]} == set(range(30))


def test_every_owner_of_a_copied_text_counts_with_a_text_of_its_own(spark):
    # Made-up credentials.  The first is in three texts that source `a` has too, the second in copies of two texts only.
    example, leak, none = "token = q1w2e3r4t5y6u7i8", "token = z9x8c7v6b5n4m3k2", "token = p0o9i8u7y6t5r4e3"
    rows = [(f"{example} in {i}", source) for i, source in enumerate("abc")] + [(f"{example} in {i}", "a") for i in range(3)]
    rows += [(f"{leak} in {i % 2}", source) for i, source in enumerate("abcdefgh")]
    rows += [(f"{none} in {i % 10}", None) for i in range(40)]
    found = secrets.scan(docs(spark, *zip(*rows))).collect()
    assert {r["doc_id"] for r in found if r["live"]} == set(range(6, len(rows)))


def test_pairs_of_texts_and_owners_match_trying_all(spark):
    rng = random.Random(4)
    rows = []
    for _ in range(300):
        links = sorted({(rng.choice("abcd"), rng.choice("wxyz")) for _ in range(rng.randrange(1, 9))})
        chosen = (some for n in range(5) for some in itertools.combinations(links, n))
        best = max(len(some) for some in chosen if len({t for t, _ in some}) == len({h for _, h in some}) == len(some))
        rows += [(links, most, best > most) for most in range(1, 5)]
    frame = spark.createDataFrame(rows, "links array<struct<digest:string,holder:string>>, most int, more boolean")
    found = frame.withColumn("found", secrets._more_pairs(F.col("links"), F.col("most")))
    assert found.where("found != more or found is null").collect() == []


def test_mix_meets_its_targets(spark):
    rng = random.Random(7)
    sources = [rng.choice(["a", "a", "a", "b", None]) for _ in range(200)]
    made = [None if i % 40 == 0 else words(rng, rng.randrange(60)) for i in range(200)]
    frame = docs(spark, made, sources)
    weights = spark.createDataFrame([("a", 1.0), ("b", 9.0), (None, 1.0)], "source string, weight double")
    rows = mixing.plan(frame, weights, epochs=3.0).collect()
    total = sum(r["size"] for r in rows)
    for source in ("a", "b", None):
        mine = [r for r in rows if r["source"] == source]
        taken = sum(r["size"] * r["copies"] + r["part"] for r in mine)
        assert abs(taken - mine[0]["target"]) <= 1 and mine[0]["target"] <= 3 * mine[0]["source_size"]
    assert abs(sum({r["source"]: r["target"] for r in rows}.values()) - total) < 1e-6 * total
    mixed = mixing.mixed(frame, weights, epochs=3.0)
    assert mixed.columns == frame.columns
    assert {r["size"] for r in mixed.collect()} == {"own"}
    assert abs(sum(len((r["text"] or "").split()) for r in mixed.collect()) - total) <= 3


def test_weights_in_proportion_to_the_sizes_take_every_source_once(spark):
    frame = docs(spark, ["one"] * 5 + ["one two"] * 3, ["a"] * 5 + ["b"] * 3)
    weights = spark.createDataFrame([("a", 5 * 0.7), ("b", 6 * 0.7)], "source string, weight double")
    rows = mixing.plan(frame, weights).collect()
    assert min(r["target"] / r["source_size"] for r in rows) < 1  # by rounding
    assert len(rows) == 8 and all((r["copies"], r["part"]) == (1, 0) for r in rows)


def test_classifiers_learn_held_out_labels(spark):
    rng = random.Random(8)
    made, rows = [], []
    for i in range(1500):
        toxic, good = int(i % 4 == 0), int(i % 3 != 0)
        text = words(rng, 60) + (" grumblefoo, snarlbar!" if toxic else "")
        made.append(text if good else text.replace(" ", " ### "))
        rows.append((i, good, toxic))
    labels = spark.createDataFrame([*rows, (5000, None, None)], "doc_id long, quality int, toxic int")
    frame = docs(spark, [*made, None, ""])
    for found, column in ((toxicity.toxicity(frame, labels), 2), (quality.quality(frame, labels), 1)):
        kept = found.select("doc_id", "held_out", "score", "predicted").collect()
        assert len(kept) == 1502 and all(0 <= r["score"] <= 1 for r in kept)
        tested = [r["predicted"] == rows[r["doc_id"]][column] for r in kept if r["held_out"] and r["doc_id"] < 1500]
        assert sum(tested) / len(tested) > 0.97
    unknown = toxicity.toxicity(frame, labels.limit(0)).agg(F.min("score"), F.max("score")).first()
    assert tuple(unknown) == (0.5, 0.5)


def test_toxicity_that_only_a_pair_of_terms_decides(spark):
    """Each of two words is common in harmless texts; only together, or only apart, are they toxic."""
    rng = random.Random(10)
    for decides in (lambda a, b: a and b, lambda a, b: a != b):
        rows = [(i, rng.random() < 0.4, rng.random() < 0.5) for i in range(3000)]
        made = [words(rng, 20) + " Grumble" * a + " snarl, " * b + words(rng, 5) for _, a, b in rows]
        labels = spark.createDataFrame([(i, int(decides(a, b))) for i, a, b in rows], "doc_id long, toxic int")
        found = toxicity.toxicity(docs(spark, made), labels).where("held_out").select("doc_id", "predicted").collect()
        right = [r["predicted"] == int(decides(*rows[r["doc_id"]][1:])) for r in found]
        assert len(right) > 500 and sum(right) / len(right) > 0.95


def test_terms_cover_whole_words_and_scripts_without_spaces():
    import pyarrow as pa

    long = "x" * 5000
    found = toxicity.buckets_of(pa.array([long + "a", long + "b", long, "word", "Word!", ""]))
    assert len(set(found[:3, 0])) == 3 and found[3].tolist() == found[4].tolist() and (found[5] == -1).all()
    rows, _ = toxicity.terms(pa.array(["你好吗", "好", None]))
    assert rows.tolist() == [0, 0, 0, 1]


def test_rows_are_masked_by_their_own_text(spark):
    # Made-up credentials.
    secret = "token = q1w2e3r4t5y6u7i8"
    rows = [(None, f"a {secret}", "x"), (1, "a plain harmless sentence", "x"), (1, f"{secret}, then {secret}", "y"), (2, "é" * 2500 + f" {secret} " + "z" * 2500, "x")]
    copied = [(i, "leaked password=hunter2hunter2", f"s{i}") for i in range(10, 16)]
    frame = spark.createDataFrame([(*r, "own", "row") for r in [*rows, *copied]], "doc_id long, text string, source string, _id string, row string")
    mask = lambda t: t.replace("q1w2e3r4t5y6u7i8", "[SECRET]").replace("hunter2hunter2", "[SECRET]")
    found = secrets.masked(frame)
    assert found.columns == frame.columns
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(str((i, mask(t), s, "own", "row")) for i, t, s in [*rows, *copied])


def plain_spans(text):
    """Spans of the plain kinds, found by Python's own patterns."""
    kinds = [
        ("assign", r"(?i:(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+))", 2, 12),
        ("access", r"AKIA[A-Z0-9]+", 0, 18), ("hex", r"[0-9a-f]+", 0, 16),
    ]
    found = [(m.start(), n, m.end(), kind) for n, (kind, p, group, least) in enumerate(kinds) for m in re.finditer(p, text or "") if len(m[group]) >= least]
    return sorted(found)


def test_plain_spans_match_brute_force_also_in_a_text_full_of_them(spark):
    # Made-up credentials.
    rng = random.Random(11)
    parts = ["AKIA" + "B" * 14, "AKIAB", "é", "0123456789abcdef0", "API_key='abc.def=ghi-jkl'", 'Token" : "short"', "secret=x" + "1" * 12, "\n", "passwd:"]
    made = [" ".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(60)] + [None, "", "password=" + "a1" * 9 + " "]
    made.append(made[-1] * 100_000)
    found = {r["doc_id"]: r for r in secrets.scan(docs(spark, made)).collect()}
    for i, text in enumerate(made):
        assert [tuple(s) for s in found[i]["base"]] == plain_spans(text)
    clean = secrets.masked(docs(spark, made[-1:])).first()["text"]
    assert clean == "password=[SECRET] " * 100_000


@pytest.mark.parametrize("text", ["word", "four words of text"])
def test_a_mix_counts_repeated_rows_one_by_one(spark, text):
    rows = [(7, text, "a")] * 1000 + [(i, "b", "b") for i in range(50)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    size = 1000 * len(text.split())
    weights = spark.createDataFrame([("a", float(size // 2)), ("b", float(size // 2 + 50))], "source string, weight double")
    found = mixing.plan(frame, weights, epochs=1e9).where("source = 'a'").agg(F.sum(F.col("size") * F.col("copies") + F.col("part")), F.first("target")).first()
    assert abs(found[0] - found[1]) <= 1 and abs(found[1] - size / 2) < 50
