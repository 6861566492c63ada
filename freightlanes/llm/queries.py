"""Every operator of this package applied to a dataset folder, as ``(spark, dataset_folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlanes.llm import (
    conversations, lexical, mixing, packing, quality, secrets, sharding, simhash, toxicity, vector_codes, vector_join,
    vector_search, warc,
)
from freightlanes.operators.ordered import row_numbers
from freightlanes.session import scratch_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file() -> str:
    """The tokenizer that sequences are packed with, in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings with a cosine of at least 0.95, with their number of links and their component."""
    return vector_join.near_duplicates(_table(spark, folder, "embeddings"), cosine=0.95)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that each document is of good quality."""
    scored = quality.quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return scored.select("doc_id", "held_out", "score", "predicted")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document stands in training sequences of 4096 tokens."""
    return packing.packed(_table(spark, folder, "documents"), tokenizer_file(), keep_ids=False).drop("ids")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that each document is toxic."""
    scored = toxicity.toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return scored.select("doc_id", "held_out", "score", "predicted")


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of each document and its place there, with 40 shards of nearly equal bytes."""
    placed = sharding.sharded(_table(spark, folder, "documents"), shards=40)
    # Read from the placed rows, so that whole texts move to their shards.
    crc = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    return placed.select(
        "doc_id", "size", crc.alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def chat_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation that no longer one continues, as one text."""
    return conversations.rendered(_table(spark, folder, "conversations"))


def text_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash of each document and its component of near duplicates."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), shingle_words=3, max_bits=3)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each document: counts and a digest of the plain matches, and all spans,
    those that look live listed once more as ``live``."""
    found = secrets.scan(_table(spark, folder, "documents"))
    live = F.transform("live", lambda s: s.withField("kind", F.lit("live")).withField("rank", F.lit(len(secrets.KINDS))))
    count = [F.expr(f"cast(size(filter(base, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind in secrets.BASE]
    return found.select(
        "doc_id", *count,
        F.sha2(secrets.listed(F.col("base")), 256).alias("base_sha256"),
        secrets.listed(F.concat("base", F.array_distinct(live))).alias("spans"),
    )


def source_weights(docs: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, repeating, for the sources of ``docs`` by code point, null last."""
    order = [F.col("source").asc_nulls_last()]
    numbered = row_numbers(docs.select("source").distinct(), order, "number")
    return numbered.select("source", ((F.col("number") - 1) % 3 + 1).alias("weight"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of as many words as there are takes."""
    docs = _table(spark, folder, "documents")
    return mixing.plan(docs, source_weights(docs), epochs=3.0).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies") + F.col("part")).alias("taken")
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding."""
    vectors = _table(spark, folder, "embeddings")
    return vector_search.top_k(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def vector_codes_of_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Eight-part codes of all embeddings, with what they lose."""
    return vector_codes.compressed(_table(spark, folder, "embeddings"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best by its words."""
    return lexical.top_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), k=20)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to WARC archives and read back: what each record holds or refers to."""
    files = warc.write(_table(spark, folder, "pages"), scratch_path(spark, "warc"))
    found = warc.read(spark, files, keep_payload=False).where("record_type in ('response', 'revisit')")
    return found.select(
        warc.page_of("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", warc.page_of("refers_to").alias("refers_to")
    )
