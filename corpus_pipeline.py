"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes a session, the documents that the step before it left, and
the dataset folder.  All but the last return documents with the same columns.  ``run`` applies them to a
dataset, with a table in the shared scratch folder after each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from freightlanes.llm import mixing, packing, queries, secrets, simhash, toxicity
from freightlanes.llm.storage import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model rejects go."""
    return toxicity.without_toxic(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates stays."""
    return simhash.keep_one_each(docs, shingle_words=3, max_bits=3)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Credentials that look live are masked; every document stays."""
    return secrets.masked(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sources are repeated or thinned out to their target weights."""
    return mixing.mixed(docs, queries.source_weights(docs), epochs=3.0)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sequences of 4096 tokens, a row for each piece of a document."""
    return packing.packed(docs, queries.tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a dataset folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
