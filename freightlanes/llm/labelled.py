"""Labelled rows for the text classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents that a model is fitted on, at most.
TRAINING_ROWS = 20_000


def held_out(id_col: str) -> Column:
    """True for the fifth of all ids that no model learns from (false for a null id)."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def training_rows(docs: DataFrame, labels: DataFrame, label: str, id_col: str, limit: int = TRAINING_ROWS) -> DataFrame:
    """``docs`` with a known label (column ``_label``), without the held-out ones.

    Of more than ``limit`` labels, those with the smallest id hashes are used, so reruns agree.
    """
    chosen = (
        labels.where(F.col(id_col).isNotNull() & F.col(label).isNotNull() & ~held_out(id_col))
        .select(id_col, F.col(label).cast("int").alias("_label"))
        .orderBy(F.xxhash64(id_col), id_col)
        .limit(limit)
    )
    return docs.join(F.broadcast(chosen), id_col)  # at most `limit` short rows
