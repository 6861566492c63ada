"""Which embeddings can be compared, and their form as numpy matrices."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: str) -> Column:
    """True for a vector that is neither null nor empty and holds only finite numbers."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(usable & (F.size(vector) > 0), F.lit(False))


def longest(df: DataFrame, vector: str) -> int:
    """Components of the longest vector; shorter ones count as padded with zeros."""
    return df.agg(F.max(F.size(vector))).first()[0] or 0


def matrix(vectors: pd.Series, width: int, dtype=np.float64) -> np.ndarray:
    """The vectors as rows of one matrix."""
    if len(vectors) and all(len(v) == width for v in vectors):
        return np.stack(vectors.to_numpy()).astype(dtype)
    out = np.zeros((len(vectors), width), dtype)
    for row, v in zip(out, vectors, strict=True):
        row[: len(v)] = v
    return out
