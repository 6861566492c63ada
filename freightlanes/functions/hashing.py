"""Reproducible random numbers from hashes.

``uniform(seed, tag, id)`` is a number in [0, 1) that depends only on its
arguments, never on partitioning or on task retries: the first 32 bits of the
MD5 digest of ``seed:tag:id`` divided by 2^32.  The same value can be computed
in other engines from the same digest.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash32(seed, tag: str, ident: Column) -> Column:
    key = F.concat_ws(":", F.lit(str(seed)), F.lit(tag), ident.cast("string"))
    return F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("bigint")


def uniform(seed, tag: str, ident: Column) -> Column:
    return hash32(seed, tag, ident).cast("double") / F.lit(4294967296.0)


def row_hash(seed: int, *cols) -> Column:
    """A 64-bit hash of a row's values under a seed, for ordering rows."""
    return F.xxhash64(F.lit(seed), *cols)
