"""Joins between blocks of a sorted sequence.

Rows are ordered by a 64-bit key and cut into blocks of similar size.  Each
block is packed into one row with a small summary.  Two blocks meet in a task
of their own, and only if their summaries allow a match.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Blocks at most.  It bounds the summaries that each task gets; with more rows, blocks grow instead.
MAX_BLOCKS = 1024
#: Keys that are looked at to place the cuts between blocks.
SAMPLE_ROWS = 16_384


def with_block(df: DataFrame, key: str, rows_per_block: int) -> DataFrame:
    """``df`` plus ``block``: the number of the interval of ``key`` that holds the row.

    The cuts are quantiles of a bounded sample, the rows with the smallest key
    hashes, so that reruns agree.  A cut only decides which block a row is in.
    """
    blocks = min(MAX_BLOCKS, -(-df.count() // rows_per_block))
    if blocks <= 1:
        return df.withColumn("block", F.lit(0))
    sample = df.select(key).orderBy(F.xxhash64(key), key).limit(SAMPLE_ROWS).toPandas()[key]
    keys = np.sort(sample.to_numpy(np.int64))
    cuts = np.unique(keys[np.arange(1, blocks) * len(keys) // blocks])

    @F.pandas_udf("int")
    def block(values: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, values.to_numpy(np.int64), side="right").astype(np.int32))

    return df.withColumn("block", block(key))


def join_blocks(
    packed: DataFrame,
    may_match: Callable[[np.ndarray], np.ndarray],
    solve: Callable[[dict, dict], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Run ``solve`` on every pair of blocks that may match, each block with itself included.

    ``packed`` has one row per block: ``block``, ``summary`` (array of double)
    and whatever ``solve`` needs.  ``may_match`` takes all summaries as a matrix and
    returns a boolean matrix; it may say yes too often, never no wrongly.
    """
    known = packed.select("block", "summary").orderBy("block").toPandas()
    numbers = known["block"].to_numpy()
    near = may_match(np.stack(known["summary"])) if len(known) else np.zeros((0, 0), bool)
    partners = {int(n): numbers[row].tolist() for n, row in zip(numbers, near | near.T, strict=True)}

    @F.pandas_udf("array<int>")
    def partners_of(block: pd.Series) -> pd.Series:
        return block.map(partners)

    pairs = packed.withColumn("partner", F.explode(partners_of("block"))).select(
        F.least("block", "partner").alias("first"), F.greatest("block", "partner").alias("second"), *packed.columns
    )

    def run(pair: pd.DataFrame) -> pd.DataFrame:
        rows = pair.sort_values("block").to_dict("records")
        return solve(rows[0], rows[-1])

    return pairs.drop("summary").groupBy("first", "second").applyInPandas(run, schema)
