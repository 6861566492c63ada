"""Seeded synthetic datasets, generated in parallel from ``spark.range``.

Every random choice is ``uniform(seed, tag, id)`` (see
:mod:`freightlanes.functions.hashing`), so a seed gives the same rows under
any partitioning and after any task retry.  Codes are distinct by
construction: the ``id``-th code is ``(a * id + b) mod 26^length`` written
in base 26 with letters, where ``a`` is coprime to 26, so sizes are exact
and an order can compute its location codes without a join.

* regions: ``n_regions`` two-letter codes;
* locations: ``n_locations`` six-letter codes, each in region
  ``floor(Beta(2, 5) * n_regions)`` (the second smallest of six uniforms is
  Beta(2, 5)), which skews traffic towards a few regions;
* orders: uniform ends (which may coincide); duration 1, 2 or 5 with
  probability 1/6, 1/2 and 1/3; no requirements; 1 to 4 packages, each one
  of the four standard kinds.
"""

from __future__ import annotations

from math import gcd
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlanes.functions.hashing import uniform
from freightlanes.functions.orders import STANDARD_PACKAGES
from freightlanes.schema import Dataset


def _multiplier(seed: int, space: int) -> int:
    a = 7 + 2 * ((seed * 7919) % 100003)
    while gcd(a, space) != 1:
        a += 2
    return a


def code_of(ident: Column, length: int, seed: int, tag: str) -> Column:
    """The ``ident``-th distinct code of ``length`` lowercase letters."""
    space = 26**length
    a = _multiplier(seed + len(tag), space)
    b = (seed * 7919 + len(tag) * 104729) % space
    # Up to this size the product fits a bigint, which is much faster than a decimal.
    number = F.pmod(ident, F.lit(space)) if a * space + b < 2**63 else ident.cast("decimal(38,0)")
    value = F.pmod(number * F.lit(a) + F.lit(b), F.lit(space)).cast("bigint")
    digits = F.lpad(F.conv(value.cast("string"), 10, 26), length, "0")
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOP", ascii_lowercase)


def code_length(count: int, shortest: int) -> int:
    """Letters needed for ``count`` distinct codes, at least ``shortest``."""
    length = shortest
    while 26**length < count:
        length += 1
    return length


def generate_regions(spark: SparkSession, n_regions: int, seed: int = 42) -> DataFrame:
    ids = spark.range(n_regions)
    return ids.select(code_of(F.col("id"), code_length(n_regions, 2), seed, "region").alias("region"), F.col("id").alias("line_no"))


def _region_number(ident: Column, seed: int, n_regions: int) -> Column:
    draws = F.array(*[uniform(seed, f"beta{k}", ident) for k in range(6)])
    beta = F.element_at(F.array_sort(draws), 2)
    return F.least(F.floor(beta * F.lit(n_regions)), F.lit(n_regions - 1))


def generate_locations(
    spark: SparkSession, n_locations: int, n_regions: int, seed: int = 42
) -> DataFrame:
    ids = spark.range(n_locations)
    return ids.select(
        code_of(F.col("id"), 6, seed, "location").alias("location"),
        code_of(_region_number(F.col("id"), seed, n_regions), code_length(n_regions, 2), seed, "region").alias("region"),
        F.col("id").alias("line_no"),
    )


def generate_orders(
    spark: SparkSession,
    n_orders: int,
    n_locations: int,
    seed: int = 42,
    partitions: int | None = None,
) -> DataFrame:
    ids = spark.range(0, n_orders, 1, partitions) if partitions else spark.range(n_orders)
    i = F.col("id")

    def location(tag: str) -> Column:
        pick = F.floor(uniform(seed, tag, i) * F.lit(n_locations))
        return code_of(pick, 6, seed, "location")

    u = uniform(seed, "duration", i)
    duration = F.when(u < 1 / 6, 1).when(u < 2 / 3, 2).otherwise(5).cast("bigint")
    kinds = F.array(
        *[
            F.struct(
                F.lit(x).cast("bigint").alias("x"), F.lit(y).cast("bigint").alias("y"),
                F.lit(z).cast("bigint").alias("z"), F.lit(w).cast("bigint").alias("weight"),
            )
            for _, (x, y, z, w) in STANDARD_PACKAGES
        ]
    )
    count = (F.floor(uniform(seed, "n_packages", i) * 4) + 1).cast("int")
    every = [
        F.element_at(kinds, (F.floor(uniform(seed, "kind", F.concat_ws("/", i.cast("string"), F.lit(str(k)))) * 4) + 1).cast("int"))
        for k in range(1, 5)
    ]
    packages = F.slice(F.array(*every), F.lit(1), count)
    return ids.select(
        location("origin").alias("origin"),
        location("destination").alias("destination"),
        duration.alias("duration"),
        F.array().cast("array<string>").alias("requirements"),
        packages.alias("packages"),
    )


def generate_dataset(
    spark: SparkSession,
    n_regions: int,
    n_locations: int,
    n_orders: int,
    seed: int = 42,
) -> Dataset:
    """A synthetic dataset of exactly the requested sizes."""
    return Dataset(
        regions=generate_regions(spark, n_regions, seed),
        locations=generate_locations(spark, n_locations, n_regions, seed),
        shipments=generate_orders(spark, n_orders, n_locations, seed),
    )
