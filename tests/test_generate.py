"""Seeded generation: exact sizes and partition-independent rows."""

from pyspark.sql import functions as F

from freightlanes.functions.hashing import uniform
from freightlanes.operators.generate import _multiplier, code_of, generate_dataset, generate_orders
from tests.helpers import assert_same_rows


def test_uniform_is_the_documented_hash(spark):
    vals = spark.range(3).select((uniform(42, "a", F.col("id")) * 4294967296).cast("bigint").alias("v"))
    assert [r.v for r in vals.orderBy(F.monotonically_increasing_id()).collect()] == [
        1432885917, 2049595088, 1914425486]


def test_exact_sizes_and_distinct_codes(spark):
    ds = generate_dataset(spark, 115, 2000, 5000, seed=7)
    assert ds.regions.select("region").distinct().count() == 115
    assert ds.locations.select("location").distinct().count() == 2000
    assert ds.shipments.count() == 5000
    assert ds.locations.join(ds.regions, "region", "left_anti").count() == 0
    sizes = ds.shipments.select(F.size("packages").alias("n")).agg(F.min("n"), F.max("n")).first()
    assert tuple(sizes) == (1, 4)


def test_same_seed_same_rows_under_any_partitioning(spark):
    a = generate_orders(spark, 3000, 500, seed=11, partitions=2)
    b = generate_orders(spark, 3000, 500, seed=11, partitions=9)
    assert_same_rows(a.collect(), b.collect())


def test_codes_follow_the_formula_at_any_length(spark):
    ids = [0, 1, 675, 676, 2**31, 2**40 + 7]
    rows = spark.createDataFrame([(i,) for i in ids], "id bigint")
    for length in (2, 6, 9, 10):
        space = 26**length
        a, b = _multiplier(42 + len("region"), space), (42 * 7919 + len("region") * 104729) % space
        expected = {i: "".join(chr(97 + (a * i + b) % space // 26**k % 26) for k in reversed(range(length))) for i in ids}
        assert dict(rows.select("id", code_of(F.col("id"), length, 42, "region")).collect()) == expected
