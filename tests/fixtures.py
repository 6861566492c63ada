"""Small hand-made datasets for the tests."""

from __future__ import annotations

from pyspark.sql import SparkSession

from freightlanes.schema import LOCATIONS, ORDERS, REGIONS, Dataset

S, M, L, X = (10, 15, 1, 1), (15, 15, 15, 5), (50, 70, 20, 10), (120, 120, 120, 60)

GOLDEN_REGIONS = ["aa", "bb", "cc", "dd", "ee", "zz"]
GOLDEN_LOCATIONS = [
    ("la1", "aa"), ("la2", "aa"), ("lb1", "bb"), ("lb2", "bb"),
    ("lc1", "cc"), ("ld1", "dd"), ("le1", "ee"),
]
# (part, origin, destination, duration, requirements, packages)
GOLDEN_ORDERS = [
    (0, "la1", "lb1", 2, [], [X, L, L, L]),
    (0, "la2", "lb2", 1, [], [L]),
    (0, "lb1", "la1", 5, [], [X, M, S, S]),
    (1, "la1", "lc1", 2, ["fragile", "cold"], [L]),
    (1, "lc1", "la2", 2, [], [M, S, S]),
    (2, "ld1", "lb1", 1, [], [X, X]),
    (2, "lc1", "ld1", 5, [], [S]),
    (3, "le1", "lc1", 2, [], [S]),
    (3, "la1", "la2", 1, [], [M]),
    (4, "la1", "la1", 1, [], [L]),
    (4, "lb2", "lb1", 2, [], [X]),
]


def dataset(spark: SparkSession, regions, locations, orders, **kw) -> Dataset:
    return Dataset(
        regions=spark.createDataFrame([(r, i) for i, r in enumerate(regions)], REGIONS),
        locations=spark.createDataFrame(
            [(loc, reg, i) for i, (loc, reg) in enumerate(locations)], LOCATIONS
        ),
        shipments=spark.createDataFrame(
            [(o, d, dur, req, [tuple(p) for p in pk]) for (*_, o, d, dur, req, pk) in orders], ORDERS
        ),
        **kw,
    )


def golden(spark: SparkSession, **kw) -> Dataset:
    return dataset(spark, GOLDEN_REGIONS, GOLDEN_LOCATIONS, GOLDEN_ORDERS, **kw)


def order_line(origin, destination, duration, requirements, packages) -> str:
    return "\t".join(
        [origin, destination, str(duration), ",".join(requirements),
         ";".join(",".join(str(v) for v in p) for p in packages)]
    )


def golden_lines(spark: SparkSession):
    """The golden orders as landed order lines, one file per part."""
    import datetime

    rows, counters = [], {}
    for part, o, d, dur, req, pk in GOLDEN_ORDERS:
        n = counters.get(part, 0)
        counters[part] = n + 1
        rows.append((f"inputs/g/orders-part-{part:05d}", n, order_line(o, d, dur, req, pk),
                     datetime.datetime(2026, 3, 1 + part, 12, 0)))
    from freightlanes.schema import ORDER_LINES

    return spark.createDataFrame(rows, ORDER_LINES)
