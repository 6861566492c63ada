"""Orders that occur more than once; all orders are made up for the test."""

from freightlanes.operators.orders import repeated_orders
from freightlanes.schema import ORDERS


def test_only_orders_with_a_repeated_hash_are_grouped_as_whole_rows(spark):
    package = [(1, 2, 3, None)]
    rows = [
        ("a", "b", 1, ["x", None], package), ("a", "b", 1, ["x", None], package),
        ("a", "b", 1, ["x"], package),  # a NULL does not change a hash, but it makes another order
        ("a", "b", None, None, package), ("a", "b", None, None, package), ("a", "b", None, [], package),
        ("c", "d", 2, [], []),
    ]
    found = repeated_orders(spark.createDataFrame(rows, ORDERS).repartition(3))
    assert sorted((r.duration or 0, r.requirements, r.n_copies) for r in found.collect()) == [(0, None, 2), (1, ["x", None], 2)]
    assert "LeftSemi" in found._jdf.queryExecution().optimizedPlan().toString()
