"""Column expressions over one order and its packages.

All of them are built-in Spark expressions (higher-order array functions run
inside the JVM), so they stay inside whole-stage code generation spans of the
surrounding plan and never call Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four standard package kinds: short name and (x, y, z, weight).
STANDARD_PACKAGES = [
    ("S", (10, 15, 1, 1)),
    ("M", (15, 15, 15, 5)),
    ("L", (50, 70, 20, 10)),
    ("X", (120, 120, 120, 60)),
]
OTHER_KIND = "other"
PACKAGE_KINDS = [name for name, _ in STANDARD_PACKAGES] + [OTHER_KIND]

LARGEST = 2**63 - 1


def _added(a: Column, b: Column) -> Column:
    """``a + b`` of numbers that are not negative, held at the largest bigint."""
    return F.coalesce(F.try_add(a, b), F.lit(LARGEST))


def held_sum(value) -> Column:
    """Sum of values that are neither NULL nor negative, held at the largest bigint."""
    return F.coalesce(F.try_sum(value), F.lit(LARGEST))


def total(value) -> Column:
    """Sum of values that are not negative; NULL when it reaches the largest bigint, as it may not fit then.

    So one absurd order leaves its own lane without a total and aborts nothing."""
    return F.nullif(F.try_sum(value), F.lit(LARGEST))


def _zero() -> Column:
    return F.lit(0).cast("bigint")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def package_count(packages="packages") -> Column:
    """Number of packages of an order; 0 for an empty or missing list.

    Counting the ``weight`` field array lets Parquet read one leaf column
    of the nested packages instead of all four."""
    return F.coalesce(F.size(_col(packages)["weight"]), F.lit(0)).cast("int")


def order_weight(packages="packages") -> Column:
    """Sum of the package weights of an order, held at the largest bigint; a NULL weight adds 0.

    Summing the extracted ``weight`` array (rather than the structs)
    lets the Parquet scan prune the other package fields."""
    return F.coalesce(
        F.aggregate(_col(packages)["weight"], _zero(), lambda acc, w: _added(acc, F.coalesce(w, _zero()))),
        _zero(),
    )


def package_volume(p: Column) -> Column:
    """x * y * z of one package, held at the largest bigint; 0 when a size is NULL."""
    x, y, z = p["x"], p["y"], p["z"]
    empty = x.isNull() | y.isNull() | z.isNull() | (z == 0)
    return F.when(empty, _zero()).otherwise(F.coalesce(F.try_multiply(F.try_multiply(x, y), z), F.lit(LARGEST)))


def order_volume(packages="packages") -> Column:
    """Sum of the package volumes of an order."""
    return F.coalesce(
        F.aggregate(_col(packages), _zero(), lambda acc, p: _added(acc, package_volume(p))), _zero()
    )


def package_kind(p: Column) -> Column:
    """'S', 'M', 'L' or 'X' for a standard package, else 'other'."""
    expr = None
    for name, (x, y, z, w) in STANDARD_PACKAGES:
        cond = (p["x"] == x) & (p["y"] == y) & (p["z"] == z) & (p["weight"] == w)
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.otherwise(OTHER_KIND)


def kind_count(packages, kind: str) -> Column:
    """Number of packages of one kind in an order."""
    return F.coalesce(
        F.size(F.filter(_col(packages), lambda p: package_kind(p) == kind)), F.lit(0)
    ).cast("bigint")


def normalized_tags(requirements="requirements") -> Column:
    """Distinct requirement tags of an order, trimmed of Unicode white space
    and lower-cased; empty tags dropped; NULL requirements give []."""
    trimmed = F.transform(
        F.coalesce(_col(requirements), F.array().cast("array<string>")),
        lambda t: F.lower(F.regexp_replace(t, r"(?U)^\s+|\s+$", "")),
    )
    return F.array_distinct(F.filter(trimmed, lambda t: F.length(t) > 0))
