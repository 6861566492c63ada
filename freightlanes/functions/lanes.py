"""Lane expressions: an unordered region pair with a forward direction.

``region_a`` is the smaller region code in binary order and ``region_b`` the
other; weight sent from a to b is forward, b to a reverse.  A same-region lane
has all of its weight forward.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def region_a(origin_region="origin_region", dest_region="dest_region") -> Column:
    return F.least(F.col(origin_region), F.col(dest_region))


def region_b(origin_region="origin_region", dest_region="dest_region") -> Column:
    return F.greatest(F.col(origin_region), F.col(dest_region))


def is_forward(origin_region="origin_region", dest_region="dest_region") -> Column:
    """True when the order goes from region_a to region_b (or stays inside)."""
    return F.col(origin_region) <= F.col(dest_region)


def forward_part(value: Column) -> Column:
    """``value`` when the row goes forward, else 0."""
    return F.when(is_forward(), value).otherwise(F.lit(0))


def reverse_part(value: Column) -> Column:
    """``value`` when the row goes in reverse, else 0."""
    return F.when(is_forward(), F.lit(0)).otherwise(value)
