"""Schemas of the input relations and the :class:`Dataset` that holds them."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import types as T

PACKAGE = T.StructType(
    [
        T.StructField("x", T.LongType()),
        T.StructField("y", T.LongType()),
        T.StructField("z", T.LongType()),
        T.StructField("weight", T.LongType()),
    ]
)

REGIONS = T.StructType(
    [T.StructField("region", T.StringType()), T.StructField("line_no", T.LongType())]
)

LOCATIONS = T.StructType(
    [
        T.StructField("location", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("line_no", T.LongType()),
    ]
)

ORDERS = T.StructType(
    [
        T.StructField("origin", T.StringType()),
        T.StructField("destination", T.StringType()),
        T.StructField("duration", T.LongType()),
        T.StructField("requirements", T.ArrayType(T.StringType())),
        T.StructField("packages", T.ArrayType(PACKAGE)),
    ]
)

ORDER_LINES = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("file_time", T.TimestampType()),
    ]
)

LOCATION_CHANGES = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("location", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("changed_at", T.TimestampType()),
    ]
)

INGESTED_ORDERS = T.StructType(
    [T.StructField("file_path", T.StringType()), T.StructField("line_no", T.LongType())]
    + ORDERS.fields
)

LANES = T.StructType(
    [
        T.StructField("region_a", T.StringType()),
        T.StructField("region_b", T.StringType()),
        T.StructField("forward_weight", T.LongType()),
        T.StructField("reverse_weight", T.LongType()),
        T.StructField("is_intra", T.BooleanType()),
    ]
)

ORDER_COLUMNS = [f.name for f in ORDERS.fields]

# Above this many location rows the region lookup is not broadcast; routing
# falls back to pre-aggregated shuffle joins (see operators.routing).
DEFAULT_BROADCAST_MAX_ROWS = 2_000_000


@dataclass
class Dataset:
    """The relations of one shipment dataset.

    ``shipments`` holds typed orders (:data:`ORDERS`); ``order_lines`` holds the
    raw text lines of order files (:data:`ORDER_LINES`) and may be absent.
    ``broadcast_max_rows`` bounds the size of a lookup that is broadcast.
    """

    regions: DataFrame
    locations: DataFrame
    shipments: DataFrame
    order_lines: DataFrame | None = None
    broadcast_max_rows: int = DEFAULT_BROADCAST_MAX_ROWS

    @cached_property
    def lookup(self):
        """The location-to-region lookup (see :func:`operators.lookup.region_lookup`)."""
        from freightlanes.operators.lookup import region_lookup

        return region_lookup(self.locations, broadcast_max_rows=self.broadcast_max_rows)

    def with_shipments(self, shipments: DataFrame) -> "Dataset":
        """The same dataset with other orders; the lookup is reused."""
        other = Dataset(
            self.regions,
            self.locations,
            shipments,
            self.order_lines,
            self.broadcast_max_rows,
        )
        if "lookup" in self.__dict__:
            other.__dict__["lookup"] = self.__dict__["lookup"]
        return other
