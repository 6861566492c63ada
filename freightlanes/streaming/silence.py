"""Lanes that fall silent, reported while order files land."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from freightlanes.functions import lanes as L
from freightlanes.operators.lookup import RegionLookup
from freightlanes.streaming.lanes import _triggered, classify_stream
from freightlanes.streaming.source import order_line_stream

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class SilenceWatch(StatefulProcessor):
    """Keeps the time of a lane's last order and a timer that runs out when the lane has been silent for too long.

    All times are microseconds."""

    def __init__(self, limit: int):
        self.limit = limit

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.last = handle.getValueState("last", "at bigint, reported boolean")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        if key[0] is None:  # lines without a lane only move the clock
            return
        last, reported = self.last.get() if self.last.exists() else (None, False)
        before, silences = last, []
        for at in sorted({int(at) for part in rows for at in part["at"]}):
            if last is not None and at <= last:
                continue
            if last is not None and at - last > self.limit and not reported:
                silences.append(last)
            last, reported = at, False
        if last != before:
            if before is not None:
                self.handle.deleteTimer(self._deadline(before))
            self.last.update((last, reported))
            self.handle.registerTimer(self._deadline(last))
        if silences:
            yield self._report(key, silences)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        last, reported = self.last.get()
        if not reported:
            self.last.update((last, True))
            yield self._report(key, [last])

    def close(self) -> None:
        pass

    def _deadline(self, last: int) -> int:
        return last + self.limit + 1  # a pause of exactly the limit is no silence

    @staticmethod
    def _report(key, silences: list[int]) -> pd.DataFrame:
        return pd.DataFrame({"region_a": key[0], "region_b": key[1], "at": silences})


def _distinct_times(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        yield from rows.group_by(rows.column_names).aggregate([]).to_batches()


def start_silent_lanes_stream(
    spark: SparkSession,
    landing: str,
    lookup: RegionLookup,
    out: str,
    checkpoint: str,
    limit: timedelta = timedelta(days=7),
    max_files_per_trigger: int | None = None,
    every: str | None = None,
):
    """Start the query that adds a row ``region_a, region_b, silent_since`` to the Parquet table ``out`` whenever a lane
    has had no accepted order for more than ``limit``; ``silent_since`` is the landing time of its last one.

    The clock is the newest landing time of any line, good or bad, so silences show as soon as other files land.  Each
    one is reported once, also if the lane resumes later.  The state is one row per lane, in the query's checkpoint."""
    lines = classify_stream(order_line_stream(spark, landing, max_files_per_trigger), lookup)
    ok = F.col("reason").isNull()
    times = lines.where(F.col("file_time").isNotNull()).select(
        F.when(ok, L.region_a()).alias("region_a"), F.when(ok, L.region_b()).alias("region_b"),
        F.unix_micros("file_time").alias("at"),
    )
    # A file has one landing time, so a busy lane leaves each task as a few rows.
    times = times.mapInArrow(_distinct_times, times.schema)
    # Spark's event clock counts milliseconds.  It is fed microseconds in their place, so that no silence is missed or
    # reported early by a fraction of a millisecond.
    clock = times.withColumn("clock", F.timestamp_millis("at")).withWatermark("clock", "0 seconds")
    silences = (
        clock.select("region_a", "region_b", "at")
        .groupBy("region_a", "region_b")
        .transformWithStateInPandas(
            SilenceWatch(limit // timedelta(microseconds=1)),
            outputStructType="region_a string, region_b string, at bigint",
            outputMode="Append",
            timeMode="EventTime",
        )
        .select("region_a", "region_b", F.timestamp_micros("at").alias("silent_since"))
    )
    writer = silences.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    # Timers need this state store; a query keeps the setting that holds when it starts.
    before = spark.conf.get(_STATE_STORE)
    spark.conf.set(_STATE_STORE, _ROCKSDB)
    try:
        return _triggered(writer, every).start(out)
    finally:
        spark.conf.set(_STATE_STORE, before)
