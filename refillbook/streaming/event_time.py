"""Shared support for event-time jobs: watermarks, and heartbeats that advance them on idle inputs.

A watermark tracks the maximum event time, so on an idle input no session would close and no alert
would fire. Each input is therefore unioned with a directory of heartbeat records (ticks). A tick
signals that all rows up to its timestamp have arrived; it advances the watermark and is dropped.
"""

import json
import logging
from abc import ABC
from datetime import datetime, timedelta
from typing import ClassVar
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refillbook.functions.columns import ColumnOrName, as_column
from refillbook.sources import files
from refillbook.streaming.job import StatefulStream

END_OF_STREAM = datetime(9999, 1, 1)

_EPOCH = datetime(1970, 1, 1)

logger = logging.getLogger(__name__)


def microseconds(timestamp: ColumnOrName) -> Column:
    """Convert a TIMESTAMP_NTZ to epoch microseconds, regardless of the session time zone."""
    seconds = (as_column(timestamp) - F.expr(f"TIMESTAMP_NTZ '{_EPOCH}'")).cast(
        "decimal(18,6)"
    )
    return (seconds * 1_000_000).cast("long")


def microseconds_to_timestamp(micros: ColumnOrName) -> Column:
    """Convert epoch microseconds to a TIMESTAMP_NTZ. Inverse of :func:`microseconds`."""
    return F.expr(f"TIMESTAMP_NTZ '{_EPOCH}'") + F.lit(
        timedelta.resolution
    ) * as_column(micros)


def _to_microseconds(timestamp: datetime) -> int:
    return (timestamp - _EPOCH) // timedelta.resolution


class EventTimeStream(StatefulStream, ABC):
    """Base class for jobs whose inputs each arrive ordered by an event-time column in ``clocks``.

    After :meth:`catch_up`, ``state_rows`` is the number of rows in Spark's state store.
    ``dropped_rows`` counts the late rows, or groups of rows, dropped by the watermark.
    """

    clocks: ClassVar[tuple[str, ...]] = ("received_at",)

    def __init__(self, spark: SparkSession, state: str, state_partitions: int = 0):
        super().__init__(spark, state, state_partitions)
        self.state_rows: int | None = None
        self.dropped_rows = 0

    def with_watermark(
        self, df: DataFrame, time_col: str, delay: timedelta
    ) -> DataFrame:
        """Add ``event_time``, with a watermark that lags the latest row or tick by ``delay``.

        The delay is extended by one millisecond so that a row exactly on the boundary is kept.
        """
        files.create_folder(self.spark, self._ticks(time_col))
        ticks = self.spark.readStream.json(self._ticks(time_col), "tick long")
        event_time = F.timestamp_micros(F.coalesce("tick", microseconds(time_col)))
        delay_ms = delay // timedelta(milliseconds=1) + 1
        # Drop ticks with a generator, which blocks predicate pushdown. Spark would push a plain
        # filter below the watermark, removing the ticks before they could advance it.
        data_row = F.inline(F.when(F.isnull("tick"), F.array(F.struct(*df.columns))))
        return (
            df.unionByName(ticks, allowMissingColumns=True)
            .withColumn("event_time", event_time)
            .withWatermark("event_time", f"{delay_ms} milliseconds")
            .select("event_time", data_row)
        )

    def tick(self, time_col: str, micros: int) -> None:
        """Write a heartbeat that marks an input as complete up to ``micros``."""
        path = files.join_path(self._ticks(time_col), f"{micros}_{uuid4().hex}.json")
        files.publish_text(self.spark, path, json.dumps({"tick": micros}))

    def now(self, *event_times: int | None) -> int:
        """Return the maximum of ``event_times`` and all ticks except the end-of-stream tick."""
        folders = map(self._ticks, self.clocks)
        names = [
            name for folder in folders for name in files.list_names(self.spark, folder)
        ]
        ticks = {
            int(name.partition("_")[0]) for name in names if not name.startswith(".")
        }
        return max({0, *event_times, *ticks} - {None, _to_microseconds(END_OF_STREAM)})

    def catch_up(self, inbox, batch_bytes=None, until: datetime | None = None):
        """Process available data and stop. All rows before ``until`` must already have arrived."""
        if until is not None:
            if batch_bytes:
                # Drain the backlog first, or the tick could overtake files left for a later batch.
                self.catch_up(inbox, batch_bytes)
            for time_col in self.clocks:
                self.tick(time_col, _to_microseconds(until))
        query = self.start(inbox, batch_bytes, availableNow=True)
        query.awaitTermination()
        for progress in query.recentProgress:
            if progress.stateOperators:
                self.state_rows = sum(op.numRowsTotal for op in progress.stateOperators)
            if dropped := sum(
                op.numRowsDroppedByWatermark for op in progress.stateOperators
            ):
                logger.warning(
                    "batch %d: %d rows came too late to count",
                    progress.batchId,
                    dropped,
                )
                self.dropped_rows += dropped

    def figures(self):
        return {"state_rows": self.state_rows, "dropped_rows": self.dropped_rows}

    def finish(self, inbox):
        self.catch_up(inbox, until=END_OF_STREAM)

    def _ticks(self, time_col: str) -> str:
        return files.join_path(self.state, "clock", time_col)
