"""Alerts for pharmacies that have sent one payer's claims but not the other's.

A month's schedule needs both files. A small state with an event-time timeout is kept per pharmacy
and month, so an alert fires when the watermark passes the deadline, even if that pharmacy is idle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from refillbook.session import run_concurrently
from refillbook.sources.claim_files import PAYERS
from refillbook.sources.files import join_path
from refillbook.sources.scratch import new_scratch_path
from refillbook.sources.shipping import ship_library
from refillbook.sources.tables import table
from refillbook.streaming.batch_log import BatchLog, latest_per
from refillbook.streaming.event_time import (
    EventTimeStream,
    microseconds_to_timestamp,
    microseconds,
)
from refillbook.streaming.replay import assign_delivery_by_range, replay

_MONTH_KEY = ("pharmacy_id", "month_start")
_STATE_SCHEMA = "month_end long, firsts array<long>, alerted boolean"
_OUTPUT_SCHEMA = (
    "pharmacy_id long, month_start date, missing_payer string, opened long, resolved long, "
    "raises boolean, seen long"
)


@dataclass
class PayerMonthState:
    """State per pharmacy and month: first arrival for each of ``PAYERS``, in epoch microseconds."""

    month_end: int
    firsts: list[int | None]
    alerted: bool = False

    def note(self, payer: str, moment: int) -> None:
        """Record a line's event time, keeping the earliest for each payer."""
        idx = PAYERS.index(payer)
        self.firsts[idx] = (
            moment if self.firsts[idx] is None else min(self.firsts[idx], moment)
        )

    @property
    def opened(self) -> int:
        """The event time of the month's first line."""
        return min(first_seen for first_seen in self.firsts if first_seen is not None)

    @property
    def second(self) -> tuple[str, int | None]:
        """The payer that didn't arrive first, and its arrival time (``None`` if still missing)."""
        idx = 1 - self.firsts.index(self.opened)
        return PAYERS[idx], self.firsts[idx]


def _keep_first_and_last_lines(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate before the shuffle, keeping min times for alerts and max for the watermark."""
    for batch in batches:
        groups = pa.table(batch).group_by([*_MONTH_KEY, "payer"], use_threads=False)
        for agg_func in ("min", "max"):
            aggregated = groups.aggregate([("received_at", agg_func)])
            renamed = aggregated.rename_columns(
                {f"received_at_{agg_func}": "received_at"}
            )
            yield from renamed.select(batch.schema.names).to_batches()


def _update_month_state(
    patience: int,
    key: tuple[int, date],
    batches: Iterator[pd.DataFrame],
    state: GroupState,
) -> Iterator[pd.DataFrame]:
    """Handle a month's new lines or timeout, set the next timeout, and emit a status update."""
    month_state, max_event_time = (
        PayerMonthState(*state.get) if state.exists else None
    ), 0
    for pdf in batches:
        for payer, event_time, month_end in zip(
            pdf["payer"], pdf["moment"], pdf["month_end"]
        ):
            month_state = month_state or PayerMonthState(
                month_end, [None] * len(PAYERS)
            )
            month_state.note(payer, event_time)
            max_event_time = max(max_event_time, event_time)

    watermark = 1000 * state.getCurrentWatermarkMs()
    deadline = month_state.opened + patience
    missing_payer, arrived_at = month_state.second
    should_alert = (
        deadline < watermark
        and not month_state.alerted
        and (arrived_at is None or arrived_at > deadline)
    )
    month_state.alerted |= should_alert
    # Retain state past the deadline so a later line in the same month can't restart the wait.
    if timeouts := [
        time for time in (deadline, month_state.month_end) if time >= watermark
    ]:
        state.update((month_state.month_end, month_state.firsts, month_state.alerted))
        state.setTimeoutTimestamp(timeouts[0] // 1000)
    else:
        state.remove()
    update = {
        "missing_payer": missing_payer,
        "opened": month_state.opened,
        "raises": should_alert,
        "seen": max_event_time,
    }
    update |= dict(
        zip(_MONTH_KEY, key), resolved=arrived_at if month_state.alerted else None
    )
    yield pd.DataFrame([update], dtype=object)


class PayerStream(EventTimeStream):
    """Raise one alert when a pharmacy's claims for one payer aren't followed by the other's.

    Lines arrive at most ``disorder_minutes`` out of ``received_at`` order. A pharmacy's first line
    in a calendar month sets a deadline ``wait_hours`` later, which further lines don't extend. If a
    payer has no lines by then, one alert is written to ``alerts``. If that payer's lines arrive
    later in the month, their arrival time is written to ``resolutions`` and the alert is retained.
    """

    input_table = "claim_lines"

    def __init__(
        self,
        spark: SparkSession,
        state: str,
        wait_hours: float = 120,
        disorder_minutes: float = 0,
        state_partitions: int = 0,
    ):
        super().__init__(spark, state, state_partitions)
        self.wait = timedelta(hours=wait_hours)
        self.disorder = timedelta(minutes=disorder_minutes)
        self.alerts = BatchLog(spark, join_path(state, "alerts"), only_recent=True)
        self.resolutions = BatchLog(
            spark, join_path(state, "resolutions"), latest_per(_MONTH_KEY)
        )

    def prepare(self, stream_df):
        ship_library(self.spark)
        month_start = F.trunc(F.to_date("received_at"), "month").alias("month_start")
        lines = stream_df.filter(F.col("payer").isin(*PAYERS)).select(
            "pharmacy_id", month_start, "payer", "received_at"
        )
        aggregated = lines.mapInArrow(_keep_first_and_last_lines, lines.schema)
        month_end = microseconds(F.add_months("month_start", 1).cast("timestamp_ntz"))
        return (
            self.with_watermark(aggregated, "received_at", self.disorder)
            .withColumns(
                {"moment": microseconds("received_at"), "month_end": month_end}
            )
            .groupBy(*_MONTH_KEY)
            .applyInPandasWithState(
                partial(_update_month_state, self.wait // timedelta.resolution),
                _OUTPUT_SCHEMA,
                _STATE_SCHEMA,
                "append",
                GroupStateTimeout.EventTimeTimeout,
            )
        )

    def apply(self, batch_df, batch_id):
        updates = self.as_table(batch_df)
        now = self.now(
            updates.agg(F.max("seen")).first()[0], self.alerts.table.notes.get("now")
        )
        opened_at = microseconds_to_timestamp("opened")
        due_at = opened_at + F.lit(self.wait)
        # At end of stream, timeouts also fire for deadlines that haven't passed yet.
        alerts = updates.filter(F.col("raises") & (microseconds(due_at) < now)).select(
            *_MONTH_KEY,
            "missing_payer",
            opened_at.alias("opened_at"),
            due_at.alias("due_at"),
        )
        resolved = updates.select(
            *_MONTH_KEY, microseconds_to_timestamp("resolved").alias("resolved_at")
        ).dropna()
        run_concurrently(
            self.spark,
            lambda: self.alerts.append(alerts, batch_id, now=now),
            lambda: self.resolutions.append(resolved, batch_id),
        )

    def result(self):
        return self.alerts.rows().join(
            self.resolutions.rows(), list(_MONTH_KEY), "left"
        )


def stream_missing_payer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the claim lines and return all alerts with their resolution times."""
    lines = table(spark, data_dir, "claim_lines")
    partitions = spark.sparkContext.defaultParallelism
    job = PayerStream(spark, new_scratch_path(spark), state_partitions=partitions)
    return replay(job, lines, assign_delivery_by_range(lines, "received_at"))
