"""Join the claim and sheet export streams to detect deliveries with no follow-up export.

Staff should update their sheet after each claim delivery. Both streams are first aggregated to one
row per file or export per minute, which limits state size for busy pharmacies and long lists. A
left outer time-range join then matches them, and emits a window of claim lines as unmatched once
both streams have passed its deadline. A delivery's status is determined by its first window.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refillbook.operators.joins import with_match_flag
from refillbook.sources.files import join_path
from refillbook.sources.scratch import new_scratch_path
from refillbook.sources.tables import SCHEMAS, tables
from refillbook.streaming.batch_log import BatchLog
from refillbook.streaming.event_time import EventTimeStream, microseconds
from refillbook.streaming.replay import Feed, assign_delivery_by_range, replay

_FILE_KEY = ("pharmacy_id", "file_id")
_DELIVERY_KEY = (*_FILE_KEY, "delivered_at")
_EXPORT_COLUMNS = ("export_count", "first_exported_at")


def _aggregate_by_delivery(entries: DataFrame) -> DataFrame:
    """Aggregate the exports that followed the earliest lines of each file and day."""
    export_stats = entries.groupBy(*_DELIVERY_KEY).agg(
        F.sum("export_count").alias("export_count"),
        F.min("first_exported_at").alias("first_exported_at"),
    )
    earliest = F.min(F.struct("delivered_at", *_EXPORT_COLUMNS)).alias("earliest")
    by_day = export_stats.groupBy(*_FILE_KEY, F.to_date("delivered_at"))
    return by_day.agg(earliest).select(*_FILE_KEY, "earliest.*")


class FollowupStream(EventTimeStream):
    """Report claim deliveries that have no export of the pharmacy's sheet by their deadline.

    Claim lines are read from the inbox and list rows from the ``lists`` directory, each at most
    ``disorder_minutes`` out of order. A delivery is a pharmacy's lines for one file and day. An
    export matches it from its first line until ``wait_hours`` later, inclusive. An unmatched
    delivery is written to ``missed`` once, after both streams pass the minute of its deadline.
    """

    input_table = "claim_lines"
    clocks = ("received_at", "exported_at")

    def __init__(
        self,
        spark: SparkSession,
        state: str,
        lists: str,
        wait_hours: int = 168,
        disorder_minutes: float = 0,
        state_partitions: int = 0,
    ):
        super().__init__(spark, state, state_partitions)
        self.lists = lists
        self.wait = timedelta(hours=wait_hours)
        self.disorder = timedelta(minutes=disorder_minutes)
        self.deliveries = BatchLog(
            spark,
            join_path(state, "deliveries"),
            _aggregate_by_delivery,
            only_recent=True,
        )
        self.missed = BatchLog(spark, join_path(state, "missed"), only_recent=True)

    def start(self, inbox, batch_bytes=None, **trigger):
        # Restore each input's watermark: Spark only persists the slower stream's across restarts.
        for time_col in self.clocks:
            if max_event_time := self.deliveries.table.notes.get(time_col):
                self.tick(time_col, max_event_time)
        return super().start(inbox, batch_bytes, **trigger)

    def read(self, reader, inbox):
        """Return the join output, plus both inputs' raw event times to track pending deliveries."""
        lines = super().read(reader, inbox).select(*_FILE_KEY, "received_at")
        sheets = reader.schema(SCHEMAS["longterm_list"]).parquet(self.lists)
        list_rows = sheets.selectExpr(
            "pharmacy_id AS exporter", "list_id", "exported_at"
        )
        event_times = lines.unionByName(
            list_rows.select("exported_at"), allowMissingColumns=True
        )
        return self._pairs(lines, list_rows).unionByName(
            event_times, allowMissingColumns=True
        )

    def _by_minute(self, df: DataFrame, time_col: str, *keys: str) -> DataFrame:
        watermarked = self.with_watermark(df, time_col, self.disorder)
        windowed = watermarked.groupBy(*keys, F.window("event_time", "1 minute"))
        aggregated = windowed.agg(F.min(time_col).alias(f"first_{time_col}"))
        return aggregated.withColumn(
            f"{time_col}_minute", F.window_time("window")
        ).drop("window")

    def _pairs(self, lines: DataFrame, list_rows: DataFrame) -> DataFrame:
        """Left-join each one-minute window of a file's lines to its follow-up exports."""
        arrivals = self._by_minute(lines, "received_at", *_FILE_KEY)
        exports = self._by_minute(list_rows, "exported_at", *list_rows.columns)
        # The window-time range lets Spark evict state; the exact timestamps determine the match.
        minute = F.col("received_at_minute")
        start = F.col("first_received_at")
        tolerance = timedelta(seconds=1)
        rounded_wait = self.wait + -self.wait % timedelta(minutes=1)
        join_conditions = [
            F.col("exporter") == F.col("pharmacy_id"),
            F.col("exported_at_minute") >= minute - F.lit(tolerance),
            F.col("exported_at_minute") <= minute + F.lit(rounded_wait + tolerance),
            (F.col("exported_at") - start)
            .between(timedelta(0), self.wait)
            .eqNullSafe(True),
        ]
        joined = arrivals.join(exports, join_conditions, "left_outer")
        return joined.select(*_FILE_KEY, start.alias("paired_at"), "exported_at")

    def apply(self, batch_df, batch_id):
        arrival_time = F.coalesce("paired_at", "received_at")
        entries = self.as_table(
            batch_df.groupBy(
                *_FILE_KEY, "paired_at", F.to_date(arrival_time).alias("day")
            ).agg(
                F.min(arrival_time).alias("delivered_at"),
                F.count("exported_at").alias("export_count"),
                F.min("exported_at").alias("first_exported_at"),
                *[
                    microseconds(F.max(time_col)).alias(time_col)
                    for time_col in self.clocks
                ],
            )
        )
        is_unmatched = F.isnotnull("paired_at") & (F.col("export_count") == 0)
        first_unmatched_day, *batch_max_times = entries.agg(
            F.min(F.when(is_unmatched, F.col("day"))), *map(F.max, self.clocks)
        ).first()
        max_times = {
            time_col: max(batch_max or 0, self.deliveries.table.notes.get(time_col, 0))
            for time_col, batch_max in zip(self.clocks, batch_max_times)
        }
        deliveries = entries.filter(F.isnotnull("delivered_at")).select(
            *_DELIVERY_KEY, *_EXPORT_COLUMNS
        )
        self.deliveries.append(deliveries, batch_id, **max_times)

        is_recent = F.col("delivered_at") >= F.lit(first_unmatched_day).cast(
            "timestamp_ntz"
        )
        recent_deliveries = _aggregate_by_delivery(
            self.deliveries.entries().filter(is_recent)
        )
        deadline = F.col("delivered_at") + F.lit(self.wait)
        # At end of stream, the join also emits unmatched deliveries that are not yet overdue.
        overdue = entries.filter(
            is_unmatched & (microseconds(deadline) < self.now(*max_times.values()))
        )
        missed = overdue.join(recent_deliveries, list(_DELIVERY_KEY), "left_semi")
        self.missed.append(
            missed.select(*_DELIVERY_KEY, deadline.alias("deadline")), batch_id
        )

    def result(self):
        flagged = with_match_flag(
            self.deliveries.rows(), self.missed.rows(), _DELIVERY_KEY, "is_missed"
        )
        status = (
            F.when(F.col("export_count") > 0, "exported")
            .when(F.col("is_missed"), "missed")
            .otherwise("pending")
        )
        return flagged.select(
            *_DELIVERY_KEY, *_EXPORT_COLUMNS, status.alias("delivery_status")
        )


def stream_export_followup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all claim lines and list rows, and return each delivery's follow-up status."""
    lines, list_rows = tables(spark, data_dir, "claim_lines", "longterm_list")
    exports = Feed(list_rows, assign_delivery_by_range(list_rows, "exported_at"))
    partitions = spark.sparkContext.defaultParallelism
    job = FollowupStream(
        spark, new_scratch_path(spark), exports.inbox, state_partitions=partitions
    )
    return replay(job, lines, assign_delivery_by_range(lines, "received_at"), exports)
