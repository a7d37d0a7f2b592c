"""Sessionize claim deliveries per pharmacy and emit each session once it closes."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refillbook.operators.claims import configured_chunk_id
from refillbook.operators.ordering import with_running_totals
from refillbook.session import run_concurrently
from refillbook.sources.files import join_path
from refillbook.sources.scratch import new_scratch_path
from refillbook.sources.tables import SCHEMAS, table
from refillbook.streaming.batch_log import BatchLog
from refillbook.streaming.event_time import EventTimeStream
from refillbook.streaming.replay import assign_delivery_by_range, replay

_METRIC_COLUMNS = ("first_received", "last_received", "line_count", "file_count")


def with_release_time(lines: DataFrame) -> DataFrame:
    """Add ``released_at``, the time by which a line and all earlier lines of its file arrived."""
    chunk_id = configured_chunk_id(lines.sparkSession)
    running_max = (F.max, F.col("received_at"))
    return with_running_totals(
        lines, ["file_id"], "line_no", chunk_id, released_at=running_max
    )


def _session_aggregates(file_count: Column) -> list[Column]:
    metrics = (
        F.min("received_at"),
        F.max("received_at"),
        F.count("*"),
        file_count.cast("long"),
    )
    return [metric.alias(name) for name, metric in zip(_METRIC_COLUMNS, metrics)]


class SessionStream(EventTimeStream):
    """Emit each pharmacy's closed delivery sessions and route late lines to a side output.

    Lines arrive in ``released_at`` order, or ``received_at`` order if that column is missing. Lines
    delayed by more than ``late_hours`` go to ``late_lines``. The rest are sessionized per pharmacy:
    a gap longer than ``pause_minutes`` starts a new session. Each session is written to
    ``sessions`` and evicted from state as soon as no further line can be added to it.
    """

    input_table = "claim_lines"
    # Merge sessions locally so that a high-volume pharmacy's lines are combined before the shuffle.
    state_options = {
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
    }

    def __init__(
        self,
        spark: SparkSession,
        state: str,
        pause_minutes: float = 30,
        late_hours: float = 24,
        state_partitions: int = 0,
    ):
        super().__init__(spark, state, state_partitions)
        self.pause = timedelta(minutes=pause_minutes)
        self.lateness = timedelta(hours=late_hours)
        if self.pause <= timedelta(0) or self.lateness < timedelta(0):
            raise ValueError(
                "the pause must be positive, and the hours of lateness not negative"
            )
        self.sessions = BatchLog(spark, join_path(state, "sessions"), only_recent=True)
        self.late_lines = BatchLog(
            spark, join_path(state, "late_lines"), only_recent=True
        )

    def read(self, reader, inbox):
        schema = f"{SCHEMAS[self.input_table]}, released_at timestamp_ntz"
        return reader.schema(schema).parquet(inbox)

    def prepare(self, stream):
        delay = F.col("released_at") - F.col("received_at")
        is_late = (delay > F.lit(self.lateness)).eqNullSafe(True)
        gap_duration = f"{self.pause // timedelta.resolution} microseconds"
        on_time_df = stream.filter(~is_late).select(
            "pharmacy_id", "file_id", "received_at"
        )
        sessions_df = (
            self.with_watermark(on_time_df, "received_at", self.lateness)
            .groupBy("pharmacy_id", F.session_window("event_time", gap_duration))
            .agg(*_session_aggregates(F.size(F.collect_set("file_id"))))
            .select(F.struct("pharmacy_id", *_METRIC_COLUMNS).alias("session"))
        )
        late_df = stream.filter(is_late).select(F.struct("*").alias("late_line"))
        return sessions_df.unionByName(late_df, allowMissingColumns=True)

    def apply(self, batch, batch_id):
        batch_df = self.as_table(batch)

        def extract_records(kind: str) -> DataFrame:
            return batch_df.filter(F.isnotnull(kind)).select(f"{kind}.*")

        run_concurrently(
            self.spark,
            lambda: self.sessions.append(extract_records("session"), batch_id),
            lambda: self.late_lines.append(extract_records("late_line"), batch_id),
        )

    def result(self):
        late_by_pharmacy = self.late_lines.rows().groupBy("pharmacy_id")
        metrics_by_kind = {
            "session": self.sessions.rows(),
            "late": late_by_pharmacy.agg(
                *_session_aggregates(F.count_distinct("file_id"))
            ),
        }
        sessions_df, late_df = (
            df.select("pharmacy_id", F.lit(kind).alias("row_kind"), *_METRIC_COLUMNS)
            for kind, df in metrics_by_kind.items()
        )
        return sessions_df.union(late_df)


def stream_delivery_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay lines in release order and return all sessions and per-pharmacy late-line metrics."""
    lines = table(spark, data_dir, "claim_lines")
    job = SessionStream(
        spark,
        new_scratch_path(spark),
        state_partitions=spark.sparkContext.defaultParallelism,
    )
    # Every released_at is some line's received_at, which gives the same boundaries more cheaply.
    delivery = assign_delivery_by_range(
        lines.selectExpr("received_at AS released_at"), "released_at"
    )
    return replay(job, with_release_time(lines), delivery)
