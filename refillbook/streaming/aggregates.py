"""Streaming aggregations backed by Spark's state store: claim intake and overdue patients."""

from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refillbook.functions.dates import era_date, slash_date
from refillbook.functions.fields import with_fields
from refillbook.functions.numbers import read_days
from refillbook.sources.files import join_path
from refillbook.sources.scratch import new_scratch_path
from refillbook.sources.tables import table
from refillbook.streaming.batch_log import BatchLog, latest_per
from refillbook.streaming.job import StatefulStream
from refillbook.streaming.replay import assign_delivery_by_key, replay

# Keep state on executor disks rather than on the heap, and checkpoint only the changelog.
_ROCKSDB_STATE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class AggregateStream(StatefulStream):
    """A streaming aggregation grouped by ``keys``. Each micro-batch writes the updated groups."""

    output_mode = "update"
    keys: ClassVar[tuple[str, ...]]

    def __init__(self, spark: SparkSession, state: str, state_partitions: int = 0):
        super().__init__(spark, state, state_partitions)
        self.groups = BatchLog(spark, join_path(state, "groups"), latest_per(self.keys))

    def apply(self, batch_df, batch_id):
        if self.groups.has(batch_id):
            batch_df.write.save(format="noop", mode="append")
        else:
            self.groups.append(batch_df, batch_id)

    def result(self):
        return self.groups.rows()


class IntakeStream(AggregateStream):
    """Count lines, receipts, events and malformed events per payer and day received."""

    input_table = "claim_lines"
    keys = ("payer", "received_day")

    def prepare(self, stream_df):
        is_event = F.col("c00") == "CZ"
        is_malformed = era_date("c03").isNull() | read_days("c05").isNull()
        return (
            with_fields(stream_df, 0, 3, 5)
            .withColumn("received_day", F.to_date("received_at"))
            .groupBy(*self.keys)
            .agg(
                F.count("*").alias("line_count"),
                F.count_if(F.col("c00") == "RE").alias("receipts"),
                F.count_if(is_event).alias("event_lines"),
                F.count_if(is_event & is_malformed).alias("bad_event_lines"),
            )
        )


class OverdueStream(AggregateStream):
    """Maintain the call list of patients whose latest booking is past due with no later dispensing.

    State is one booking per patient, in RocksDB. The latest export date seen is treated as today.
    """

    input_table = "longterm_list"
    keys = ("person_name", "hospital")
    state_options = _ROCKSDB_STATE_OPTIONS

    def prepare(self, stream_df):
        date_cols = ("cz_date", "next_date", "exp_date")
        is_valid = F.least(*[F.isnotnull(name) for name in (*self.keys, *date_cols)])
        booking = F.struct("cz_date", "list_id", "row_no", "next_date", "exp_date")
        return (
            stream_df.withColumns({name: slash_date(name) for name in date_cols})
            .groupBy(*self.keys)
            .agg(
                F.max(F.when(is_valid, booking)).alias("booking"),
                F.max(F.to_date("exported_at")).alias("exported_on"),
            )
        )

    def result(self):
        as_of_date = F.lit(
            self.groups.entries().agg(F.max("exported_on")).first()[0]
        ).cast("date")
        return (
            self.groups.rows()
            .select(
                *self.keys, "booking.cz_date", "booking.next_date", "booking.exp_date"
            )
            .filter(F.col("next_date") < as_of_date)
            .withColumn("days_overdue", F.datediff(as_of_date, "next_date"))
            .withColumn("is_expired", F.col("exp_date") < as_of_date)
        )


def stream_intake_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all claim lines in arbitrary order and return the daily intake counts."""
    lines_df = table(spark, data_dir, "claim_lines")
    job = IntakeStream(
        spark, new_scratch_path(spark), spark.sparkContext.defaultParallelism
    )
    return replay(job, lines_df, assign_delivery_by_key("file_id", "line_no"))


def stream_overdue_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all long-term list rows in arbitrary order and return the overdue patients."""
    list_df = table(spark, data_dir, "longterm_list")
    job = OverdueStream(
        spark, new_scratch_path(spark), spark.sparkContext.defaultParallelism
    )
    return replay(job, list_df, assign_delivery_by_key("list_id", "row_no"))
