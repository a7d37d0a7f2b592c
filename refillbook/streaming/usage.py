"""Rolling four-week usage per drug, updated incrementally as whole claim files arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refillbook.operators.claims import dispensings
from refillbook.sources.files import join_path
from refillbook.sources.scratch import new_scratch_path
from refillbook.sources.tables import table
from refillbook.streaming.batch_log import BatchLog
from refillbook.streaming.job import StreamJob
from refillbook.streaming.replay import assign_delivery_by_key, replay

WINDOW_WEEKS = 4


def _aggregate_usage(usage: DataFrame, period: str = "week_start") -> DataFrame:
    return usage.groupBy("drug_code", period).agg(
        F.sum("dispensings").alias("dispensings"),
        F.sum("total_amount").cast("decimal(28,5)").alias("total_amount"),
    )


class UsageStream(StreamJob):
    """Aggregate dispensings per drug over four-week sliding windows that start every Monday.

    Each batch appends weekly totals. Windows are computed from those totals at read time, so a
    claim that arrives months late updates one row instead of four.
    """

    input_table = "claim_lines"

    def __init__(self, spark: SparkSession, state: str):
        super().__init__(spark, state)
        self.weeks = BatchLog(spark, join_path(state, "weeks"), _aggregate_usage)

    def apply(self, batch, batch_id):
        if self.weeks.has(batch_id):
            return
        lines = self.as_table(batch.select("file_id", "line_no", "line_text"))
        usage = dispensings(lines).select(
            "drug_code",
            F.trunc("cz_date", "week").alias("week_start"),
            F.lit(1).alias("dispensings"),
            F.col("quantity").alias("total_amount"),
        )
        self.weeks.append(_aggregate_usage(usage), batch_id)

    def result(self):
        window_starts = F.array(
            *[F.date_sub("week_start", 7 * lag) for lag in range(WINDOW_WEEKS)]
        )
        windowed_df = self.weeks.rows().withColumn(
            "window_start", F.explode(window_starts)
        )
        return _aggregate_usage(windowed_df, "window_start")


def stream_drug_usage_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all claim files, unsplit but in arbitrary order, and return the usage windows."""
    lines = table(spark, data_dir, "claim_lines")
    return replay(
        UsageStream(spark, new_scratch_path(spark)),
        lines,
        assign_delivery_by_key("file_id"),
    )
