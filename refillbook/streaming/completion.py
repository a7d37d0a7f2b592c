"""Detect when a streamed claim file has all lines up to its trailer and is safe to process."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refillbook.functions.fields import has_record_type
from refillbook.operators.joins import skew_join
from refillbook.sources.files import join_path
from refillbook.sources.scratch import new_scratch_path, stage_with_metrics
from refillbook.sources.tables import empty_table, table
from refillbook.streaming.batch_log import BatchLog, latest_per
from refillbook.streaming.job import StreamJob
from refillbook.streaming.replay import assign_delivery_by_key, replay

_LINE_COLUMNS = ("file_id", "line_no", "received_at")
_PROGRESS_SCHEMA = (
    "file_id long, line_count long, first_received timestamp_ntz, trailer_line long, "
    "covered_lines long, covered_at timestamp_ntz, last_line long, first_batch long"
)


class CompletionStream(StreamJob):
    """Track for every file how many of the lines from 1 to its trailer have arrived, and when.

    A trailer's line number can only increase, so lines up to it are permanently aggregated into the
    file's ``progress`` row, and only later lines are buffered in ``waiting``. Buffered lines are
    read only when their file's trailer advances, starting from the batch where it was first seen.
    """

    input_table = "claim_lines"

    def __init__(self, spark: SparkSession, state: str):
        super().__init__(spark, state)
        self.progress = BatchLog(
            spark, join_path(state, "progress"), latest_per(["file_id"])
        )
        self.waiting = BatchLog(
            spark,
            join_path(state, "waiting"),
            lambda lines_df: _filter_after_trailer(lines_df, self._progress(lines_df)),
            only_recent=True,
        )

    def _progress(self, lines_df: DataFrame) -> DataFrame:
        """Return the latest progress row for each file in ``lines_df``."""
        if not self.progress.table.exists:
            return empty_table(self.spark, _PROGRESS_SCHEMA)
        files_df = lines_df.select("file_id").distinct()
        return latest_per(["file_id"])(
            self.progress.entries().join(files_df, "file_id", "left_semi")
        )

    def apply(self, batch_df, batch_id):
        if self.progress.has(batch_id):
            return
        lines_df = self.as_table(
            batch_df.select(*_LINE_COLUMNS, has_record_type("GO").alias("is_trailer"))
        )
        progress_df, _, metrics = stage_with_metrics(
            _with_batch_totals(self._progress(lines_df), lines_df, batch_id),
            since=F.min(F.when(F.col("releases"), F.col("first_batch"))),
        )
        self.waiting.append(_filter_after_trailer(lines_df, progress_df), batch_id)
        covered_df = _filter_up_to_trailer(lines_df, progress_df, F.lit(0))
        if metrics["since"] is not None:
            buffered_df = self.waiting.entries(metrics["since"])
            advanced_df = progress_df.filter("releases")
            covered_df = covered_df.union(
                _filter_up_to_trailer(buffered_df, advanced_df, F.col("trailer_before"))
            )
        self.progress.append(_update_coverage(progress_df, covered_df), batch_id)

    def result(self):
        expected_lines = F.when(F.col("trailer_line") < 1, 0).otherwise(
            F.col("trailer_line")
        )
        missing_lines = expected_lines - F.col("covered_lines")
        return self.progress.rows().select(
            "file_id",
            "line_count",
            "first_received",
            "trailer_line",
            missing_lines.alias("missing_lines"),
            F.when(missing_lines == 0, F.col("covered_at")).alias("completed_at"),
        )


def _with_batch_totals(
    progress_df: DataFrame, lines_df: DataFrame, batch_id: int
) -> DataFrame:
    """Merge the batch's totals into the progress of its files.

    ``releases`` flags files whose trailer advanced and may now cover buffered lines.
    """
    totals_df = lines_df.groupBy("file_id").agg(
        F.count("*").alias("new_lines"),
        F.min("received_at").alias("new_first"),
        F.max(F.when(F.col("is_trailer"), F.col("line_no"))).alias("new_trailer"),
        F.max("line_no").alias("new_last"),
    )
    prev_trailer = F.greatest("trailer_line", F.lit(0))
    return totals_df.join(progress_df, "file_id", "left").select(
        "file_id",
        (F.zeroifnull("line_count") + F.col("new_lines")).alias("line_count"),
        F.least("first_received", "new_first").alias("first_received"),
        F.greatest("trailer_line", "new_trailer").alias("trailer_line"),
        "covered_lines",
        "covered_at",
        F.greatest("last_line", "new_last").alias("last_line"),
        F.coalesce("first_batch", F.lit(batch_id)).alias("first_batch"),
        prev_trailer.alias("trailer_before"),
        (
            (F.col("new_trailer") > prev_trailer) & (F.col("last_line") > prev_trailer)
        ).alias("releases"),
    )


def _filter_after_trailer(lines_df: DataFrame, progress_df: DataFrame) -> DataFrame:
    is_after_trailer = F.col("line_no") > F.greatest("trailer_line", F.lit(0))
    return (
        skew_join(lines_df, progress_df, ["file_id"], "left")
        .filter(is_after_trailer)
        .select(*_LINE_COLUMNS)
    )


def _filter_up_to_trailer(
    lines_df: DataFrame, progress_df: DataFrame, start: Column
) -> DataFrame:
    """Return the lines after ``start``, up to and including their file's trailer."""
    in_range = (F.col("line_no") > start) & (F.col("line_no") <= F.col("trailer_line"))
    return (
        skew_join(lines_df, progress_df, ["file_id"])
        .filter(in_range)
        .select(*_LINE_COLUMNS)
    )


def _update_coverage(progress_df: DataFrame, covered_df: DataFrame) -> DataFrame:
    """Update each file's progress with the lines newly covered by its trailer."""
    increments_df = covered_df.groupBy("file_id").agg(
        F.count("*").alias("gained"), F.max("received_at").alias("gained_at")
    )
    return (
        progress_df.join(increments_df, "file_id", "left")
        .withColumn(
            "covered_lines", F.zeroifnull("covered_lines") + F.zeroifnull("gained")
        )
        .withColumn("covered_at", F.greatest("covered_at", "gained_at"))
        .drop("trailer_before", "releases", "gained", "gained_at")
    )


def stream_file_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all claim lines in arbitrary order and return each file's completion status."""
    lines_df = table(spark, data_dir, "claim_lines")
    job = CompletionStream(spark, new_scratch_path(spark))
    return replay(job, lines_df, assign_delivery_by_key("file_id", "line_no"))
