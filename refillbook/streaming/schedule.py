"""Incrementally maintain the schedule and its delta from streams of claim lines and claim files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refillbook.functions.dates import slash_text
from refillbook.operators.joins import deduplicate_keep_last, with_group_aggregates
from refillbook.plans.schedule.delta import (
    EXCLUDED_CLINIC,
    PERSON_DAY_KEY,
    find_new_person_days,
)
from refillbook.plans.schedule.revision import LandedLines
from refillbook.plans.schedule.rows import (
    SCHEDULE_COLUMNS,
    SCHEDULE_INPUTS,
    SCHEDULE_KEY,
    require_unique_codes,
    schedule_rows,
)
from refillbook.sources import inputs
from refillbook.sources.claim_files import CLAIM_FILE_NAME, uploaded_claim_lines
from refillbook.sources.files import join_path
from refillbook.sources.inputs import Source
from refillbook.sources.scratch import new_scratch_path, stage, stage_with_metrics
from refillbook.sources.store import persons_on
from refillbook.sources.tables import tables
from refillbook.streaming.batch_log import BatchLog
from refillbook.streaming.job import StreamJob
from refillbook.streaming.replay import assign_delivery_by_range, replay
from refillbook.streaming.uploads import NEW_FILES, UPLOAD_TABLE, UploadStream


def _get_active_rows(entries: DataFrame) -> DataFrame:
    """Return rows whose latest entry is an insert. Within a batch, inserts follow retractions."""
    latest = deduplicate_keep_last(entries, SCHEDULE_KEY, ["batch", "weight"])
    return latest.filter(F.col("weight") > 0).drop("batch")


class FlattenStream(StreamJob):
    """Maintain the schedule, handling out-of-order lines and receipts split across batches.

    Each batch writes a changelog with weight 1 for inserted rows and -1 for retracted rows.
    """

    input_table = "claim_lines"

    def __init__(
        self, spark: SparkSession, state: str, master: Source, holidays: Source
    ):
        super().__init__(spark, state)
        self.master = inputs.drug_master(spark, master)
        self.holidays = inputs.holidays(spark, holidays)
        require_unique_codes(self.master)
        self.landed = LandedLines(spark, state)
        self.schedule = BatchLog(spark, join_path(state, "schedule"), _get_active_rows)

    def apply(self, batch_df, batch_id):
        if self.schedule.has(batch_id):
            return
        arrival_range = range(batch_id, batch_id + 1)
        self.landed.land(batch_df.withColumn("arrival", F.lit(batch_id)), arrival_range)
        changes = self.landed.revision(arrival_range).schedule_changes(
            self.master, self.holidays
        )
        self.schedule.append(changes.select(*SCHEDULE_COLUMNS, "weight"), batch_id)

    def result(self):
        return self.schedule.rows().select(*SCHEDULE_COLUMNS)


class DeltaStream(UploadStream):
    """Emit each person's dispensing day once, from the first upload that contains it.

    The inbox holds claim files in payer folders, or uploads arriving in ``upload_id`` order. The
    emitted rows also serve as the deduplication state, so output and state can't diverge. Each
    batch looks up only its own dispensing days in the emitted rows and in the store.
    """

    def __init__(
        self,
        spark: SparkSession,
        state: str,
        master: Source,
        holidays: Source,
        store: Source,
        exclude: str = EXCLUDED_CLINIC,
        claim_file_name: str = CLAIM_FILE_NAME,
        inbox_format: str = NEW_FILES,
    ):
        super().__init__(spark, state, inbox_format)
        self.master = inputs.drug_master(spark, master)
        self.holidays = inputs.holidays(spark, holidays)
        require_unique_codes(self.master)
        self.store = store
        self.exclude = exclude
        self.claim_file_name = claim_file_name
        self.emitted = BatchLog(spark, join_path(state, "new_rows"), only_recent=True)

    def apply(self, batch_df, batch_id):
        if self.emitted.has(batch_id):
            return
        lines = stage(
            uploaded_claim_lines(
                self.as_uploads(batch_df, batch_id), self.claim_file_name
            )
        )
        schedule, _, metrics = stage_with_metrics(
            schedule_rows(lines, self.master, self.holidays).select(*SCHEDULE_COLUMNS),
            days=F.collect_set(slash_text("cz_date")),
        )
        existing_keys = inputs.open_day_lookup(self.spark, self.store)(metrics["days"])
        if self.emitted.table.exists:
            existing_keys = existing_keys.union(
                persons_on(self.emitted.entries(), metrics["days"])
            )

        new_rows = stage(find_new_person_days(schedule, existing_keys, self.exclude))
        deduplicated = with_group_aggregates(
            new_rows, PERSON_DAY_KEY, first_upload=F.min("file_id")
        ).filter(
            F.col("person_name").isNull() | (F.col("file_id") == F.col("first_upload"))
        )
        self.emitted.append(deduplicated.select(*SCHEDULE_COLUMNS), batch_id)

    def result(self):
        return self.emitted.rows().withColumnRenamed("file_id", "upload_id")


def stream_claims_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all claim lines in arrival order and return the resulting schedule."""
    lines, master, holidays = tables(spark, data_dir, *SCHEDULE_INPUTS)
    job = FlattenStream(spark, new_scratch_path(spark), master, holidays)
    return replay(job, lines, assign_delivery_by_range(lines, "received_at"))


def stream_schedule_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all uploads in order and return the emitted rows."""
    uploads, *static_tables = tables(
        spark, data_dir, "claim_uploads", "drug_master", "holidays", "schedule_store"
    )
    job = DeltaStream(
        spark, new_scratch_path(spark), *static_tables, inbox_format=UPLOAD_TABLE
    )
    return replay(job, uploads, assign_delivery_by_range(uploads, "upload_id"))
