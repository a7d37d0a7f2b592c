"""Ingest claim files from payer folders into the schedule, skipping truncated or duplicate ones."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refillbook.functions.fields import has_record_type
from refillbook.operators.joins import skew_join
from refillbook.plans.claims.repeats import get_declared_receipt_counts
from refillbook.plans.schedule.rows import (
    SCHEDULE_VALUES,
    require_unique_codes,
    schedule_rows,
)
from refillbook.sources import inputs
from refillbook.sources.claim_files import (
    CLAIM_FILE_NAME,
    payer_from_path,
    uploaded_claim_lines,
)
from refillbook.sources.files import join_path
from refillbook.sources.inputs import Source
from refillbook.sources.scratch import new_scratch_path, stage
from refillbook.sources.tables import tables
from refillbook.streaming.batch_log import BatchLog
from refillbook.streaming.replay import assign_delivery_by_range, replay
from refillbook.streaming.uploads import NEW_FILES, UPLOAD_TABLE, UploadStream

_CONTENT_KEY = ("payer", "digest")


def _file_status() -> Column:
    return (
        F.when(F.isnull("payer"), "ignored")
        .when(F.isnull("receipts"), "empty")
        .when(~F.col("declared").eqNullSafe(F.col("receipts")), "incomplete")
        .when(F.col("first_upload") < F.col("upload_id"), "repeat")
        .otherwise("accepted")
    )


class InboxStream(UploadStream):
    """Classify each claim file once, and maintain the schedule for the accepted files.

    A file is ``ignored`` if it is outside the payer folders, ``empty`` if it has no lines,
    ``incomplete`` unless its last trailer matches its receipt count, a ``repeat`` if an earlier
    file for the same payer has the same SHA-256 content hash, and otherwise ``accepted``.
    """

    def __init__(
        self,
        spark: SparkSession,
        state: str,
        master: Source,
        holidays: Source,
        claim_file_name: str = CLAIM_FILE_NAME,
        inbox_format: str = NEW_FILES,
    ):
        super().__init__(spark, state, inbox_format)
        self.master = inputs.drug_master(spark, master)
        self.holidays = inputs.holidays(spark, holidays)
        require_unique_codes(self.master)
        self.claim_file_name = claim_file_name
        self.schedule = BatchLog(spark, join_path(state, "schedule"), only_recent=True)
        self.files = BatchLog(spark, join_path(state, "files"), only_recent=True)

    def apply(self, batch_df, batch_id):
        if self.files.has(batch_id):
            return
        uploads = self.as_uploads(batch_df, batch_id)
        lines = stage(uploaded_claim_lines(uploads, self.claim_file_name))
        statuses = stage(self._judged(uploads, lines))

        accepted = statuses.filter("file_status = 'accepted'").selectExpr(
            "upload_id AS file_id"
        )
        accepted_lines = skew_join(lines, accepted, ["file_id"], "left_semi")
        schedule = schedule_rows(accepted_lines, self.master, self.holidays).selectExpr(
            "file_id AS upload_id", "cz_line", "iy_line", "payer", *SCHEDULE_VALUES
        )
        self.schedule.append(schedule, batch_id)

        upload_stats = (
            self.schedule.entries(since=batch_id)
            .groupBy("upload_id")
            .agg(
                F.count("*").alias("schedule_rows"),
                F.min("next_date").alias("first_due"),
                F.max("next_date").alias("last_due"),
            )
        )
        self.files.append(
            statuses.join(upload_stats, "upload_id", "left").fillna(0), batch_id
        )

    def _judged(self, uploads: DataFrame, lines: DataFrame) -> DataFrame:
        files = uploads.select(
            "upload_id",
            "file_path",
            payer_from_path(self.claim_file_name).alias("payer"),
            F.sha2("file_bytes", 256).alias("digest"),
        )
        digests = files.select("upload_id", *_CONTENT_KEY)
        if self.files.table.exists:
            previous = (
                self.files.entries()
                .filter("file_status = 'accepted'")
                .select(*digests.columns)
            )
            digests = digests.unionByName(
                previous.join(stage(digests), list(_CONTENT_KEY), "left_semi")
            )
        first_uploads = digests.groupBy(*_CONTENT_KEY).agg(
            F.min("upload_id").alias("first_upload")
        )
        counts = (
            lines.groupBy("file_id")
            .agg(F.count_if(has_record_type("RE")).alias("receipts"))
            .join(get_declared_receipt_counts(lines), "file_id", "left")
            .withColumnRenamed("file_id", "upload_id")
        )
        joined = skew_join(
            files.join(counts, "upload_id", "left"), first_uploads, _CONTENT_KEY, "left"
        )
        return joined.select(*files.columns, _file_status().alias("file_status"))

    def result(self):
        return self.files.rows().drop("file_path", "digest")


def stream_claim_inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all uploads in order and return each upload's status and schedule statistics."""
    uploads, *static_tables = tables(
        spark, data_dir, "claim_uploads", "drug_master", "holidays"
    )
    job = InboxStream(
        spark, new_scratch_path(spark), *static_tables, inbox_format=UPLOAD_TABLE
    )
    return replay(job, uploads, assign_delivery_by_range(uploads, "upload_id"))
