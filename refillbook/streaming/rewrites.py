"""Track claim files overwritten in place, and maintain the schedule for their latest versions."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refillbook.operators.bags import compare_multisets
from refillbook.operators.joins import deduplicate_keep_last, skew_join
from refillbook.operators.ordering import with_group_row_number
from refillbook.plans.schedule.rows import (
    SCHEDULE_VALUES,
    require_unique_codes,
    schedule_rows,
)
from refillbook.session import run_concurrently
from refillbook.sources import inputs
from refillbook.sources.claim_files import CLAIM_FILE_NAME, PAYERS, uploaded_claim_lines
from refillbook.sources.files import join_path, full_uri
from refillbook.sources.inputs import Source
from refillbook.sources.scratch import new_scratch_path, stage, stage_with_metrics
from refillbook.sources.tables import tables
from refillbook.sources.versioned import Draft, VersionedTable
from refillbook.streaming.batch_log import BatchLog
from refillbook.streaming.replay import assign_delivery_by_range, replay
from refillbook.streaming.uploads import REWRITTEN_FILES, UPLOAD_TABLE, UploadStream

_FILE_KEY = ("pharmacy_folder", "payer")
_VERSION_KEY = (*_FILE_KEY, "version_no")
_COUNT_COLUMNS = ("schedule_rows", "rows_added", "rows_withdrawn")


def _classify_change() -> Column:
    return (
        F.when(F.col("is_empty"), "empty")
        .when(F.col("version_no") == 1, "created")
        .when(F.col("digest") == F.col("previous_digest"), "unchanged")
        .otherwise("rewritten")
        .alias("change_kind")
    )


def _shift_to_next_version(df: DataFrame) -> DataFrame:
    """Increment ``version_no`` to align rows with the next version."""
    return df.withColumn("version_no", F.col("version_no") + 1)


def _count_row_changes(new_rows: DataFrame, existing_rows: DataFrame) -> DataFrame:
    """Count each version's total rows, and those added and removed since the previous version."""
    compare_cols = [*_VERSION_KEY, *SCHEDULE_VALUES]
    previous = _shift_to_next_version(
        new_rows.unionByName(existing_rows).select(*compare_cols)
    )
    totals = (
        F.sum(F.col("both") + F.col("left_only")),
        F.sum("left_only"),
        F.sum("right_only"),
    )
    return (
        compare_multisets(new_rows.select(*compare_cols), previous)
        .groupBy(*_VERSION_KEY)
        .agg(*[total.alias(name) for name, total in zip(_COUNT_COLUMNS, totals)])
    )


class RewriteStream(UploadStream):
    """Track one current claim file per pharmacy and payer, each version replacing the previous one.

    Files are read from ``<pharmacy>/<payer>/`` in the inbox, with an optional batch folder between.
    For a single pharmacy, the payer folders may be at the inbox root. In an uploads table, only
    ``inbox/<pharmacy>/<batch>/<payer>/`` paths are read. A deleted file retains its last version.

    Each version is written to ``versions`` once, as ``empty``, ``created``, ``unchanged`` (same
    SHA-256) or ``rewritten``, with counts of the rows added and removed. The ``schedule`` table
    holds the rows of each file's latest version. It is hash-partitioned into ``shards`` shards, a
    number fixed on the first run, and each batch overwrites only the shards containing its files.
    """

    def __init__(
        self,
        spark: SparkSession,
        state: str,
        master: Source,
        holidays: Source,
        claim_file_name: str = CLAIM_FILE_NAME,
        inbox_format: str = REWRITTEN_FILES,
        shards: int = 32,
    ):
        super().__init__(spark, state, inbox_format)
        self.master = inputs.drug_master(spark, master)
        self.holidays = inputs.holidays(spark, holidays)
        require_unique_codes(self.master)
        self.claim_file_name = claim_file_name
        self.versions = BatchLog(spark, join_path(state, "versions"), only_recent=True)
        self.shards = shards
        shard = F.pmod(F.xxhash64(*_FILE_KEY), F.lit(shards)).cast("string")
        self.schedule = VersionedTable(
            spark, join_path(state, "schedule"), shard, order=_FILE_KEY
        )
        if self.schedule.notes.get("shards", shards) != shards:
            raise ValueError(
                f"this schedule has {self.schedule.notes['shards']} shards"
            )
        self._folders = "inbox/([^/]+)/[^/]+/"

    def read(self, reader, inbox):
        if self.inbox_format != UPLOAD_TABLE:
            self._folders = (
                re.escape(full_uri(self.spark, inbox)) + "/(?:([^/]+)/(?:[^/]+/)?)?"
            )
        return super().read(
            reader.option("pathGlobFilter", self.claim_file_name), inbox
        )

    def apply(self, batch_df, batch_id):
        # A file may be overwritten before its batch is retried. The schedule commits a reference to
        # the batch's statuses atomically with its rows, so a retry doesn't need the source files.
        if self.schedule.notes.get("batch", -1) < batch_id:
            self._revise(
                self._live_files(self.as_uploads(batch_df, batch_id)), batch_id
            )
        self.versions.publish(Draft(*self.schedule.notes["statuses"]), batch_id)

    def _live_files(self, uploads: DataFrame) -> DataFrame:
        pattern = rf"\A{self._folders}({'|'.join(PAYERS)})/{re.escape(self.claim_file_name)}\z"
        key_cols = {
            name: F.regexp_extract("file_path", pattern, idx)
            for idx, name in enumerate(_FILE_KEY, 1)
        }
        return uploads.filter(F.col("file_path").rlike(pattern)).withColumns(key_cols)

    def _numbered(self, uploads: DataFrame) -> DataFrame:
        """Compute each upload's ``version_no``, ``digest`` and ``change_kind``."""
        file_metadata = uploads.select(
            "upload_id",
            *_FILE_KEY,
            F.sha2("file_bytes", 256).alias("digest"),
            (F.length("file_bytes") == 0).alias("is_empty"),
        )
        incoming = with_group_row_number(
            file_metadata, _FILE_KEY, ["upload_id"], "version_no"
        )
        latest = incoming.select(*_VERSION_KEY, "digest").limit(0)
        if self.versions.table.exists:
            history = skew_join(
                self.versions.entries(),
                incoming.select(*_FILE_KEY),
                _FILE_KEY,
                "left_semi",
            )
            latest = deduplicate_keep_last(
                history.select(*latest.columns), _FILE_KEY, ["version_no"]
            )
        with_offset = skew_join(
            incoming,
            latest.selectExpr(*_FILE_KEY, "version_no AS earlier"),
            _FILE_KEY,
            "left",
        )
        incoming = with_offset.withColumn(
            "version_no", F.expr("int(version_no + zeroifnull(earlier))")
        )
        previous = _shift_to_next_version(
            latest.union(incoming.select(*latest.columns))
        )
        joined = incoming.join(
            previous.toDF(*_VERSION_KEY, "previous_digest"), list(_VERSION_KEY), "left"
        )
        return joined.select("upload_id", *_VERSION_KEY, "digest", _classify_change())

    def _revise(self, uploads: DataFrame, batch_id: int) -> None:
        affected_shards = F.collect_set(self.schedule.partition)
        (versions, _, metrics), lines = run_concurrently(
            self.spark,
            lambda: stage_with_metrics(self._numbered(uploads), shards=affected_shards),
            lambda: stage(uploaded_claim_lines(uploads, self.claim_file_name)),
        )
        schedule = schedule_rows(lines, self.master, self.holidays).selectExpr(
            "file_id AS upload_id", "cz_line", "iy_line", *SCHEDULE_VALUES
        )
        new_rows = stage(
            skew_join(
                schedule, versions.select("upload_id", *_VERSION_KEY), ["upload_id"]
            )
        )
        existing_rows = (
            self.schedule.read(metrics["shards"])
            if self.schedule.exists
            else new_rows.limit(0)
        )

        latest = versions.groupBy(*_FILE_KEY).agg(
            F.max("version_no").alias("version_no")
        )
        counts = _count_row_changes(
            new_rows, skew_join(existing_rows, latest, _FILE_KEY, "left_semi")
        )
        statuses = versions.join(counts, list(_VERSION_KEY), "left").fillna(
            0, list(_COUNT_COLUMNS)
        )
        active_rows = skew_join(
            existing_rows, latest, _FILE_KEY, "left_anti"
        ).unionByName(skew_join(new_rows, latest, _VERSION_KEY, "left_semi"))
        schedule_draft, status_draft = run_concurrently(
            self.spark,
            lambda: self.schedule.draft(active_rows),
            lambda: self.versions.draft(statuses, batch_id),
        )
        commit_metadata = {
            "batch": batch_id,
            "statuses": status_draft,
            "shards": self.shards,
        }
        self.schedule.publish(schedule_draft, metrics["shards"], **commit_metadata)

    def result(self):
        return self.versions.rows().select(
            "upload_id", *_VERSION_KEY, "change_kind", *_COUNT_COLUMNS
        )


def stream_claim_rewrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all uploads and summarize how each one changed the file it overwrote."""
    uploads, *static_tables = tables(
        spark, data_dir, "claim_uploads", "drug_master", "holidays"
    )
    job = RewriteStream(
        spark, new_scratch_path(spark), *static_tables, inbox_format=UPLOAD_TABLE
    )
    return replay(job, uploads, assign_delivery_by_range(uploads, "upload_id"))
