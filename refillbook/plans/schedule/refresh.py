"""Incrementally refresh a schedule table in monthly batches, handling late and resubmitted claims."""

import json
from collections import defaultdict
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refillbook.functions.dates import month_partition
from refillbook.operators.claims import parse_receipt_headers
from refillbook.operators.joins import skew_join
from refillbook.operators.partitions import sort_with_scaled_partitions
from refillbook.plans.claims.repeats import CLAIM_KEY, SUBMISSION_ORDER
from refillbook.plans.schedule.revision import ArrivalTable, LandedLines, Revision
from refillbook.plans.schedule.rows import (
    SCHEDULE_COLUMNS,
    SCHEDULE_INPUTS,
    SCHEDULE_KEY,
    SCHEDULE_VALUES,
    repartition_by_block,
    require_unique_codes,
)
from refillbook.session import run_concurrently
from refillbook.sources import inputs
from refillbook.sources.files import join_path
from refillbook.sources.inputs import Source
from refillbook.sources.runs import JobResult
from refillbook.sources.scratch import new_scratch_path, stage, stage_with_metrics
from refillbook.sources.tables import tables
from refillbook.sources.versioned import Draft, VersionedTable

_LINE_KEY = ("file_id", "line_no")
_RECEIPT_KEY = ("file_id", "re_line")
_STORED_COLUMNS = (*SCHEDULE_COLUMNS, "re_line")


class Arrival(NamedTuple):
    """A batch of lines received in one month, summarized by line count and a checksum of the keys."""

    month: str
    line_count: int = 0
    digest: int = 0

    def plus(self, other: "Arrival") -> "Arrival":
        """Combine this arrival with another from the same month."""
        return Arrival(
            self.month, self.line_count + other.line_count, self.digest ^ other.digest
        )


def _received_month() -> Column:
    return month_partition(F.to_date("received_at"))


def _collect_arrivals(lines: DataFrame) -> list[Arrival]:
    monthly_stats = lines.groupBy(_received_month()).agg(
        F.count("*"), F.bit_xor(F.xxhash64(*_LINE_KEY))
    )
    return sorted(Arrival(*row) for row in monthly_stats.collect())


class ScheduleTable:
    """The schedule rows of each claim's latest receipt, partitioned by dispensing month.

    Each arrival creates one table version. Its rows and the metadata marking it as applied are
    committed atomically, so it is applied exactly once across restarts.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.table = VersionedTable(
            spark, join_path(location, "rows"), month_partition(F.col("cz_date"))
        )
        self._landed = LandedLines(spark, location)
        self._receipts = ArrivalTable(spark, join_path(location, "receipts"))
        self._receipt_months = ArrivalTable(
            spark, join_path(location, "receipt_months")
        )

    @property
    def applied(self) -> list[Arrival]:
        """The arrivals applied so far, in order."""
        return [Arrival(*entry) for entry in self.table.notes.get("applied", [])]

    def rows(self) -> DataFrame:
        """Return the current schedule with a ``month_start`` column."""
        month_start = F.trunc("cz_date", "month").alias("month_start")
        return self.table.read().select(*SCHEDULE_KEY, month_start, *SCHEDULE_VALUES)

    def take_in(
        self, lines: DataFrame, master: DataFrame, holidays: DataFrame
    ) -> list[Arrival]:
        """Ingest new lines, batched by month of ``received_at``, and return the applied arrivals.

        ``lines`` may mix new and already applied lines. A month's changes depend only on the lines
        received up to that month, so the versions for all pending months are computed and written
        in the same Spark jobs, then committed in order. Each row is written once, and its directory
        is referenced by all of these versions that contain it.
        """
        lines, pending = self._unapplied(lines)
        if not pending and self.table.exists:
            return pending
        arrival_ids = range(len(self.applied), len(self.applied) + len(pending))
        position = F.array_position(
            F.lit([arrival.month for arrival in pending]), _received_month()
        )
        tagged_lines = lines.withColumn(
            "arrival", (position + arrival_ids.start - 1).cast("int")
        )
        self._land(
            tagged_lines, sum(arrival.line_count for arrival in pending), arrival_ids
        )

        month_col = self.table.partition.alias("month")
        changes, change_count, metrics = stage_with_metrics(
            self._changes(arrival_ids, master, holidays),
            losses=F.collect_set(
                F.when(F.col("weight") < 0, F.struct("arrival", month_col))
            ),
        )
        rewrites = defaultdict(list)
        for arrival_id, rewrite_month in metrics["losses"]:
            rewrites[rewrite_month].append(arrival_id)
        receipt_months = (
            changes.filter(F.col("weight") > 0)
            .select("arrival", *_RECEIPT_KEY, month_col)
            .distinct()
        )
        versioned_rows = self._rows_by_version(
            changes, change_count, arrival_ids, rewrites
        )
        draft, _ = run_concurrently(
            self.spark,
            lambda: self.table.draft(versioned_rows, "since", "until"),
            lambda: self._receipt_months.write(
                receipt_months.hint("rebalance", "arrival"), arrival_ids
            ),
        )
        old_partitions = self.table.partitions
        for arrival_id, arrival in zip(arrival_ids, pending, strict=True):
            rewrite_months = [
                month for month, ids in rewrites.items() if arrival_id in ids
            ]
            rewritten_folders = [
                folder
                for month in rewrite_months
                for folder in old_partitions.get(month, [])
            ]
            expired_folders = [
                draft.step("since", since).step("until", arrival_id).folder
                for since in arrival_ids
            ]
            self.apply(
                arrival,
                draft.step("since", arrival_id),
                rewritten_folders + expired_folders,
            )
        if not self.table.exists:
            self.table.publish(draft)
        return pending

    def apply(
        self, arrival: Arrival, draft: Draft, outdated_folders: list[str]
    ) -> None:
        """Commit an arrival's table version. Partitions with only inserts are appended to."""
        self.table.exchange(draft, outdated_folders, applied=[*self.applied, arrival])

    def _unapplied(self, lines: DataFrame) -> tuple[DataFrame, list[Arrival]]:
        """Return the lines whose keys have not been applied yet, and their monthly arrivals.

        A previously ingested month is skipped if its line count and digest match the applied
        totals. Otherwise its lines are anti-joined against the landed keys.
        """
        totals: dict[str, Arrival] = {}
        for arrival in self.applied:
            totals[arrival.month] = totals.get(
                arrival.month, Arrival(arrival.month)
            ).plus(arrival)
        candidates = [
            arrival
            for arrival in _collect_arrivals(lines)
            if arrival != totals.get(arrival.month)
        ]
        months = [arrival.month for arrival in candidates]
        lines = lines.filter(_received_month().isin(months))
        if overlapping_ids := [
            i for i, arrival in enumerate(self.applied) if arrival.month in months
        ]:
            lines = stage(
                lines.join(
                    self._landed.lines.read(overlapping_ids),
                    list(_LINE_KEY),
                    "left_anti",
                )
            )
            return lines, _collect_arrivals(lines)
        return lines, candidates

    def _land(self, lines: DataFrame, line_count: int, arrival_ids: range) -> None:
        # A write partitioned by arrival sorts each task's rows; an input split may have millions.
        sorted_lines = sort_with_scaled_partitions(
            lines, line_count, "arrival", *_LINE_KEY
        )
        receipts = (
            parse_receipt_headers(lines)
            .withColumnRenamed("line_no", "re_line")
            .select("arrival", *CLAIM_KEY, *SUBMISSION_ORDER)
        )
        run_concurrently(
            self.spark,
            lambda: self._landed.land(sorted_lines, arrival_ids),
            lambda: self._receipts.write(receipts, arrival_ids),
        )

    def _superseded(self, arrival_ids: range, revision: Revision) -> DataFrame:
        """Return receipts with ``superseded_at``, the first arrival with a later one for the claim.

        Only claims with a new or revised receipt are checked, which on the first run is all of them.
        Receipts are reduced to the latest per claim and arrival before ``collect_list``, so the
        array stays small however many receipts a claim has.
        """
        receipts = self._receipts.read(range(arrival_ids.stop)).withColumn(
            "submission", F.struct(*SUBMISSION_ORDER)
        )
        revised_receipts = self._receipts.read(range(arrival_ids.start)).join(
            revision.receipts_from_before(arrival_ids.start),
            list(_RECEIPT_KEY),
            "left_semi",
        )
        affected_claims = (
            self._receipts.read(arrival_ids)
            .unionByName(revised_receipts)
            .select(*CLAIM_KEY)
            .distinct()
        )
        affected_receipts = (
            skew_join(receipts, affected_claims, CLAIM_KEY, "left_semi")
            if self.applied
            else receipts
        )
        latest_submissions = (
            affected_receipts.groupBy(*CLAIM_KEY, "arrival")
            .agg(
                F.max("submission").alias("submission"), F.count("*").alias("receipts")
            )
            .groupBy(*CLAIM_KEY)
            .agg(
                F.collect_list(F.struct("arrival", "submission")).alias("latest"),
                F.sum("receipts").alias("receipts"),
            )
            .filter(F.col("receipts") > 1)
        )
        resubmissions = F.filter(
            "latest", lambda entry: entry["submission"] > F.col("submission")
        )
        return (
            skew_join(receipts, latest_submissions, CLAIM_KEY)
            .select(
                *_RECEIPT_KEY,
                F.array_min(resubmissions["arrival"]).alias("superseded_at"),
            )
            .dropna()
        )

    def _changes(
        self, arrival_ids: range, master: DataFrame, holidays: DataFrame
    ) -> DataFrame:
        """Return the rows that each arrival inserts or retracts, including for resubmitted claims."""
        revision = self._landed.revision(arrival_ids)
        line_changes, superseded = run_concurrently(
            self.spark,
            lambda: revision.schedule_changes(master, holidays),
            lambda: stage(self._superseded(arrival_ids, revision)),
        )
        change_and_retraction = """stack(2,
            arrival, weight,
            if(weight > 0, superseded_at, NULL), -1L) AS (arrival, weight)"""
        changes = (
            skew_join(line_changes, superseded, _RECEIPT_KEY, "left")
            .filter(
                F.col("superseded_at").isNull()
                | (F.col("arrival") < F.col("superseded_at"))
            )
            .selectExpr(*_STORED_COLUMNS, change_and_retraction)
            .dropna(subset="arrival")
        )
        if not self.applied:
            return changes
        newly_superseded = superseded.filter(
            F.col("superseded_at") >= arrival_ids.start
        )
        receipt_months = self._receipt_months.read(range(arrival_ids.start))
        months = receipt_months.join(
            newly_superseded, list(_RECEIPT_KEY), "left_semi"
        ).agg(F.collect_set("month"))
        retractions = skew_join(
            self.table.read(months.first()[0]), superseded, _RECEIPT_KEY
        ).select(
            *_STORED_COLUMNS,
            F.col("superseded_at").alias("arrival"),
            F.lit(-1).alias("weight"),
        )
        return changes.unionByName(retractions)

    def _rows_by_version(
        self,
        changes: DataFrame,
        row_count: int,
        arrival_ids: range,
        rewrites: dict[str, list[int]],
    ) -> DataFrame:
        """Return each row with its validity interval of arrival IDs, ``[since, until)``.

        A row from an earlier run stays in its old directory until its month's first retraction.
        """
        if self.applied:
            baseline_columns = {
                "arrival": F.lit(arrival_ids.start - 1),
                "weight": F.lit(1),
            }
            stored_rows = self.table.read(rewrites)
            changes = changes.unionByName(stored_rows.withColumns(baseline_columns))
            row_count += stored_rows.count()
        # A late RE line may move a row to another receipt, so retractions also match on re_line.
        history_window = Window.partitionBy("block", *SCHEDULE_KEY, "re_line").orderBy(
            "arrival", "weight"
        )
        rewrites_by_month = F.from_json(
            F.lit(json.dumps(rewrites)), "map<string, array<int>>"
        )
        rewrite_ids = rewrites_by_month[self.table.partition]
        expiry_ids = F.filter(
            rewrite_ids, lambda x: (x > F.col("arrival")) & (x >= F.col("withdrawn_at"))
        )
        is_stored = F.col("arrival") < arrival_ids.start
        return (
            repartition_by_block(changes, row_count)
            .withColumn(
                "withdrawn_at",
                F.lead("arrival", 1, arrival_ids.stop).over(history_window),
            )
            .filter(F.col("weight") > 0)
            .withColumn(
                "since",
                F.when(is_stored, F.array_min(rewrite_ids)).otherwise(F.col("arrival")),
            )
            .withColumn(
                "until", F.coalesce(F.array_min(expiry_ids), F.lit(arrival_ids.stop))
            )
            .filter(F.col("since") < F.col("until"))
            .select(*_STORED_COLUMNS, "since", "until")
        )


def run_refresh(
    spark: SparkSession, claims: Source, master: Source, holidays: Source, schedule: str
) -> JobResult:
    """Incrementally refresh the schedule table from a table of claim lines.

    Late-arriving receipts are ingested, and a claim's latest receipt replaces all rows of its
    earlier ones. Unaffected month partitions are left unchanged. A rerun applies only new lines.
    """
    lines = inputs.read_source_table(spark, claims, "claim_lines")
    master = inputs.drug_master(spark, master)
    require_unique_codes(master)
    target = ScheduleTable(spark, schedule)
    arrivals = target.take_in(lines, master, inputs.holidays(spark, holidays))
    applied_counts = {arrival.month: arrival.line_count for arrival in arrivals}
    return JobResult(target.rows(), {"applied_lines": applied_counts}, schedule)


def schedule_table_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all claim lines into an empty schedule table in monthly batches and return its rows."""
    sources = tables(spark, data_dir, *SCHEDULE_INPUTS)
    return run_refresh(spark, *sources, new_scratch_path(spark)).rows
