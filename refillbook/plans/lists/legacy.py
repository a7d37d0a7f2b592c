"""Migrate the legacy all-pharmacy list to per-pharmacy sheets and reconcile the two."""

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refillbook.functions.dates import dash_date, slash_date, slash_text
from refillbook.functions.numbers import read_amount, round_to_two_decimals
from refillbook.operators.bags import compare_multisets
from refillbook.operators.claims import segment
from refillbook.operators.joins import skew_join
from refillbook.operators.ordering import with_group_row_number
from refillbook.plans.lists.against_claims import get_latest_sheets
from refillbook.plans.lists.items import NAME_FIELDS
from refillbook.plans.schedule.rows import SCHEDULE_DATES
from refillbook.session import run_concurrently
from refillbook.sources import inputs
from refillbook.sources.inputs import Source
from refillbook.sources.runs import JobResult, Run
from refillbook.sources.scratch import new_scratch_path, stage, stage_with_metrics
from refillbook.sources.sheets import write_sheet
from refillbook.sources.tables import LIST_FIELDS, WriteResult, tables

OUTCOMES = ("moved", "ambiguous", "unknown")
# Maps each found_in value to the corresponding count column from compare_multisets.
FOUND_IN = {"both": "both", "legacy_only": "left_only", "sheets_only": "right_only"}

_PATIENT_KEY = ("person_name", "hospital")
_SHEET_ROW_KEY = ("pharmacy_id", "sheet_row")


def _pharmacy_visits(claim_lines: DataFrame) -> DataFrame:
    """Return distinct pharmacies per patient and ``cz_day`` (null for receipt records)."""
    records = segment(claim_lines, ["SH", "CZ"]).records.filter(
        "is_event OR record_type = 'RE'"
    )
    visits = records.select(
        *_PATIENT_KEY, F.col("cz_date").alias("cz_day"), "pharmacy_id"
    )
    return stage(visits.dropna(subset=_PATIENT_KEY).distinct())


def _with_candidate_pharmacies(
    df: DataFrame, visits: DataFrame, join_keys: Sequence[str], output_col: str
) -> DataFrame:
    """Add the min and max pharmacy ID of matching visits; equal IDs mean a unique candidate."""
    id_range = F.struct(
        F.min("pharmacy_id").alias("lowest"), F.max("pharmacy_id").alias("highest")
    )
    return skew_join(
        df,
        visits.groupBy(*join_keys).agg(id_range.alias(output_col)),
        join_keys,
        "left",
    )


def assign_pharmacies(old_list: DataFrame, claim_lines: DataFrame) -> DataFrame:
    """Convert legacy rows to the current format and add ``outcome`` and ``pharmacy_id``.

    Candidates are pharmacies with a receipt that exactly matches the row's person and hospital.
    If any dispensed to that patient on the row's date, only those are considered. The outcome is
    ``moved`` for one candidate, ``ambiguous`` for several, and ``unknown`` for none. Parseable
    dates are reformatted as yyyy/MM/dd; all other values are left unchanged.
    """
    visits = _pharmacy_visits(claim_lines)
    df = old_list.withColumn("cz_day", dash_date("cz_date"))
    df = _with_candidate_pharmacies(df, visits, _PATIENT_KEY, "on_any_day")
    df = _with_candidate_pharmacies(df, visits, [*_PATIENT_KEY, "cz_day"], "on_the_day")
    candidates = F.coalesce("on_the_day", "on_any_day")
    is_unique = candidates["lowest"] == candidates["highest"]
    outcome = (
        F.when(is_unique, "moved").when(~is_unique, "ambiguous").otherwise("unknown")
    )
    formatted_dates = {
        name: F.coalesce(slash_text(dash_date(name)), name) for name in SCHEDULE_DATES
    }
    pharmacy_id = F.when(is_unique, candidates["lowest"])
    return df.withColumns(formatted_dates).select(
        "row_no",
        outcome.alias("outcome"),
        pharmacy_id.alias("pharmacy_id"),
        *LIST_FIELDS,
    )


def run_migrate(
    spark: SparkSession, old_list: Source, claims: Source, output: str
) -> JobResult:
    """Split the legacy list into one sheet per pharmacy, using the claims to assign each row.

    ``old_list`` is a table or CSV file of any size and is not modified. ``claims`` is a table of
    claim lines with pharmacy IDs. Writes ``sheets_csv``, which can be loaded into the store, and
    ``unmoved_rows``, which holds the unassigned rows and their outcomes.
    """
    claim_lines = inputs.read_source_table(spark, claims, "claim_lines")
    assignments, _, outcome_counts = stage_with_metrics(
        assign_pharmacies(inputs.read_single_list(spark, old_list), claim_lines),
        **{
            f"{outcome}_rows": F.count_if(F.col("outcome") == outcome)
            for outcome in OUTCOMES
        },
    )
    is_moved = F.col("outcome") == "moved"
    sheets = with_group_row_number(
        assignments.filter(is_moved), _SHEET_ROW_KEY[:1], ["row_no"], "sheet_row"
    )
    run = Run(spark, output)
    run.note(**outcome_counts)
    _, unmoved_result = run_concurrently(
        spark,
        lambda: write_sheet(
            run, "sheets_csv", sheets, _SHEET_ROW_KEY, folders=["pharmacy_id"]
        ),
        lambda: run.write(
            "unmoved_rows", assignments.filter(~is_moved).drop("pharmacy_id")
        ),
    )
    combined = sheets.unionByName(unmoved_result.rows, allowMissingColumns=True)
    return run.finish(
        combined.select("row_no", "outcome", *_SHEET_ROW_KEY, *LIST_FIELDS)
    )


def _entries(df: DataFrame, parse_date: Callable[[str], Column]) -> WriteResult:
    """Parse and stage list entries, recording their date range. Unparseable values become null."""
    entries = df.select(
        *NAME_FIELDS,
        *[parse_date(name).alias(name) for name in ("cz_date", "next_date")],
        round_to_two_decimals(read_amount("total_amount")).alias("total_amount"),
    )
    return stage_with_metrics(
        entries, first_day=F.min("cz_date"), last_day=F.max("cz_date")
    )


def _filter_to_period(entries: DataFrame, period: dict[str, Any]) -> DataFrame:
    dispensing_date = F.col("cz_date")
    return entries.filter(
        dispensing_date.isNull()
        | dispensing_date.between(period["first_day"], period["last_day"])
    )


def reconcile_lists(old_list: DataFrame, lists: DataFrame) -> DataFrame:
    """Count each entry's occurrences in both sources, the legacy list only, or the sheets only.

    Entries are compared on names, parsed dates and parsed amount, using each pharmacy's latest
    sheet export. Each side is filtered to the other's date range, so rows that predate the sheets
    are not reported as missing. Rows without a parseable dispensing date are always included.
    """
    legacy, current = run_concurrently(
        old_list.sparkSession,
        lambda: _entries(old_list, dash_date),
        lambda: _entries(get_latest_sheets(lists), slash_date),
    )
    counts = compare_multisets(
        _filter_to_period(legacy.rows, current.metrics),
        _filter_to_period(current.rows, legacy.metrics),
    )
    count_cols = [
        F.col(count_col).alias(found_in) for found_in, count_col in FOUND_IN.items()
    ]
    return counts.unpivot(legacy.rows.columns, count_cols, "found_in", "copies").filter(
        "copies > 0"
    )


def run_reconcile(
    spark: SparkSession, old_list: Source, lists: Source, output: str
) -> JobResult:
    """Find missing and extra rows in the pharmacies' current sheets relative to the legacy list.

    Writes ``entries``, partitioned by ``found_in``.
    """
    old_list = inputs.read_single_list(spark, old_list)
    lists = inputs.read_longterm_lists(spark, lists)
    reconciled = reconcile_lists(old_list, lists)
    row_count_metrics = {
        f"rows_{found_in}": F.zeroifnull(
            F.sum(F.when(F.col("found_in") == found_in, F.col("copies")))
        )
        for found_in in FOUND_IN
    }
    run = Run(spark, output)
    write_result = run.write(
        "entries", reconciled, partition_by="found_in", **row_count_metrics
    )
    return run.finish(write_result.rows.select(*reconciled.columns))


def legacy_list_migrate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the legacy list and return each row's outcome and sheet assignment."""
    sources = tables(spark, data_dir, "legacy_list", "claim_lines")
    return run_migrate(spark, *sources, new_scratch_path(spark)).rows


def legacy_list_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matched and unmatched counts per entry for the legacy list and current sheets."""
    return reconcile_lists(*tables(spark, data_dir, "legacy_list", "longterm_list"))
