"""The last step of the daily job: append new rows to each pharmacy's sheet and sort by due date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refillbook.functions.dates import slash_date
from refillbook.operators.ordering import with_group_row_number
from refillbook.plans.lists.against_claims import get_latest_sheets
from refillbook.plans.schedule.daily import load_and_compute_delta
from refillbook.plans.schedule.delta import EXCLUDED_CLINIC
from refillbook.plans.schedule.rows import SCHEDULE_INPUTS, SCHEDULE_KEY
from refillbook.session import run_concurrently
from refillbook.sources import inputs
from refillbook.sources.claim_files import CLAIM_FILE_NAME
from refillbook.sources.inputs import Source
from refillbook.sources.runs import JobResult, Run
from refillbook.sources.scratch import new_scratch_path
from refillbook.sources.sheets import STAFF_FIELDS, write_sheet
from refillbook.sources.store import create_working_copy
from refillbook.sources.tables import LIST_FIELDS, table, tables

_SHEET_ROW_KEY = ("pharmacy_id", "sheet_row")


def merge_sheets(
    lists: DataFrame, new_rows: DataFrame, row_count: int = 0
) -> DataFrame:
    """Union each pharmacy's latest list with its new rows, and number the rows as ``sheet_row``.

    Rows are sorted by due date (unparseable dates last), then by name. Existing rows come first in
    a tie and stay exactly as staff entered them. ``row_count`` is an estimate used to size the sort.
    """
    old_rows = get_latest_sheets(lists).select("pharmacy_id", "row_no", *LIST_FIELDS)
    added_rows = new_rows.withColumns(dict.fromkeys(STAFF_FIELDS, F.lit("")))
    all_rows = old_rows.withColumn("origin", F.lit("list")).unionByName(
        added_rows.withColumn("origin", F.lit("claims")), allowMissingColumns=True
    )
    sort_order = [
        *map(F.asc_nulls_last, ("due_day", "person_name", "row_no")),
        *SCHEDULE_KEY,
    ]
    with_due_day = all_rows.withColumn("due_day", slash_date("next_date"))
    numbered_rows = with_group_row_number(
        with_due_day, ["pharmacy_id"], sort_order, "sheet_row", row_count, reused=True
    )
    return numbered_rows.select(*_SHEET_ROW_KEY, "origin", *LIST_FIELDS)


def run_publish(
    spark: SparkSession,
    claims: Source,
    master: Source,
    holidays: Source,
    lists: Source,
    store: str,
    output: str,
    exclude: str = EXCLUDED_CLINIC,
    claim_file_name: str = CLAIM_FILE_NAME,
) -> JobResult:
    """Run the daily job, then append the new rows to each pharmacy's sheet and sort it.

    Writes ``sheets_csv``, with a directory per pharmacy, which is the next run's ``lists``; and
    ``sheet_counts``, with kept and added row counts per pharmacy. Earlier sheets are not modified.
    """
    lists = inputs.read_longterm_lists(spark, lists)
    run = Run(spark, output)
    new_rows = load_and_compute_delta(
        run, claims, master, holidays, lists, store, exclude, claim_file_name
    )
    row_count = run.report["rows_read"] + run.report["new_rows"]
    sheets = merge_sheets(lists, new_rows, row_count)
    is_existing = F.col("origin") == "list"
    counts = sheets.groupBy("pharmacy_id").agg(
        F.count_if(is_existing).alias("kept_rows"),
        F.count_if(~is_existing).alias("added_rows"),
    )
    totals = {name: F.zeroifnull(F.sum(name)) for name in ("kept_rows", "added_rows")}
    run_concurrently(
        spark,
        lambda: write_sheet(
            run,
            "sheets_csv",
            sheets,
            _SHEET_ROW_KEY,
            folders=["pharmacy_id"],
            row_count=row_count,
        ),
        lambda: run.write("sheet_counts", counts, **totals),
    )
    return run.finish(sheets)


def sheet_append_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every pharmacy's sheet after running the daily job on a copy of the store."""
    sources = tables(spark, data_dir, *SCHEDULE_INPUTS, "longterm_list")
    store = create_working_copy(table(spark, data_dir, "schedule_store"))
    return run_publish(spark, *sources, store, new_scratch_path(spark)).rows
