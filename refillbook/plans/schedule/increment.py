"""Incrementally extend the single long-term list with rows dispensed after its high-water mark."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refillbook.functions.dates import dash_date, format_iso_date
from refillbook.functions.numbers import point_decimal_text
from refillbook.plans.schedule.delta import EXCLUDED_GROUP, is_excluded
from refillbook.plans.schedule.flatten import load_schedule_outcomes
from refillbook.plans.schedule.rows import (
    SCHEDULE_DATES,
    SCHEDULE_INPUTS,
    SCHEDULE_KEY,
    sheet_order,
)
from refillbook.session import run_concurrently
from refillbook.sources import inputs
from refillbook.sources.claim_files import CLAIM_FILE_NAME
from refillbook.sources.inputs import Source
from refillbook.sources.runs import JobResult, Run
from refillbook.sources.scratch import new_scratch_path, stage_with_metrics
from refillbook.sources.sheets import STAFF_FIELDS, write_sheet
from refillbook.sources.tables import LIST_FIELDS, tables


def get_list_date_bounds(
    old_list: DataFrame, nth_latest: int
) -> tuple[date | None, date | None]:
    """Return the list's earliest and n-th latest distinct dispensing dates, each None if absent."""
    if nth_latest < 1:
        raise ValueError("nth_latest counts from 1")
    days = old_list.select(dash_date("cz_date").alias("day")).distinct()
    days_desc = F.sort_array(F.collect_list("day"), asc=False)
    min_date, high_water_mark = days.agg(
        F.min("day"), F.get(days_desc, nth_latest - 1)
    ).first()
    return min_date, high_water_mark


def _new_list_rows(
    outcomes: DataFrame, high_water_mark: date | None, exclude: str
) -> DataFrame:
    is_new = F.col("cz_date") > F.lit(high_water_mark).cast("date")
    return (
        outcomes.filter(F.col("iy_line").isNotNull() & is_new & ~is_excluded(exclude))
        .withColumns(
            {name: format_iso_date(name) for name in SCHEDULE_DATES}
            | dict.fromkeys(STAFF_FIELDS, F.lit(""))
            | {
                "total_amount": point_decimal_text("total_amount"),
                "origin": F.lit("claims"),
            }
        )
        .select("origin", *LIST_FIELDS, *SCHEDULE_KEY, "payer")
    )


def run_list_increment(
    spark: SparkSession,
    claims: Source,
    master: Source,
    holidays: Source,
    old_list: Source,
    output: str,
    nth_latest: int = 2,
    exclude: str = EXCLUDED_GROUP,
    claim_file_name: str = CLAIM_FILE_NAME,
) -> JobResult:
    """Append the schedule rows dispensed after the list's n-th latest dispensing date.

    The default n = 2 reprocesses the list's last day, because that day may have been incomplete.
    Writes ``new_rows_csv`` and the full list as ``list_csv``, which is the next run's ``old_list``.
    The old list is never modified, and nothing is written if there are no new rows.
    """
    old_rows = inputs.read_single_list(spark, old_list)
    (min_date, high_water_mark), outcomes = run_concurrently(
        spark,
        lambda: get_list_date_bounds(old_rows, nth_latest),
        lambda: load_schedule_outcomes(
            spark, claims, master, holidays, claim_file_name
        ),
    )
    new_rows, new_count, _ = stage_with_metrics(
        _new_list_rows(outcomes, high_water_mark, exclude)
    )

    filled_date = F.coalesce("cz_date", format_iso_date(F.lit(min_date)))
    all_rows = old_rows.withColumns(
        {"origin": F.lit("list"), "cz_date": filled_date}
    ).unionByName(new_rows, allowMissingColumns=True)
    updated_list = all_rows.select("origin", "row_no", *LIST_FIELDS)
    metrics = {"high_water": high_water_mark, "new_rows": new_count}
    if new_count == 0:
        return JobResult(updated_list, metrics)

    run = Run(spark, output)
    run.note(**metrics)
    list_order = [F.asc_nulls_last("row_no"), *sheet_order()]
    run_concurrently(
        spark,
        lambda: write_sheet(run, "new_rows_csv", new_rows, sheet_order()),
        lambda: write_sheet(run, "list_csv", all_rows, list_order),
    )
    return run.finish(updated_list)


def list_increment_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the single long-term list plus the schedule rows after its second-latest date."""
    sources = tables(spark, data_dir, *SCHEDULE_INPUTS, "legacy_list")
    return run_list_increment(spark, *sources, new_scratch_path(spark)).rows
