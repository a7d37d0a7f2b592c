"""The delta jobs: find schedule rows missing from the store and format them for the sheet.

The claims' dispensing dates are collected while the schedule is written, and the store is queried
only for those dates. Cost therefore scales with the input claims, not with the store's history.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refillbook.functions.dates import slash_text
from refillbook.functions.numbers import point_decimal_text, two_decimal_text
from refillbook.operators.joins import skew_join
from refillbook.operators.partitions import scaled_shuffle_partitions
from refillbook.plans.schedule.flatten import (
    load_schedule_outcomes,
    write_outcomes,
    write_schedule_csv,
)
from refillbook.plans.schedule.rows import (
    SCHEDULE_COLUMNS,
    SCHEDULE_INPUTS,
    sheet_order,
    slash_formatted_dates,
)
from refillbook.session import run_concurrently
from refillbook.sources import inputs
from refillbook.sources.claim_files import CLAIM_FILE_NAME
from refillbook.sources.inputs import DayLookup, Source
from refillbook.sources.runs import JobResult, Run
from refillbook.sources.scratch import new_scratch_path
from refillbook.sources.sheets import write_sheet
from refillbook.sources.tables import tables

# Hospitals whose patients are excluded from booking: one clinic and one group of clinics.
EXCLUDED_CLINIC = "架空台クリニック"
EXCLUDED_GROUP = "霧楡会"

PERSON_DAY_KEY = ("person_name", "cz_date")


def is_excluded(pattern: str) -> Column:
    """Return a predicate that is true where ``hospital`` contains a match for the regex.

    A null hospital is never excluded, and an empty pattern excludes nothing.
    """
    return (
        F.col("hospital").rlike(pattern).eqNullSafe(True) if pattern else F.lit(False)
    )


def find_new_person_days(
    schedule: DataFrame, items: DataFrame, exclude: str
) -> DataFrame:
    """Return sheet-formatted schedule rows with no stored item for the patient and dispensing date.

    Names must match exactly, and a row with a null name is always new.
    """
    formatted = schedule.filter(~is_excluded(exclude)).withColumns(
        slash_formatted_dates() | {"total_amount": two_decimal_text("total_amount")}
    )
    return skew_join(
        formatted, items.select(*PERSON_DAY_KEY).distinct(), PERSON_DAY_KEY, "left_anti"
    )


def write_person_day_delta(
    run: Run, outcomes: DataFrame, day_lookup: DayLookup, exclude: str
) -> DataFrame:
    """Write the full schedule and its new rows, and return the new rows read from the output."""
    schedule = write_outcomes(run, outcomes, rows_after_exclusion=~is_excluded(exclude))

    def write_new_rows() -> DataFrame:
        stored_items = day_lookup(schedule.days)
        delta = find_new_person_days(schedule.rows, stored_items, exclude)
        with scaled_shuffle_partitions(
            run.spark, schedule.row_count + stored_items.count()
        ):
            new_rows, row_count, _ = run.write("new_rows", delta)
        write_sheet(run, "new_rows_csv", new_rows, sheet_order(), row_count=row_count)
        return new_rows

    new_rows, _ = run_concurrently(
        run.spark, write_new_rows, lambda: write_schedule_csv(run, schedule)
    )
    return new_rows


def run_person_day_delta(
    spark: SparkSession,
    claims: Source,
    master: Source,
    holidays: Source,
    store: Source,
    output: str,
    exclude: str = EXCLUDED_CLINIC,
    claim_file_name: str = CLAIM_FILE_NAME,
) -> JobResult:
    """Find the schedule rows with no stored item for the same patient and dispensing date.

    Writes ``new_rows`` and ``new_rows_csv`` in addition to the outputs of the flatten job. The
    store is not modified.
    """
    day_lookup = inputs.open_day_lookup(spark, store)
    outcomes = load_schedule_outcomes(spark, claims, master, holidays, claim_file_name)
    run = Run(spark, output)
    new_rows = write_person_day_delta(run, outcomes, day_lookup, exclude)
    return run.finish(new_rows.select(*SCHEDULE_COLUMNS))


def missing_days(schedule: DataFrame, items: DataFrame) -> DataFrame:
    """Return the dispensing dates with no stored item, as yyyy/MM/dd, with their ``row_count``."""
    return (
        schedule.groupBy("cz_date")
        .agg(F.count("*").alias("row_count"))
        .withColumn("cz_date", slash_text("cz_date"))
        .join(items.select("cz_date").distinct(), "cz_date", "left_anti")
    )


def run_day_delta(
    spark: SparkSession,
    claims: Source,
    master: Source,
    holidays: Source,
    store: Source,
    output: str,
    exclude: str = EXCLUDED_GROUP,
    claim_file_name: str = CLAIM_FILE_NAME,
) -> JobResult:
    """Find the schedule rows whose dispensing date is entirely missing from the store.

    Writes ``missing_days`` with their row counts, ``new_rows_csv`` and ``outcomes``. The store is
    not modified.
    """
    day_lookup = inputs.open_day_lookup(spark, store)
    outcomes = load_schedule_outcomes(spark, claims, master, holidays, claim_file_name)
    run = Run(spark, output)
    schedule = write_outcomes(run, outcomes)
    included_rows = schedule.rows.filter(~is_excluded(exclude))
    new_days = run.write(
        "missing_days", missing_days(included_rows, day_lookup(schedule.days))
    ).rows
    new_rows = included_rows.withColumns(slash_formatted_dates()).join(
        new_days, "cz_date", "left_semi"
    )
    amount_text = point_decimal_text("total_amount")
    (row_count,) = new_days.agg(F.zeroifnull(F.sum("row_count"))).first()
    written_count = write_sheet(
        run,
        "new_rows_csv",
        new_rows,
        sheet_order(),
        row_count=row_count,
        total_amount=amount_text,
    )
    run.note(new_rows=written_count)
    return run.finish(new_rows.select(*SCHEDULE_COLUMNS))


def delta_by_person_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the schedule rows with no stored item for the same patient and dispensing date."""
    sources = tables(spark, data_dir, *SCHEDULE_INPUTS, "schedule_store")
    return run_person_day_delta(spark, *sources, new_scratch_path(spark)).rows


def delta_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the schedule rows whose dispensing date has no items in the store."""
    sources = tables(spark, data_dir, *SCHEDULE_INPUTS, "schedule_store")
    return run_day_delta(spark, *sources, new_scratch_path(spark)).rows
