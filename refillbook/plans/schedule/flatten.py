"""The flatten job: convert claim files into the visit schedule, as a table and a sheet CSV."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refillbook.functions.dates import format_iso_date, slash_text
from refillbook.functions.numbers import point_decimal_text
from refillbook.plans.claims.landing import REJECT_COLUMNS
from refillbook.plans.schedule.rows import (
    SCHEDULE_COLUMNS,
    SCHEDULE_DATES,
    SCHEDULE_INPUTS,
    SCHEDULE_VALUES,
    require_unique_codes,
    schedule_outcomes,
    source_order,
)
from refillbook.session import run_concurrently
from refillbook.sources import inputs
from refillbook.sources.claim_files import CLAIM_FILE_NAME
from refillbook.sources.inputs import Source
from refillbook.sources.runs import JobResult, Run
from refillbook.sources.scratch import new_scratch_path
from refillbook.sources.sheets import write_sheet
from refillbook.sources.tables import tables, write_table


class Schedule(NamedTuple):
    """Written schedule rows, their distinct dispensing dates as yyyy/MM/dd, and the row count.

    Era dates span about 75,000 days, so ``days`` stays small regardless of the row count.
    """

    rows: DataFrame
    days: list[str]
    row_count: int


def load_schedule_outcomes(
    spark: SparkSession,
    claims: Source,
    master: Source,
    holidays: Source,
    claim_file_name: str,
) -> DataFrame:
    """Read and validate the inputs of a schedule job, and return their schedule outcomes."""
    lines = inputs.claim_lines(spark, claims, claim_file_name)
    master, holidays = inputs.drug_master(spark, master), inputs.holidays(
        spark, holidays
    )
    _, outcomes = run_concurrently(
        spark,
        lambda: require_unique_codes(master),
        lambda: schedule_outcomes(lines, master, holidays),
    )
    return outcomes


def write_outcomes(run: Run, outcomes: DataFrame, **conditions: Column) -> Schedule:
    """Write the schedule and the rejected lines in one pass, and return the written schedule.

    Rows go to ``outcomes/outcome=scheduled`` and ``outcomes/outcome=rejected``. The run report
    records both row counts and the number of schedule rows matching each of ``conditions``.
    ``pharmacy_id`` defaults to 0 if the column is missing.
    """
    is_scheduled = F.col("outcome") == "scheduled"
    is_rejected = F.col("reason").isNotNull()
    reject_columns = [
        F.when(is_rejected, F.col(name)).alias(name) for name in REJECT_COLUMNS[1:]
    ]
    outcome = F.when(is_rejected, "rejected").otherwise("scheduled").alias("outcome")
    if "pharmacy_id" not in outcomes.columns:
        outcomes = outcomes.withColumn("pharmacy_id", F.lit(0).cast("long"))
    columns = [*SCHEDULE_COLUMNS, "payer", "pharmacy_id"]
    rows, row_count, metrics = write_table(
        outcomes.select(*columns, *reject_columns, outcome),
        run.location("outcomes"),
        partition_by="outcome",
        days=F.transform(
            F.collect_set(F.when(is_scheduled, F.col("cz_date"))), slash_text
        ),
        rejected_lines=F.count_if(~is_scheduled),
        flat_rows=F.count_if(is_scheduled),
        **{
            name: F.count_if(is_scheduled & condition)
            for name, condition in conditions.items()
        },
    )
    scheduled_rows = rows.filter(is_scheduled).select(*columns)
    schedule = Schedule(scheduled_rows, metrics.pop("days"), metrics["flat_rows"])
    run.note(outcomes=row_count, **metrics)
    return schedule


def write_schedule_csv(run: Run, schedule: Schedule) -> None:
    """Write the full schedule as a sheet CSV, preserving the source order of the claims."""
    write_sheet(
        run,
        "schedule_csv",
        schedule.rows,
        source_order(),
        row_count=schedule.row_count,
        total_amount=point_decimal_text("total_amount"),
        **{name: format_iso_date(name) for name in SCHEDULE_DATES},
    )


def run_flatten(
    spark: SparkSession,
    claims: Source,
    master: Source,
    holidays: Source,
    output: str,
    claim_file_name: str = CLAIM_FILE_NAME,
) -> JobResult:
    """Flatten both payers' claims into the visit schedule.

    Writes ``schedule_csv`` and ``outcomes``, which holds the typed rows and the rejected event and
    drug lines. Fails if the drug master contains duplicate codes.
    """
    outcomes = load_schedule_outcomes(spark, claims, master, holidays, claim_file_name)
    run = Run(spark, output)
    schedule = write_outcomes(run, outcomes)
    write_schedule_csv(run, schedule)
    return run.finish(schedule.rows)


def claims_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the schedule from decoded claim lines, with one row per event and drug."""
    sources = tables(spark, data_dir, *SCHEDULE_INPUTS)
    return run_flatten(spark, *sources, new_scratch_path(spark)).rows.select(
        *SCHEDULE_COLUMNS
    )


def claim_files_to_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the schedule from the raw Shift-JIS bytes of the uploaded claim files."""
    sources = tables(spark, data_dir, "claim_uploads", "drug_master", "holidays")
    return run_flatten(spark, *sources, new_scratch_path(spark)).rows.select(
        F.col("file_id").alias("upload_id"),
        "cz_line",
        "iy_line",
        "payer",
        *SCHEDULE_VALUES,
    )
