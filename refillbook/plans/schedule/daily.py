"""The daily job: load the sheet into the store, then report schedule rows missing from the store."""

from pyspark.sql import DataFrame, SparkSession

from refillbook.plans.schedule.delta import EXCLUDED_CLINIC, write_person_day_delta
from refillbook.plans.schedule.flatten import load_schedule_outcomes
from refillbook.plans.schedule.rows import SCHEDULE_COLUMNS, SCHEDULE_INPUTS
from refillbook.plans.store.load import load_lists
from refillbook.session import run_concurrently
from refillbook.sources import inputs
from refillbook.sources.claim_files import CLAIM_FILE_NAME
from refillbook.sources.inputs import Source
from refillbook.sources.runs import JobResult, Run
from refillbook.sources.scratch import new_scratch_path
from refillbook.sources.store import ItemStore, create_working_copy
from refillbook.sources.tables import table, tables


def load_and_compute_delta(
    run: Run,
    claims: Source,
    master: Source,
    holidays: Source,
    lists: Source,
    store: str,
    exclude: str,
    claim_file_name: str,
) -> DataFrame:
    """Run the load and delta stages, and return the new rows with their ``pharmacy_id``."""
    spark = run.spark
    item_store = ItemStore(spark, store)
    run.note(items_before=item_store.items().count())
    _, outcomes = run_concurrently(
        spark,
        lambda: load_lists(run, inputs.read_longterm_lists(spark, lists), item_store),
        lambda: load_schedule_outcomes(
            spark, claims, master, holidays, claim_file_name
        ),
    )
    run.log_stage("1-load")

    new_rows = write_person_day_delta(run, outcomes, item_store.person_days, exclude)
    run.log_stage("2-delta")
    return new_rows


def run_daily(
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
    """Load the lists into the store, then write the schedule and the rows not yet stored.

    Fails before any write if the store can't be read. The load is atomic and idempotent, so the
    job is safe to rerun after a failure at any point. Each stage logs its row counts under
    ``log/``.
    """
    run = Run(spark, output)
    new_rows = load_and_compute_delta(
        run, claims, master, holidays, lists, store, exclude, claim_file_name
    )
    return run.finish(new_rows.select(*SCHEDULE_COLUMNS))


def daily_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lists into a copy of the store and return the schedule rows still missing from it."""
    sources = tables(spark, data_dir, *SCHEDULE_INPUTS, "longterm_list")
    store = create_working_copy(table(spark, data_dir, "schedule_store"))
    return run_daily(spark, *sources, store, new_scratch_path(spark)).rows
