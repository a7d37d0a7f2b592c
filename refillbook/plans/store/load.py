"""Upsert long-term lists into the store. The last row per key is kept, so loads are idempotent."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refillbook.functions.dates import month_partition
from refillbook.operators.joins import deduplicate_keep_last, skew_join
from refillbook.plans.lists.items import (
    LIST_ORDER,
    TYPED_FIELDS,
    to_store_items,
    rejected_rows,
    with_typed_fields,
)
from refillbook.session import run_concurrently
from refillbook.sources import inputs
from refillbook.sources.inputs import Source
from refillbook.sources.runs import JobResult, Run
from refillbook.sources.scratch import new_scratch_path, stage, stage_with_metrics
from refillbook.sources.store import STORE_KEY, ItemStore, create_working_copy
from refillbook.sources.tables import tables

STRICT_OUTCOMES = ("whole", "stopped", "refused")


def _deduplicate_items(typed_rows: DataFrame) -> DataFrame:
    return deduplicate_keep_last(
        to_store_items(typed_rows), STORE_KEY, LIST_ORDER
    ).drop(*LIST_ORDER)


def _valid_row_months() -> Column:
    return F.collect_set(
        F.when(F.col("bad_fields") == "", month_partition(F.col("next_day")))
    )


def load_lists(run: Run, lists: DataFrame, store: ItemStore) -> None:
    """Upsert valid rows, write invalid rows to ``rejected_rows``, and record load metrics."""
    typed_rows, rows_read, metrics = stage_with_metrics(
        with_typed_fields(lists), latest=F.max("cz_day"), months=_valid_row_months()
    )
    run_concurrently(
        run.spark,
        lambda: run.write("rejected_rows", rejected_rows(typed_rows)),
        lambda: store.upsert(_deduplicate_items(typed_rows), metrics["months"]),
    )
    item_count = store.items().count()
    run.note(
        rows_read=rows_read, latest_dispensing=metrics["latest"], item_count=item_count
    )


def run_load(spark: SparkSession, lists: Source, store: str, output: str) -> JobResult:
    """Upsert the lists into the store, quarantining invalid rows without failing the load.

    The update is atomic for readers. The result contains the updated store.
    """
    item_store = ItemStore.existing(spark, store)
    run = Run(spark, output)
    load_lists(run, inputs.read_longterm_lists(spark, lists), item_store)
    return run.finish(item_store.items())


def strict_load_outcomes(typed_rows: DataFrame) -> DataFrame:
    """Return each list's strict load ``outcome``: ``whole``, ``stopped`` or ``refused``.

    Any unparseable date or amount rejects the entire list. Otherwise loading stops at the first row
    missing a name, hospital or medicine. ``offending_row`` and ``bad_fields`` identify the error.
    """
    has_parse_error = F.greatest(*[F.isnull(value) for value in TYPED_FIELDS.values()])
    error = F.struct(F.col("row_no").alias("offending_row"), "bad_fields")
    first_errors = typed_rows.groupBy("list_id").agg(
        F.min(F.when(has_parse_error, error)).alias("refusal"),
        F.min(F.when(F.col("bad_fields") != "", error)).alias("stop"),
    )
    outcome = (
        F.when(F.isnotnull("refusal"), "refused")
        .when(F.isnotnull("stop"), "stopped")
        .otherwise("whole")
    )
    return first_errors.withColumn("fault", F.coalesce("refusal", "stop")).select(
        "list_id", outcome.alias("outcome"), "fault.*"
    )


def run_strict_load(
    spark: SparkSession, lists: Source, store: str, output: str
) -> JobResult:
    """Upsert each list up to its first invalid row, instead of skipping that row.

    Writes ``list_outcomes``. The result contains the updated store.
    """
    item_store = ItemStore.existing(spark, store)
    typed_rows = stage(with_typed_fields(inputs.read_longterm_lists(spark, lists)))
    run = Run(spark, output)
    outcome = F.col("outcome")
    counts = {f"lists_{name}": F.count_if(outcome == name) for name in STRICT_OUTCOMES}
    outcomes = run.write(
        "list_outcomes", strict_load_outcomes(typed_rows), **counts
    ).rows.drop("bad_fields")

    is_before_error = (outcome == "stopped") & (
        F.col("row_no") < F.col("offending_row")
    )
    accepted = skew_join(typed_rows, outcomes, ["list_id"]).filter(
        (outcome == "whole") | is_before_error
    )
    item_store.upsert(_deduplicate_items(accepted))
    run.note(item_count=item_store.items().count())
    return run.finish(item_store.items())


def store_load_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the store after upserting all valid list rows."""
    lists, items = tables(spark, data_dir, "longterm_list", "schedule_store")
    return run_load(
        spark, lists, create_working_copy(items), new_scratch_path(spark)
    ).rows


def store_load_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the store after a load that aborts each list at its first invalid row."""
    lists, items = tables(spark, data_dir, "longterm_list", "schedule_store")
    return run_strict_load(
        spark, lists, create_working_copy(items), new_scratch_path(spark)
    ).rows
