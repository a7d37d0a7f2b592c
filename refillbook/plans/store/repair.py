"""Apply rule-based repairs for integrity audit findings: outdated keys and stale items."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refillbook.functions.dates import slash_date, slash_text
from refillbook.functions.keys import build_composite_key
from refillbook.operators.joins import with_group_aggregates
from refillbook.plans.store.bookings import with_last_due_date
from refillbook.sources.runs import JobResult, Run
from refillbook.sources.scratch import new_scratch_path
from refillbook.sources.store import STORE_KEY, ItemStore, create_working_copy
from refillbook.sources.tables import table


def plan_repairs(items: DataFrame) -> DataFrame:
    """Return the items that need repair, with their corrected key, ``old_key`` and ``action``.

    An item is ``rekeyed`` if its attributes produce a different key, and ``superseded`` if its
    corrected table key has a later booking. On a primary key conflict, keep the item that already
    has the key, or else the one with the greatest old key; the others are marked ``duplicate``.

    Keys are built the same way as during a load. Items without a parseable dispensing date are
    never changed.
    """
    dispensing_date = slash_date("cz_date")
    rekeyed = items.withColumns(
        {
            "old_key": F.col("table_key"),
            "table_key": F.coalesce(
                build_composite_key(slash_text(dispensing_date)), "table_key"
            ),
            "due_date": slash_date("next_date"),
        }
    )
    is_key_unchanged = F.col("old_key") == F.col("table_key")
    priority = F.struct(is_key_unchanged.alias("keeps_key"), "old_key")
    action = (
        F.when(F.col("due_date") < F.col("last_due_date"), "superseded")
        .when(priority < F.col("best"), "duplicate")
        .when(~is_key_unchanged, "rekeyed")
    )
    return (
        with_group_aggregates(
            with_last_due_date(rekeyed), STORE_KEY, best=F.max(priority)
        )
        .select(*items.columns, "old_key", action.alias("action"))
        .filter(F.col("action").isNotNull() & dispensing_date.isNotNull())
    )


def run_repair(spark: SparkSession, store: str, output: str) -> JobResult:
    """Migrate legacy keys to the current format and delete stale items left by rescheduling.

    Every changed or deleted item is first written to ``repairs``. Items without a parseable
    dispensing date are left unchanged and written to ``undated_items`` for manual correction. The
    job is idempotent, and the result contains the updated store.
    """
    item_store = ItemStore.existing(spark, store)
    store_table = item_store.table
    run = Run(spark, output)
    run.write(
        "undated_items", item_store.items().filter(slash_date("cz_date").isNull())
    )
    repairs, _, metrics = run.write(
        "repairs",
        plan_repairs(store_table.read()),
        months=F.collect_set(store_table.partition),
    )
    item_store.replace(
        repairs.select(F.col("old_key").alias("table_key"), "next_date"),
        repairs.filter(F.col("action") == "rekeyed").drop("old_key", "action"),
        metrics["months"],
    )
    return run.finish(item_store.items())


def store_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the store with outdated keys migrated and stale items deleted."""
    store = create_working_copy(table(spark, data_dir, "schedule_store"))
    return run_repair(spark, store, new_scratch_path(spark)).rows
