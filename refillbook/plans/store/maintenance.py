"""Create, truncate and drop the store, archive expired items, and reschedule closed-day bookings."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refillbook.functions.dates import month_partition, slash_date, slash_text
from refillbook.operators.calendar import GRACE_DAYS, with_next_business_day
from refillbook.operators.joins import deduplicate_keep_last
from refillbook.sources import inputs
from refillbook.sources.inputs import Source
from refillbook.sources.runs import JobResult
from refillbook.sources.scratch import new_scratch_path, stage, stage_with_metrics
from refillbook.sources.store import (
    ITEM_COLUMNS,
    STORE_KEY,
    ItemStore,
    create_working_copy,
)
from refillbook.sources.tables import SCHEMAS, empty_table, table, tables

PURGE_CUT_OFF = date(2019, 10, 1)


def run_create(
    spark: SparkSession, store: str, items: Source | None = None
) -> JobResult:
    """Create a store, optionally populated from a table of items or from another store."""
    if items is None:
        items = empty_table(spark, SCHEMAS["schedule_store"])
    item_store = ItemStore(spark, store)
    item_store.create(inputs.read_store_items(spark, items))
    return JobResult(item_store.items(), {"item_count": item_store.items().count()})


def run_truncate(spark: SparkSession, store: str) -> JobResult:
    """Delete all items but keep the store for future loads. The result contains the deleted keys."""
    item_store = ItemStore.existing(spark, store)
    deleted_keys = item_store.items().select(*STORE_KEY)
    item_store.table.truncate()
    remaining_count = ItemStore(spark, store).items().count()
    rows = deleted_keys.withColumn("items_left", F.lit(remaining_count).cast("long"))
    return JobResult(rows, {"items_left": remaining_count})


def run_drop(spark: SparkSession, store: str) -> JobResult:
    """Drop the store if it exists. Subsequent reads fail.

    Both catalog tables of a published store are dropped. Data written by earlier runs is not
    deleted; the report lists it under ``folders_left``.
    """
    return drop_store(ItemStore(spark, store))


def drop_store(store: ItemStore) -> JobResult:
    """Drop an open store and report its state before and after."""
    spark = store.table.spark
    existed = store.table.exists
    items_before = store.items().count() if existed else 0
    store.table.drop()
    report = {
        "items_before": items_before,
        "existed_before": existed,
        "exists_after": ItemStore(spark, store.table.location).table.exists,
    }
    summary = spark.range(1).select(
        *[F.lit(value).alias(name) for name, value in report.items()]
    )
    report["folders_left"] = store.table.data_folders()
    return JobResult(
        summary.withColumn("items_before", F.col("items_before").cast("long")), report
    )


def run_purge(
    spark: SparkSession, store: str, archive: str, cut_off: date
) -> JobResult:
    """Move items that expired before ``cut_off`` to an archive partitioned by expiry month.

    The archive is upserted first, so retrying an interrupted run cannot lose or duplicate items.
    Only partitions with expired items are rewritten. The result is read back from both tables.
    """
    live_store = ItemStore.existing(spark, store)
    archive_store = ItemStore(spark, archive, month_of="expiry")
    is_expired = (slash_date("expiry") < F.lit(cut_off)).eqNullSafe(True)
    expired = live_store.items().filter(is_expired)
    expired_count, months = expired.agg(
        F.count("*"), F.collect_set(live_store.table.partition)
    ).first()

    if archive_store.table.exists:
        archive_store.upsert(expired)
    else:
        archive_store.create(expired)
    if months:
        live_store.table.write(
            live_store.table.read(months).filter(~is_expired), replacing=months
        )

    archived_items = archive_store.items().withColumns(
        {
            "kept_in": F.lit("archive"),
            "archive_month": F.trunc(slash_date("expiry"), "month"),
        }
    )
    live_items = live_store.items().withColumn("kept_in", F.lit("store"))
    rows = archived_items.unionByName(live_items, allowMissingColumns=True)
    return JobResult(rows, {"archived_items": expired_count})


def reschedule_closed_day_items(items: DataFrame, holidays: DataFrame) -> DataFrame:
    """Return closed-day bookings rescheduled to the next business day, with ``moved_from``."""
    bookings = items.withColumn("booked_day", slash_date("next_date"))
    return (
        with_next_business_day(bookings, "booked_day", holidays, "open_day")
        .filter(F.col("open_day") > F.col("booked_day"))
        .withColumns(
            {
                "moved_from": F.col("next_date"),
                "next_date": slash_text("open_day"),
                "expiry": slash_text(F.date_add("open_day", GRACE_DAYS)),
            }
        )
        .select(*items.columns, "moved_from")
    )


def run_reroll(spark: SparkSession, store: str, holidays: Source) -> JobResult:
    """Reschedule bookings that fall on closed days, which changes their primary key.

    On a key conflict, keep the existing item, or else the one with the latest original date. The
    result contains the updated store, with ``moved_from`` set for rescheduled items.
    """
    item_store = ItemStore.existing(spark, store)
    key_columns = list(STORE_KEY)
    rescheduled = stage_with_metrics(
        reschedule_closed_day_items(
            item_store.table.read(), inputs.holidays(spark, holidays)
        ),
        left=F.collect_set(month_partition(slash_date("moved_from"))),
        entered=F.collect_set(item_store.table.partition),
    )
    months = {*rescheduled.metrics["left"], *rescheduled.metrics["entered"]}
    existing = item_store.table.read(months)
    # New keys fall on business days, so an existing item with the same key is never rescheduled.
    inserts = stage(
        deduplicate_keep_last(rescheduled.rows, key_columns, ["moved_from"]).join(
            existing, key_columns, "left_anti"
        )
    )
    old_keys = rescheduled.rows.select(
        "table_key", F.col("moved_from").alias("next_date")
    )
    item_store.replace(old_keys, inserts.drop("moved_from"), months)

    rows = item_store.items().join(
        inserts.select(*key_columns, "moved_from"), key_columns, "left"
    )
    return JobResult(
        rows.select(*ITEM_COLUMNS, "moved_from"), {"moved_items": rescheduled.row_count}
    )


def store_truncate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate a copy of the store and return the deleted keys."""
    return run_truncate(
        spark, create_working_copy(table(spark, data_dir, "schedule_store"))
    ).rows


def store_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop a copy of the store and return its state before and after."""
    store_copy = ItemStore(spark, new_scratch_path(spark))
    store_copy.create(table(spark, data_dir, "schedule_store"))
    return drop_store(store_copy).rows


def store_purge_expired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge a copy of the store as of 2019-10-01 and return each item, marked live or archived."""
    store = create_working_copy(table(spark, data_dir, "schedule_store"))
    return run_purge(spark, store, new_scratch_path(spark), PURGE_CUT_OFF).rows


def store_reroll_closed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the store with closed-day bookings rescheduled to business days."""
    items, holidays = tables(spark, data_dir, "schedule_store", "holidays")
    return run_reroll(spark, create_working_copy(items), holidays).rows
