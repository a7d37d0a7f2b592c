"""Publish the store with a secondary index on dispensing date and person, and query that index."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refillbook.functions.dates import slash_date
from refillbook.operators.joins import skew_join
from refillbook.operators.partitions import scan_parallelism
from refillbook.plans.store.load import load_lists
from refillbook.sources import inputs
from refillbook.sources.indexed import INDEX_KEY
from refillbook.sources.inputs import Source
from refillbook.sources.runs import JobResult, Run
from refillbook.sources.scratch import new_scratch_path, stage
from refillbook.sources.store import DEFAULT_BUCKETS, ItemStore
from refillbook.sources.tables import tables


def run_store_publish(
    spark: SparkSession, store: str, name: str, buckets: int = DEFAULT_BUCKETS
) -> JobResult:
    """Index a store by dispensing date and register the tables ``<name>`` and ``<name>_by_day``.

    Later writes to the store keep both tables in sync, and dropping the store drops both.
    A join on the key runs one task per bucket, so use about one bucket per gigabyte of monthly data.
    Republish to change the name or the bucket count. The result contains the index.
    """
    item_store = ItemStore.existing(spark, store)
    item_store.publish_as(name, buckets)
    table = item_store.indexed()
    report = {
        "tables": [table.by_key.name, table.by_day.name],
        "dispensing_months": len(table.index_partitions),
    }
    return JobResult(table.by_day.read(), report)


def run_store_sql(spark: SparkSession, store: str, statement: str) -> JobResult:
    """Run a Spark SQL query that can reference a published store and its index by table name."""
    table = ItemStore.existing(spark, store).indexed()
    return JobResult(spark.sql(statement), {"version": table.version})


def lookup_person_days(store: ItemStore, asked: DataFrame) -> DataFrame:
    """Add ``is_stored`` and ``item_count`` to rows with a ``cz_date`` and a ``person_name``.

    Both join keys are compared as exact strings, and nulls never match.
    """
    joined = skew_join(asked, store.indexed().index_for(asked), INDEX_KEY, "left")
    return joined.select(
        *asked.columns,
        F.isnotnull("item_count").alias("is_stored"),
        F.zeroifnull("item_count").alias("item_count"),
    )


def run_person_day_check(
    spark: SparkSession, store: str, asked: Source, output: str
) -> JobResult:
    """Check which person-days exist in a published store, reading only their index partitions.

    ``asked`` is a table with ``cz_date`` and ``person_name``. Writes the results to ``answers``.
    """
    results = lookup_person_days(
        ItemStore.existing(spark, store), inputs.read_source(spark, asked)
    )
    run = Run(spark, output)
    return run.finish(
        run.write("answers", results, stored=F.count_if("is_stored")).rows
    )


def store_day_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a published store copy's index, with counts before and after loading the lists."""
    items, lists = tables(spark, data_dir, "schedule_store", "longterm_list")
    store_copy = ItemStore(spark, new_scratch_path(spark))
    try:
        store_copy.create(
            items, f"store_copy_{uuid4().hex}", buckets=scan_parallelism(items)
        )
        index_before = (
            store_copy.indexed().index().withColumnRenamed("item_count", "items_before")
        )
        load_lists(Run(spark, new_scratch_path(spark)), lists, store_copy)
        entries = (
            store_copy.indexed()
            .by_day.read()
            .join(index_before, list(INDEX_KEY), "left")
            .fillna(0)
        )
        month_start = F.trunc(slash_date("cz_date"), "month").alias("month_start")
        return stage(
            entries.select(*INDEX_KEY, month_start, "item_count", "items_before")
        )
    finally:
        store_copy.table.drop()
