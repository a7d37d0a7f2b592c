"""Look up items in the store, using one set of filters or a table of requests.

All values are compared as exact strings, and nulls never match.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refillbook.operators.joins import skew_join
from refillbook.operators.ordering import with_group_row_number
from refillbook.sources import inputs
from refillbook.sources.indexed import INDEX_KEY
from refillbook.sources.inputs import Source
from refillbook.sources.runs import JobResult, Run
from refillbook.sources.scratch import stage
from refillbook.sources.store import ITEM_ATTRIBUTES, ITEM_COLUMNS, STORE_KEY, ItemStore
from refillbook.sources.tables import tables

# Join keys for each lookup type.
LOOKUPS = {
    "full_key": STORE_KEY,
    "key_only": ("table_key",),
    "person_day": ("cz_date", "person_name"),
    "day": ("cz_date",),
    "four_way": ("cz_date", "person_name", "hospital", "medicine"),
}

_INPUTS = ("store_requests", "schedule_store")


def find_items(items: DataFrame, **filters: str | None) -> DataFrame:
    """Return items matching all equality filters. The predicates are pushed down to the scan."""
    for name, value in filters.items():
        items = items.filter(F.col(name) == F.lit(value))
    return items


def run_find(
    spark: SparkSession,
    store: Source,
    table_key: str | None = None,
    next_date: str | None = None,
    cz_date: str | None = None,
    person_name: str | None = None,
    hospital: str | None = None,
    medicine: str | None = None,
) -> JobResult:
    """Find items matching all given filters, or scan the whole store if none are given."""
    filters = {
        "table_key": table_key,
        "next_date": next_date,
        "cz_date": cz_date,
        "person_name": person_name,
        "hospital": hospital,
        "medicine": medicine,
    }
    active_filters = {
        name: value for name, value in filters.items() if value is not None
    }
    matches = find_items(
        inputs.read_store_items(spark, store, next_date, cz_date), **active_filters
    )
    return JobResult(matches, {"item_count": matches.count()})


def _filter_requests(requests: DataFrame, lookup: str) -> DataFrame:
    return requests.filter(F.col("lookup") == lookup).select(
        "request_id", *LOOKUPS[lookup]
    )


def get_by_key(requests: DataFrame, items: DataFrame) -> DataFrame:
    """Return ``is_found`` and the matching item's attributes for each ``full_key`` request."""
    flagged = items.withColumn("is_found", F.lit(True))
    return skew_join(
        _filter_requests(requests, "full_key"), flagged, STORE_KEY, "left"
    ).select(
        "request_id", F.col("is_found").isNotNull().alias("is_found"), *ITEM_ATTRIBUTES
    )


def query_by_table_key(requests: DataFrame, items: DataFrame) -> DataFrame:
    """Return the matching items for each ``key_only`` request, ranked by ``next_date``.

    Items are ranked once per key, regardless of how many requests use that key.
    """
    key_requests = _filter_requests(requests, "key_only")
    matches = skew_join(
        items, key_requests.select("table_key").distinct(), ["table_key"], "left_semi"
    )
    ranked = with_group_row_number(matches, ["table_key"], ["next_date"], "item_rank")
    return skew_join(key_requests, ranked, ["table_key"]).select(
        "request_id", F.col("item_rank").cast("int"), *ITEM_COLUMNS
    )


def query_by_attributes(
    requests: DataFrame, items: DataFrame, lookup: str
) -> DataFrame:
    """Join requests of one lookup type to the items on that type's join keys."""
    matches = skew_join(_filter_requests(requests, lookup), items, LOOKUPS[lookup])
    return matches.select("request_id", *ITEM_COLUMNS)


def query_by_day(requests: DataFrame, items: DataFrame) -> DataFrame:
    """Return one row per item whose dispensing date matches a ``day`` request."""
    requests_by_day = _filter_requests(requests, "day").groupBy("cz_date")
    request_counts = stage(requests_by_day.agg(F.count("*").alias("request_count")))
    return skew_join(items, request_counts, ["cz_date"]).select(
        *ITEM_COLUMNS, "request_count"
    )


def prune_store_scan(store: ItemStore, requests: DataFrame) -> DataFrame:
    """Prune the store scan as far as possible without dropping any item that matches a request.

    Full-key lookups read only their month partitions and do not shuffle a published store.
    Dispensing date lookups on a published store read only the partitions listed in its index.
    """
    if "next_date" in requests.columns:
        keys = requests.select(*STORE_KEY).distinct()
        months = keys.select(F.collect_set(store.table.partition)).first()[0]
        return store.table.join(keys, "left_semi", months).select(*ITEM_COLUMNS)
    if "cz_date" in requests.columns and store.is_published:
        join_keys = [name for name in INDEX_KEY if name in requests.columns]
        table = store.indexed()
        entries = skew_join(
            table.index_for(requests), requests.select(join_keys).distinct(), join_keys
        )
        return table.items_behind(entries).select(*ITEM_COLUMNS)
    return store.items()


def run_requests(
    spark: SparkSession,
    store: str,
    requests: Source,
    output: str,
    lookup: str = "full_key",
) -> JobResult:
    """Run all requests of one lookup type with partition pruning, writing results to ``answers``.

    ``lookup`` is one of full_key, key_only, person_day, day or four_way.
    """
    if lookup not in LOOKUPS:
        raise ValueError(f"a lookup is one of {tuple(LOOKUPS)}, not {lookup!r}")
    handlers = {
        "full_key": get_by_key,
        "key_only": query_by_table_key,
        "day": query_by_day,
    }
    handler = handlers.get(lookup, partial(query_by_attributes, lookup=lookup))
    requests = inputs.read_source_table(spark, requests, "store_requests")
    items = prune_store_scan(
        ItemStore.existing(spark, store), _filter_requests(requests, lookup)
    )
    run = Run(spark, output)
    return run.finish(run.write("answers", handler(requests, items)).rows)


def store_get_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of each primary key lookup."""
    return get_by_key(*tables(spark, data_dir, *_INPUTS))


def store_query_by_table_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all bookings for each requested table key, ranked by return date."""
    return query_by_table_key(*tables(spark, data_dir, *_INPUTS))


def store_query_by_person_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items for each requested person and dispensing date."""
    return query_by_attributes(*tables(spark, data_dir, *_INPUTS), "person_day")


def store_query_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items for the requested dispensing dates, with the request count per date."""
    return query_by_day(*tables(spark, data_dir, *_INPUTS))


def store_filter_four_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items for each requested date, person, hospital and medicine, ignoring amount."""
    return query_by_attributes(*tables(spark, data_dir, *_INPUTS), "four_way")
