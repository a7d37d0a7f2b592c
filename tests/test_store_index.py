"""Tests for a published store: catalog table names, bucketing and index consistency on writes."""

from collections import Counter
from datetime import date
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.errors import AnalysisException

from refillbook.plans.schedule.daily import run_daily
from refillbook.plans.schedule.delta import run_day_delta, run_person_day_delta
from refillbook.plans.store import dumps, index, load, maintenance
from refillbook.plans.store.lookups import prune_store_scan, run_find, run_requests
from refillbook.session import session_options
from refillbook.sources import inputs
from refillbook.sources.catalog_tables import CatalogTable, TableNameConflictError
from refillbook.sources.store import (
    ITEM_COLUMNS,
    ItemStore,
    NotPublishedError,
    create_working_copy,
)
from refillbook.sources.versioned import MissingTableError, VersionedTable
from tests.helpers import (
    CLAIM_FILE,
    HOLIDAYS,
    Stop,
    to_multiset,
    make_claims_df,
    make_df,
    make_list_df,
    make_list_row,
    make_lookups,
    get_physical_plan,
    corrupt_files,
    get_scan_ancestors,
    fail_on_nth_call,
)

KEY = "2018/04/02P1H1DrugA28.00"
REQUESTS = "store_requests"
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def item(table_key, next_date, person_name, cz_date, expiry=None):
    return table_key, next_date, person_name, None, None, None, expiry, cz_date


ITEMS = [
    item(KEY, "2018/05/01", "Former name", "2018/4/2"),
    item("a", "2018/05/03", "P2", "2018/04/02"),
    item("b", "2018/06/01", "P2", "2018/04/02"),
    item("c", "2018/03/01", "P1", "2018/02/01", expiry="2018/03/15"),
    item("d", "someday", "P3", "unknown"),
    item("e", "2018/03/01", None, "2018/02/01"),
]


@pytest.fixture
def name():
    return f"store_{uuid4().hex}"


@pytest.fixture
def store(spark, tmp_path, name):
    location = str(tmp_path / "the store's 100%")
    ItemStore(spark, location).create(
        make_df(spark, ITEMS, "schedule_store"), name, buckets=3
    )
    return location


def read_verified_index(spark, store, name):
    """Assert that the catalog table and its index match the store, and return the index counts."""
    items = ItemStore(spark, store).items().collect()
    assert to_multiset(spark.table(name).select(*ITEM_COLUMNS)) == to_multiset(items)
    index_df = spark.sql(f"SELECT cz_date, person_name, item_count FROM {name}_by_day")
    expected_counts = Counter(
        (row.cz_date, row.person_name) for row in items if row.person_name
    )
    assert to_multiset(index_df) == to_multiset(
        (*key, count) for key, count in expected_counts.items()
    )
    return expected_counts


def test_index_matches_full_rebuild_after_every_write_operation(
    spark, store, name, tmp_path
):
    output = str(tmp_path / "output")
    february_partition = ItemStore(spark, store).indexed().index_partitions["2018-02"]
    load.run_load(spark, make_list_df(spark, make_list_row(1, 1)), store, output)
    index_counts = read_verified_index(spark, store, name)
    assert (
        index_counts["2018/04/02", "P1"] == 1
        and ("2018/4/2", "Former name") not in index_counts
    )
    assert (
        ItemStore(spark, store).indexed().index_partitions["2018-02"]
        == february_partition
    )

    missing_item = {
        "tableKey": "f",
        "nextDate": "2018/06/02",
        "name": "P2",
        "czDate": "2018/04/02",
    }
    dump_rows = [(1, repr({key: {"S": value} for key, value in missing_item.items()}))]
    dumps.run_restore(spark, make_df(spark, dump_rows, "dump_lines"), store, output)
    maintenance.run_reroll(spark, store, make_df(spark, HOLIDAYS, "holidays"))
    maintenance.run_purge(spark, store, str(tmp_path / "archive"), date(2018, 4, 1))
    index_counts = read_verified_index(spark, store, name)
    assert (
        index_counts["2018/04/02", "P2"] == 3
        and ("2018/02/01", "P1") not in index_counts
    )

    assert maintenance.run_truncate(spark, store).rows.count() == 6
    assert read_verified_index(spark, store, name) == {}


@pytest.mark.parametrize(
    ("owner", "step", "call"),
    [(VersionedTable, "_publish", 1), (CatalogTable, "switch_to", 2)],
)
def test_interrupted_load_keeps_index_consistent_and_can_be_retried(
    spark, store, name, output, monkeypatch, owner, step, call
):
    lists_df = make_list_df(spark, make_list_row(1, 1))
    fail_on_nth_call(monkeypatch, owner, step, call)
    with pytest.raises(Stop):
        load.run_load(spark, lists_df, store, output)
    assert read_verified_index(spark, store, name)["2018/04/02", "P1"] == (
        owner is CatalogTable
    )
    load.run_load(spark, lists_df, store, output)
    assert read_verified_index(spark, store, name)["2018/04/02", "P1"] == 1


def corrupt_all_except_month_index(spark, store, month):
    index_partition_dir = Path(
        store, ItemStore(spark, store).indexed().index_partitions[month]
    )
    corrupt_files(
        path
        for path in Path(store).rglob("*.parquet")
        if path.parent != index_partition_dir
    )


def test_person_day_lookup_prunes_index_partitions(spark, store, output):
    lookup_keys = [
        ("2018/04/02", "P2"),
        ("2018/04/02", "P2"),
        ("2018/4/2", "P2"),
        ("2019/01/01", None),
    ]
    keys_df = make_df(spark, lookup_keys, "cz_date string, person_name string")
    corrupt_all_except_month_index(spark, store, "2018-04")
    with session_options(
        spark, NO_BROADCAST | {"spark.sql.maxMetadataStringLength": "500"}
    ):
        lookup_df = index.lookup_person_days(ItemStore(spark, store), keys_df)
        assert "dynamicpruningexpression" in get_scan_ancestors(
            get_physical_plan(lookup_df), "_by_day"
        )
        result = index.run_person_day_check(spark, store, keys_df, output)
    expected_counts = [2, 2, 0, 0]
    assert to_multiset(result.rows) == to_multiset(
        (*key, count > 0, count) for key, count in zip(lookup_keys, expected_counts)
    )
    assert result.report == {"answers": 4, "stored": 2}


def test_single_month_deltas_read_one_index_partition(spark, store, output):
    sources = make_claims_df(spark, CLAIM_FILE), *make_lookups(spark)
    daily_result = run_daily(
        spark, *sources, make_list_df(spark, make_list_row(1, 1)), store, output
    )
    corrupt_all_except_month_index(spark, store, "2018-04")
    for delta_df in (
        daily_result.rows,
        run_person_day_delta(spark, *sources, store, output).rows,
        run_day_delta(spark, *sources, store, output).rows,
    ):
        assert to_multiset(delta_df.select("person_name", "cz_date")) == {
            ("P1", "2018/04/09"): 2
        }


def test_unindexed_store_uses_predicate_pushdown(spark):
    unindexed_store = create_working_copy(make_df(spark, ITEMS, "schedule_store"))
    matched_df = inputs.open_day_lookup(spark, unindexed_store)(
        ["2018/04/02", "2018/04/09"]
    )
    assert "PushedFilters: [In(cz_date" in get_physical_plan(matched_df)
    assert to_multiset(matched_df) == {("2018/04/02", "P2"): 2}
    with pytest.raises(NotPublishedError):
        index.lookup_person_days(ItemStore(spark, unindexed_store), matched_df)


def test_dispensing_day_lookup_uses_index_to_prune_store_partitions(
    spark, store, output
):
    (march_folder,) = ItemStore(spark, store).table.partitions["2018-03"]
    corrupt_files(Path(store, march_folder).iterdir())
    kinds = ["person_day", "day"]
    requests_df = make_df(
        spark, [(1, kind, None, None, "2018/04/02", "P2") for kind in kinds], REQUESTS
    )
    results = [run_requests(spark, store, requests_df, output, kind) for kind in kinds]
    for result in [*results, run_find(spark, store, cz_date="2018/04/02")]:
        assert to_multiset(result.rows.select(*ITEM_COLUMNS)) == to_multiset(ITEMS[1:3])


def test_key_joins_do_not_shuffle_bucketed_store(spark, store, output, monkeypatch):
    request_rows = [
        (1, "full_key", "a", "2018/05/03"),
        (2, "full_key", "a", "2018/05/04"),
    ]
    requests_df = make_df(spark, request_rows, REQUESTS)
    plans = []
    original_write_buckets = CatalogTable.write_buckets

    def write_buckets_spy(table, df, *args):
        plans.append(get_physical_plan(df))
        original_write_buckets(table, df, *args)

    monkeypatch.setattr(CatalogTable, "write_buckets", write_buckets_spy)
    with session_options(spark, NO_BROADCAST):
        plans.append(
            get_physical_plan(prune_store_scan(ItemStore(spark, store), requests_df))
        )
        load.run_load(spark, make_list_df(spark, make_list_row(1, 1)), store, output)
        result_df = run_requests(spark, store, requests_df, output).rows
    assert [
        get_scan_ancestors(plan, "Bucketed: true").count("Exchange") for plan in plans
    ] == [0, 0]
    assert to_multiset(result_df.select("request_id", "person_name")) == to_multiset(
        [(1, "P2"), (2, None)]
    )


def test_existing_store_can_be_published_renamed_and_dropped(spark, name):
    store = create_working_copy(make_df(spark, ITEMS, "schedule_store"))
    index.run_store_publish(spark, store, f"{name}_old", buckets=2)
    result = index.run_store_publish(spark, store, f"default.{name}", buckets=4)
    assert result.report["dispensing_months"] == 3
    assert read_verified_index(spark, store, name)["2018/04/02", "P2"] == 2

    spark.sql(f"DROP TABLE {name}")
    with pytest.raises(AnalysisException, match="TABLE_OR_VIEW_NOT_FOUND"):
        spark.table(name)
    assert maintenance.run_drop(spark, store).report["items_before"] == len(ITEMS)
    assert not [
        table for table in spark.catalog.listTables() if table.name.startswith(name)
    ]
    with pytest.raises(MissingTableError):
        ItemStore(spark, store).items()


def test_publish_rejects_conflicting_or_invalid_table_name(spark, name):
    spark.range(3).write.saveAsTable(f"{name}_by_day")
    store = create_working_copy(make_df(spark, ITEMS, "schedule_store"))
    with pytest.raises(TableNameConflictError):
        index.run_store_publish(spark, store, name)
    with pytest.raises(ValueError, match="a table is named"):
        index.run_store_publish(spark, store, "two words")
    assert (
        spark.table(f"{name}_by_day").count() == 3
        and not ItemStore(spark, store).is_published
    )
