"""Tests for store mutation, pagination and export jobs, including side outputs and restarts."""

import json
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from refillbook.functions.dates import slash_date
from refillbook.plans.lists.exchange import run_list_export, run_list_import
from refillbook.plans.store import dumps, exports, load, maintenance, paging
from refillbook.plans.store.audits import find_integrity_violations, run_count
from refillbook.plans.store.lookups import run_find
from refillbook.plans.store.repair import run_repair
from refillbook.sources import text_files
from refillbook.sources.store import STORE_KEY, ItemStore, create_working_copy
from refillbook.sources.tables import table
from refillbook.sources.versioned import MissingTableError, VersionedTable
from tests.helpers import (
    HOLIDAYS,
    Stop,
    to_multiset,
    make_df,
    item,
    make_list_df,
    make_list_row,
    read_csv_parts,
    fail_on_nth_call,
    write_file,
)

KEY = "2018/04/02P1H1DrugA28.00"
ITEMS = [item(KEY, "2018/05/01"), item("march", "2018/03/01", expiry="2018/03/15")]


@pytest.fixture
def store(spark):
    return create_working_copy(make_df(spark, ITEMS, "schedule_store"))


def read_side_output(spark, result, name, *columns):
    return to_multiset(spark.read.parquet(f"{result.folder}/{name}").select(*columns))


def test_load_upserts_by_key_and_rewrites_only_affected_partitions(
    spark, store, output
):
    march_partition = ItemStore(spark, store).table.partitions["2018-03"]
    lists_df = make_list_df(
        spark,
        make_list_row(2, 1, exp_date="2018/6/1"),
        make_list_row(1, 9, cz_date="2018/4/2"),
        make_list_row(2, 2, hospital=None, total_amount="x"),
    )

    result = load.run_load(spark, lists_df, store, output)

    upserted_row = (
        KEY,
        "2018/05/01",
        "P1",
        "H1",
        "DrugA",
        Decimal(28),
        "2018/06/01",
        "2018/04/02",
    )
    assert to_multiset(result.rows) == to_multiset([upserted_row, ITEMS[1]])
    assert result.report == {
        "rows_read": 3,
        "rejected_rows": 1,
        "latest_dispensing": date(2018, 4, 2),
        "item_count": 2,
    }
    rejected_rows = read_side_output(
        spark, result, "rejected_rows", "total_amount", "bad_fields"
    )
    assert rejected_rows == to_multiset([("x", "hospital,total_amount")])
    assert ItemStore(spark, store).table.partitions["2018-03"] == march_partition
    assert to_multiset(
        load.run_load(spark, lists_df, store, output).rows
    ) == to_multiset(result.rows)


def test_strict_load_reports_outcome_per_list(spark, store, output):
    lists_df = make_list_df(
        spark,
        make_list_row(1, 1, person_name="whole"),
        make_list_row(2, 1, person_name="before"),
        make_list_row(2, 5, medicine=None),
        make_list_row(2, 6, person_name="after"),
        make_list_row(3, 1, person_name="refused"),
        make_list_row(3, 2, medicine=None),
        make_list_row(3, 3, next_date="soon"),
    )
    result = load.run_strict_load(spark, lists_df, store, output)
    assert {row.person_name for row in result.rows.collect()} == {
        "P9",
        "whole",
        "before",
    }
    assert read_side_output(spark, result, "list_outcomes", "*") == to_multiset(
        [
            (1, "whole", None, None),
            (2, "stopped", 5, "medicine"),
            (3, "refused", 3, "next_date"),
        ]
    )


def test_load_succeeds_after_truncate(spark, store, output):
    assert to_multiset(maintenance.run_truncate(spark, store).rows) == to_multiset(
        (*row[:2], 0) for row in ITEMS
    )
    assert maintenance.run_truncate(spark, store).rows.isEmpty()
    assert list(run_count(spark, store).report.values()) == [0, 0, 0, None, None, 0]
    assert (
        load.run_load(
            spark, make_list_df(spark, make_list_row(1, 1)), store, output
        ).rows.count()
        == 1
    )


def test_dropped_store_is_unreadable_until_recreated(spark, store):
    with pytest.raises(FileExistsError):
        maintenance.run_create(spark, store)
    drop_result = maintenance.run_drop(spark, store)
    assert to_multiset(drop_result.rows) == to_multiset([(2, True, False)])
    assert (
        drop_result.report["folders_left"]
        == [str(path) for path in Path(store).glob("v*")]
        != []
    )
    with pytest.raises(MissingTableError, match="dropped"):
        run_count(spark, store)
    assert maintenance.run_create(spark, store).report == {"item_count": 0}


def test_interrupted_purge_recovers_without_data_loss_or_duplicates(
    spark, store, output, monkeypatch
):
    def purge():
        return maintenance.run_purge(spark, store, output, date(2018, 5, 15))

    fail_on_nth_call(monkeypatch, VersionedTable, "write", call=2)
    with pytest.raises(Stop):
        purge()
    expected = [(*ITEMS[0], "store", None), (*ITEMS[1], "archive", date(2018, 3, 1))]
    assert to_multiset(purge().rows) == to_multiset(expected)
    assert purge().report == {"archived_items": 0}


def test_reroll_moves_items_across_months_and_is_idempotent(spark):
    dates_by_key = {
        "a": ["2018/04/29", "2018/4/30", "?"],
        "b": ["2018/04/30", "2018/05/01"],
    }
    items = [
        item(key, day, expiry="kept")
        for key in dates_by_key
        for day in dates_by_key[key]
    ]
    store = create_working_copy(make_df(spark, items, "schedule_store"))
    holidays_df = make_df(spark, HOLIDAYS, "holidays")

    rerolled_df = maintenance.run_reroll(spark, store, holidays_df).rows

    assert to_multiset(
        rerolled_df.select(*STORE_KEY, "expiry", "moved_from")
    ) == to_multiset(
        [
            ("a", "2018/05/01", "2018/05/15", "2018/4/30"),
            ("a", "?", "kept", None),
            ("b", "2018/05/01", "kept", None),
        ]
    )
    assert maintenance.run_reroll(spark, store, holidays_df).report == {
        "moved_items": 0
    }


def test_repair_resolves_key_mismatches_and_superseded_items(spark, odd_dir, output):
    store = create_working_copy(table(spark, odd_dir, "schedule_store"))
    result = run_repair(spark, store, output)
    dated_df = result.rows.filter(slash_date("cz_date").isNotNull())
    violations = {row.problem for row in find_integrity_violations(dated_df).collect()}
    assert result.report["repairs"] > 0 and not violations & {
        "key_mismatch",
        "superseded",
    }
    assert run_repair(spark, store, output).report["repairs"] == 0


def test_repair_normalizes_keys_to_load_format_and_skips_undated_items(spark, output):
    undated_items = [
        (*item("2018/04/02P9H1DrugA28.00", "2018/05/01")[:-1], "未定"),
        (*item("2018/05/01P9H1DrugA28.00", "2018/05/29")[:-1], "未定"),
    ]
    unpadded_date_item = (*item("old", "2019/10/01")[:-1], "2019/9/3")
    store = create_working_copy(
        make_df(spark, [*undated_items, unpadded_date_item], "schedule_store")
    )

    result = run_repair(spark, store, output)

    assert to_multiset(result.rows) == to_multiset(
        [*undated_items, ("2019/09/03P9H1DrugA28.00", *unpadded_date_item[1:])]
    )
    assert read_side_output(spark, result, "undated_items", "*") == to_multiset(
        undated_items
    )


def test_full_key_lookup_prunes_to_one_partition(spark, store):
    matched_df = run_find(spark, store, table_key=KEY, next_date="2018/05/01").rows
    assert to_multiset(matched_df) == to_multiset(ITEMS[:1])
    assert {path.split("/")[-2] for path in matched_df.inputFiles()} == {"part=2018-05"}


def rows_read(spark, action):
    """Run an action and return its result and the number of records its tasks read from files."""
    sc = spark.sparkContext
    job_group = f"reads-{id(action)}"
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    result = action()
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return result, sum(
        status_store.lastStageAttempt(stage_id).inputRecords() for stage_id in stage_ids
    )


def test_reading_middle_page_avoids_full_scan(spark):
    date_template = (
        "date_format(date_add(DATE '2019-01-01', int(id % 360) + {}), 'yyyy/MM/dd')"
    )
    keys_df = spark.range(360_000).selectExpr(
        f"{date_template.format(0)} || id AS table_key",
        f"{date_template.format(28)} AS next_date",
    )
    store = create_working_copy(
        keys_df.unionByName(make_df(spark, [], "schedule_store"), True)
    )

    page, scanned_count = rows_read(
        spark, lambda: paging.run_page(spark, store, 5, "2019/06/15100", "")
    )

    expected = (
        keys_df.filter("table_key > '2019/06/15100'").orderBy("table_key").take(5)
    )
    assert [row[:2] for row in page.rows.collect()] == expected
    assert 0 < scanned_count < 360_000 / 4


def test_find_pushes_down_predicates(spark, store):
    matched_df = run_find(spark, store, table_key="march").rows
    assert to_multiset(matched_df) == to_multiset(ITEMS[1:])
    assert (
        "EqualTo(table_key,march)"
        in matched_df._jdf.queryExecution().executedPlan().toString()
    )
    assert to_multiset(run_find(spark, store).rows) == to_multiset(ITEMS)


@pytest.mark.parametrize("page_size", [2, 4])
def test_keyset_pagination_matches_single_scan(spark, page_size):
    keys = [("a", "1"), ("a", "2"), ("a", "3"), ("b", "1"), ("ｱ", "1"), ("𠀋", "1")]
    items_df = make_df(spark, [item(*key) for key in reversed(keys)], "schedule_store")
    paged_rows, last_key = [], None
    for page_no in range(1, len(keys)):
        page_df, last_key = paging.read_page(items_df, page_size, last_key)
        paged_rows += [
            (page_no, n, row[:2] == last_key, *row)
            for n, row in enumerate(page_df.collect(), 1)
        ]
        if last_key is None:
            break
    assert [row[3:5] for row in paged_rows] == keys
    assert to_multiset(paging.all_pages(items_df, page_size)) == to_multiset(paged_rows)


def test_json_export_writes_one_object_per_line(spark, store, output):
    result = exports.run_json_export(spark, store, output)
    part_files = Path(result.folder, "items_json").glob("part-*")
    records = [
        json.loads(line)
        for path in part_files
        for line in path.read_text().splitlines()
    ]
    amounts = {record["tableKey"]: repr(record["total_amount"]) for record in records}
    assert amounts == {KEY: "28", "march": "28"} and len(records) == 2


def test_flat_export_round_trips(spark, odd_dir, output):
    result = exports.run_scan_export(spark, table(spark, odd_dir, "scan_items"), output)
    header, csv_rows = read_csv_parts(f"{result.folder}/items_csv", "utf-8")
    assert header[6:8] == ["total_amount.n", "total_amount.s"]
    assert result.report == {"rows_written": len(csv_rows)}
    flat_rows = result.rows.collect()
    expected = [
        ["" if value is None else str(value) for value in row] for row in flat_rows
    ]
    assert to_multiset(csv_rows) == to_multiset(expected)


def test_dump_import_writes_wide_table(spark, tmp_path, output):
    write_file(
        tmp_path / "dump/1.txt",
        "{'a': {'S': 'あ'}, 'A': {'S': 'y'}}\n\n{'cut\n",
        "utf-8",
    )
    write_file(tmp_path / "dump/2.txt", "{'a': {'S': 'z'}}\n{}", "utf-8")
    result = dumps.run_dump_import(spark, str(tmp_path / "dump"), output)
    assert result.report == {"objects": 3, "malformed_lines": 1}
    assert read_side_output(spark, result, "malformed_lines", "*") == to_multiset(
        [(3, "{'cut")]
    )
    columns = pq.read_table(f"{result.folder}/objects").sort_by("_line_no").to_pydict()
    assert (columns["a.S"], columns["A.S"]) == (["あ", "z", None], ["y", None, None])


def test_dump_import_flattens_wide_and_deeply_nested_objects(spark, output):
    wide_record = {f"k{n}": {"S": str(n)} for n in range(1003)}
    nested_line = "{'d': " * 1200 + "'leaf'" + "}" * 1200
    dump_df = make_df(
        spark,
        [(1, repr(wide_record)), (2, nested_line), (3, "{'_line_no': 7}")],
        "dump_lines",
    )

    result = dumps.run_dump_import(spark, dump_df, output)

    columns = pq.read_table(f"{result.folder}/objects").sort_by("__line_no").to_pydict()
    assert len(columns) == 1 + 1005 and columns["k1002.S"] == ["1002", None, None]
    assert columns[".".join("d" * 1200)] == [None, "leaf", None]
    assert columns["_line_no"] == [None, None, "7"]


def test_dump_import_splits_excess_columns_across_tables(spark, output):
    lines = [
        (line_no, repr({f"k{n:05d}": str(n) for n in range(line_no, 20_001, 3)}))
        for line_no in range(3)
    ]
    result = dumps.run_dump_import(
        spark, make_df(spark, lines, "dump_lines").coalesce(1), output
    )

    all_columns = {}
    for name in ["objects", *[f"objects_{number}" for number in range(2, 12)]]:
        columns = (
            pq.read_table(f"{result.folder}/{name}").sort_by("_line_no").to_pydict()
        )
        assert (
            columns.pop("_line_no") == [0, 1, 2]
            and not all_columns.keys() & columns.keys()
        )
        all_columns |= columns
    assert result.rows.count() == len(all_columns) == 20_001
    assert all(all_columns[f"k{n:05d}"][n % 3] == str(n) for n in range(20_001))


def test_typical_dump_lines_are_parsed_without_python_fallback(spark, monkeypatch):
    monkeypatch.setattr(dumps, "json_leaves", None)
    line = """{'name': {'S': "O'Test"}, 'total_amount': {'N': '1.0'}}"""
    (row,) = dumps.parse_dump(make_df(spark, [(1, line)], "dump_lines")).collect()
    assert row.leaves == [("name.S", "O'Test", True), ("total_amount.N", "1.0", True)]


def test_restore_is_idempotent(spark, store, output):
    missing_item_line = "{'tableKey': {'S': 'lost'}, 'nextDate': {'S': '?'}}"
    raw_lines = [missing_item_line, " ", "{'tableKey': {'S': 'k'}}", "x"]
    dump_df = make_df(spark, list(enumerate(raw_lines)), "dump_lines")
    first_run, second_run = (
        dumps.run_restore(spark, dump_df, store, output) for _ in range(2)
    )
    assert [result.report["restored_items"] for result in (first_run, second_run)] == [
        1,
        0,
    ]
    assert second_run.rows.count() == 3
    reasons = read_side_output(spark, first_run, "rejected_lines", "line_no", "reason")
    assert reasons == to_multiset([(2, "no_next_date"), (3, "not_an_object")])


def test_list_export_reports_unencodable_rows(spark, output):
    lists_df = make_list_df(
        spark,
        make_list_row(1, 1),
        make_list_row(1, 2, mark2="😀"),
        make_list_row(2, 7, mark='"'),
    )
    result = run_list_export(spark, lists_df, output)
    assert read_side_output(
        spark, result, "unencodable_rows", "row_no", "mark2"
    ) == to_multiset([(2, "😀")])
    (part_file,) = Path(result.folder, "lists_csv/list_id=2").glob("part-*")
    assert part_file.read_text().splitlines()[1].startswith('P1,"""",H1,DrugA,')


def test_list_export_round_trips(spark, output, monkeypatch):
    monkeypatch.setattr(text_files, "CSV_ROWS_PER_FILE", 2)
    rows = [
        make_list_row(n, 5, exp_date=f"2018/6/{n}", mark2="&#39641;")
        for n in range(1, 12)
    ]
    rows += [
        make_list_row(12, 10, person_name="early", cz_date="2018/1/1"),
        make_list_row(12, 20, medicine=None),
        make_list_row(12, 30, person_name="undated", cz_date=None),
    ]
    lists_df = make_list_df(spark, *rows)
    export_dir = f"{run_list_export(spark, lists_df, output).folder}/lists_csv"
    assert len(list(Path(export_dir, "list_id=12").glob("part-*"))) == 2

    imported_df = run_list_import(spark, export_dir, output).rows
    assert to_multiset(imported_df) == to_multiset(
        run_list_import(spark, lists_df, output).rows
    )
    loaded_rows = [
        ("P1", "2018/06/11", "2018/04/02"),
        ("early", "2018/05/15", "2018/01/01"),
    ]
    rows_after_error = [("undated", "2018/05/15", "2018/01/01")]
    for job, expected in (
        (load.run_load, loaded_rows + rows_after_error),
        (load.run_strict_load, loaded_rows),
    ):
        items_df = job(
            spark,
            export_dir,
            create_working_copy(make_df(spark, [], "schedule_store")),
            output,
        ).rows
        assert to_multiset(
            items_df.select("person_name", "expiry", "cz_date")
        ) == to_multiset(expected)


def test_list_import_parses_dash_separated_dates(spark, tmp_path, output):
    csv_text = "titles\nP,,H,M,2019-1-2,0.125,,2019/1/16,,2019-01-01\n"
    csv_path = write_file(tmp_path / "list.csv", csv_text)
    (row,) = run_list_import(spark, csv_path, output, date_separator="-").rows.collect()
    assert row[2:7] == ("P", "", "H", "M", date(2019, 1, 2))
    assert row[7:] == (Decimal("0.13"), "", None, "", date(2019, 1, 1))
