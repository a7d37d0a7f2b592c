"""End-to-end tests for the schedule jobs: output files, reports and restarts."""

import json
from datetime import date, datetime
from pathlib import Path

import pytest

from refillbook.plans.schedule import daily
from refillbook.plans.schedule.delta import run_day_delta, run_person_day_delta
from refillbook.plans.schedule.flatten import run_flatten
from refillbook.plans.schedule.increment import run_list_increment
from refillbook.plans.schedule.publish import run_publish
from refillbook.plans.schedule.refresh import ScheduleTable, run_refresh
from refillbook.plans.schedule.rows import (
    SCHEDULE_INPUTS,
    RepeatedDrugCodeError,
    require_unique_codes,
)
from refillbook.plans.schedule.store_checks import run_spot_check
from refillbook.sources import text_files
from refillbook.sources.runs import get_latest_run_folder
from refillbook.sources.store import ItemStore, create_working_copy
from refillbook.sources.tables import tables
from refillbook.sources.versioned import MissingTableError
from tests.helpers import (
    CLAIM_FILE,
    MASTER,
    MASTER_FILE,
    SCHEDULE_CSV,
    Stop,
    to_multiset,
    make_claims_df,
    fetch_definition_rows,
    make_df,
    item,
    make_list_df,
    make_list_row,
    make_lookups,
    fail_first_task_attempts,
    get_physical_plan,
    read_csv_parts,
    receipt,
    record_partition_reads,
    fail_on_nth_call,
    write_file,
)

HEADER = "name,mark,hospital,medicine,nextDate,total_amount,mark2,exp,standard,czDate"


def make_visit_lines(person_name, dispensing_date="4300402", days=7, amount=1):
    return [
        receipt(person_name),
        "SH,1,1",
        f"CZ,1,,{dispensing_date},1,{days}",
        f"IY,1,610000001,{amount}",
    ]


@pytest.fixture
def sources(spark):
    return make_claims_df(spark, CLAIM_FILE), *make_lookups(spark)


def test_flatten_converts_claim_files_to_schedule_csv(spark, tmp_path, output):
    write_file(
        tmp_path / "data/national/OWN.CYO", "\n".join(make_visit_lines("名〜−①"))
    )
    write_file(tmp_path / "data/tokyo/OWN.CYO", "\r\n".join(CLAIM_FILE))
    master_path = write_file(tmp_path / "m.csv", MASTER_FILE)
    holidays_path = write_file(tmp_path / "h.csv", "2018/4/30\n2018/5/3\n")

    result = run_flatten(
        spark, str(tmp_path / "data"), master_path, holidays_path, output, "OWN.CYO"
    )

    national_row = [
        "名〜−①",
        "",
        "H1",
        "DrugA",
        "2018-04-09",
        "7.0",
        "",
        "2018-04-23",
        "",
        "2018-04-02",
    ]
    header, rows = read_csv_parts(f"{result.folder}/schedule_csv")
    assert (header, rows) == (HEADER.split(","), [*SCHEDULE_CSV, national_row])
    rejected_df = spark.read.parquet(f"{result.folder}/outcomes/outcome=rejected")
    assert to_multiset(
        rejected_df.select("line_no", "reason", "line_text")
    ) == to_multiset([(3, "outside_prescription", "IY,1,999,9")])
    assert (result.report["flat_rows"], result.report["rejected_lines"]) == (8, 1)


def test_rerun_fully_replaces_output(spark, sources, output):
    run_flatten(spark, *sources, output)
    run_flatten(
        spark, make_claims_df(spark, make_visit_lines("髙")), *sources[1:], output
    )
    _, rows = read_csv_parts(f"{get_latest_run_folder(spark, output)}/schedule_csv")
    assert [row[0] for row in rows] == ["&#39641;"]


def test_duplicate_drug_codes_fail_before_any_write(spark, sources, output):
    master_df = make_df(spark, [*MASTER, *MASTER, ("5", "DrugC")], "drug_master")
    with pytest.raises(RepeatedDrugCodeError, match="once: 610000001, 610000002$"):
        run_flatten(spark, sources[0], master_df, sources[2], output)
    assert not Path(output).exists()


def test_error_lists_every_duplicate_drug_code(spark):
    master_df = make_df(
        spark, [(str(code),) for code in range(1500)] * 2, "drug_master"
    )
    with pytest.raises(RepeatedDrugCodeError) as exc_info:
        require_unique_codes(master_df)
    assert set(str(exc_info.value).split(": ")[1].split(", ")) == set(
        map(str, range(1500))
    )


def test_person_day_delta_writes_sorted_new_rows_and_counts_each_stage(
    spark, sources, output
):
    claims_df = make_claims_df(
        spark,
        CLAIM_FILE,
        make_visit_lines("") + make_visit_lines("B") + make_visit_lines("A"),
    )
    store_df = make_df(
        spark, [{"person_name": "P1", "cz_date": "2018/04/02"}], "schedule_store"
    )

    result = run_person_day_delta(
        spark, claims_df, *sources[1:], store_df, output, exclude="^H[2-9]"
    )

    _, rows = read_csv_parts(f"{result.folder}/new_rows_csv")
    assert [(row[0], row[4], row[5]) for row in rows] == [
        ("A", "2018/04/09", "7.00"),
        ("B", "2018/04/09", "7.00"),
        ("", "2018/04/09", "7.00"),
        ("P1", "2018/04/16", "17.50"),
        ("P1", "2018/04/16", "7.00"),
    ]
    assert read_csv_parts(f"{result.folder}/schedule_csv")[1][:7] == SCHEDULE_CSV
    expected_counts = {"flat_rows": 10, "rows_after_exclusion": 9, "new_rows": 5}
    assert expected_counts.items() <= result.report.items()


def test_day_delta_reports_missing_days(spark, sources, output):
    store_df = make_df(spark, [item("any", "2018/05/01")], "schedule_store")
    result = run_day_delta(spark, *sources, store_df, output)
    assert to_multiset(
        spark.read.parquet(f"{result.folder}/missing_days")
    ) == to_multiset([("2018/04/09", 2)])
    assert [row[5] for row in read_csv_parts(f"{result.folder}/new_rows_csv")[1]] == [
        "17.5",
        "7.0",
    ]


def test_list_increment_appends_new_rows_and_rerun_is_noop(
    spark, sources, tmp_path, output
):
    csv_text = f"{HEADER}\nZ,,,,,,,,,2018-04-09\nY,◎,,,,,,,,\nX,,,,,,,,,2018-4-2\n"
    list_path = write_file(tmp_path / "list.csv", csv_text)

    result = run_list_increment(spark, *sources, list_path, output)

    escaped_counts = {"new_rows_csv_escaped": 0, "list_csv_escaped": 0}
    assert result.report == {
        "high_water": date(2018, 4, 2),
        "new_rows": 2,
        **escaped_counts,
    }
    _, rows = read_csv_parts(f"{result.folder}/list_csv")
    assert [row[0] + row[9] for row in rows[:3]] == [
        "Z2018-04-09",
        "Y2018-04-02",
        "X2018-4-2",
    ]
    assert (
        rows[3:]
        == read_csv_parts(f"{result.folder}/new_rows_csv")[1]
        == SCHEDULE_CSV[3:5]
    )
    assert Path(list_path).read_text("shift_jis") == csv_text

    rerun = run_list_increment(
        spark, *sources, f"{result.folder}/list_csv", output, nth_latest=1
    )
    assert (rerun.folder, rerun.rows.count()) == (None, 5)
    assert [path.name for path in Path(output).iterdir()] == ["run-000001"]


def test_spot_check_reports_item_as_json(spark, sources):
    store_df = make_df(
        spark, [item("2018/04/02P1H1DrugA67.50", "2018/05/01")], "schedule_store"
    )
    result = run_spot_check(spark, *sources, store_df, position=2)
    assert result.rows.first().is_found
    assert '\n    "total_amount": 28\n' in result.report["item"]
    assert json.loads(result.report["item"])["nextDate"] == "2018/05/01"

    out_of_range = run_spot_check(spark, *sources, store_df, position=8)
    assert out_of_range.rows.isEmpty() and out_of_range.report["item"] is None


def test_daily_run_fails_before_any_write_if_store_is_missing(
    spark, sources, tmp_path, output
):
    with pytest.raises(MissingTableError):
        daily.run_daily(
            spark, *sources, make_list_df(spark), str(tmp_path / "nowhere"), output
        )
    assert list(tmp_path.iterdir()) == []


def test_daily_run_recovers_from_failure_between_stages(
    spark, sources, output, monkeypatch
):
    store = create_working_copy(
        make_df(spark, [item("old", "2018/03/01")], "schedule_store")
    )
    lists_df = make_list_df(
        spark, make_list_row(1, 1), make_list_row(1, 2, person_name="P2", medicine=None)
    )
    fail_on_nth_call(monkeypatch, daily, "write_person_day_delta")
    with pytest.raises(Stop):
        daily.run_daily(spark, *sources, lists_df, store, output)
    assert (
        json.loads(Path(output, "run-000001/log/1-load.json").read_text())["item_count"]
        == 2
    )

    result = daily.run_daily(spark, *sources, lists_df, store, output)

    new_person_days = to_multiset(result.rows.select("person_name", "cz_date"))
    assert new_person_days == {("P1", "2018/04/09"): 2, ("P2", "2018/04/02"): 1}
    assert ItemStore(spark, store).items().count() == 2
    log = json.loads(Path(result.folder, "log/2-delta.json").read_text())
    expected_counts = {
        "rows_read": 2,
        "rejected_rows": 1,
        "flat_rows": 7,
        "new_rows": 3,
    }
    assert expected_counts.items() <= log.items()


def test_daily_run_counts_and_writes_rows_exactly_once_on_task_retry(
    spark, sources, output, monkeypatch
):
    store = create_working_copy(
        make_df(spark, [item("old", "2018/03/01")], "schedule_store")
    )
    lists_df = make_list_df(
        spark, make_list_row(1, 1), make_list_row(1, 2, person_name="P2", medicine=None)
    )
    fail_first_task_attempts(monkeypatch)

    result = daily.run_daily(spark, *sources, lists_df, store, output)

    expected_counts = {
        "rows_read": 2,
        "rejected_rows": 1,
        "item_count": 2,
        "flat_rows": 7,
        "new_rows": 3,
    }
    assert expected_counts.items() <= result.report.items()
    assert ItemStore(spark, store).items().count() == 2
    assert spark.read.csv(f"{result.folder}/new_rows_csv", header=True).count() == 3


def test_unencodable_name_is_reported_and_matched_on_next_run(spark, output):
    sources = make_claims_df(
        spark,
        make_visit_lines("髙橋") + make_visit_lines("&#39641;") + make_visit_lines("P"),
    ), *make_lookups(spark)
    store = create_working_copy(make_df(spark, [], "schedule_store"))
    first_run = daily.run_daily(spark, *sources, make_list_df(spark), store, output)
    second_run = daily.run_daily(
        spark, *sources, f"{first_run.folder}/new_rows_csv", store, output
    )

    escaped_df = spark.read.parquet(f"{first_run.folder}/new_rows_csv_escaped").select(
        "person_name"
    )
    assert to_multiset(escaped_df) == to_multiset([("髙橋",), ("&#39641;",)])
    assert (first_run.report["new_rows"], first_run.report["schedule_csv_escaped"]) == (
        3,
        2,
    )
    assert second_run.report["new_rows"] == 0


def test_published_sheets_round_trip_as_input_lists(spark, output, monkeypatch):
    monkeypatch.setattr(text_files, "CSV_ROWS_PER_FILE", 2)
    claims_df = make_df(
        spark,
        make_claim_rows(1, make_visit_lines("髙橋") + make_visit_lines("P1"), 4),
        "claim_lines",
    )
    list_rows = [
        make_list_row(1, 1, pharmacy_id=1, person_name="gone"),
        make_list_row(2, 1, pharmacy_id=1, next_date="soon", mark='a,"b"\n'),
        make_list_row(2, 2, pharmacy_id=1, next_date="2018/4/10", mark="◎"),
        make_list_row(3, 1, pharmacy_id=2, person_name=None),
    ]
    sources = claims_df, *make_lookups(spark)
    store = create_working_copy(make_df(spark, [], "schedule_store"))

    first_run = run_publish(
        spark, *sources, make_df(spark, list_rows, "longterm_list"), store, output
    )
    second_run = run_publish(
        spark, *sources, f"{first_run.folder}/sheets_csv", store, output
    )

    header, sheet = read_csv_parts(f"{first_run.folder}/sheets_csv/pharmacy_id=1")
    assert header == HEADER.split(",")
    assert [(row[0], row[1], row[4]) for row in sheet] == [
        ("&#39641;橋", "", "2018/04/09"),
        ("P1", "◎", "2018/4/10"),
        ("P1", 'a,"b"\n', "soon"),
    ]
    assert read_csv_parts(f"{second_run.folder}/sheets_csv/pharmacy_id=1") == (
        header,
        sheet,
    )
    counts = [
        to_multiset(spark.read.parquet(f"{run.folder}/sheet_counts"))
        for run in (first_run, second_run)
    ]
    assert counts == [
        to_multiset([(1, 2, 1), (2, 1, 0)]),
        to_multiset([(1, 3, 0), (2, 1, 0)]),
    ]


def test_reading_published_sheets_does_not_recompute_row_numbers(
    spark, sources, output
):
    lists_df = make_df(
        spark, [make_list_row(1, 1, pharmacy_id=1, person_name=None)], "longterm_list"
    )
    store = create_working_copy(make_df(spark, [], "schedule_store"))
    sheets_df = run_publish(spark, *sources, lists_df, store, output).rows
    plan = get_physical_plan(sheets_df)
    assert "Aggregate" not in plan and "Exchange hashpartitioning" not in plan
    expected_positions = [(0, sheet_row) for sheet_row in range(1, 8)] + [(1, 1)]
    assert to_multiset(sheets_df.select("pharmacy_id", "sheet_row")) == to_multiset(
        expected_positions
    )


def make_claim_rows(file_id, line_texts, received_month, first_line=1):
    received_at = datetime(2018, received_month, 28)
    numbered_lines = enumerate(line_texts, first_line)
    return [
        (file_id, line_no, 1, "tokyo", received_at, text)
        for line_no, text in numbered_lines
    ]


def test_refresh_ingests_late_and_resubmitted_receipts_across_restarts(
    spark, output, monkeypatch
):
    split_receipt = make_visit_lines("cut", "4300402")
    lines = make_claim_rows(
        1,
        make_visit_lines("kept", "4300301")
        + make_visit_lines("again")
        + make_visit_lines("void")
        + split_receipt[:2],
        4,
    )
    lines += make_claim_rows(1, split_receipt[2:], 5, first_line=15) + make_claim_rows(
        2, make_visit_lines("again", amount=2), 5
    )

    def refresh():
        return run_refresh(
            spark, make_df(spark, lines, "claim_lines"), *make_lookups(spark), output
        )

    def get_partitions():
        return ScheduleTable(spark, output).table.partitions

    fail_on_nth_call(monkeypatch, ScheduleTable, "apply", call=2)
    with pytest.raises(Stop):
        refresh()
    after_april_df = (
        ScheduleTable(spark, output).rows().select("person_name", "total_amount")
    )
    assert to_multiset(after_april_df) == to_multiset(
        [("kept", 7), ("again", 7), ("void", 7)]
    )
    march_partition = get_partitions()["2018-03"]
    assert refresh().report == {"applied_lines": {"2018-05": 6}}
    assert refresh().report == {"applied_lines": {}}

    lines += make_claim_rows(3, [receipt("void")], 5)
    assert to_multiset(
        refresh().rows.select("person_name", "total_amount")
    ) == to_multiset([("kept", 7), ("again", 14), ("cut", 7)])
    assert get_partitions()["2018-03"] == march_partition


def test_refresh_keeps_reassigned_rows_when_original_receipt_is_replaced(spark, output):
    lines = make_claim_rows(1, [receipt("first")], 4) + make_claim_rows(
        1, make_visit_lines("")[1:], 4, first_line=3
    )
    lines += make_claim_rows(1, [receipt("late")], 5, first_line=2) + make_claim_rows(
        2, [receipt("first")], 6
    )
    result = run_refresh(
        spark, make_df(spark, lines, "claim_lines"), *make_lookups(spark), output
    )
    assert to_multiset(result.rows.select("person_name")) == to_multiset([("late",)])


def test_refresh_handles_month_split_into_arbitrary_batches(spark, output):
    lines = make_claim_rows(
        1, make_visit_lines("A") + make_visit_lines("B") + make_visit_lines("C"), 5
    )
    for batch in (lines[:6], lines[6:11], lines[10:], lines[:4]):
        result = run_refresh(
            spark, make_df(spark, batch, "claim_lines"), *make_lookups(spark), output
        )
    assert to_multiset(result.rows.select("person_name", "iy_line")) == to_multiset(
        zip("ABC", [4, 8, 12])
    )
    assert [arrival.line_count for arrival in ScheduleTable(spark, output).applied] == [
        6,
        5,
        1,
    ]


def test_incremental_refresh_of_out_of_order_lines_matches_full_load(
    spark, odd_dir, output
):
    lines_df, *lookups = tables(spark, odd_dir, *SCHEDULE_INPUTS)
    for batch_id in range(3):
        batch_df = lines_df.filter(f"pmod(hash(file_id, line_no), 3) = {batch_id}")
        result = run_refresh(spark, batch_df, *lookups, output)
    assert to_multiset(result.rows) == to_multiset(
        fetch_definition_rows(odd_dir, "schedule_table_refresh")
    )


def test_refresh_reads_only_partitions_with_deleted_rows(spark, output, monkeypatch):
    lines = make_claim_rows(
        1,
        make_visit_lines("march", "4300301")
        + make_visit_lines("again")
        + make_visit_lines("april"),
        4,
    )
    schedule = ScheduleTable(spark, output)
    partitions_read = record_partition_reads(monkeypatch, "rows")
    for _ in range(2):
        schedule.take_in(make_df(spark, lines, "claim_lines"), *make_lookups(spark))
    assert partitions_read == []

    resubmitted_df = make_df(
        spark, make_claim_rows(2, make_visit_lines("again", amount=2), 5), "claim_lines"
    )
    schedule.take_in(resubmitted_df, *make_lookups(spark))
    assert set(partitions_read) == {"2018-04"}
    amounts_df = schedule.rows().select("person_name", "total_amount")
    assert to_multiset(amounts_df) == to_multiset(
        [("march", 7), ("again", 14), ("april", 7)]
    )


def make_monthly_resubmissions():
    """Build claim rows for one dispensing month, with one resubmission in each of the next three."""
    lines = make_claim_rows(
        1, make_visit_lines("kept") + make_visit_lines("A") + make_visit_lines("B"), 4
    )
    lines += make_claim_rows(2, make_visit_lines("A", amount=2), 5) + make_claim_rows(
        3, make_visit_lines("B", amount=2), 6
    )
    return lines + make_claim_rows(4, make_visit_lines("A", amount=3), 7)


def test_refresh_writes_each_row_once_across_partition_updates(spark, output):
    lines_df = make_df(spark, make_monthly_resubmissions(), "claim_lines")
    run_refresh(spark, lines_df, *make_lookups(spark), output)
    (folder,) = ScheduleTable(spark, output).table.data_folders()
    assert to_multiset(spark.read.parquet(folder).select("person_name")) == {
        ("kept",): 1,
        ("A",): 3,
        ("B",): 2,
    }


@pytest.mark.parametrize("last_months", [[7], [4, 7]])
def test_each_version_is_a_snapshot_as_of_its_batch(
    spark, output, monkeypatch, last_months
):
    snapshots = []
    original_apply = ScheduleTable.apply

    def apply_spy(schedule, *args):
        original_apply(schedule, *args)
        snapshots.append(
            to_multiset(schedule.rows().select("person_name", "total_amount"))
        )

    monkeypatch.setattr(ScheduleTable, "apply", apply_spy)
    lines_df = make_df(spark, make_monthly_resubmissions(), "claim_lines")
    for month in last_months:
        run_refresh(
            spark,
            lines_df.filter(f"month(received_at) <= {month}"),
            *make_lookups(spark),
            output,
        )
    expected_amounts = [(7, 7, 7), (7, 14, 7), (7, 14, 14), (7, 21, 14)]
    assert snapshots == [
        to_multiset(zip(["kept", "A", "B"], amounts)) for amounts in expected_amounts
    ]


def test_refresh_handles_empty_input_duplicates_and_nulls(spark, output):
    def refresh(lines):
        result = run_refresh(
            spark, make_df(spark, lines, "claim_lines"), *make_lookups(spark), output
        )
        return to_multiset(result.rows.select("file_id", "person_name"))

    assert refresh([]) == to_multiset([])
    texts = [None, *make_visit_lines(""), "", *make_visit_lines("again")]
    lines = make_claim_rows(1, texts, 4) + make_claim_rows(2, texts, 5)
    assert refresh(lines * 2) == to_multiset([(1, None), (2, None), (2, "again")])
