"""Tests for migrating the legacy list to sheets and reconciling the two. All names are fictional."""

import csv
import io
import random
from pathlib import Path

from refillbook.operators.bags import compare_multisets
from refillbook.plans.lists.legacy import run_migrate, run_reconcile
from refillbook.plans.store.load import run_load
from refillbook.session import session_options
from refillbook.sources.sheets import SHEET_HEADER
from refillbook.sources.store import create_working_copy
from tests.helpers import (
    to_multiset,
    make_df,
    make_list_row,
    read_csv_parts,
    receipt,
    write_file,
)


def make_legacy_row(name, cz_date="2018-4-2", note=""):
    return [
        name,
        "◎",
        "H1",
        "DrugA",
        "2018-05-01",
        "28",
        note,
        "2018-5-15",
        "",
        cz_date,
    ]


def test_migrates_legacy_list_to_loadable_sheets(spark, tmp_path, output):
    visits = [
        (1, "P1", "4300402"),
        (1, "P2", "4300402"),
        (2, "P2", "4300409"),
        (2, "P3", "none"),
    ]
    lines = [
        (file_id, line_no, pharmacy_id, "tokyo", None, text)
        for file_id, (pharmacy_id, name, day) in enumerate(visits * 2)
        for line_no, text in enumerate([receipt(name), "SH,1,1", f"CZ,1,,{day},1,7"])
    ]
    note = 'call, say "hello"\r\n' * 40
    rows = [
        make_legacy_row("P2", "2018-04-09", note),
        make_legacy_row("P2", "2018-04-16"),
        make_legacy_row("P4"),
    ]
    rows += [
        make_legacy_row("P3", "soon"),
        make_legacy_row("P2"),
        *[make_legacy_row("P1", note=str(n)) for n in range(50)],
    ]
    csv_buffer = io.StringIO()
    csv.writer(csv_buffer).writerows([SHEET_HEADER, *rows])
    legacy_path = write_file(tmp_path / "old.csv", csv_buffer.getvalue())

    with session_options(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        result = run_migrate(
            spark, legacy_path, make_df(spark, lines, "claim_lines"), output
        )

    sheets_dir = f"{result.folder}/sheets_csv"
    _, pharmacy_1_rows = read_csv_parts(f"{sheets_dir}/pharmacy_id=1")
    header, pharmacy_2_rows = read_csv_parts(f"{sheets_dir}/pharmacy_id=2")
    assert [row[6] for row in pharmacy_1_rows] == ["", *map(str, range(50))]
    assert header == list(SHEET_HEADER) and pharmacy_2_rows == [
        [
            "P2",
            "◎",
            "H1",
            "DrugA",
            "2018/05/01",
            "28",
            note,
            "2018/05/15",
            "",
            "2018/04/09",
        ],
        ["P3", "◎", "H1", "DrugA", "2018/05/01", "28", "", "2018/05/15", "", "soon"],
    ]
    unmigrated_df = spark.read.parquet(f"{result.folder}/unmoved_rows").select(
        "row_no", "outcome"
    )
    assert to_multiset(unmigrated_df) == to_multiset([(2, "ambiguous"), (3, "unknown")])
    assert Path(legacy_path).read_bytes() == csv_buffer.getvalue().encode(
        "shift_jisx0213"
    )
    store = create_working_copy(make_df(spark, [], "schedule_store"))
    report = run_load(spark, sheets_dir, store, output).report
    assert (report["rows_read"], report["rejected_rows"], report["item_count"]) == (
        53,
        1,
        3,
    )


def test_reconcile_compares_only_current_sheets_and_overlapping_dates(spark, output):
    legacy_dates = ["2018-04-02"] * 3 + ["2018-03-01", "2018-04-09", None]
    legacy_df = make_df(
        spark,
        [(n, *make_legacy_row("P1", d)) for n, d in enumerate(legacy_dates)],
        "legacy_list",
    )
    sheet_dates = ["2018/4/2", "2018/04/05", "2018/05/01", "unreadable"]
    rows = [
        make_list_row(2, n, cz_date=day, total_amount="27.995")
        for n, day in enumerate(sheet_dates)
    ]
    list_rows = [row | {"pharmacy_id": 1} for row in [*rows, make_list_row(1, 1)]]

    result = run_reconcile(
        spark, legacy_df, make_df(spark, list_rows, "longterm_list"), output
    )

    assert to_multiset(
        result.rows.selectExpr("day(cz_date)", "found_in", "copies")
    ) == to_multiset(
        [
            (2, "both", 1),
            (2, "legacy_only", 2),
            (5, "sheets_only", 1),
            (9, "legacy_only", 1),
        ]
        + [(None, "both", 1)]
    )
    assert result.report["rows_legacy_only"] == 3
    no_sheets_df = run_reconcile(
        spark, legacy_df, make_df(spark, [], "longterm_list"), output
    ).rows
    assert to_multiset(no_sheets_df.select("cz_date", "found_in")) == to_multiset(
        [(None, "legacy_only")]
    )


def test_compare_multisets_matches_intersect_all_and_except_all(spark):
    rng = random.Random(3)
    left, right = (
        make_df(
            spark,
            [rng.choices([None, 1, 1, 2, 3], k=2) for _ in range(60)],
            "a int, b int",
        )
        for _ in range(2)
    )
    counts = compare_multisets(left, right).collect()
    for column, expected_df in [
        ("both", left.intersectAll(right)),
        ("left_only", left.exceptAll(right)),
        ("right_only", right.exceptAll(left)),
    ]:
        assert (
            {(row.a, row.b): row[column] for row in counts if row[column]}
            == to_multiset(expected_df)
            != {}
        )
