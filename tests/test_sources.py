"""Tests for raw file readers, versioned tables, job outputs and scratch space."""

from datetime import date
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from refillbook.plans.stock.outbound import run_snapshot
from refillbook.session import run_concurrently, session_options
from refillbook.sources import csv_records, files, inputs, stock_files, text_files
from refillbook.sources.runs import Run, get_latest_run_folder
from refillbook.sources.scratch import (
    new_scratch_path,
    get_checkpoint_folder,
    short_lived_scratch,
    stage,
)
from refillbook.sources.versioned import MissingTableError, VersionedTable
from tests.helpers import Stop, to_multiset, make_df, fail_on_nth_call, write_file
from tests.plain_python import decode_lines


def test_claim_files_preserve_line_order_across_splits(spark, tmp_path):
    # The first file has a deliberately undecodable byte in every line.
    long_file = b"".join(
        f"CO,{n},備考".encode("shift_jis") + b"\xff,x\r\n" for n in range(4000)
    )
    contents = {
        "a b/national": long_file + b"\x1a",
        "c+d/tokyo": b"\nRE,1\rx\r\nGO,1\r",
    }
    for folder, content in contents.items():
        write_file(tmp_path / folder / "CLAIMS.CYO", content)
    for ignored_path in ("x/tokyo/CLAIMS.CYO.bak", "y/draft/CLAIMS.CYO"):
        write_file(tmp_path / ignored_path, b"RE,9")
    write_file(tmp_path / "z/tokyo/CLAIMS.CYO", b"")

    with session_options(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        lines_df = inputs.claim_lines(spark, str(tmp_path))
    assert to_multiset(lines_df) == to_multiset(
        (file_id, folder.split("/")[1], line_no, text)
        for file_id, (folder, content) in enumerate(contents.items(), 1)
        for line_no, (text, _) in enumerate(decode_lines(content), 1)
    )


def test_line_numbers_are_sequential_when_splits_exceed_per_task_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(text_files, "SPLITS_PER_TASK", 3)
    contents = [
        [f"{file_index} {n:>99}" for n in range(file_index % 4 * 50)]
        for file_index in range(10)
    ]
    for file_index, lines in enumerate(contents):
        write_file(tmp_path / f"{file_index}.txt", "\n".join(lines))
    with session_options(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        numbered_df = inputs.dump_lines(spark, str(tmp_path))
    assert to_multiset(numbered_df) == to_multiset(
        enumerate((line for lines in contents for line in lines), 1)
    )


def test_lists_are_parsed_by_column_position_and_numbered_in_file_order(
    spark, tmp_path
):
    write_file(
        tmp_path / "2019-10.csv",
        'any,titles\r\n" 名〜 ",,"a,""b""\n2",m,d,1,,e,,c\r\nP2\r\n',
    )
    write_file(tmp_path / "2019-11.csv", "name\nP3,,,,,,,,,,beyond\n")
    assert to_multiset(inputs.read_longterm_lists(spark, str(tmp_path))) == to_multiset(
        [
            (1, 1, 0, " 名〜 ", None, 'a,"b"\n2', "m", "d", "1", None, "e", None, "c"),
            (1, 2, 0, "P2", *[None] * 9),
            (2, 1, 0, "P3", *[None] * 9),
        ]
    )
    single_list_df = inputs.read_single_list(spark, str(tmp_path)).select(
        "row_no", "person_name"
    )
    assert to_multiset(single_list_df) == to_multiset(
        [(1, " 名〜 "), (2, "P2"), (3, "P3")]
    )


def test_reads_drug_master_and_holiday_files(spark, tmp_path):
    fields = dict.fromkeys(range(35), "0") | {
        2: "7",
        4: "薬,A",
        9: "錠",
        11: "1.005",
        31: "123F",
    }
    line = ",".join(f'"{value}"' for value in fields.values())
    master_df = inputs.drug_master(
        spark, write_file(tmp_path / "master.csv", line + "\r\n")
    )
    assert to_multiset(master_df) == to_multiset(
        [("7", "薬,A", "123F", "錠", Decimal("1.01"))]
    )

    holidays_path = write_file(
        tmp_path / "holidays.csv", "2018-04-30\r\n\r\n2018/5/3\r\n"
    )
    assert to_multiset(inputs.holidays(spark, holidays_path)) == to_multiset(
        [(date(2018, 4, 30),), (date(2018, 5, 3),)]
    )
    with pytest.raises(SparkRuntimeException, match="unreadable holiday: 30 April"):
        inputs.holidays(spark, write_file(tmp_path / "bad.csv", "30 April\n")).collect()


def test_selects_latest_snapshot_per_pharmacy(spark, tmp_path, output):
    for name in (
        "7/出庫201901.csv",
        "7/出庫201902.csv",
        "7/在庫201903.csv",
        "8/出庫 [1].csv",
    ):
        write_file(
            tmp_path / "stock" / name, f"header\n1,2019/1/2,,,箱,,1.5,,,,,{name},,YJ\n"
        )
    result = run_snapshot(spark, str(tmp_path / "stock"), output)
    expected_files = [(7, "出庫201902.csv"), (8, "出庫 [1].csv")]
    assert to_multiset(
        spark.read.parquet(f"{result.folder}/chosen_files")
    ) == to_multiset(expected_files)
    assert to_multiset(result.rows) == to_multiset(
        (
            pharmacy_id,
            name,
            1,
            date(2019, 1, 2),
            "箱",
            Decimal("1.5"),
            f"{pharmacy_id}/{name}",
            "YJ",
        )
        for pharmacy_id, name in expected_files
    )


@pytest.mark.parametrize(("slots", "files_read"), [(stock_files.PATH_SLOTS, 3), (1, 9)])
def test_older_snapshots_are_excluded_and_scanned_only_when_path_slots_are_exhausted(
    spark, tmp_path, monkeypatch, slots, files_read
):
    for pharmacy_id in (1, 2, 3):
        for day in range(pharmacy_id, pharmacy_id + 3):
            write_file(tmp_path / f"{pharmacy_id}/出庫 +%{day}.csv", f"header\n{day}\n")
    scanned_file_counts = []
    original_csv_records = csv_records.csv_records

    def csv_records_spy(raw_df):
        scanned_file_counts.append(raw_df.filter("raw = 'header'").count())
        return original_csv_records(raw_df)

    monkeypatch.setattr(csv_records, "csv_records", csv_records_spy)
    monkeypatch.setattr(stock_files, "PATH_SLOTS", slots)
    if files_read == 3:
        # Deliberately corrupt: opening this older file would fail the scan.
        write_file(tmp_path / "1/出庫 +%0.csv.gz", b"not gzip")
    outbound_df = inputs.outbound_rows(spark, str(tmp_path)).select(
        "pharmacy_id", "row_no", "c00"
    )
    assert to_multiset(outbound_df) == to_multiset(
        [(1, 1, "3"), (2, 1, "4"), (3, 1, "5")]
    )
    assert scanned_file_counts == [files_read]


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda: VersionedTable(spark, str(tmp_path / "table"), F.col("key"))


def make_key_value_df(spark, *rows):
    return make_df(spark, rows, "key string, value int")


def test_write_does_not_affect_other_partitions_or_existing_readers(spark, open_table):
    table = open_table()
    table.write(make_key_value_df(spark, ("a", 1), ("b", 1), ("c", 1)), step=1)
    snapshot_df = table.read()
    unchanged_partition = table.partitions["c"]
    table.write(make_key_value_df(spark, ("a", 2), ("b", 2)), replacing=["a"])

    assert to_multiset(snapshot_df) == to_multiset([("a", 1), ("b", 1), ("c", 1)])
    assert to_multiset(open_table().read()) == to_multiset(
        [("a", 2), ("b", 1), ("b", 2), ("c", 1)]
    )
    assert (open_table().partitions["c"], open_table().notes) == (
        unchanged_partition,
        {"step": 1},
    )


def test_interrupted_or_conflicting_write_leaves_table_unchanged(
    spark, open_table, monkeypatch
):
    stale_table = open_table()
    open_table().write(make_key_value_df(spark, ("a", 1)))
    with pytest.raises(FileExistsError):
        stale_table.write(make_key_value_df(spark, ("a", 2)))
    fail_on_nth_call(monkeypatch, files, "move")
    with pytest.raises(Stop):
        open_table().write(make_key_value_df(spark, ("a", 3)), replacing=["a"])
    assert to_multiset(open_table().read()) == to_multiset([("a", 1)])


def test_drop_deletes_only_files_written_by_same_instance(spark, open_table, tmp_path):
    open_table().write(make_key_value_df(spark, ("old", 1)))
    unrelated_file = Path(write_file(tmp_path / "table" / "notes.txt", "keep"))
    table = open_table()
    table.write(make_key_value_df(spark, ("new", 1)))
    table.drop()

    assert [path.name for path in (tmp_path / "table").glob("*/part=*")] == ["part=old"]
    assert unrelated_file.exists()
    with pytest.raises(MissingTableError, match="dropped"):
        open_table().read()


def test_latest_run_folder_ignores_unfinished_runs(spark, output):
    df = make_key_value_df(spark, ("a", 1))
    with pytest.raises(FileNotFoundError):
        get_latest_run_folder(spark, output)
    first_run = Run(spark, output).finish(df)
    Run(spark, output).write("rows", df)
    assert get_latest_run_folder(spark, output) == first_run.folder
    third_run = Run(spark, output).finish(df)
    assert (
        get_latest_run_folder(spark, output)
        == third_run.folder
        == f"{output}/run-000003"
    )


def test_scratch_space_uses_checkpoint_dir_and_requires_it_on_cluster(spark):
    assert new_scratch_path(spark).startswith(spark.conf.get("spark.checkpoint.dir"))
    yarn_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=yarn_context))


def test_short_lived_scratch_deletes_only_tables_staged_in_scope(spark):
    outer_df = stage(spark.range(3))
    with short_lived_scratch(spark):
        (scoped_df,) = run_concurrently(spark, lambda: stage(spark.range(3)))
    assert outer_df.count() == 3
    assert not any(files.exists(spark, path) for path in scoped_df.inputFiles())


def test_session_option_stays_set_until_last_overlapping_context_exits(spark):
    first_context, second_context = (
        session_options(spark, {"made.up.option": "on"}) for _ in range(2)
    )
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert spark.conf.get("made.up.option") == "on"
    assert spark.conf.get("made.up.option", None) is None
