"""Tests for the file landing and profiling jobs and their output tables."""

from datetime import date

import pytest

from refillbook.plans.claims.landing import run_segment
from refillbook.plans.claims.profiles import run_field_values
from refillbook.plans.master.editions import run_master_load, run_master_update
from refillbook.plans.master.history import run_master_history
from refillbook.plans.stock.column_types import run_column_types
from refillbook.sources.tables import tables
from tests.helpers import (
    CLAIM_FILE,
    SCHEDULE_CSV,
    to_multiset,
    make_claims_df,
    make_df,
    write_file,
)


def test_joining_record_tables_reconstructs_dispensings(spark, output):
    output_dir = run_segment(spark, make_claims_df(spark, CLAIM_FILE), output).folder
    receipts_df, prescriptions_df, events_df, drug_lines_df = (
        spark.read.parquet(f"{output_dir}/{name}").drop("line_no", "record_type")
        for name in ("receipts", "prescriptions", "events", "drug_lines")
    )
    join_keys = ["file_id", "receipt_seq", "prescription_seq"]
    joined_df = (
        prescriptions_df.join(events_df, join_keys)
        .join(drug_lines_df, join_keys)
        .join(receipts_df, join_keys[:2])
    )
    assert to_multiset(
        joined_df.selectExpr("person_name", "string(cz_date)")
    ) == to_multiset((row[0], row[9]) for row in SCHEDULE_CSV)


def test_master_load_accounts_for_every_line(spark, small_dir, output):
    (updates_df,) = tables(spark, small_dir, "master_lines")
    result = run_master_load(spark, updates_df, output)
    listings = result.rows.collect()
    assert result.report == {
        "drugs": sum(row.edition_ok for row in listings),
        "repeated_codes": sum(row.listings > 1 for row in listings),
        "rejected_lines": updates_df.count() - sum(row.listings for row in listings),
    }


def test_master_update_is_idempotent(spark, odd_dir, output):
    master_df, updates_df = tables(spark, odd_dir, "drug_master", "master_lines")
    first_run = run_master_update(spark, master_df, updates_df, output)
    second_run = run_master_update(
        spark, f"{first_run.folder}/drug_master", updates_df, output
    )
    assert to_multiset(second_run.rows) == to_multiset(first_run.rows)
    reasons_df = (
        spark.read.parquet(f"{first_run.folder}/rejected_lines")
        .select("reason")
        .distinct()
    )
    assert to_multiset(reasons_df) == to_multiset([("bad_change",), ("bad_code",)])


def write_update_file(path, *changes):
    return write_file(
        path, "".join(f'"{c[0]}","Y","{c[1]}","0","{c[2:]}"\r\n' for c in changes)
    )


def test_master_load_validates_incoming_files(spark, tmp_path, output):
    write_update_file(tmp_path / "in/y20190401.csv", "31薬", "32錠")
    write_update_file(tmp_path / "in/2019-05-01.csv", "51甲", "51乙")
    listings_df = run_master_load(spark, str(tmp_path / "in"), output).rows.drop(
        "yj_code"
    )
    april, may = date(2019, 4, 1), date(2019, 5, 1)
    assert to_multiset(listings_df) == to_multiset(
        [
            (april, "1", "薬", 1, True),
            (april, "2", "錠", 1, True),
            (may, "1", "乙", 2, False),
        ]
    )
    with pytest.raises(ValueError, match="latest.csv"):
        run_master_load(
            spark, write_update_file(tmp_path / "20190601/latest.csv", "31薬"), output
        )


def test_master_history_handles_out_of_order_and_duplicate_editions(
    spark, tmp_path, output
):
    master_df = make_df(spark, [("1", "旧")], "drug_master")
    for delivery in ("first", "second"):
        write_update_file(tmp_path / delivery / "20190601.csv", "31新")
    write_update_file(tmp_path / "first/20190301.csv", "51新")
    write_update_file(tmp_path / "second/20190201.csv", "51旧", "92無")
    write_update_file(tmp_path / "second/20190401.csv", "51誤", "32甲", "32乙")
    write_update_file(tmp_path / "second/20190501.csv", "91新")

    run_master_history(spark, master_df, str(tmp_path / "first"), output)
    result = run_master_history(spark, master_df, str(tmp_path / "second"), output)

    assert to_multiset(
        result.rows.select("version_no", "drug_name", "valid_from", "valid_to")
    ) == to_multiset(
        [
            (1, "旧", None, date(2019, 2, 28)),
            (2, "新", date(2019, 3, 1), date(2019, 4, 30)),
            (3, "新", date(2019, 6, 1), None),
        ]
    )
    rejected_editions = spark.read.parquet(
        f"{result.folder}/refused_editions"
    ).collect()
    assert rejected_editions == [(date(2019, 4, 1), ["2"])]


def test_ragged_csv_loads_as_wide_table(spark, tmp_path, output):
    ragged_path = write_file(tmp_path / "ragged.csv", "a\nb,薬,beyond\nc,2\nd,薬\n")
    result = run_field_values(spark, ragged_path, output, width=2, position=1)
    assert to_multiset(result.rows) == to_multiset([("2", 1, 1), ("薬", 2, 2)])
    wide_df = spark.read.parquet(f"{result.folder}/wide_lines").select(
        "line_no", "c00", "c01"
    )
    assert to_multiset(wide_df) == to_multiset(
        [(1, "a", None), (2, "b", "薬"), (3, "c", "2"), (4, "d", "薬")]
    )


def test_column_types_are_inferred_with_arbitrary_headers(spark, tmp_path):
    prices_path = write_file(
        tmp_path / "prices.csv", "日付,No.,note\n2019/4/1,1,\n2019-4-2,1.5,\n"
    )
    types_df = run_column_types(spark, prices_path, encoding="Shift_JIS").rows.drop(
        "_file"
    )
    expected = [
        ("日付", "date", 2, 0),
        ("No.", "decimal", 2, 0),
        ("note", "empty", 0, 2),
    ]
    assert to_multiset(types_df) == to_multiset(expected)
