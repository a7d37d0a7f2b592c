"""Check queries that SQL can't express against brute-force Python reference implementations."""

import ast
import json
import re
import unicodedata
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from refillbook.plans.schedule.rows import SCHEDULE_VALUES
from refillbook.sources.store import JSON_NAMES
from refillbook.sql_definitions import build_definition_sql
from tests.helpers import (
    make_arrow_table,
    to_multiset,
    fetch_definition_rows,
    connect_duckdb,
    fetch_sql_rows,
)
from tests.plain_python import (
    components,
    decode_lines,
    edit_distance,
    split_fields,
    untagged,
)


def checks_query(query_name):
    """Parametrize a test so that the ``rows`` fixture returns the named query's result."""
    return pytest.mark.parametrize("name", [query_name])


def normal(name):
    return unicodedata.normalize("NFKC", name).replace(" ", "")


@checks_query("claim_files_decode")
def test_decoded_lines_match_reference(rows, data_dir):
    expected = [
        (
            upload_id,
            line_no,
            text,
            split_fields(text)[0] or None,
            len(split_fields(text)),
            dropped_bytes,
        )
        for upload_id, _, content in fetch_sql_rows(data_dir, "FROM claim_uploads")
        for line_no, (text, dropped_bytes) in enumerate(decode_lines(content), 1)
    ]
    assert any(dropped_bytes for *_, dropped_bytes in expected)
    assert to_multiset(rows) == to_multiset(expected)


def run_definition_on_uploads(data_dir, definition_name, columns="*"):
    """Run a SQL definition with the decoded claim uploads as its ``claim_lines`` input."""
    lines = [
        {"file_id": upload_id, "line_no": line_no, "payer": match[1], "line_text": text}
        for upload_id, path, content in fetch_sql_rows(data_dir, "FROM claim_uploads")
        if (match := re.fullmatch(r".*/(tokyo|national)/CLAIMS\.CYO", path))
        for line_no, (text, _) in enumerate(decode_lines(content), 1)
    ]
    connection = connect_duckdb(data_dir)
    connection.from_arrow(make_arrow_table(lines, "claim_lines")).create_view(
        "claim_lines"
    )
    return connection.sql(
        f"SELECT {columns} FROM ({build_definition_sql(definition_name)})"
    ).fetchall()


@checks_query("claim_files_to_schedule")
def test_upload_schedule_matches_sql_definition(rows, data_dir):
    columns = ", ".join(["file_id", *list(rows[0].asDict())[1:]])
    assert to_multiset(rows) == to_multiset(
        run_definition_on_uploads(data_dir, "schedule_rows", columns)
    )


@checks_query("stream_claim_inbox")
def test_inbox_schedules_only_complete_non_duplicate_files(rows, data_dir):
    due_dates_by_upload = defaultdict(list)
    seen = set()
    expected = []
    for upload_id, next_date in run_definition_on_uploads(
        data_dir, "schedule_rows", "file_id, next_date"
    ):
        due_dates_by_upload[upload_id].append(next_date)
    for upload_id, path, content in fetch_sql_rows(
        data_dir, "FROM claim_uploads ORDER BY upload_id"
    ):
        payer = (
            match := re.fullmatch(r".*/(tokyo|national)/CLAIMS\.CYO", path)
        ) and match[1]
        records = [[*split_fields(text), ""] for text, _ in decode_lines(content)]
        declared_count = ["", *[fields[1] for fields in records if fields[0] == "GO"]][
            -1
        ]
        receipt_count = sum(fields[0] == "RE" for fields in records)
        rejection_flags = {
            "ignored": payer is None,
            "empty": not records,
            "incomplete": not re.fullmatch("[0-9]{1,9}", declared_count)
            or int(declared_count) != receipt_count,
            "repeat": (payer, content) in seen,
        }
        status = next(filter(rejection_flags.get, rejection_flags), "accepted")
        seen.add((payer, content))
        due_dates = due_dates_by_upload[upload_id] if status == "accepted" else []
        date_range = min(due_dates, default=None), max(due_dates, default=None)
        expected.append((upload_id, payer, status, len(due_dates), *date_range))
    assert {"accepted", "incomplete", "repeat"} <= {row[2] for row in expected}
    assert to_multiset(rows) == to_multiset(expected)


@checks_query("stream_claim_rewrites")
def test_upload_replaces_rows_of_previous_file_version(rows, data_dir):
    schedules = defaultdict(Counter)
    current_files = {}
    expected = []
    columns = ", ".join(["file_id", *SCHEDULE_VALUES])
    for upload_id, *values in run_definition_on_uploads(
        data_dir, "schedule_rows", columns
    ):
        schedules[upload_id][tuple(values)] += 1
    for upload_id, path, content in fetch_sql_rows(
        data_dir, "FROM claim_uploads ORDER BY upload_id"
    ):
        if match := re.fullmatch(
            r"inbox/([^/]+)/[^/]+/(tokyo|national)/CLAIMS\.CYO", path
        ):
            version, old_content, old_rows = current_files.get(
                match.groups(), (0, None, Counter())
            )
            change_flags = {"empty": not content, "created": not version}
            change_flags |= {"unchanged": content == old_content, "rewritten": True}
            new_rows = schedules[upload_id]
            change_type = next(filter(change_flags.get, change_flags))
            counts = (
                new_rows.total(),
                (new_rows - old_rows).total(),
                (old_rows - new_rows).total(),
            )
            expected.append(
                (upload_id, *match.groups(), version + 1, change_type, *counts)
            )
            current_files[match.groups()] = version + 1, content, new_rows
    assert {"created", "rewritten"} <= {row[4] for row in expected}
    assert to_multiset(rows) == to_multiset(expected)


@checks_query("list_csv_import")
def test_lists_round_trip_through_csv(rows, data_dir):
    def is_encodable(row):
        text = "".join(field or "" for field in row[4:])
        return text.encode("shift_jisx0213", "replace").decode("shift_jisx0213") == text

    encodable_rows = [
        (*row[:4], *[field or None for field in row[4:]])
        for row in filter(is_encodable, fetch_sql_rows(data_dir, "FROM longterm_list"))
    ]
    connection = connect_duckdb(data_dir)
    connection.from_arrow(
        make_arrow_table(encodable_rows, "longterm_list")
    ).create_view("longterm_list")
    expected = connection.sql(f"""
        SELECT list_id, row_no, person_name, coalesce(mark, ''), hospital, medicine, next_day,
               amount, coalesce(mark2, ''), exp_day, coalesce(standard, ''), cz_day
        FROM ({build_definition_sql("typed_list")})""")
    assert to_multiset(rows) == to_multiset(expected.fetchall())


def read_dump_objects(data_dir):
    """Parse dump lines as Python literals and yield ``(line_no, dict)`` for each valid object."""
    literals = {"null": "None", "true": "True", "false": "False"}
    for line_no, text in fetch_sql_rows(data_dir, "FROM dump_lines ORDER BY line_no"):
        source = re.sub(
            r"(?<=: )(null|true|false)\b", lambda match: literals[match[0]], text or ""
        )
        try:
            value = ast.literal_eval(source)
        except (SyntaxError, ValueError):
            continue
        if isinstance(value, dict):
            yield line_no, value


@checks_query("dump_documents_load")
def test_documents_match_untagged_dump_objects(rows, data_dir):
    def get_typed_value(value, path, expected_type):
        for key in path.split("."):
            value = value.get(key) if isinstance(value, dict) else None
        is_exact = not isinstance(value, Decimal) or value == round(value, 5)
        return value if isinstance(value, expected_type) and is_exact else None

    def parse_exact_json(text):
        return json.loads(text, parse_float=Decimal, parse_int=Decimal)

    path_types = {
        "name": str,
        "total_amount": Decimal,
        "contact.note": str,
        "contact.calls": Decimal,
    }
    expected = []
    for line_no, value in read_dump_objects(data_dir):
        document = untagged({"M": parse_exact_json(json.dumps(value))})
        path_values = [
            get_typed_value(document, *path_spec) for path_spec in path_types.items()
        ]
        expected.append((line_no, document, len(document), *path_values))
    assert [
        (line_no, parse_exact_json(text), *rest)
        for line_no, text, *rest in sorted(rows)
    ] == expected


@checks_query("dump_import_flat")
def test_flattened_dump_matches_reference(rows, data_dir):
    def flatten(value, path):
        if isinstance(value, dict):
            return [
                leaf
                for key, child in value.items()
                for leaf in flatten(child, [*path, key])
            ]
        is_text = value is None or isinstance(value, str)
        serialized = json.dumps(value, ensure_ascii=False, separators=(",", ":"))
        return [(".".join(path), value if is_text else serialized)]

    expected = [
        (line_no, *leaf)
        for line_no, value in read_dump_objects(data_dir)
        for leaf in flatten(value, [])
    ]
    assert to_multiset(rows) == to_multiset(expected)


@checks_query("store_restore_from_dump")
def test_restore_inserts_only_missing_items(rows, data_dir):
    restored = {}
    for _, value in read_dump_objects(data_dir):
        fields = [value.get(name, {}).get("S") for name in JSON_NAMES.values()]
        amount = value.get("total_amount", {}).get("N", "")
        is_valid_amount = re.fullmatch(r"-?[0-9]{1,9}(\.[0-9]{1,5})?", amount)
        fields[5] = is_valid_amount and Decimal(amount).quantize(
            Decimal("0.01"), ROUND_HALF_UP
        )
        if isinstance(fields[0], str) and isinstance(fields[1], str):
            restored[tuple(fields[:2])] = (*fields, "dump")
    restored |= {
        row[:2]: (*row, "store")
        for row in fetch_sql_rows(data_dir, "FROM schedule_store")
    }
    assert any(row[-1] == "dump" for row in restored.values())
    assert to_multiset(rows) == to_multiset(restored.values())


@checks_query("store_export_json")
def test_store_items_round_trip_through_json(rows, data_dir):
    parsed = []
    for row in rows:
        item = json.loads(row.item_json, parse_float=Decimal)
        amount = item.get("total_amount")
        assert None not in item.values()
        assert row.amount_json == (
            None if amount is None else f"{Decimal(amount).normalize():f}"
        )
        assert amount is None or str(amount) == row.amount_json
        parsed.append([item.get(name) for name in JSON_NAMES.values()])
    assert to_multiset(parsed) == to_multiset(
        fetch_sql_rows(data_dir, "FROM schedule_store")
    )


@checks_query("person_name_variants")
def test_name_variants_match_reference(rows, data_dir):
    name_rows = fetch_definition_rows(data_dir, "receipts", "person_name")
    name_rows += fetch_sql_rows(data_dir, "SELECT person_name FROM schedule_store")
    name_counts = Counter(name for (name,) in name_rows if name is not None)
    variants = defaultdict(list)
    for name in sorted(name_counts, key=lambda name: (-name_counts[name], name)):
        variants[normal(name)].append(name)
    expected = [
        (name, normalized_name, name_counts[name], len(names), names[0])
        for normalized_name, names in variants.items()
        for name in names
        if len(names) > 1
    ]
    assert expected
    assert to_multiset(rows) == to_multiset(expected)


@checks_query("list_missing_patients")
def test_finds_active_patients_missing_from_latest_list(rows, data_dir):
    active_sql = f"""
        SELECT pharmacy_id, person_name, count(DISTINCT cz_date) AS n, max(cz_date) AS last_day,
               max(cz_date + days) AS runs_out
        FROM ({build_definition_sql("valid_events")}) WHERE is_daily AND days >= 28 AND person_name NOTNULL
        GROUP BY pharmacy_id, person_name
        QUALIFY n >= 2 AND runs_out + 14 >= max(last_day) OVER ()"""
    latest_lists_sql = """SELECT pharmacy_id, coalesce(person_name, '?') FROM longterm_list
                QUALIFY list_id = max(list_id) OVER (PARTITION BY pharmacy_id)"""
    listed_keys = {
        (pharmacy_id, normal(name))
        for pharmacy_id, name in fetch_sql_rows(data_dir, latest_lists_sql)
    }
    expected = [
        row
        for row in fetch_sql_rows(data_dir, active_sql)
        if (row[0], normal(row[1])) not in listed_keys
    ]
    assert expected
    assert to_multiset(rows) == to_multiset(expected)


@checks_query("medicine_name_repair")
def test_medicine_suggestions_match_reference(rows, data_dir):
    drugs = [
        row[:2]
        for row in fetch_sql_rows(data_dir, "FROM drug_master WHERE drug_name NOTNULL")
    ]
    unmatched_sql = """SELECT medicine, count(*) FROM longterm_list
                 ANTI JOIN drug_master ON medicine = drug_name
                 WHERE medicine NOTNULL GROUP BY ALL"""
    expected = []
    for medicine, row_count in fetch_sql_rows(data_dir, unmatched_sql):
        normalized_name = normal(medicine)
        candidates = [
            drug
            for drug in drugs
            if len(set(normalized_name) - set(normal(drug[1]))) <= 2
        ]
        ranked = sorted(
            (edit_distance(normalized_name, normal(drug[1])), *drug)
            for drug in candidates
        )
        distance, code, name = (
            ranked[0] if ranked and ranked[0][0] <= 2 else (None, None, None)
        )
        expected.append((medicine, row_count, code, name, distance))
    assert to_multiset(rows) == to_multiset(expected)


@checks_query("patient_identity_clusters")
def test_identity_clusters_match_connected_components(rows, data_dir):
    receipts = fetch_definition_rows(
        data_dir, "receipts", "file_id, re_line, person_name, birth"
    )
    columns = "file_id, line_no, re_line, record_type, f[4]"
    records = fetch_definition_rows(data_dir, "claim_records", columns)
    member_numbers = {}
    for file_id, _, re_line, record_type, member_no in sorted(
        records, key=lambda row: row[:2]
    ):
        if record_type == "HO":
            member_numbers.setdefault((file_id, re_line), member_no)
    names_by_receipt = {row[:2]: row[2] for row in receipts}
    edges = [(key, key) for key in names_by_receipt]
    edges += [(row[:2], ("person", *row[2:])) for row in receipts if None not in row]
    edges += [
        (key, ("member", member_numbers[key]))
        for key in names_by_receipt
        if member_numbers.get(key)
    ]

    expected = []
    for component in components(edges):
        receipt_keys = sorted(component & names_by_receipt.keys())
        name_count = len({names_by_receipt[key] for key in receipt_keys} - {None})
        expected += [
            (*key, *receipt_keys[0], len(receipt_keys), name_count)
            for key in receipt_keys
        ]
    assert to_multiset(rows) == to_multiset(expected)


@checks_query("approx_patients_per_drug")
def test_approx_patient_counts_are_within_tolerance(rows, data_dir):
    exact = {
        row[:2]: row[2:]
        for row in fetch_definition_rows(data_dir, "exact_patients_per_drug")
    }
    estimated = {row[:2]: row[2:] for row in rows}
    assert estimated.keys() == exact.keys()
    for key, (dispensing_count, *patient_counts) in exact.items():
        assert estimated[key][0] == dispensing_count
        for estimate, exact_count in zip(
            estimated[key][1:], patient_counts, strict=True
        ):
            assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


@checks_query("approx_refill_gap_quantiles")
def test_approx_gap_quantiles_are_within_rank_tolerance(rows, data_dir):
    gaps = defaultdict(list)
    for supply_days, gap in fetch_definition_rows(
        data_dir, "visits", "supply_days, return_date - cz_date"
    ):
        if gap is not None:
            gaps[supply_days].append(gap)
    assert {row.supply_days: row.gaps for row in rows} == {
        k: len(v) for k, v in gaps.items()
    }
    for row in rows:
        sorted_gaps = sorted(gaps[row.supply_days])
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [rank for rank, gap in enumerate(sorted_gaps, 1) if gap == value]
            assert any(
                abs(rank - quantile * row.gaps) <= 0.01 * row.gaps + 1 for rank in ranks
            )
