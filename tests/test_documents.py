"""Tests for loading dump objects as typed, semi-structured documents."""

import json
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from refillbook.functions.documents import untagged_document, usual_untagged_document
from refillbook.plans.store.documents import (
    run_documents_load,
    run_path_read,
    with_path_columns,
)
from refillbook.sources.shipping import ship_library
from tests.helpers import to_multiset, make_df

TYPED_ITEM = {
    "name": {"S": "12"},
    "amount": {"N": "007.50"},
    "paid": {"BOOL": True},
    "gone": {"NULL": True},
    "contact": {
        "M": {"calls": {"L": [{"N": "1"}, {"N": "2"}]}, "on": {"S": "2019-04-01"}}
    },
    "a.b": {"S": "dotted"},
    "misfit": {"N": "1e3"},
}
LONG_NUMBER = "1." + "0" * 40 + "1"
INEXACT_DOCUMENTS = [
    f'{{"name":"x","long":{LONG_NUMBER},"huge":1e999}}',
    '{"name":"y","deep":' + "[" * 1500 + "]" * 1500 + "}",
]


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    plain_line = "{'amount': 1.5e1, 'n': {'S': 'x'}, 'n': {'N': '1'}}"
    lines = enumerate(
        [json.dumps(TYPED_ITEM), plain_line, *INEXACT_DOCUMENTS, "{'cut", "", "[]"]
    )
    output_dir = str(tmp_path_factory.mktemp("documents"))
    return (
        run_documents_load(spark, make_df(spark, lines, "dump_lines"), output_dir),
        output_dir,
    )


def test_schema_has_no_per_attribute_columns(spark, loaded):
    result, _ = loaded
    assert result.report == {"documents": 4, "inexact": 2, "malformed_lines": 2}
    assert dict(spark.read.parquet(f"{result.folder}/documents").dtypes) == {
        "line_no": "bigint",
        "document": "variant",
        "attribute_count": "int",
        "exact_json": "string",
    }


def test_path_value_is_null_unless_type_is_compatible(loaded):
    expected = {
        ("name", "string"): "12",
        ("name", "int"): None,
        ("Name", "string"): None,
        ("amount", "decimal(4,1)"): Decimal("7.5"),
        ("amount", "double"): 7.5,
        ("amount", "int"): None,
        ("amount", "string"): None,
        ("paid", "boolean"): True,
        ("paid", "int"): None,
        ("gone", "string"): None,
        ("contact", "string"): None,
        ("contact.calls", "array<int>"): [1, 2],
        ("contact.calls", "array<string>"): None,
        ("contact.calls[1]", "long"): 2,
        ("contact.on", "date"): date(2019, 4, 1),
        ("a.b", "string"): None,
        ('$["a.b"]', "string"): "dotted",
        ("misfit", "int"): None,
        ("misfit.N", "string"): "1e3",
    }
    paths = {f"value_{index}": path_spec for index, path_spec in enumerate(expected)}
    values = (
        with_path_columns(loaded[0].rows.filter("line_no = 0"), paths)
        .select(*paths)
        .first()
    )
    assert dict(zip(expected, values)) == expected


def test_reads_path_from_saved_documents(spark, loaded):
    result = run_path_read(spark, loaded[1], "amount", "decimal(18,5)")
    assert to_multiset(result.rows) == to_multiset(
        [(0, Decimal("7.5")), (1, 15), (2, None), (3, None)]
    )
    assert result.report == {"documents": 4, "with_value": 2}


def test_documents_exceeding_variant_limits_keep_exact_json_without_rounding(loaded):
    paths = {"name": ("name", "string"), "long": ("long", "decimal(18,5)")}
    actual_df = with_path_columns(loaded[0].rows.dropna(), paths).select(
        "exact_json", *paths
    )
    assert to_multiset(actual_df) == to_multiset(
        [(INEXACT_DOCUMENTS[0], "x", None), (INEXACT_DOCUMENTS[1], "y", None)]
    )


def test_native_parser_matches_python_parser_on_typical_lines(spark):
    ship_library(spark)
    values = ["", "O'Test", 'say "%s"', "-0.50", "00", "1e3", "0.00001"]
    lines = [
        repr({"k": {tag: value}})
        for tag in ("S", "N", "NULL", "M", "s")
        for value in values
    ]
    document_cols = [
        parser("line_text") for parser in (usual_untagged_document, untagged_document)
    ]
    json_cols = [
        F.to_json(col.withField("json", F.parse_json(col["json"])))
        for col in document_cols
    ]
    for native_json, python_json in (
        make_df(spark, enumerate(lines), "dump_lines").select(json_cols).collect()
    ):
        assert native_json == python_json is not None
