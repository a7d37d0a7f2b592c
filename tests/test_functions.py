"""Tests for parsing and formatting fields, dates, numbers, Shift-JIS and JSON."""

import json
import random
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from refillbook.functions import dates, fields, numbers, shift_jis
from refillbook.functions.json_text import (
    indent_json,
    json_leaves,
    json_object,
    usual_json_leaves,
)
from refillbook.functions.keys import sequence_digest
from refillbook.functions.names import normal_name
from refillbook.sources.claim_files import decode_uploads
from refillbook.sources.shipping import ship_library
from refillbook.sources.tables import table
from tests.helpers import to_multiset, make_df
from tests.plain_python import decode_lines


def evaluate(spark, function, values, data_type="string"):
    df = make_df(spark, [(value,) for value in values], f"value {data_type}")
    return dict(df.select("value", function("value")).collect())


CASES = {
    dates.era_date: {
        "2150730": date(1926, 7, 30),
        "3640107": date(1989, 1, 7),
        "4300401": date(2018, 4, 1),
        "4310510": date(2019, 5, 10),
        "5020229": date(2020, 2, 29),
        **dict.fromkeys(
            ["5010229", "1400101", "6010101", "4309999", "430401", "4300401\n", None]
        ),
    },
    dates.slash_date: {
        "2019/9/3": date(2019, 9, 3),
        "2199/12/31": date(2199, 12, 31),
        **dict.fromkeys(
            ["2200/1/1", "2019-09-03", "2019/9/31", "2019/9", " 2019/9/3", ""]
        ),
    },
    dates.dash_date: {
        "1900-01-1": date(1900, 1, 1),
        "2019/9/3": None,
        "2019-9-3T00": None,
    },
    numbers.read_days: {
        "0": 0,
        "028": 28,
        "999": 999,
        "1000": None,
        "-7": None,
        "１４": None,
    },
    numbers.read_code: {
        "7": "7",
        "999999999": "999999999",
        "07": None,
        "1234567890": None,
    },
    numbers.read_amount: {
        "-0.00001": Decimal("-0.00001"),
        "999999999.99999": Decimal("999999999.99999"),
        **dict.fromkeys(["1.", ".5", "1e3", "+1", "1 ", "0.123456", "1234567890"]),
    },
    normal_name: {"ｶﾞｸ　Ａ b": "ガクAb", " ": "", None: None},
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_parsers_accept_only_exact_formats(spark, function):
    assert evaluate(spark, function, CASES[function]) == CASES[function]


def test_era_text_changes_on_the_first_day_of_each_era(spark):
    expected = {
        date(1912, 7, 29): None,
        date(1912, 7, 30): "2010730",
        date(1926, 12, 24): "2151224",
        date(1926, 12, 25): "3011225",
        date(1989, 1, 7): "3640107",
        date(1989, 1, 8): "4010108",
        date(2019, 4, 30): "4310430",
        date(2019, 5, 1): "5010501",
        date(2118, 1, 1): None,
    }
    assert evaluate(spark, dates.era_text, expected, "date") == expected


def test_era_text_round_trips(spark):
    days = [date(1912, 7, 30) + timedelta(offset) for offset in range(0, 75_000, 37)]
    actual = evaluate(
        spark, lambda day: dates.era_date(dates.era_text(day)), days, "date"
    )
    assert actual == {day: day for day in days}


@pytest.mark.parametrize(
    ("function", "texts"),
    [
        (
            numbers.two_decimal_text,
            ["0.13", "2.68", "-1.50", "0.00", "100.00", "0.00", "10.05"],
        ),
        (
            numbers.point_decimal_text,
            ["0.125", "2.675", "-1.5", "-0.004", "100.0", "0.0", "10.05"],
        ),
        (
            numbers.shortest_decimal_text,
            ["0.125", "2.675", "-1.5", "-0.004", "100", "0", "10.05"],
        ),
    ],
)
def test_amount_formatting(spark, function, texts):
    amounts = [
        Decimal(text)
        for text in ("0.125", "2.675", "-1.5", "-0.004", "100", "0", "10.05")
    ]
    assert evaluate(spark, function, amounts, "decimal(18,5)") == dict(
        zip(amounts, texts)
    )


def test_fields_are_unquoted_and_empty_fields_are_null(spark):
    long_note = 'x,""' * 20_000
    expected = {
        "a,b,c,d,e": ("a", "b", "c"),
        '"a,""b""",""," c "': ('a,"b"', None, " c "),
        '"""",5"x,""""""': ('"', '5"x', '""'),
        f'"RE","{long_note}",z': ("RE", long_note.replace('""', '"'), "z"),
        ",x": (None, "x", None),
        "": (None, None, None),
        None: (None, None, None),
    }
    lines_df = make_df(spark, [(line,) for line in expected], "line_text string")
    actual_df = fields.with_fields(lines_df, 0, 1, 2)
    assert to_multiset(actual_df) == to_multiset(
        (line, *values) for line, values in expected.items()
    )


def test_filters_on_fields_do_not_split_the_line_again(spark, small_dir):
    fields_df = fields.with_fields(table(spark, small_dir, "master_lines"), 0, 2)
    plan = (
        fields_df.filter("c00 = '3' AND c02 > '5'")
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert plan.count("regexp_extract_all") == 1


def test_record_type_must_match_entire_first_field(spark):
    matching = ["RE", "RE,", "RE,1", '"RE"', '"RE",1', "SH,1"]
    non_matching = ["re,1", "REX,1", " RE,1", '"RE,1"', '"RE""",1', ",RE", "", None]
    lines_df = make_df(
        spark, [(line,) for line in matching + non_matching], "line_text string"
    )
    assert to_multiset(
        lines_df.filter(fields.has_record_type("RE", "SH"))
    ) == to_multiset((line,) for line in matching)


def test_decoding_random_bytes_drops_only_undecodable_bytes(spark):
    # Generate deliberately corrupt files from bytes at the boundaries of the charset's ranges.
    boundary_bytes = (
        b"\n\r\x1a,A\\~\x7f\x80\x82\x87\x90\x9f\xa0\xa1\xdf\xe0\xf5\xfa\xfc\xfd\xff"
    )
    rng = random.Random(5)
    contents = [
        bytes(rng.choices(boundary_bytes, k=rng.randrange(30))) for _ in range(2000)
    ]
    contents.append(b"\x81\x60\x81\x7c" * 50_000 + b"\xff")
    contents += [
        b"\r\n" * 4096,
        b"A\n" * 2048 + b"B",
        bytes(rng.choices(boundary_bytes, k=200_000)),
    ]
    uploads_df = make_df(
        spark, list(enumerate(contents)), "upload_id long, file_bytes binary"
    )
    assert to_multiset(decode_uploads(uploads_df)) == to_multiset(
        (upload_id, line_no, *line)
        for upload_id, content in enumerate(contents)
        for line_no, line in enumerate(decode_lines(content), 1)
    )


def test_unencodable_characters_are_escaped_as_numeric_references(spark):
    expected = {
        "髙橋😀?": "&#39641;橋&#128512;?",
        "〜−①か゚": "〜−①か゚",
        "": "",
        None: None,
    }
    with shift_jis.shift_jis_enabled(spark):
        assert evaluate(spark, shift_jis.escape_unencodable, expected) == expected


def test_escaped_text_round_trips(spark):
    texts = [
        "髙橋😀",
        "&#39641;",
        "&#38;#38;",
        "&&#;&#1",
        "\ufeff—か゚\U0010ffff\n",
        "",
        None,
    ]
    with shift_jis.shift_jis_enabled(spark):
        escaped = evaluate(spark, shift_jis.escape_unencodable, texts)
    passthrough_cases = {text: text for text in ("&#65;", "&#55296;", "&#9999999;")}
    expected = {
        escaped_text: text for text, escaped_text in escaped.items()
    } | passthrough_cases
    assert (
        len(expected) == 10
        and evaluate(spark, shift_jis.unescape, expected) == expected
    )


def test_charset_options_are_restored_on_context_exit(spark):
    with shift_jis.shift_jis_enabled(spark):
        pass
    assert spark.conf.get("spark.sql.legacy.codingErrorAction") == "false"


def test_json_leaves(spark):
    expected = {
        """{'a': {"S": "O'x"}}""": [("a.S", "O'x")],
        """{'b': 'say "hi" \\'\\u3042'}""": [("b", 'say "hi" \'あ')],
        "{'n': 0.10000000000000000001, 'l': [1e400, 'x', {'k': true}], 'z': null, 'e': {}}": [
            ("n", "0.10000000000000000001"),
            ("l", '[1e400,"x",{"k":true}]'),
            ("z", None),
        ],
        " {'a.b': '1', 'a': {'b': '2'}} ": [("a.b", "2")],
        "{'a.b': '1', 'a': {'b': '2'}, 'a.b': '3'}": [("a.b", "3")],
        "{'n': {'S': 'x'}, 'n': {'N': '1'}}": [("n.N", "1")],
        "{'a.b': {'c': 'x'}, 'a': {'b.c': 'y'}}": [("a.b.c", "y")],
        "{}": [],
        **dict.fromkeys(
            ["{'a': 01}", "{'a': 1,}", "{'a': [1}}", "{'a': v}", "{}}", "{", "'{'"]
        ),
        **dict.fromkeys(
            ["{'a': 1} x", "{'a': 1}{}", "{'a': NaN}", "{'a': '\\ud800'}", "[{}]"]
        ),
        None: None,
    }
    ship_library(spark)
    actual = evaluate(spark, json_leaves, expected)
    fast_path = {
        line: leaves
        for line, leaves in evaluate(spark, usual_json_leaves, expected).items()
        if leaves
    }
    assert fast_path and fast_path.items() <= actual.items()
    assert {
        line: leaves and [leaf[:2] for leaf in leaves]
        for line, leaves in actual.items()
    } == expected


def test_fast_path_matches_general_parser_on_sample_dump(spark, medium_dir):
    ship_library(spark)
    parsed_cols = usual_json_leaves("line_text"), json_leaves("line_text")
    parsed_rows = table(spark, medium_dir, "dump_lines").select(*parsed_cols).collect()
    assert all(fast_path in (None, general) for fast_path, general in parsed_rows)
    assert sum(fast_path is not None for fast_path, _ in parsed_rows) > 0.8 * len(
        parsed_rows
    )


def test_json_object_omits_nulls_and_preserves_number_formatting(spark):
    values = [('a"\n', "1234567890123456.78"), (None, "1"), (None, None)]
    df = make_df(spark, values, "t string, n string")
    json_rows = df.select(json_object({"t": F.col("t")}, {"n": F.col("n")})).collect()
    assert [row[0] for row in json_rows[1:]] == ['{"n":1}', "{}"]
    assert json.loads(json_rows[0][0])["t"] == 'a"\n'
    assert (
        indent_json(json_rows[0][0])
        == '{\n    "t": "a\\"\\n",\n    "n": 1234567890123456.78\n}'
    )


def test_sequence_digest_is_order_sensitive_and_distinguishes_null_from_empty(spark):
    sequences = [
        ["a", "b"],
        ["a", "b"],
        ["b", "a"],
        ["a", None],
        ["a", ""],
        ["ab"],
        ["a", "a"],
    ]
    rows = [
        (key, *line) for key, texts in enumerate(sequences) for line in enumerate(texts)
    ]
    grouped = make_df(spark, rows, "key int, position int, text string").groupBy("key")
    digests = dict(grouped.agg(sequence_digest("position", "text")).collect())
    assert digests[0] == digests[1]
    assert len(set(map(tuple, digests.values()))) == len(sequences) - 1
