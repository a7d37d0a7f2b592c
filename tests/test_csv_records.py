"""Test that CSV files with multiline fields parse identically regardless of input splits."""

import csv
import io
import random
from itertools import count, islice

import pytest
from pyspark.sql import functions as F

from refillbook.plans.stock.column_types import run_column_types
from refillbook.session import session_options
from refillbook.sources.csv_records import read_shift_jis_csv
from refillbook.sources.text_files import scan_byte_lines
from tests.helpers import to_multiset, write_file

FIELDS = ("a", "b", "c")
# In Shift-JIS, the second byte of ソ and 表 is the same as an ASCII backslash.
CSV_FRAGMENTS = [
    "ソ",
    "表",
    "x",
    " ",
    ",",
    '"',
    '""',
    "\n",
    "\n\n",
    "\r\n",
    '",\n"',
    "\\",
    "#",
]


@pytest.fixture(autouse=True)
def tiny_splits(spark):
    with session_options(spark, {"spark.sql.files.maxPartitionBytes": "600"}):
        yield


def parse_csv_sequentially(text):
    _, *rows = filter(None, csv.reader(io.StringIO(text, newline="")))
    return [tuple(field or None for field in [*row, "", ""][:3]) for row in rows]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_parallel_read_matches_sequential_read(spark, tmp_path, line_end):
    rng = random.Random(line_end)
    buffer = io.StringIO()
    fields = ("".join(rng.choices(CSV_FRAGMENTS, k=rng.randrange(5))) for _ in count())
    rows = [list(islice(fields, len(FIELDS))) for _ in range(700)]
    rows[0][1] = "a title\nof two lines"
    rows[300][0] = "a note that fills whole splits\n" * 90
    rows[400][2] = '"",""\n' * 200
    csv.writer(buffer, lineterminator=line_end).writerows(rows)
    path = write_file(tmp_path / "list.csv", buffer.getvalue(), "cp932")

    partition_count = (
        scan_byte_lines(spark, path).select(F.spark_partition_id()).distinct().count()
    )
    actual_df = read_shift_jis_csv(spark, path, FIELDS).select("line_no", *FIELDS)

    assert partition_count > 20
    expected = enumerate(parse_csv_sequentially(buffer.getvalue()), 1)
    assert to_multiset(actual_df) == to_multiset(
        (line_no, *row) for line_no, row in expected
    )


def test_unbalanced_quotes_and_blank_lines_do_not_shift_rows_across_files(
    spark, tmp_path
):
    file_contents = [
        "\n" * 700 + "titles\n" + '5" tape,x\n\nplain\n"two\n\nlines",3"\n' * 60,
        "only titles\n",
        'titles\r\n\r\n1,2,3,4\r\nlast,"cut off\r\nin quotes',
    ]
    for index, text in enumerate(file_contents):
        write_file(tmp_path / f"{index}.csv", text)
    expected_rows = [
        (file_id, line_no, *row)
        for file_id, text in enumerate(file_contents, 1)
        for line_no, row in enumerate(parse_csv_sequentially(text), 1)
    ]
    actual_df = read_shift_jis_csv(spark, str(tmp_path), FIELDS)
    assert to_multiset(
        actual_df.select("position", "file_id", "line_no", *FIELDS)
    ) == to_multiset((position, *row) for position, row in enumerate(expected_rows, 1))


@pytest.mark.parametrize("encoding", ["UTF-8", "UTF-16"])
def test_column_types_are_inferred_across_splits(spark, tmp_path, encoding):
    text = "数,note\n" + '1,"2\n3,x"\n' * 400 + "1.5,\n"
    types_df = run_column_types(
        spark, write_file(tmp_path / "a.csv", text, encoding), encoding
    ).rows
    assert to_multiset(types_df.drop("_file")) == to_multiset(
        [("数", "decimal", 401, 0), ("note", "text", 400, 1)]
    )
