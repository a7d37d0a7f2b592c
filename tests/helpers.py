"""Helpers for building test tables and reading results and output files as Python values."""

import csv
import io
from collections import Counter
from datetime import date
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from refillbook.sources.tables import LIST_FIELDS, SCHEMAS, text_schema
from refillbook.sources.versioned import VersionedTable
from refillbook.sql_definitions import build_definition_sql


def make_arrow_table(rows, schema):
    """Build an Arrow table from tuples or dicts, given a DDL schema or an input table name."""
    fields = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        row if isinstance(row, dict) else dict(zip(fields.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, fields)


def make_df(spark, rows, schema):
    return spark.createDataFrame(
        make_arrow_table(rows, schema), SCHEMAS.get(schema, schema)
    )


def to_multiset(rows):
    """Return the rows of a DataFrame or a list as a multiset."""
    return Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def fetch_sql_rows(data_dir, statement):
    return connect_duckdb(data_dir).sql(statement).fetchall()


def fetch_definition_rows(data_dir, name, columns="*"):
    return fetch_sql_rows(
        data_dir, f"SELECT {columns} FROM ({build_definition_sql(name)})"
    )


def read_csv_parts(directory, encoding="shift_jisx0213"):
    """Return the header and rows of the CSV part files in a directory, in file order."""
    headers, rows = set(), []
    for part in sorted(Path(directory).glob("part-*")):
        header, *lines = csv.reader(
            io.StringIO(part.read_bytes().decode(encoding), newline="")
        )
        headers.add(tuple(header))
        rows += lines
    (header,) = headers
    return list(header), rows


def write_file(path, content, encoding="shift_jisx0213"):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        content if isinstance(content, bytes) else content.encode(encoding)
    )
    return str(path)


def receipt(name, hospital="H1", month="43004", birth="3500101", code="1"):
    return f"RE,1,1118,{month},{name},1,{birth},,,,,{code},{hospital}"


def make_claims_df(spark, *files):
    """Build a claim lines DataFrame from lists of strings, numbering files and lines from 1."""
    rows = [
        (file_id, line_no, "tokyo", text)
        for file_id, lines in enumerate(files, 1)
        for line_no, text in enumerate(lines, 1)
    ]
    return make_df(
        spark, rows, "file_id long, line_no long, payer string, line_text string"
    )


def make_list_row(list_id, row_no, **overrides):
    """Build a long-term list row from valid defaults and the given field overrides."""
    defaults = {
        "person_name": "P1",
        "hospital": "H1",
        "medicine": "DrugA",
        "next_date": "2018/05/01",
        "total_amount": "28",
        "exp_date": "2018/05/15",
        "cz_date": "2018/04/02",
    }
    return {"list_id": list_id, "row_no": row_no} | defaults | overrides


def make_list_df(spark, *rows):
    return make_df(
        spark, rows, "list_id long, row_no long, " + text_schema(LIST_FIELDS)
    )


def item(table_key, next_date, expiry="2018/05/15", amount="28.00"):
    return (
        table_key,
        next_date,
        "P9",
        "H1",
        "DrugA",
        Decimal(amount),
        expiry,
        "2018/04/02",
    )


# A claim file with a hand-computed schedule. 2018-04-29 is a Sunday before a holiday.
CLAIM_FILE = [
    "YK,9",
    receipt("P1"),
    "IY,1,999,9",
    "SH,1,5",
    "CZ,1,4300401,4300402,1,3",
    "IY,1,610000002,10",
    "SH,1,1",
    "CZ,1,4300401,4300402,1,27",
    "CZ,1,4300401,4300409,1,7",
    "IY,1,610000001,2.5",
    "IY,1,610000009,1",
    "SH,2,5",
    "CZ,1,4300401,4300402,1,3",
    "IY,1,610000002,10",
    receipt("P2", "H2"),
    "SH,1,5",
    "CZ,1,4300401,4300402,1,5",
    "IY,1,610000002,4",
    "GO,1",
]
MASTER = [("610000001", "DrugA"), ("610000002", "DrugB")]
MASTER_FILE = "\n".join(f"0,Y,{code},0,{name}" for code, name in MASTER)
HOLIDAYS = [
    (date(2018, 4, 30),),
    (date(2018, 5, 3),),
    (date(2018, 5, 4),),
    (date(2018, 5, 5),),
]
SCHEDULE_CSV = [
    ["P1", "", "H1", "DrugB", "2018-04-05", "10.0", "", "2018-04-19", "", "2018-04-02"],
    ["P1", "", "H1", "DrugA", "2018-05-01", "67.5", "", "2018-05-15", "", "2018-04-02"],
    ["P1", "", "H1", "", "2018-05-01", "27.0", "", "2018-05-15", "", "2018-04-02"],
    ["P1", "", "H1", "DrugA", "2018-04-16", "17.5", "", "2018-04-30", "", "2018-04-09"],
    ["P1", "", "H1", "", "2018-04-16", "7.0", "", "2018-04-30", "", "2018-04-09"],
    ["P1", "", "H1", "DrugB", "2018-05-01", "10.0", "", "2018-04-19", "", "2018-04-02"],
    ["P2", "", "H2", "DrugB", "2018-04-07", "4.0", "", "2018-04-21", "", "2018-04-02"],
]


def make_lookups(spark):
    """Build the drug master and holiday lookup tables for ``CLAIM_FILE``."""
    return make_df(spark, MASTER, "drug_master"), make_df(spark, HOLIDAYS, "holidays")


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_scan_ancestors(plan, scan_text):
    """Return the plan nodes from the root down to each file scan that contains ``scan_text``."""
    stack, ancestors = [], []
    for line in plan.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        stack = [*[entry for entry in stack if entry[0] < depth], (depth, line)]
        if "FileScan" in line and scan_text in line:
            ancestors += [node for _, node in stack]
    assert ancestors
    return "\n".join(ancestors)


def corrupt_files(paths):
    """Corrupt the given files so that any job that reads one of them fails."""
    bytes_written = [path.write_bytes(b"not Parquet") for path in paths]
    assert bytes_written


def record_partition_reads(monkeypatch, path_suffix):
    """Return a list that records the partition names each time a versioned table is read."""
    reads, original_read = [], VersionedTable.read

    def spy_read(table, partitions=None):
        if table.location.endswith(path_suffix):
            reads.extend(
                n for n in table.partitions if partitions is None or n in partitions
            )
        return original_read(table, partitions)

    monkeypatch.setattr(VersionedTable, "read", spy_read)
    return reads


class Stop(Exception):
    """Raised to simulate a crash at a chosen point in a job."""


def fail_on_nth_call(monkeypatch, target, name, call=1):
    """Patch a function to raise ``Stop`` on its n-th call and run normally otherwise."""
    original, calls = getattr(target, name), []

    def inject_failure(*args, **kwargs):
        calls.append(name)
        if len(calls) == call:
            raise Stop(name)
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, inject_failure)


def fail_first_task_attempts(monkeypatch):
    """Force retries by failing each write task's first attempt after it has computed some rows."""

    @F.udf("boolean")
    def fail_first_attempt():
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a failure made up for the test")
        return True

    def make_failing_writer(df):
        return DataFrameWriter(df.filter(fail_first_attempt.asNondeterministic()()))

    monkeypatch.setattr(
        "pyspark.sql.classic.dataframe.DataFrame.write", property(make_failing_writer)
    )
