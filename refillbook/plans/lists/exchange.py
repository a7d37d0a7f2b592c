"""Export long-term lists as Shift-JIS CSV files, and import such files as typed rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refillbook.functions.shift_jis import is_encodable, shift_jis_enabled
from refillbook.plans.lists.items import LIST_ORDER, TYPED_FIELDS, with_typed_fields
from refillbook.session import run_concurrently
from refillbook.sources import inputs
from refillbook.sources.inputs import Source
from refillbook.sources.runs import JobResult, Run
from refillbook.sources.scratch import new_scratch_path
from refillbook.sources.sheets import STAFF_FIELDS, read_sheets, write_sheet
from refillbook.sources.tables import LIST_FIELDS, table


def export_lists(run: Run, lists: DataFrame) -> str:
    """Write each list to its own partition directory under ``lists_csv`` and return the base path.

    ``row_no`` follows the ten fields, so a long list can span multiple part files. Rows that
    Shift-JIS cannot encode are written to ``unencodable_rows`` instead of being corrupted.
    """
    partition_cols = [
        name for name in ("list_id", "pharmacy_id") if name in lists.columns
    ]
    order = [*partition_cols, "row_no"]
    with shift_jis_enabled(run.spark):
        is_row_encodable = is_encodable(F.concat_ws(",", *LIST_FIELDS))
        valid_df = lists.filter(is_row_encodable)
        exported_count, _ = run_concurrently(
            run.spark,
            lambda: write_sheet(
                run, "lists_csv", valid_df, order, partition_cols, numbered=True
            ),
            lambda: run.write("unencodable_rows", lists.filter(~is_row_encodable)),
        )
    run.note(exported_rows=exported_count)
    return run.location("lists_csv")


def parse_list_rows(lists: DataFrame, date_separator: str = "/") -> DataFrame:
    """Parse dates and amounts (null if invalid) and fill null staff fields with empty strings."""
    return (
        with_typed_fields(lists, date_separator)
        .withColumns(
            {field: F.col(parsed_col) for field, parsed_col in TYPED_FIELDS.items()}
        )
        .fillna("", list(STAFF_FIELDS))
        .select(*LIST_ORDER, *LIST_FIELDS)
    )


def run_list_export(spark: SparkSession, lists: Source, output: str) -> JobResult:
    """Write every list as Shift-JIS CSV. The result's rows are the files read back as strings."""
    run = Run(spark, output)
    export_path = export_lists(run, inputs.read_longterm_lists(spark, lists))
    return run.finish(read_sheets(spark, export_path))


def run_list_import(
    spark: SparkSession, lists: Source, output: str, date_separator: str = "/"
) -> JobResult:
    """Read lists by column position and write them as ``typed_rows``; dates use ``/`` or ``-``."""
    typed_df = parse_list_rows(inputs.read_longterm_lists(spark, lists), date_separator)
    run = Run(spark, output)
    return run.finish(run.write("typed_rows", typed_df).rows)


def list_csv_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lists as typed rows after a CSV round trip."""
    lists = table(spark, data_dir, "longterm_list")
    return parse_list_rows(run_list_export(spark, lists, new_scratch_path(spark)).rows)
