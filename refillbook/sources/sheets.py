"""Read and write schedules and long-term lists in the spreadsheet's ten-column Shift-JIS CSV."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refillbook.functions import shift_jis
from refillbook.functions.columns import ColumnOrName
from refillbook.operators.joins import skew_join
from refillbook.operators.partitions import sort_with_scaled_partitions
from refillbook.sources.csv_records import read_shift_jis_csv
from refillbook.sources.runs import Run
from refillbook.sources.scratch import stage_with_metrics
from refillbook.sources.tables import LIST_FIELDS, observe_metrics
from refillbook.sources.text_files import write_shift_jis_csv

# The sheet's header row, with one column name for each of LIST_FIELDS.
SHEET_HEADER = (
    "name",
    "mark",
    "hospital",
    "medicine",
    "nextDate",
    "total_amount",
    "mark2",
    "exp",
    "standard",
    "czDate",
)

# Fields that staff fill in manually. They are empty in new rows.
STAFF_FIELDS = ("mark", "mark2", "standard")


def write_sheet(
    run: Run,
    name: str,
    df: DataFrame,
    order: Sequence[ColumnOrName],
    folders: Sequence[str] = (),
    numbered: bool = False,
    row_count: int = 0,
    **format_exprs: Column,
) -> int:
    """Write rows in the given order as a run's sheet files and return the row count.

    ``format_exprs`` formats typed fields as strings, and fields missing from ``df`` are left empty.
    The output is partitioned by the ``folders`` columns, which must be a prefix of ``order``. With
    ``numbered``, ``row_no`` is appended as an eleventh field. ``row_count`` may be an estimate and
    is used to keep the tasks of a large sort small.

    Unencodable characters are written as numeric escapes, which the readers unescape. Rows with
    escapes are counted as ``<name>_escaped`` and, if any, also written to an output of that name.
    """
    text_fields = [
        field
        for field in LIST_FIELDS
        if field in df.columns and field not in format_exprs
    ]
    is_plain = F.col("_is_plain")
    escaped_exprs = {
        field: F.when(is_plain, F.col(field)).otherwise(
            shift_jis.escape_unencodable(field)
        )
        for field in text_fields
    }
    output_exprs = dict.fromkeys(LIST_FIELDS, F.lit("")) | escaped_exprs | format_exprs
    extra_cols = ["row_no"] * numbered + list(folders)
    with shift_jis.shift_jis_enabled(run.spark):
        needs_escape = shift_jis.needs_escape(F.concat_ws(",", *text_fields))
        sorted_df, observation = observe_metrics(
            sort_with_scaled_partitions(df, row_count, *order).withColumn(
                "_is_plain", ~needs_escape
            ),
            escaped=F.count_if(~is_plain),
        )
        sheet = sorted_df.select(*output_exprs.values(), *extra_cols).toDF(
            *SHEET_HEADER, *extra_cols
        )
        write_shift_jis_csv(sheet, run.location(name), folders)
        run.note(**{f"{name}_escaped": observation.get["escaped"]})
        if observation.get["escaped"]:
            run.write(f"{name}_escaped", df.filter(needs_escape))
    return observation.get["row_count"]


def _unescape_fields() -> list[Column]:
    return [shift_jis.unescape(field).alias(field) for field in LIST_FIELDS]


def _extract_partition_value(name: str) -> Column:
    return F.regexp_extract("file_path", rf".*/{name}=(-?[0-9]+)/", 1).try_cast("long")


def read_sheets(spark: SparkSession, location: str) -> DataFrame:
    """Read sheet files as rows of strings with ``list_id``, ``row_no`` and ``pharmacy_id``.

    Each file is one list, except that part files in the same folder form a single list. Partition
    folders ``list_id=N`` and ``pharmacy_id=N`` supply those values, and under ``list_id=N`` an
    eleventh field supplies ``row_no``. Lists without an ID are numbered after the others in path
    order, rows without a number follow the numbered ones, and ``pharmacy_id`` defaults to 0.
    """
    is_export = _extract_partition_value("list_id").isNotNull()
    df = read_shift_jis_csv(spark, location, (*LIST_FIELDS, "row_no")).withColumns(
        {
            "list_path": F.regexp_replace("file_path", r"/part-[0-9]+-[^/]*\z", "/"),
            "row_no": F.when(is_export, F.col("row_no").try_cast("long")),
        }
    )
    list_metadata, _, metrics = stage_with_metrics(
        df.groupBy("list_path").agg(
            F.max(_extract_partition_value("list_id")).alias("named_id"),
            F.zeroifnull(F.max(_extract_partition_value("pharmacy_id"))).alias(
                "pharmacy_id"
            ),
            F.min("file_id").alias("first_file"),
            (F.zeroifnull(F.max("row_no")) - F.min("position") + 1).alias("shift"),
        ),
        last_named=F.zeroifnull(F.max("named_id")),
    )
    return skew_join(df, list_metadata, ["list_path"]).select(
        F.coalesce("named_id", F.col("first_file") + metrics["last_named"]).alias(
            "list_id"
        ),
        F.coalesce("row_no", F.col("position") + F.col("shift")).alias("row_no"),
        "pharmacy_id",
        *_unescape_fields(),
    )


def read_sheet_parts(spark: SparkSession, location: str) -> DataFrame:
    """Read sheet files, concatenated in path order, as the string rows of a single list."""
    df = read_shift_jis_csv(spark, location, LIST_FIELDS)
    return df.select(F.col("position").alias("row_no"), *_unescape_fields())
