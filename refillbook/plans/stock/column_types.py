"""Infer the column types of CSV files from all their values."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refillbook.functions.columns import matches_fully
from refillbook.functions.dates import dash_date, slash_date
from refillbook.functions.fields import field_name
from refillbook.functions.shift_jis import decode_replacing, shift_jis_enabled
from refillbook.operators.partitions import ensure_min_parallelism
from refillbook.sources.csv_records import parse_csv_fields, csv_records
from refillbook.sources.runs import JobResult
from refillbook.sources.scratch import stage
from refillbook.sources.tables import OUTBOUND_FIELDS, table
from refillbook.sources.text_files import CSV_OPTIONS, decode_file_path, scan_byte_lines

# One bit flag per value type, so that the types in a column combine into a single bitmask.
_BOOLEAN = 1
_INTEGER = 2
_DECIMAL = 4
_DATE = 8
_TEXT = 16


def _infer_value_type(value: Column) -> Column:
    return (
        F.when(value.isNull(), 0)
        .when(matches_fully(value, "-?[0-9]{1,18}"), _INTEGER)
        .when(matches_fully(value, r"-?[0-9]{1,18}\.[0-9]+"), _DECIMAL)
        .when(F.coalesce(slash_date(value), dash_date(value)).isNotNull(), _DATE)
        .when(matches_fully(value, "(?i:true|false)"), _BOOLEAN)
        .otherwise(_TEXT)
    )


def infer_column_types(
    df: DataFrame, file_key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Infer each string column's narrowest type per file, with its non-null and null counts."""
    quoted_cols = ["`" + name.replace("`", "``") + "`" for name in columns]
    type_mask = F.col("kinds")
    inferred_type = (
        F.when(type_mask == 0, "empty")
        .when(type_mask == _BOOLEAN, "boolean")
        .when(type_mask == _INTEGER, "integer")
        .when(type_mask.isin(_DECIMAL, _DECIMAL | _INTEGER), "decimal")
        .when(type_mask == _DATE, "date")
        .otherwise("text")
    )
    return (
        ensure_min_parallelism(df)
        .unpivot(list(file_key), quoted_cols, "column_name", "value")
        .groupBy(*file_key, "column_name")
        .agg(
            F.bit_or(_infer_value_type(F.col("value"))).alias("kinds"),
            F.count("value").alias("filled"),
            F.count_if(F.isnull("value")).alias("missing"),
        )
        .select(
            *file_key,
            "column_name",
            inferred_type.alias("inferred_type"),
            "filled",
            "missing"
        )
    )


def run_column_types(
    spark: SparkSession, files: str, encoding: str = "UTF-8"
) -> JobResult:
    """Infer column types per file for CSV files that share a header.

    Large files are read in parallel, except for UTF-16 and UTF-32 files, which are not splittable.
    """
    with shift_jis_enabled(spark):
        csv_df = spark.read.options(**CSV_OPTIONS).csv(
            files, encoding=encoding, multiLine=True
        )
        header = csv_df.columns
        if encoding.upper().startswith(("UTF-16", "UTF-32")):
            df = stage(csv_df.select(decode_file_path("_metadata.file_path"), "*"))
        else:
            records = csv_records(scan_byte_lines(spark, files))
            fields = parse_csv_fields(
                records, len(header), partial(decode_replacing, charset=encoding)
            )
            df = fields.select("file_path", *map(field_name, range(len(header))))
    column_types = infer_column_types(df.toDF("_file", *header), ["_file"], header)
    return JobResult(column_types, {"columns": header})


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each stock file to reveal schema drift between files."""
    outbound = table(spark, data_dir, "outbound_rows")
    return infer_column_types(outbound, ["pharmacy_id", "file_name"], OUTBOUND_FIELDS)
