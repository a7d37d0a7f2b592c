"""Data profiling for claim lines: field values, era dates and drug codes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refillbook.functions.dates import era_date, era_text
from refillbook.functions.fields import field_name, has_record_type, with_fields
from refillbook.operators.claims import get_drug_code_lines
from refillbook.operators.ordering import with_global_row_number
from refillbook.sources import inputs
from refillbook.sources.inputs import Source
from refillbook.sources.runs import JobResult, Run
from refillbook.sources.tables import table, tables
from refillbook.sources.text_files import read_shift_jis_lines

# Japanese era date fields in claims: name -> (record type, field position).
ERA_DATE_FIELDS = {"birth": ("RE", 6), "prescribed": ("CZ", 2), "dispensed": ("CZ", 3)}


def wide_lines(lines: DataFrame, width: int = 180) -> DataFrame:
    """Split variable-length lines into ``width`` columns, padding or truncating as needed."""
    return with_fields(lines, *range(width)).drop("line_text")


def field_values(lines: DataFrame, position: int) -> DataFrame:
    """Return one field's distinct values and their line counts, ranked in code point order."""
    candidates_df = lines.filter(F.octet_length("line_text") > position)
    value_counts_df = (
        with_fields(candidates_df, position)
        .dropna(subset=field_name(position))
        .groupBy(F.col(field_name(position)).alias("field_value"))
        .agg(F.count("*").alias("line_count"))
    )
    ranked_df = with_global_row_number(value_counts_df, ["field_value"], "value_rank")
    return ranked_df.select("field_value", "value_rank", "line_count")


def run_field_values(
    spark: SparkSession, lines: Source, output: str, width: int = 82, position: int = 81
) -> JobResult:
    """Profile claim lines or any headerless Shift-JIS CSV files as a table of positional columns.

    Writes that table as ``wide_lines``. The result's rows are the distinct values of one field.
    """
    raw_df = inputs.read_source_table(spark, lines, "claim_lines", read_shift_jis_lines)
    run = Run(spark, output)
    run.write("wide_lines", wide_lines(raw_df, width))
    return run.finish(field_values(raw_df, position))


def convert_era_dates(lines: DataFrame) -> DataFrame:
    """Convert each field's distinct era dates to calendar dates and canonical era strings.

    A null ``calendar_date`` indicates an invalid date. ``canonical_text`` uses the era in effect on
    that date, so a value that differs from ``era_text`` indicates an outdated era.
    """
    record_types, positions = zip(*ERA_DATE_FIELDS.values(), strict=True)
    era_dates_df = with_fields(
        lines.filter(has_record_type(*record_types)), 0, *positions
    ).select(
        *[
            F.when(F.col("c00") == record_type, F.col(field_name(position))).alias(name)
            for name, (record_type, position) in ERA_DATE_FIELDS.items()
        ]
    )
    return (
        era_dates_df.unpivot([], list(ERA_DATE_FIELDS), "date_field", "era_text")
        .filter(F.col("era_text").isNotNull())
        .groupBy("date_field", "era_text")
        .agg(F.count("*").alias("line_count"))
        .withColumn("calendar_date", era_date("era_text"))
        .withColumn("canonical_text", era_text("calendar_date"))
    )


def find_unmatched_drug_codes(lines: DataFrame, drug_master_df: DataFrame) -> DataFrame:
    """Return usage counts for claimed drug codes that are missing or unnamed in the drug master."""
    lookup_df = drug_master_df.select(
        "drug_code", "drug_name", F.lit(True).alias("is_listed")
    )
    return (
        get_drug_code_lines(lines)
        .join(lookup_df, "drug_code", "left")
        .filter(F.col("drug_name").isNull())
        .groupBy("drug_code", F.col("is_listed").isNotNull().alias("in_master"))
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("file_id").alias("file_count"),
            F.count_distinct("pharmacy_id").alias("pharmacy_count"),
        )
    )


def claim_wide_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranked distinct values of c81, the last field of the lines' 82-column view."""
    return field_values(table(spark, data_dir, "claim_lines"), position=81)


def era_dates_convert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the claims' birth, prescription and dispensing dates to calendar dates and back."""
    return convert_era_dates(table(spark, data_dir, "claim_lines"))


def unknown_drug_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drug codes that produce schedule rows without a medicine name."""
    return find_unmatched_drug_codes(
        *tables(spark, data_dir, "claim_lines", "drug_master")
    )
