"""Readers for the headerless drug master and holiday files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refillbook.functions.dates import dash_date, slash_date
from refillbook.functions.fields import with_fields
from refillbook.functions.numbers import read_amount, read_code, round_to_two_decimals
from refillbook.functions.shift_jis import decode_dropping, shift_jis_enabled
from refillbook.operators.joins import with_group_aggregates
from refillbook.sources.scratch import stage, stage_with_metrics
from refillbook.sources.text_files import read_shift_jis_lines, scan_byte_lines

MASTER_COLUMNS = ("drug_code", "drug_name", "yj_code", "unit_name", "unit_price")

_FILE_DATE_PATTERN = r"(?<![0-9])([0-9]{4})-?([0-9]{2})-?([0-9]{2})(?![0-9])[^/]*\z"


def with_master_fields(lines: DataFrame) -> DataFrame:
    """Add named columns parsed from drug master lines. Malformed codes and prices become null."""
    return with_fields(lines, 0, 2, 4, 9, 11, 22, 31).select(
        *lines.columns,
        F.col("c00").alias("change"),
        read_code("c02").alias("drug_code"),
        F.col("c04").alias("drug_name"),
        F.col("c09").alias("unit_name"),
        read_amount("c11").alias("price"),
        round_to_two_decimals(read_amount("c11")).alias("unit_price"),
        read_code("c22").alias("successor"),
        F.col("c31").alias("yj_code"),
    )


def read_master_file(spark: SparkSession, location: str) -> DataFrame:
    """Read the drug master from a Shift-JIS CSV file, dropping lines without a valid drug code."""
    raw = F.regexp_replace("raw", r"[\r\x1A]\z", "").alias("raw")
    with shift_jis_enabled(spark):
        lines = (
            scan_byte_lines(spark, location).select(raw).select(decode_dropping("raw"))
        )
    drugs = with_master_fields(lines.toDF("line_text")).select(*MASTER_COLUMNS)
    return stage(drugs).filter(F.col("drug_code").isNotNull())


def read_update_files(spark: SparkSession, location: str) -> DataFrame:
    """Read Shift-JIS drug master update files into the ``master_lines`` schema.

    The edition is parsed from the file name, e.g. ``y20190401.csv`` or ``2019-04-01.csv``; a name
    without a date fails the job. If an edition has several files, the last in path order is used.
    """
    date_parts = [
        F.regexp_extract("file_path", _FILE_DATE_PATTERN, group) for group in (1, 2, 3)
    ]
    edition = dash_date(F.concat_ws("-", *date_parts))
    lines, _, metrics = stage_with_metrics(
        read_shift_jis_lines(spark, location).withColumn("edition", edition),
        undated=F.min(F.when(F.isnull("edition"), F.col("file_path"))),
    )
    if metrics["undated"]:
        raise ValueError(
            f"the name of an update file must give its day: {metrics['undated']}"
        )
    with_last_file = with_group_aggregates(
        lines, ["edition"], last_file=F.max("file_id")
    )
    return with_last_file.filter("file_id = last_file").select(
        "edition", "line_no", "line_text"
    )


def read_holiday_file(spark: SparkSession, location: str) -> DataFrame:
    """Read holidays from a file with one dash- or slash-separated date per line.

    A malformed line fails the job, because skipping it would schedule patients on a closed day.
    """
    text = F.trim("text")
    parse_error = F.raise_error(F.concat(F.lit("unreadable holiday: "), text))
    return (
        spark.read.csv(location, "text string")
        .filter(text != "")
        .select(
            F.coalesce(dash_date(text), slash_date(text), parse_error).alias("hdate")
        )
    )
