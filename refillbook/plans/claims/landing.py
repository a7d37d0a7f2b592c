"""Land claim files as tables of decoded lines, keyed records and rejected lines."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refillbook.functions.fields import has_record_type, split_raw_fields, with_fields
from refillbook.operators.claims import RECEIPT_FIELDS, segment, configured_chunk_id
from refillbook.operators.ordering import with_running_totals
from refillbook.operators.partitions import scaled_shuffle_partitions
from refillbook.session import run_concurrently
from refillbook.sources import inputs
from refillbook.sources.claim_files import decode_uploads
from refillbook.sources.inputs import Source
from refillbook.sources.runs import JobResult, Run
from refillbook.sources.scratch import new_scratch_path, stage
from refillbook.sources.tables import table

REJECT_COLUMNS = ("file_id", "line_no", "record_type", "reason", "line_text")

_RECORD_KEY = ("file_id", "line_no", "record_type", "receipt_seq", "prescription_seq")

# Output tables of the segment job: table name -> (record type, non-key columns).
_RECORD_TABLES = {
    "receipts": ("RE", tuple(RECEIPT_FIELDS)),
    "prescriptions": ("SH", ("form_class",)),
    "events": ("CZ", ("cz_date", "days")),
    "drug_lines": ("IY", ("drug_code", "amount")),
}


def run_decode(spark: SparkSession, uploads: Source, output: str) -> JobResult:
    """Decode uploaded Shift-JIS files into the ``lines`` table, flagging lines that lost bytes."""
    decoded_df = decode_uploads(
        inputs.read_source_table(spark, uploads, "claim_uploads")
    )
    lines_df = with_fields(decoded_df, 0).select(
        "upload_id",
        "line_no",
        "line_text",
        F.col("c00").alias("record_type"),
        F.size(split_raw_fields()).alias("field_count"),
        "lost_bytes",
    )
    run = Run(spark, output)
    return run.finish(
        run.write("lines", lines_df, damaged_lines=F.count_if("lost_bytes")).rows
    )


def build_keyed_records(lines_df: DataFrame) -> DataFrame:
    """Parse the lines that belong to a receipt, adding ``receipt_seq`` and ``prescription_seq``.

    These are inclusive running counts of receipts per file and prescriptions per receipt.
    """
    lines_df = lines_df.select("file_id", "line_no", "line_text")
    receipts_df = with_running_totals(
        lines_df.filter(has_record_type("RE")),
        ["file_id"],
        "line_no",
        configured_chunk_id(lines_df.sparkSession),
        receipt_seq=(F.sum, F.lit(1)),
    )
    other_lines_df = lines_df.filter(~has_record_type("RE").eqNullSafe(True))
    claims = segment(
        receipts_df.unionByName(other_lines_df, allowMissingColumns=True), None
    )
    records_df = claims.records.filter(F.col("re_line").isNotNull())
    is_prescription_header = F.col("record_type").eqNullSafe("SH")
    return claims.with_receipt_count(
        records_df, is_prescription_header, "prescription_seq"
    )


def run_segment(spark: SparkSession, claims: Source, output: str) -> JobResult:
    """Write receipts, prescriptions, events and drug lines as four tables with shared keys."""
    value_cols = [name for _, names in _RECORD_TABLES.values() for name in names]
    lines_df = inputs.claim_lines(spark, claims)
    keyed_df = build_keyed_records(lines_df).select(*_RECORD_KEY, *value_cols)
    with scaled_shuffle_partitions(
        spark, lines_df.filter(has_record_type("RE")).count()
    ):
        df = stage(keyed_df)
    run = Run(spark, output)

    def write(name: str, record_type: str, cols: tuple[str, ...]) -> None:
        run.write(
            name,
            df.filter(F.col("record_type") == record_type).select(*_RECORD_KEY, *cols),
        )

    run_concurrently(
        spark, *[partial(write, name, *spec) for name, spec in _RECORD_TABLES.items()]
    )
    return run.finish(
        df.select(*_RECORD_KEY, "receipt_no", "person_name", "hospital", "form_class")
    )


def rejected_lines(lines_df: DataFrame) -> DataFrame:
    """Return CZ and IY lines that belong to no dispensing, each with its first rejection reason."""
    return (
        segment(lines_df)
        .outcomes()
        .filter(F.col("iy_line").isNull())
        .select(*REJECT_COLUMNS)
    )


def run_line_rejects(spark: SparkSession, claims: Source, output: str) -> JobResult:
    """Write the event and drug lines excluded from the schedule to ``rejected_lines``."""
    rejected_df = rejected_lines(inputs.claim_lines(spark, claims))
    run = Run(spark, output)
    return run.finish(run.write("rejected_lines", rejected_df).rows)


def claim_files_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every uploaded file into numbered Unicode lines."""
    return run_decode(
        spark, table(spark, data_dir, "claim_uploads"), new_scratch_path(spark)
    ).rows


def claim_lines_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every line of a receipt with its receipt and prescription keys and header values."""
    return run_segment(
        spark, table(spark, data_dir, "claim_lines"), new_scratch_path(spark)
    ).rows


def claim_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event and drug lines excluded from the schedule, with the rejection reason."""
    lines_df = table(spark, data_dir, "claim_lines")
    return run_line_rejects(spark, lines_df, new_scratch_path(spark)).rows
