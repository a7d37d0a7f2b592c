"""Detect duplicate claim files and resubmitted receipts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refillbook.functions.columns import matches_fully
from refillbook.functions.fields import has_record_type, with_fields
from refillbook.functions.keys import sequence_digest
from refillbook.operators.claims import segment, configured_chunk_id
from refillbook.operators.joins import (
    find_duplicate_key_rows,
    skew_join,
    with_group_aggregates,
)
from refillbook.operators.ordering import with_running_totals, with_group_row_number
from refillbook.operators.partitions import (
    stage_with_scaled_partitions,
    scaled_shuffle_partitions,
)
from refillbook.sources.scratch import stage, stage_with_metrics
from refillbook.sources.tables import table

# Receipts with equal, non-null values in all these columns are submissions of the same claim.
CLAIM_KEY = ("pharmacy_id", "claim_month", "person_name", "birth", "hospital_code")
SUBMISSION_ORDER = ("received_at", "file_id", "re_line")


def _file_stats(lines_df: DataFrame) -> DataFrame:
    return lines_df.groupBy("file_id").agg(
        F.count("*").alias("line_count"),
        F.count_if(has_record_type("RE")).alias("receipts"),
        F.min_by(has_record_type("YK").eqNullSafe(True), "line_no").alias("has_header"),
        F.bit_xor(F.xxhash64("line_text")).alias("content_hash"),
    )


def get_declared_receipt_counts(lines_df: DataFrame) -> DataFrame:
    """Return the receipt count in each file's last trailer as ``declared``, null if unparseable.

    Files without a trailer are omitted.
    """
    declared_count = F.when(
        matches_fully("c01", "[0-9]{1,9}"), F.col("c01").try_cast("long")
    )
    trailers_df = with_fields(lines_df.filter(has_record_type("GO")), 1)
    return trailers_df.groupBy("file_id").agg(
        F.max_by(declared_count, "line_no").alias("declared")
    )


def _find_duplicate_files(lines_df: DataFrame, stats_df: DataFrame) -> DataFrame:
    """Return exact duplicates of earlier files, with the first matching file's ID as ``copy_of``.

    Lines are shuffled and numbered only for files that match on an order-independent hash.
    """
    candidates_df = stage(
        find_duplicate_key_rows(stats_df, ["line_count", "content_hash"])
    )
    numbered_df = with_running_totals(
        skew_join(lines_df, candidates_df, ["file_id"], "left_semi"),
        ["file_id"],
        "line_no",
        configured_chunk_id(lines_df.sparkSession),
        position=(F.sum, F.lit(1)),
    )
    digest = sequence_digest("position", "line_text").alias("digest")
    digests_df = stage(numbered_df.groupBy("file_id").agg(digest))
    return (
        with_group_aggregates(digests_df, ["digest"], copy_of=F.min("file_id"))
        .filter(F.col("copy_of") < F.col("file_id"))
        .select("file_id", "copy_of")
    )


def audit_files(lines_df: DataFrame) -> DataFrame:
    """Return each file's counts, trailer validation status and the file it duplicates, if any."""
    stats_df = stage(_file_stats(lines_df))
    status = (
        F.when(F.isnull("declared"), "no_trailer")
        .when(F.col("declared") == F.col("receipts"), "ok")
        .otherwise("mismatch")
    )
    return (
        stats_df.join(get_declared_receipt_counts(lines_df), "file_id", "left")
        .withColumn("file_status", status)
        .join(_find_duplicate_files(lines_df, stats_df), "file_id", "left")
        .drop("content_hash")
    )


def _receipt_digests(lines_df: DataFrame) -> DataFrame:
    """Return the claim key and a digest of SH, CZ and IY lines per receipt with a complete key."""
    claims = segment(lines_df)
    records_df = claims.records.dropna(subset=["re_line", *CLAIM_KEY])
    numbered_df = claims.with_receipt_count(records_df, F.lit(True), "position")
    content = F.when(F.col("record_type") != "RE", F.col("line_text"))
    return claims.per_receipt(
        numbered_df,
        [*CLAIM_KEY, "received_at"],
        sequence_digest("position", content).alias("digest"),
    )


def find_resubmissions(lines_df: DataFrame) -> DataFrame:
    """Return each resubmitted receipt with its previous submission and whether it changed."""
    receipts_df, receipt_count, _ = stage_with_metrics(_receipt_digests(lines_df))
    duplicates_df = find_duplicate_key_rows(receipts_df, CLAIM_KEY)
    with scaled_shuffle_partitions(lines_df.sparkSession, receipt_count):
        ranked_df = with_group_row_number(
            duplicates_df, CLAIM_KEY, SUBMISSION_ORDER, "submission"
        )
    previous_df = ranked_df.select(
        *CLAIM_KEY,
        (F.col("submission") + 1).alias("submission"),
        F.struct("file_id", "re_line", "digest").alias("previous"),
    )
    resubmissions_df = ranked_df.join(previous_df, [*CLAIM_KEY, "submission"]).select(
        "file_id",
        F.col("re_line").alias("line_no"),
        F.col("submission").cast("int"),
        F.col("previous.file_id").alias("previous_file_id"),
        F.col("previous.re_line").alias("previous_line_no"),
        (F.col("digest") != F.col("previous.digest")).alias("is_changed"),
    )
    return stage_with_scaled_partitions(resubmissions_df, receipt_count)


def claim_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each claim file against its trailer and check for duplicate files."""
    return audit_files(table(spark, data_dir, "claim_lines"))


def receipt_resubmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return resubmitted receipts, both corrections and unchanged duplicates."""
    return find_resubmissions(table(spark, data_dir, "claim_lines"))
