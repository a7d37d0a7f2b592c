"""Read Shift-JIS claim files from binary rows or from the payer subfolders of a data folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refillbook.functions import shift_jis
from refillbook.operators.partitions import scan_parallelism
from refillbook.sources.scratch import stage
from refillbook.sources.text_files import read_shift_jis_lines

# Payers in the order their rows appear on the schedule. Each has a folder of the same name.
PAYERS = ("tokyo", "national")
CLAIM_FILE_NAME = "CLAIMS.CYO"

_BLOCK_LINES = 2048
_BLOCK_PATTERN = rf"(?!\z)(?:[^\n]*+(?:\n|\z)){{1,{_BLOCK_LINES}}}+"


def payer_from_path(file_name: str) -> Column:
    """Extract the payer from a claim file's ``file_path``; null for backups, drafts, etc."""
    path = F.col("file_path")
    return F.coalesce(
        *[F.when(path.endswith(f"/{payer}/{file_name}"), payer) for payer in PAYERS]
    )


def decode_uploads(uploads: DataFrame) -> DataFrame:
    """Decode ``file_bytes`` to one row per line with ``line_no``, ``line_text`` and ``lost_bytes``.

    Lines end with LF or CRLF. A trailing 0x1A, the legacy EOF marker, is dropped. Files are first
    split into blocks of lines and repartitioned, so a single large upload is decoded in parallel.
    """
    content = F.regexp_replace(shift_jis.decode_latin1("file_bytes"), r"\x1A\z", "")
    block = F.posexplode(F.regexp_extract_all(content, F.lit(_BLOCK_PATTERN), 0)).alias(
        "block_no", "block"
    )
    other_cols = [name for name in uploads.columns if name != "file_bytes"]
    blocks = uploads.select(*other_cols, block).repartition(
        scan_parallelism(uploads), *other_cols, "block_no"
    )

    lines = F.split(F.regexp_replace("block", r"\r?\n\z", ""), r"\r?\n")
    line_no = F.col("block_no").cast("long") * _BLOCK_LINES + F.col("index") + 1
    with shift_jis.shift_jis_enabled(uploads.sparkSession):
        return blocks.select(
            *other_cols, "block_no", F.posexplode(lines).alias("index", "raw")
        ).select(
            *other_cols,
            line_no.alias("line_no"),
            shift_jis.decode_dropping("raw").alias("line_text"),
            shift_jis.has_undecodable_bytes("raw").alias("lost_bytes"),
        )


def uploaded_claim_lines(
    uploads: DataFrame, file_name: str = CLAIM_FILE_NAME
) -> DataFrame:
    """Return the lines of uploaded claim files, treating each upload as a separate file."""
    claim_files = uploads.select(
        F.col("upload_id").alias("file_id"),
        payer_from_path(file_name).alias("payer"),
        "file_bytes",
    ).filter(F.col("payer").isNotNull())
    return decode_uploads(claim_files).drop("lost_bytes")


def read_claim_folder(
    spark: SparkSession, folder: str, file_name: str = CLAIM_FILE_NAME
) -> DataFrame:
    """Recursively read the lines of each ``<payer>/<file_name>``, numbering files in path order."""
    return stage(
        read_shift_jis_lines(spark, folder, file_name)
        .select(
            "file_id", payer_from_path(file_name).alias("payer"), "line_no", "line_text"
        )
        .filter(F.col("payer").isNotNull())
    )
