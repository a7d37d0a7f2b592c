"""Read the stock system's 18-column Shift-JIS CSV files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refillbook.sources.csv_records import read_shift_jis_csv
from refillbook.sources.scratch import stage_with_metrics
from refillbook.sources.tables import OUTBOUND_FIELDS, SCHEMAS, empty_table
from refillbook.sources.text_files import decode_file_path

# File name prefix of outbound snapshots. The export timestamp follows it.
SNAPSHOT_PREFIX = "出庫"
# Number of hash slots for file paths. Bounds the size of the filter used for file pruning.
PATH_SLOTS = 1 << 17

_URI = "_metadata.file_path"


def _extract_pharmacy_id(path: str) -> Column:
    folder_id = F.regexp_extract(path, r"/([0-9]+)/[^/]*\z", 1).try_cast("long")
    return F.zeroifnull(folder_id).alias("pharmacy_id")


def _extract_file_name(path: str) -> Column:
    return F.substring_index(path, "/", -1).alias("file_name")


def read_snapshot_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read each pharmacy's latest snapshot under a folder, using the ``outbound_rows`` schema.

    The pharmacy ID is the name of the file's parent folder if numeric, and 0 otherwise.
    Files are selected from the folder listing. The scan opens only files whose path hashes to the
    slot of a selected file, and a semi join then drops older snapshots read due to hash collisions.
    """
    name_glob = f"{SNAPSHOT_PREFIX}*"
    slot_expr = f"pmod(hash({_URI}), {PATH_SLOTS})"
    listing_df = spark.read.load(
        folder, "binaryFile", pathGlobFilter=name_glob, recursiveFileLookup=True
    ).select(decode_file_path(_URI).alias("file_path"), F.expr(slot_expr).alias("slot"))
    latest = F.max(
        F.struct(_extract_file_name("file_path"), "file_path", "slot")
    ).alias("newest")
    latest_files_df, file_count, metrics = stage_with_metrics(
        listing_df.groupBy(_extract_pharmacy_id("file_path"))
        .agg(latest)
        .select("newest.*"),
        slots=F.collect_set("slot"),
    )
    if not file_count:
        return empty_table(spark, SCHEMAS["outbound_rows"])
    slot_filter = f"{slot_expr} IN ({', '.join(map(str, metrics['slots']))})"
    snapshots_df = read_shift_jis_csv(
        spark, folder, OUTBOUND_FIELDS, name_glob, slot_filter
    )
    return snapshots_df.join(latest_files_df, "file_path", "left_semi").select(
        _extract_pharmacy_id("file_path"),
        _extract_file_name("file_path"),
        F.col("line_no").alias("row_no"),
        *OUTBOUND_FIELDS,
    )
