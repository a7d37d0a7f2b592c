"""Read text files with source file and line number columns, and write CSV files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refillbook.functions import shift_jis
from refillbook.operators.ordering import (
    cumulative_frame,
    with_running_totals,
    with_global_row_number,
)
from refillbook.sources.scratch import stage
from refillbook.sources.tables import observe_metrics

# Escape quotes by doubling them, and preserve leading and trailing whitespace.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Limit the rows per CSV file so that a spreadsheet can open it.
CSV_ROWS_PER_FILE = 500_000
# Number of file split summaries that each task aggregates.
SPLITS_PER_TASK = 65_536

# Columns that identify a file split: the file URI and the split's start offset.
SPLIT_KEY = ("_uri", "_split")

_POSITION_COLUMNS = (
    "file_id",
    "file_path",
    "file_rows",
    "file_bytes",
    "line_no",
    "position",
)


def decode_file_path(uri_col: str) -> Column:
    """Decode the URL-encoded file path from a scan's metadata."""
    return F.expr(f"url_decode(replace({uri_col}, '+', '%2B'))")


def with_split(scan_df: DataFrame) -> DataFrame:
    """Add the ``SPLIT_KEY`` columns and a ``_serial`` that is consecutive within each split."""
    return scan_df.selectExpr(
        "*",
        "_metadata.file_path AS _uri",
        "_metadata.file_block_start AS _split",
        "monotonically_increasing_id() AS _serial",
    )


def with_split_offsets(splits_df: DataFrame) -> DataFrame:
    """Add each split's file path and ID, and per-file and global running totals of ``_rows``."""
    file_window = cumulative_frame(Window.partitionBy("_uri").orderBy("_split"))
    offsets_df = splits_df.withColumns(
        {
            "file_path": decode_file_path("_uri"),
            "_lines_so_far": F.sum("_rows").over(file_window),
        }
    )
    return with_running_totals(
        with_global_row_number(offsets_df, ["file_path", "_split"], "_split_no"),
        [],
        "_split_no",
        F.expr(f"_split_no div {SPLITS_PER_TASK}"),
        _rows_so_far=(F.sum, F.col("_rows")),
        file_id=(F.sum, F.expr("bigint(_rows > 0 AND _lines_so_far = _rows)")),
    )


def _compute_split_stats(tagged_df: DataFrame, row_bytes: Column) -> DataFrame:
    """Aggregate to one row per split, including its file's row and byte totals."""
    file_window = Window.partitionBy("_uri")
    return tagged_df.groupBy(*SPLIT_KEY).agg(
        F.count("*").alias("_rows"),
        F.min("_serial").alias("_first"),
        F.sum(F.count("*")).over(file_window).alias("file_rows"),
        F.sum(F.sum(row_bytes)).over(file_window).alias("file_bytes"),
    )


def number_rows(scan_df: DataFrame, row_bytes: Column | None = None) -> DataFrame:
    """Add file metadata and row numbers to a file scan.

    ``file_id`` numbers the files from 1 in path order, ``line_no`` is the row number within a file,
    and ``position`` is the global row number. ``file_bytes`` sums ``row_bytes`` over the file.
    Large files are read in many splits, and numbering across them needs only one summary row per
    split. The summaries are aggregated in chunks, so that no single task processes all of them.
    """
    tagged_df = stage(with_split(scan_df))
    splits_df = with_split_offsets(
        _compute_split_stats(tagged_df, F.lit(0) if row_bytes is None else row_bytes)
    )
    remaining_in_split = F.expr("_rows - (_serial - _first + 1)")
    return (
        tagged_df.join(stage(splits_df), list(SPLIT_KEY))
        .withColumn("position", F.col("_rows_so_far") - remaining_in_split)
        .withColumn("line_no", F.col("_lines_so_far") - remaining_in_split)
        .select(*_POSITION_COLUMNS, *scan_df.columns)
    )


def read_text_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read lines from UTF-8 files, with a global ``line_no`` across all files in path order."""
    lines_df = number_rows(spark.read.text(location, recursiveFileLookup=True))
    return lines_df.selectExpr("position AS line_no", "value AS line_text")


def scan_byte_lines(
    spark: SparkSession, location: str, name_glob: str = "*"
) -> DataFrame:
    """Read LF-delimited lines into a ``raw`` column as Latin-1 (one character per byte).

    No multibyte Shift-JIS character contains an LF byte, so it is safe to split before decoding.
    """
    options = {
        "lineSep": "\n",
        "pathGlobFilter": name_glob,
        "recursiveFileLookup": True,
    }
    raw = shift_jis.decode_latin1(F.col("value").cast("binary"))
    return spark.read.text(location, **options).select(raw.alias("raw"))


def read_shift_jis_lines(
    spark: SparkSession, location: str, name_glob: str = "*"
) -> DataFrame:
    """Read numbered Shift-JIS lines, dropping undecodable bytes and a final EOF marker (0x1A)."""
    scan_df = scan_byte_lines(spark, location, name_glob).select(
        "raw", "_metadata.file_size"
    )
    lines_df = number_rows(scan_df, row_bytes=F.length("raw") + 1)
    is_unterminated = F.expr("line_no = file_rows AND file_bytes > file_size")
    suffix_pattern = F.when(is_unterminated, r"\x1A\z").otherwise(r"\r\z")
    with shift_jis.shift_jis_enabled(spark):
        return (
            lines_df.filter(~(is_unterminated & (F.col("raw") == "\x1a")))
            .withColumn("raw", F.regexp_replace("raw", suffix_pattern, F.lit("")))
            .withColumn("line_text", shift_jis.decode_dropping("raw"))
            .select("file_id", "file_path", "line_no", "line_text")
        )


def _save_csv(
    df: DataFrame, location: str, folders: Sequence[str] = (), **options: str
) -> None:
    writer = df.write.options(
        **CSV_OPTIONS, **options, maxRecordsPerFile=CSV_ROWS_PER_FILE
    )
    writer.save(location, format="csv", partitionBy=list(folders) or None)


def write_csv(df: DataFrame, location: str) -> int:
    """Write CSV files with headers and return the row count. File names sort in row order."""
    observed_df, observation = observe_metrics(df)
    _save_csv(observed_df, location)
    return observation.get["row_count"]


def write_shift_jis_csv(
    df: DataFrame, location: str, folders: Sequence[str] = ()
) -> None:
    """Write Shift-JIS CSV, leaving empty strings unquoted. All values must be encodable."""
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    df = df.withColumns(
        {name: shift_jis.prepare_for_encoding(name) for name in string_cols}
    )
    with shift_jis.shift_jis_enabled(df.sparkSession):
        _save_csv(df, location, folders, encoding=shift_jis.CHARSET, emptyValue="")
