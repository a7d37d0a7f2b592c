"""Read job inputs, each given as a DataFrame, a Parquet table or files in their native format."""

from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from refillbook.sources import files
from refillbook.sources.claim_files import (
    CLAIM_FILE_NAME,
    read_claim_folder,
    uploaded_claim_lines,
)
from refillbook.sources.lookup_files import (
    read_holiday_file,
    read_master_file,
    read_update_files,
)
from refillbook.sources.scratch import stage
from refillbook.sources.sheets import read_sheet_parts, read_sheets
from refillbook.sources.stock_files import read_snapshot_folder
from refillbook.sources.store import ItemStore, persons_on
from refillbook.sources.tables import read_table
from refillbook.sources.text_files import read_text_lines

Source = DataFrame | str
# Returns the stored ``cz_date`` and ``person_name`` pairs for the given dispensing dates.
DayLookup = Callable[[Collection[str]], DataFrame]


def is_parquet(spark: SparkSession, location: str) -> bool:
    """Return whether a location contains Parquet rather than text files."""
    return (files.first_data_file(spark, location) or location).endswith(".parquet")


def read_source(spark: SparkSession, source: Source) -> DataFrame:
    """Return a DataFrame unchanged, or read a Parquet table with its inferred schema."""
    return source if isinstance(source, DataFrame) else spark.read.parquet(source)


def read_source_table(
    spark: SparkSession,
    source: Source,
    table_name: str,
    file_reader: Callable[[SparkSession, str], DataFrame] | None = None,
) -> DataFrame:
    """Read a source with the named table's schema, using ``file_reader`` for non-Parquet files."""
    if isinstance(source, DataFrame):
        return source
    if file_reader is None or is_parquet(spark, source):
        return read_table(spark, source, table_name)
    return file_reader(spark, source)


def claim_lines(
    spark: SparkSession, source: Source, file_name: str = CLAIM_FILE_NAME
) -> DataFrame:
    """Read claim lines from a lines table, an uploads table, or a folder with payer subfolders."""
    if isinstance(source, str) and is_parquet(spark, source):
        source = spark.read.parquet(source)
    df = read_source_table(
        spark, source, "claim_lines", partial(read_claim_folder, file_name=file_name)
    )
    if "file_bytes" in df.columns:
        return stage(uploaded_claim_lines(df, file_name))
    return df


def drug_master(spark: SparkSession, source: Source) -> DataFrame:
    """Read the drug master from a table or a headerless CSV file."""
    return read_source_table(spark, source, "drug_master", read_master_file)


def read_master_updates(spark: SparkSession, source: Source) -> DataFrame:
    """Read the lines of the drug master editions from a table or headerless CSV files."""
    return read_source_table(spark, source, "master_lines", read_update_files)


def holidays(spark: SparkSession, source: Source) -> DataFrame:
    """Read holidays from a table or a headerless file of dates."""
    return read_source_table(spark, source, "holidays", read_holiday_file)


def read_longterm_lists(spark: SparkSession, source: Source) -> DataFrame:
    """Read long-term list exports from a table or sheet files."""
    return read_source_table(spark, source, "longterm_list", read_sheets)


def read_single_list(spark: SparkSession, source: Source) -> DataFrame:
    """Read a single list from a table, or from sheet files concatenated in path order."""
    return read_source_table(spark, source, "legacy_list", read_sheet_parts)


def outbound_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Read stock system rows from a table or a folder of snapshot files."""
    return read_source_table(spark, source, "outbound_rows", read_snapshot_folder)


def dump_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Read the lines of a store dump from a table or text files."""
    return read_source_table(spark, source, "dump_lines", read_text_lines)


def _try_open_store(spark: SparkSession, source: Source) -> ItemStore | None:
    """Open the store at a location, or return None if the source is a plain table."""
    if isinstance(source, str):
        store = ItemStore(spark, source)
        if store.table.version or not is_parquet(spark, source):
            store.table.require()
            return store
    return None


def read_store_items(
    spark: SparkSession,
    source: Source,
    next_date: str | None = None,
    cz_date: str | None = None,
) -> DataFrame:
    """Load items from a store or a plain table for read-only use.

    ``next_date`` and ``cz_date`` are partition pruning hints for callers that need a single date.
    """
    store = _try_open_store(spark, source)
    return (
        store.items(next_date, cz_date)
        if store
        else read_source_table(spark, source, "schedule_store")
    )


def open_day_lookup(spark: SparkSession, source: Source) -> DayLookup:
    """Return a lookup by dispensing date, backed by a store or a plain table of items."""
    store = _try_open_store(spark, source)
    return (
        store.person_days
        if store
        else partial(persons_on, read_store_items(spark, source))
    )
