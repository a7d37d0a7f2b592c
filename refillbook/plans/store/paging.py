"""Scan the store in key order using resumable keyset pagination."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refillbook.operators.ordering import with_global_row_number
from refillbook.sources import inputs
from refillbook.sources.inputs import Source
from refillbook.sources.runs import JobResult
from refillbook.sources.scratch import stage_with_metrics
from refillbook.sources.store import ITEM_COLUMNS, STORE_KEY
from refillbook.sources.tables import table

PAGE_SIZE = 10_000

PageKey = tuple[str, str]

# Keys start with a date and a name. These prefix lengths include part of the name, or end at the
# day, month or year.
_KEY_PREFIXES = (13, 11, 10, 7, 4)


def _validate_page_size(page_size: int) -> None:
    if page_size < 1:
        raise ValueError("a page holds at least one item")


def _filter_after_key(items: DataFrame, key: PageKey) -> DataFrame:
    table_key, next_date = key
    return items.filter(F.col("table_key") >= table_key).filter(
        (F.col("table_key") > table_key) | (F.col("next_date") > next_date)
    )


def _narrow_by_key_prefix(
    remaining: DataFrame, table_key: str, page_size: int
) -> DataFrame | None:
    """Filter by the longest key prefix that matches more than a page of items, or return None."""
    for prefix in dict.fromkeys(table_key[:length] for length in _KEY_PREFIXES):
        items = remaining.filter(F.col("table_key").startswith(prefix))
        if items.count() > page_size:
            return items
    return None


def read_page(
    items: DataFrame, page_size: int = PAGE_SIZE, last_key: PageKey | None = None
) -> tuple[DataFrame, PageKey | None]:
    """Return the page after ``last_key`` and the resume key, which is None on the last page.

    A narrow key range is tried first so that the scan can skip most of a sorted store.
    """
    _validate_page_size(page_size)
    remaining = items if last_key is None else _filter_after_key(items, last_key)
    narrowed = (
        None
        if last_key is None
        else _narrow_by_key_prefix(remaining, last_key[0], page_size)
    )
    page_items = (
        (remaining if narrowed is None else narrowed)
        .orderBy(*STORE_KEY)
        .limit(page_size)
    )
    page = stage_with_metrics(page_items, end=F.max(F.struct(*STORE_KEY)))
    end_key = tuple(page.metrics["end"]) if page.row_count == page_size else None
    is_last_page = narrowed is None and (
        end_key is None or _filter_after_key(items, end_key).isEmpty()
    )
    return page.rows.orderBy(*STORE_KEY), None if is_last_page else end_key


def run_page(
    spark: SparkSession,
    store: Source,
    page_size: int = PAGE_SIZE,
    last_table_key: str | None = None,
    last_next_date: str | None = None,
) -> JobResult:
    """Read one page and report the ``resume_key`` for the next, which is null on the last page."""
    if (last_table_key is None) != (last_next_date is None):
        raise ValueError(
            "a key to resume from needs both its table key and its next date"
        )
    last_key = None if last_table_key is None else (last_table_key, last_next_date)
    page, resume_key = read_page(
        inputs.read_store_items(spark, store), page_size, last_key
    )
    return JobResult(page, {"resume_key": resume_key})


def all_pages(items: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Assign page numbers and positions consistent with :func:`read_page`, using a single sort."""
    _validate_page_size(page_size)
    page_position = ((F.col("position") - 1) % page_size + 1).cast("int")
    is_resume_key = (page_position == page_size) & (F.col("position") < items.count())
    return with_global_row_number(items, STORE_KEY, "position").select(
        F.expr(f"(position - 1) div {page_size:d} + 1").alias("page_no"),
        page_position.alias("page_position"),
        is_resume_key.alias("is_resume_key"),
        *ITEM_COLUMNS,
    )


def store_scan_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the whole store in pages of 10,000 items."""
    return all_pages(table(spark, data_dir, "schedule_store"))
