"""Keyed store of scheduled return visits, backed by a versioned table.

Items are partitioned by the month of ``next_date``. That column is part of the primary key, so each
key maps to one partition, a load rewrites only the affected months, and a lookup by full key reads
one month. Files are sorted by key to enable data skipping.
A published store is also bucketed, indexed and registered in the catalog; see ``sources.indexed``.
"""

from collections.abc import Collection
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refillbook.functions.columns import is_in_strings
from refillbook.functions.dates import month_partition, slash_date
from refillbook.operators.joins import deduplicate_keep_last
from refillbook.sources.indexed import INDEX_KEY, IndexedTable, CatalogSpec
from refillbook.sources.scratch import new_scratch_path, stage_with_metrics
from refillbook.sources.versioned import VersionedTable

STORE_KEY = ("table_key", "next_date")
ITEM_ATTRIBUTES = (
    "person_name",
    "hospital",
    "medicine",
    "total_amount",
    "expiry",
    "cz_date",
)
ITEM_COLUMNS = (*STORE_KEY, *ITEM_ATTRIBUTES)
DEFAULT_BUCKETS = 16

# Maps item columns to their field names in JSON exports and dumps.
JSON_NAMES = {
    "table_key": "tableKey",
    "next_date": "nextDate",
    "person_name": "name",
    "hospital": "hospital",
    "medicine": "medicine",
    "total_amount": "total_amount",
    "expiry": "expiry",
    "cz_date": "czDate",
}


class NotPublishedError(ValueError):
    """Raised when the store has no catalog name or index yet."""


class ItemStore:
    """A table with one item per ``table_key`` and ``next_date``."""

    def __init__(self, spark: SparkSession, location: str, month_of: str = "next_date"):
        month = month_partition(slash_date(month_of))
        self.table = VersionedTable(spark, location, month, order=STORE_KEY)
        if "publication" in self.table.notes:
            self._open_as(CatalogSpec(*self.table.notes["publication"]))

    @classmethod
    def existing(cls, spark: SparkSession, location: str) -> Self:
        """Open an existing store. Raises if it is missing, so a job fails before any writes."""
        store = cls(spark, location)
        store.table.require()
        return store

    @property
    def is_published(self) -> bool:
        """Whether the store is indexed and registered in the catalog."""
        return isinstance(self.table, IndexedTable)

    def create(
        self, items: DataFrame, name: str | None = None, buckets: int = DEFAULT_BUCKETS
    ) -> None:
        """Create the store from items with unique keys. Fails if the store already exists.

        If ``name`` is given, the store is published on creation.
        """
        if self.table.exists:
            raise FileExistsError(f"there already is a store at {self.table.location}")
        if name:
            self._open_as(CatalogSpec(name, buckets))
        self.table.write(items)

    def publish_as(self, name: str, buckets: int = DEFAULT_BUCKETS) -> None:
        """Rewrite the store as a bucketed table, build its index, and register both as ``name``."""
        previous_table = self.table
        was_published = self.is_published
        self._open_as(CatalogSpec(name, buckets))
        self.table.write(previous_table.read(), replacing=previous_table.partitions)
        if was_published and previous_table.by_key.version() != self.table.version:
            previous_table.drop_names()

    def indexed(self) -> IndexedTable:
        """Return the indexed table. Raises ``NotPublishedError`` if the store is unpublished."""
        if not self.is_published:
            raise NotPublishedError(
                f"publish the store at {self.table.location} to index it"
            )
        return self.table

    def items(
        self, in_month_of: str | None = None, dispensed_on: str | None = None
    ) -> DataFrame:
        """Return the current items, optionally pruned by a ``next_date`` or ``cz_date`` string.

        ``in_month_of`` reads only the partition of that ``next_date``. On a published store,
        ``dispensed_on`` reads only the partitions that the index lists for that ``cz_date``.
        The result includes all matching items but may include others.
        Raises ``MissingTableError`` if the store does not exist.
        """
        if in_month_of is not None:
            df = self.table.read([self._month_of(in_month_of)])
        elif dispensed_on is not None and self.is_published:
            index_df = self.indexed().index([self._month_of(dispensed_on)])
            df = self.indexed().items_behind(
                index_df.filter(F.col("cz_date") == dispensed_on)
            )
        else:
            df = self.table.read()
        return df.select(*ITEM_COLUMNS)

    def person_days(self, days: Collection[str]) -> DataFrame:
        """Return the date and person of items dispensed on ``days``, given as yyyy/MM/dd.

        May contain duplicates. A published store reads only the matching months of its index.
        """
        if not self.is_published:
            return persons_on(self.items(), days)
        return persons_on(
            self.indexed().index({day[:7].replace("/", "-") for day in days}), days
        )

    def add(self, items: DataFrame) -> None:
        """Append items without rewriting existing data. Their keys must not be in the store."""
        self.table.write(
            self.table.read(()).unionByName(items, allowMissingColumns=True)
        )

    def upsert(self, items: DataFrame, months: Collection[str] | None = None) -> None:
        """Upsert items with unique keys. Each fully replaces any stored item with the same key.

        Pass the items' ``months`` to avoid an extra pass to compute them.
        """
        if months is None:
            items, months = self._with_months(items)
        self.replace(items, items, months)

    def upsert_newest(self, items: DataFrame, *version_cols: str) -> None:
        """Upsert items along with their version columns, keeping the highest version per key."""
        items, months = self._with_months(items)
        if months:
            union_df = self.table.read(months).unionByName(
                items, allowMissingColumns=True
            )
            self.table.write(
                deduplicate_keep_last(union_df, STORE_KEY, version_cols),
                replacing=months,
            )

    def replace(
        self, delete_keys_df: DataFrame, items: DataFrame, months: Collection[str]
    ) -> None:
        """Atomically delete keys and insert non-conflicting items within the given months."""
        if months:
            self.table.replace(delete_keys_df, items, months)

    def _month_of(self, date_str: str) -> str:
        date_df = self.table.spark.sql("VALUES (?) AS days(day)", [date_str])
        return date_df.select(month_partition(slash_date("day"))).first()[0]

    def _open_as(self, catalog_spec: CatalogSpec) -> None:
        spark = self.table.spark
        location = self.table.location
        month = self.table.partition
        self.table = IndexedTable(spark, location, month, STORE_KEY, catalog_spec)

    def _with_months(self, items: DataFrame) -> tuple[DataFrame, list[str]]:
        staged = stage_with_metrics(items, months=F.collect_set(self.table.partition))
        return staged.rows, staged.metrics["months"]


def persons_on(items: DataFrame, days: Collection[str]) -> DataFrame:
    """Select ``cz_date`` and ``person_name`` for the given days, using predicate pushdown.

    Keys start with the dispensing date, so a scan of a store's files skips the other dates.
    """
    return items.filter(is_in_strings("cz_date", days)).select(*INDEX_KEY)


def create_working_copy(items: DataFrame) -> str:
    """Copy items into a new store in scratch space, and return its location."""
    location = new_scratch_path(items.sparkSession)
    ItemStore(items.sparkSession, location).create(items)
    return location
