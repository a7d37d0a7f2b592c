"""A published store's table: bucketed by key, indexed by dispensing date, and in the catalog.

Items are partitioned by due month, so looking up a person's dispensing date would need a full table
scan. A secondary index avoids this with one narrow entry per person and date, which is partitioned
by dispensing month and lists the due months of its items.

A single version file lists the folders of both the table and the index, so they are updated
atomically, whichever job writes. The catalog only mirrors that file, and is synced whenever the
store is opened.
"""

from collections.abc import Collection, Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from refillbook.functions.columns import is_in_strings
from refillbook.functions.dates import month_partition, slash_date
from refillbook.sources.catalog_tables import CatalogTable
from refillbook.sources.scratch import stage_with_metrics
from refillbook.sources.versioned import PARTITION_FOLDER, Draft, VersionedTable

INDEX_KEY = ("cz_date", "person_name")
INDEX_SCHEMA = (
    "cz_date string, person_name string, item_count long, due_months map<string, long>"
)
INDEX_SUFFIX = "_by_day"
DUE_MONTH = "due_month"
DISPENSED_MONTH = "dispensed_month"


class CatalogSpec(NamedTuple):
    """A store's catalog table name and its number of buckets per monthly partition."""

    name: str
    buckets: int


def dispensed_month() -> Column:
    """Return the index partition value for ``cz_date``."""
    return month_partition(slash_date("cz_date"))


def _sum_counts(counts: DataFrame) -> DataFrame:
    total = F.sum("item_count").alias("item_count")
    return counts.groupBy(*INDEX_KEY, DUE_MONTH).agg(total).filter("item_count <> 0")


def _build_index_entries(counts: DataFrame) -> DataFrame:
    month_counts = F.map_from_entries(
        F.sort_array(F.collect_list(F.struct(DUE_MONTH, "item_count")))
    )
    aggregates = F.sum("item_count").alias("item_count"), month_counts.alias(
        "due_months"
    )
    return _sum_counts(counts).groupBy(*INDEX_KEY).agg(*aggregates)


class IndexedTable(VersionedTable):
    """A versioned table of items, registered in the catalog as ``<name>`` and ``<name>_by_day``.

    The index holds the ``item_count`` for each distinct ``cz_date`` and ``person_name`` pair,
    compared as exact strings, and the count per due month in ``due_months``. Items with a null in
    either key column are not indexed.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        partition: Column,
        key: Sequence[str],
        publication: CatalogSpec,
    ):
        super().__init__(spark, location, partition, order=key)
        self.publication = name, num_buckets = publication
        self.by_key = CatalogTable(
            spark, name, location, DUE_MONTH, tuple(key), num_buckets
        )
        self.by_day = CatalogTable(
            spark, name + INDEX_SUFFIX, location, DISPENSED_MONTH
        )
        catalog_versions = {table.version() for table in (self.by_key, self.by_day)}
        if self._is_indexed and catalog_versions != {self.version}:
            self._update_catalog()

    @property
    def index_partitions(self) -> dict[str, str]:
        """The index folder for each dispensing month, relative to the table location."""
        return self.notes.get("index", {})

    @property
    def _is_indexed(self) -> bool:
        return "index" in self.notes

    def index(self, months: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the index, optionally limited to the given months."""
        partitions = self.index_partitions
        folders = [
            partitions[month]
            for month in partitions
            if months is None or month in months
        ]
        return self._read_folders(folders, INDEX_SCHEMA)

    def index_for(self, df: DataFrame) -> DataFrame:
        """Return the index entries for the dispensing months in ``df``, to be joined with it.

        Spark determines these months at runtime and prunes all other partitions. There are at most
        3,601 distinct month values, so they can be broadcast regardless of the size of ``df``.
        """
        self.require()
        input_months = df.select(
            F.explode(F.collect_set(dispensed_month())).alias(DISPENSED_MONTH)
        )
        months = input_months.filter(
            is_in_strings(DISPENSED_MONTH, self.index_partitions)
        )
        entries = self.by_day.read().join(
            F.broadcast(months), DISPENSED_MONTH, "left_semi"
        )
        return entries.drop(DISPENSED_MONTH)

    def join(self, keys: DataFrame, how: str, partitions: Collection[str]) -> DataFrame:
        self.require()
        # If the keys had more partitions than the table has buckets, Spark would shuffle the items.
        bucketed_keys = self._in_buckets(keys.select(*self.order))
        return self.by_key.in_partitions(partitions).join(
            bucketed_keys, list(self.order), how
        )

    def items_behind(self, index_entries: DataFrame) -> DataFrame:
        """Read all items in the monthly partitions referenced by the given index entries."""
        months = index_entries.select(F.explode(F.map_keys("due_months"))).distinct()
        return self.read({month for (month,) in months.collect()})

    def write(self, df: DataFrame, *args: Any, **kwargs: Any) -> None:
        super().write(self._in_buckets(df), *args, **kwargs)

    def replace(
        self, old_keys: DataFrame, df: DataFrame, partitions: Collection[str]
    ) -> None:
        """Replace rows by key, shuffling only the keys and new rows, not the retained items."""
        super().replace(old_keys, self._in_buckets(df), partitions)

    def publish(
        self, draft: Draft, replacing: Collection[str] = (), **notes: Any
    ) -> None:
        folders = self._partition_folders(draft.folder)
        items = self._read_folders(folders.values(), StructType.fromJson(draft.schema))
        # The catalog allows one folder per partition, so appending to a month rewrites it.
        appended_months = (folders.keys() & self.partitions.keys()).difference(
            replacing
        )
        if appended_months:
            merged_df = items.unionByName(
                self.read(appended_months), allowMissingColumns=True
            )
            self.write(merged_df, {*replacing, *appended_months}, **notes)
            return

        deltas = self._counted(items, 1)
        if self._is_indexed:
            deltas = deltas.union(self._counted(self.read(replacing), -1))
        index = self._changed_index(_sum_counts(deltas))
        super().publish(
            draft, replacing, publication=self.publication, index=index, **notes
        )

    def truncate(self, **notes: Any) -> None:
        super().truncate(index={}, **notes)

    def drop(self) -> None:
        self.drop_names()
        super().drop()

    def drop_names(self) -> None:
        """Unregister both tables from the catalog until the store is opened again."""
        self.by_key.drop()
        self.by_day.drop()

    def _in_buckets(self, df: DataFrame) -> DataFrame:
        return df.repartition(self.by_key.buckets, *self.order)

    def _save(
        self, df: DataFrame, location: str, partition_cols: Sequence[str]
    ) -> None:
        self.by_key.write_buckets(df, location, *partition_cols)

    def _counted(self, items: DataFrame, sign: int) -> DataFrame:
        count = F.lit(sign).alias("item_count")
        return items.select(*INDEX_KEY, self.partition.alias(DUE_MONTH), count).dropna()

    def _changed_index(self, deltas: DataFrame) -> dict[str, str]:
        """Rewrite the index partitions whose counts changed and return the new index's folders."""
        deltas, _, metrics = stage_with_metrics(
            deltas, months=F.collect_set(dispensed_month())
        )
        months = metrics["months"]
        if not months:
            return self.index_partitions
        target = self._new_folder()
        counts = deltas.union(
            self.index(months).select(*INDEX_KEY, F.explode("due_months"))
        )
        entries = _build_index_entries(counts).withColumn(
            PARTITION_FOLDER, dispensed_month()
        )
        rebalanced_df = entries.hint("rebalance", PARTITION_FOLDER, "cz_date")
        sorted_df = rebalanced_df.sortWithinPartitions(PARTITION_FOLDER, *INDEX_KEY)
        sorted_df.write.parquet(target.location, partitionBy=PARTITION_FOLDER)
        unchanged = {
            month: folder
            for month, folder in self.index_partitions.items()
            if month not in months
        }
        return unchanged | self._partition_folders(target.name)

    def _publish(self, state: dict[str, Any]) -> None:
        super()._publish(state)
        if state:
            self._update_catalog()

    def _update_catalog(self) -> None:
        month_folders = {month: folder for month, (folder,) in self.partitions.items()}
        prepared_table = self.by_key.prepare(self.schema, month_folders, self.version)
        index_schema = StructType.fromDDL(INDEX_SCHEMA)
        prepared_index = self.by_day.prepare(
            index_schema, self.index_partitions, self.version
        )
        self.by_key.switch_to(prepared_table)
        self.by_day.switch_to(prepared_index)
