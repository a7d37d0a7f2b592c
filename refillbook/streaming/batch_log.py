"""A persisted table to which each micro-batch appends its rows exactly once."""

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refillbook.operators.joins import deduplicate_keep_last
from refillbook.sources.versioned import Draft, VersionedTable

Fold = Callable[[DataFrame], DataFrame]


def latest_per(keys: Sequence[str]) -> Fold:
    """Return a merge function that deduplicates by key, keeping the row from the latest batch."""
    return lambda entries: deduplicate_keep_last(entries, keys, ["batch"]).drop("batch")


def all_rows(entries: DataFrame) -> DataFrame:
    """Return all entries without their batch ID. The merge function for append-only logs."""
    return entries.drop("batch")


def _with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn("batch", F.lit(batch_id).cast("long"))


class BatchLog:
    """A log of entries tagged by ``batch``, which ``fold`` merges into the table's current rows.

    A batch writes only its own entries, regardless of table size. Beyond ``max_batches`` batches,
    the entries are compacted with ``fold``. Set ``only_recent`` for a log that only grows, so that
    compacted entries are never rewritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        fold: Fold = all_rows,
        max_batches: int = 32,
        only_recent: bool = False,
    ):
        self.table = VersionedTable(spark, location, F.col("batch"), regroup=False)
        self._fold = fold
        self._max_batches = max_batches
        self._only_recent = only_recent

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has already been committed."""
        return batch_id <= self.table.notes.get("batch", -1)

    def append(self, df: DataFrame, batch_id: int, **notes: Any) -> None:
        """Append a batch with ``notes`` as commit metadata, unless it is already committed."""
        if not self.has(batch_id):
            self.publish(self.draft(df, batch_id), batch_id, **notes)

    def draft(self, df: DataFrame, batch_id: int) -> Draft:
        """Write a batch's entries without committing them."""
        return self.table.draft(_with_batch_id(df, batch_id))

    def publish(self, draft: Draft, batch_id: int, **notes: Any) -> None:
        """Commit a batch's draft and compact the log if needed. No-op if already committed."""
        if self.has(batch_id):
            return
        self.table.publish(draft, batch=batch_id, **notes)
        to_compact = self._batches(
            self.table.notes.get("folded", -1) + 1 if self._only_recent else 0
        )
        if len(to_compact) > self._max_batches:
            compacted_df = _with_batch_id(
                self._fold(self.table.read(to_compact)), batch_id
            )
            self.table.write(compacted_df, replacing=to_compact, folded=batch_id)

    def _batches(self, since: int) -> list[str]:
        return [name for name in self.table.partitions if int(name) >= since]

    def entries(self, since: int = 0) -> DataFrame:
        """Read unmerged entries from batch ``since`` on. May include older, compacted entries."""
        return self.table.read(self._batches(since))

    def rows(self) -> DataFrame:
        """Merge the entries and return the table's current rows."""
        return self._fold(self.entries())
