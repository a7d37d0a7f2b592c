"""Upsert list exports into the store as they arrive."""

from pyspark.sql import DataFrame, SparkSession

from refillbook.plans.lists.items import (
    LIST_ORDER,
    to_store_items,
    rejected_rows,
    with_typed_fields,
)
from refillbook.session import run_concurrently
from refillbook.sources.files import join_path
from refillbook.sources.scratch import new_scratch_path
from refillbook.sources.store import ITEM_COLUMNS, ItemStore, create_working_copy
from refillbook.sources.tables import empty_table, tables
from refillbook.streaming.batch_log import BatchLog
from refillbook.streaming.job import StreamJob
from refillbook.streaming.replay import assign_delivery_by_key, replay


class StoreStream(StreamJob):
    """Upsert complete lists that may arrive out of order, without overwriting newer data.

    Each item is versioned by its source ``list_id`` and ``row_no``, and only a higher version
    replaces it. This also makes reprocessing a batch idempotent.
    """

    input_table = "longterm_list"

    def __init__(self, spark: SparkSession, state: str, store: str):
        super().__init__(spark, state)
        self.store = ItemStore.existing(spark, store)
        self.rejected = BatchLog(spark, join_path(state, "rejected_rows"))

    def apply(self, batch, batch_id):
        typed_df = with_typed_fields(self.as_table(batch))
        run_concurrently(
            self.spark,
            lambda: self.rejected.append(rejected_rows(typed_df), batch_id),
            lambda: self.store.upsert_newest(to_store_items(typed_df), *LIST_ORDER),
        )

    def result(self):
        empty_lineage_df = empty_table(self.spark, "list_id long, row_no long")
        items = self.store.table.read().unionByName(
            empty_lineage_df, allowMissingColumns=True
        )
        return items.select(*ITEM_COLUMNS, *LIST_ORDER)


def stream_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all lists into a copy of the store and return each item with its source list row."""
    lists, items = tables(spark, data_dir, "longterm_list", "schedule_store")
    job = StoreStream(spark, new_scratch_path(spark), create_working_copy(items))
    return replay(job, lists, assign_delivery_by_key("list_id"))
