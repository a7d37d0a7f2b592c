"""Replay a stored table through a streaming job, as in a backfill."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refillbook.sources import files
from refillbook.sources.scratch import new_scratch_path
from refillbook.streaming.job import StreamJob

NUM_DELIVERIES = 3


def assign_delivery_by_key(*keys: str) -> Column:
    """Return a delivery number that hash-partitions rows by ``keys``."""
    return F.pmod(F.xxhash64(*keys), F.lit(NUM_DELIVERIES))


def assign_delivery_by_range(df: DataFrame, column: str) -> Column:
    """Return a delivery number that range-partitions rows by an ascending number or timestamp."""
    is_timestamp = dict(df.dtypes)[column].startswith("timestamp")
    value = F.unix_date(F.to_date(column)) if is_timestamp else F.col(column)
    probabilities = [i / NUM_DELIVERIES for i in range(1, NUM_DELIVERIES)]
    bounds = (
        df.select(value.alias("value"))
        .distinct()
        .approxQuantile("value", probabilities, 0.01)
    )
    return sum(((value > bound).cast("int") for bound in bounds), F.lit(0))


class Feed:
    """Stages rows unchanged and moves them into ``inbox``, one delivery partition at a time."""

    def __init__(self, df: DataFrame, delivery: Column):
        self._spark = spark = df.sparkSession
        self._folder = new_scratch_path(spark)
        self.inbox = new_scratch_path(spark)
        df.withColumn("delivery", delivery).write.parquet(
            self._folder, partitionBy="delivery"
        )
        names = files.list_names(spark, self._folder)
        self.waiting = [name for name in names if name.startswith("delivery=")]
        if self.waiting:
            files.create_folder(spark, self.inbox)
        else:
            df.write.parquet(self.inbox)

    def deliver(self) -> None:
        """Move the next pending delivery, if any, into the inbox."""
        if self.waiting:
            name = self.waiting.pop(0)
            target = files.join_path(self.inbox, name.replace("=", "-"))
            files.move(self._spark, files.join_path(self._folder, name), target)


def replay(
    job: StreamJob, df: DataFrame, delivery: Column, *extra_feeds: Feed
) -> DataFrame:
    """Replay ``df`` through a job, with ``extra_feeds`` for other inputs, and return its result.

    The job resumes from its checkpoint for each delivery, and ``finish`` is called for the last.
    """
    feeds = [Feed(df, delivery), *extra_feeds]
    while True:
        for feed in feeds:
            feed.deliver()
        if not any(feed.waiting for feed in feeds):
            job.finish(feeds[0].inbox)
            return job.result()
        job.catch_up(feeds[0].inbox)
