"""Repartition data ahead of steps whose cost is not reflected in their input size.

Spark sizes tasks by input bytes, so it would run such steps with too little parallelism. It uses
the compressed size, and a task that sorts its rows may need thirty times as much memory.
"""

from contextlib import AbstractContextManager, nullcontext
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from refillbook.functions.columns import ColumnOrName
from refillbook.session import session_options
from refillbook.sources.scratch import stage

TASK_ROWS_SETTING = "spark.refillbook.taskRows"
DEFAULT_TASK_ROWS = 250_000

SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
SMALL_SPLIT = "16m"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by key across all shuffle partitions, preventing AQE from coalescing them."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows per sort task."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def _required_partitions(spark: SparkSession, row_count: int) -> int | None:
    """Return the partitions needed, rounded up to full task waves, or None if one wave suffices."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    num_waves = ceil(row_count / (get_rows_per_task(spark) * parallelism))
    return num_waves * parallelism if num_waves > 1 else None


def target_partition_count(spark: SparkSession, row_count: int) -> int:
    """Return the configured shuffle partition count, raised if ``row_count`` rows need more."""
    return max(
        get_shuffle_partitions(spark), _required_partitions(spark, row_count) or 0
    )


def repartition_by_row_count(df: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition by key, scaling the partition count with the estimated ``row_count``."""
    num_partitions = _required_partitions(df.sparkSession, row_count)
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions
        else df.repartition(*keys)
    )


def sort_with_scaled_partitions(
    df: DataFrame, row_count: int, *order: ColumnOrName
) -> DataFrame:
    """Sort globally, scaling the partition count with the estimated ``row_count``."""
    if num_partitions := _required_partitions(df.sparkSession, row_count):
        return df.repartitionByRange(num_partitions, *order).sortWithinPartitions(
            *order
        )
    return df.orderBy(*order)


def scaled_shuffle_partitions(
    spark: SparkSession, row_count: int
) -> AbstractContextManager:
    """Return a context manager that sizes the shuffles run in it for about ``row_count`` rows.

    Unlike with :func:`repartition_by_row_count`, Spark can still apply map-side aggregation,
    broadcast the small side of a join and split skewed partitions.
    """
    if num_partitions := _required_partitions(spark, row_count):
        options = {
            "spark.sql.shuffle.partitions": str(num_partitions),
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
        return session_options(spark, options)
    return nullcontext()


def stage_with_scaled_partitions(df: DataFrame, row_count: int) -> DataFrame:
    """Stage ``df`` with shuffles sized for about ``row_count`` rows. No-op for small inputs."""
    if not _required_partitions(df.sparkSession, row_count):
        return df
    with scaled_shuffle_partitions(df.sparkSession, row_count):
        return stage(df)


def limit_split_size(spark: SparkSession, row_count: int) -> None:
    """Use small input splits for large row counts, unless the session already sets a split size.

    A map task that writes to hundreds of shuffle partitions buffers its whole split in memory. The
    setting is not restored, because Spark only reads it when the query executes.
    """
    if (
        _required_partitions(spark, row_count)
        and spark.conf.get(SPLIT_SETTING, None) is None
    ):
        spark.conf.set(SPLIT_SETTING, SMALL_SPLIT)


def scan_parallelism(df: DataFrame) -> int:
    """Return the larger of a scan's partition count and the default parallelism."""
    return max(
        df.rdd.getNumPartitions(), df.sparkSession.sparkContext.defaultParallelism
    )


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan only if it has too few partitions to keep the cluster busy."""
    parallelism = scan_parallelism(df)
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() * 2 < parallelism
        else df
    )
