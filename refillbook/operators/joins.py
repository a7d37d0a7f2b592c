"""Joins, group aggregates and deduplication for data with skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refillbook.functions.columns import ColumnOrName
from refillbook.sources.scratch import stage


def skew_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution can always split a skewed key of ``df``.

    Spark splits a skewed partition only if both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. Grouping by the join keys, in the lookup or after
    the join, silently disables this. Adding a hash of the keys to the join condition forces
    dedicated shuffles for the join. A small lookup is still broadcast.
    """
    key_hash = F.xxhash64(*keys)
    return (
        df.withColumn("_key_hash", key_hash)
        .join(lookup.withColumn("_key_hash", key_hash), ["_key_hash", *keys], how)
        .drop("_key_hash")
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], reused: bool = False, **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window but without moving a group to one partition.

    Rows with a null key get nulls. ``df`` is scanned twice, so pass a table, not an expensive plan.
    Set ``reused`` to stage the aggregates if the result is used repeatedly. Each use then scans
    ``df`` once, and avoids shuffling it if the aggregates are small enough to broadcast.
    """
    agg_df = df.groupBy(*keys).agg(
        *[agg.alias(name) for name, agg in aggregates.items()]
    )
    return skew_join(df, stage(agg_df) if reused else agg_df, keys, "left")


def with_match_flag(
    df: DataFrame, other: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Add a flag for whether each row's join key exists in ``other``. Null keys never match."""
    other_keys = other.select(*keys).distinct().withColumn(output_col, F.lit(True))
    return skew_join(df, other_keys, keys, "left").withColumn(
        output_col, F.col(output_col).isNotNull()
    )


def find_duplicate_key_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose non-null key occurs more than once. ``df`` is scanned twice."""
    duplicate_keys = df.groupBy(*keys).count().filter(F.col("count") > 1)
    return skew_join(df, duplicate_keys, keys, "left_semi")


def deduplicate_keep_last(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Keep the last row per key by ``order_by``. Duplicates are reduced before the shuffle.

    Spark uses sort-based aggregation for whole rows. Grouping by a hash first lets that sort
    compare numbers rather than long strings.
    """
    payload = F.struct(*[name for name in df.columns if name not in keys])
    return (
        df.groupBy(F.xxhash64(*keys), *keys)
        .agg(F.max_by(payload, F.struct(*order_by)).alias("_last"))
        .select(*[name if name in keys else f"_last.{name}" for name in df.columns])
    )
