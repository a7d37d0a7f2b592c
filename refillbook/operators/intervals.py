"""Operations on date intervals with inclusive ``first_day`` and ``last_day`` bounds.

Intervals are aggregated to one row per key and day before any window is applied. Window partition
size is therefore bounded by the date range, regardless of how many rows a key has.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refillbook.operators.joins import with_group_aggregates
from refillbook.operators.ordering import preceding_frame, cumulative_frame
from refillbook.operators.partitions import repartition_by_row_count, spread

_BIN_SIZE_DAYS = 32
_INTERVALS_PER_SALT = 128


def merge_intervals(
    intervals: DataFrame, keys: Sequence[str], max_gap: int = 0, row_count: int = 0
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most ``max_gap`` uncovered days apart.

    The result has ``span_no`` (1-based, in date order), ``first_day``, ``last_day`` and
    ``starts``, the number of distinct start dates among the merged intervals.
    Pass an approximate ``row_count`` to keep partitions small on large inputs.
    """
    window = Window.partitionBy(*keys).orderBy("first_day")
    gap = F.datediff("first_day", F.max("last_day").over(preceding_frame(window))) - 1
    longest_per_start = intervals.groupBy(*keys, "first_day").agg(
        F.max("last_day").alias("last_day")
    )
    if keys:
        longest_per_start = repartition_by_row_count(
            longest_per_start, row_count, *keys
        )
    return (
        longest_per_start.withColumn("_opens", F.when(gap <= max_gap, 0).otherwise(1))
        .withColumn(
            "span_no", F.sum("_opens").over(cumulative_frame(window)).cast("int")
        )
        .groupBy(*keys, "span_no")
        .agg(
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            F.count("*").alias("starts"),
        )
    )


def compute_overlap_depth(intervals: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Split each key's covered days into ranges of constant ``depth`` (active interval count)."""
    boundaries = F.array(
        F.struct(F.col("first_day").alias("day"), F.lit(1).alias("step")),
        F.struct(F.date_add("last_day", 1).alias("day"), F.lit(-1).alias("step")),
    )
    window = Window.partitionBy(*keys).orderBy("day")
    return (
        intervals.select(*keys, F.inline(boundaries))
        .groupBy(*keys, "day")
        .agg(F.sum("step").alias("step"))
        .select(
            *keys,
            F.col("day").alias("first_day"),
            F.date_sub(F.lead("day").over(window), 1).alias("last_day"),
            F.sum("step").over(cumulative_frame(window)).alias("depth"),
        )
        .filter(F.col("depth") > 0)
    )


def find_interval_overlaps(
    intervals: DataFrame, keys: Sequence[str], label_col: str
) -> DataFrame:
    """Find overlaps between intervals with the same key and different labels.

    Labels are returned as ``<label_col>_a`` < ``<label_col>_b``. This is a binned range join: a
    pair is matched only in the roughly month-long bin where the later interval starts, so cost
    scales with the overlaps rather than the rows per key. Skewed bins are salted across tasks.
    """
    bin_keys = [*keys, "_cell"]
    first_bin, last_bin = (
        F.floor(F.unix_date(day) / _BIN_SIZE_DAYS) for day in ("first_day", "last_day")
    )
    binned = intervals.withColumn("_cell", F.explode(F.sequence(first_bin, last_bin)))
    candidates = with_group_aggregates(binned, bin_keys, _spans=F.count("*")).filter(
        F.col("_spans") > 1
    )
    num_salts = F.ceil(F.col("_spans") / _INTERVALS_PER_SALT)
    interval = F.struct("first_day", label_col, "last_day")

    later = candidates.filter(F.col("_cell") == first_bin).select(
        *bin_keys,
        F.pmod(F.xxhash64(label_col), num_salts).alias("_salt"),
        interval.alias("later"),
    )
    earlier = candidates.select(
        *bin_keys,
        F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("_salt"),
        interval.alias("earlier"),
    )
    labels = F.col(f"earlier.{label_col}"), F.col(f"later.{label_col}")
    return (
        spread(later, *bin_keys, "_salt")
        .join(earlier, [*bin_keys, "_salt"])
        .filter((F.col("earlier") < F.col("later")) & (labels[0] != labels[1]))
        .filter(F.col("later.first_day") <= F.col("earlier.last_day"))
        .select(
            *keys,
            F.least(*labels).alias(f"{label_col}_a"),
            F.greatest(*labels).alias(f"{label_col}_b"),
            "later.first_day",
            F.least("earlier.last_day", "later.last_day").alias("last_day"),
        )
    )
