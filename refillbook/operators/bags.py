"""Compare two DataFrames as multisets, counting duplicates and using null-safe equality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compare_multisets(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return each distinct row with its ``both``, ``left_only`` and ``right_only`` counts.

    The counts match ``intersectAll`` and ``exceptAll`` in each direction. Those need one shuffle
    each and materialize all duplicates of a row in one task's memory. This computes all three in a
    single shuffle, with map-side partial aggregation.
    """
    tagged = left.withColumn("_left", F.lit(True)).unionByName(
        right.withColumn("_left", F.lit(False))
    )
    left_count = F.count_if("_left")
    right_count = F.count_if(~F.col("_left"))
    common_count = F.least(left_count, right_count)
    return tagged.groupBy(*left.columns).agg(
        common_count.alias("both"),
        (left_count - common_count).alias("left_only"),
        (right_count - common_count).alias("right_only"),
    )
