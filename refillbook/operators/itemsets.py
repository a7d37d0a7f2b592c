"""Exact frequent itemset mining with a maximum itemset size.

Spark's FP-growth has no size limit: two baskets sharing thirty items would produce a billion
itemsets. This implementation grows itemsets one item at a time and prunes infrequent candidates.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refillbook.functions.columns import ColumnOrName
from refillbook.operators.joins import skew_join
from refillbook.operators.partitions import spread
from refillbook.sources.scratch import stage

_ITEM_RANGE = 2**31
_PREFIXES_PER_PART = 16


def _suffix_from(start: ColumnOrName) -> Column:
    return F.slice("rest", start, F.size("rest"))


def find_frequent_itemsets(
    basket_items: DataFrame, min_baskets: int, max_size: int
) -> DataFrame:
    """Return itemsets (``items``) whose support count (``baskets``) is at least ``min_baskets``.

    ``basket_items`` is a table of distinct ``basket`` and ``item`` (a non-negative int) pairs.

    Each basket is represented as prefixes, each with the items that extend it to a frequent
    itemset. Sorting by ascending frequency keeps these lists short, and their length is bounded by
    the number of frequent items. Long lists are split and repartitioned before being extended, so
    a very large basket is distributed across all tasks.
    """
    frequent_items = stage(
        basket_items.groupBy("item")
        .agg(F.count("*").alias("baskets"))
        .filter(F.col("baskets") >= min_baskets)
        .withColumn("next", F.col("baskets") * _ITEM_RANGE + F.col("item"))
    )
    results = [frequent_items.select(F.array("item").alias("items"), "baskets")]
    extensions = skew_join(basket_items, frequent_items, ["item"]).select(
        "basket", "next"
    )
    prefix_cols: list[str] = []

    for size in range(2, max_size + 1):
        extension_lists = (
            extensions.groupBy("basket", *prefix_cols)
            .agg(F.sort_array(F.collect_list("next")).alias("rest"))
            .filter(F.size("rest") > 1)
        )
        starts = F.sequence(F.lit(1), F.size("rest") - 1, F.lit(_PREFIXES_PER_PART))
        parts = extension_lists.withColumn("start", F.explode(starts)).withColumn(
            "rest", _suffix_from("start")
        )
        prefixes = spread(parts, "basket", *prefix_cols, "start").select(
            "*",
            F.posexplode(F.slice("rest", 1, _PREFIXES_PER_PART)).alias(
                "at", f"item_{size - 1}"
            ),
        )
        prefix_cols = [*prefix_cols, f"item_{size - 1}"]
        suffixes = prefixes.filter(F.col("at") + 1 < F.size("rest")).select(
            "basket", *prefix_cols, _suffix_from(F.col("at") + 2).alias("rest")
        )
        candidates = (stage(suffixes) if size < max_size else suffixes).select(
            "basket", *prefix_cols, F.explode("rest").alias("next")
        )
        frequent_itemsets = stage(
            candidates.groupBy(*prefix_cols, "next")
            .agg(F.count("*").alias("baskets"))
            .filter(F.col("baskets") >= min_baskets)
        )
        items = [
            (F.col(name) % _ITEM_RANGE).cast("int") for name in (*prefix_cols, "next")
        ]
        results.append(
            frequent_itemsets.select(F.array(*items).alias("items"), "baskets")
        )
        extensions = skew_join(
            candidates, frequent_itemsets, [*prefix_cols, "next"], "left_semi"
        )

    return reduce(DataFrame.unionByName, results)
