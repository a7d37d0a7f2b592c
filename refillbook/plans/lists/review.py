"""Inspect lists before loading: high-water marks, head/tail previews and export diffs."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refillbook.functions.dates import slash_date
from refillbook.operators.joins import skew_join
from refillbook.sources.scratch import stage
from refillbook.sources.tables import table

_PREVIEW_FIELDS = ("person_name", "medicine", "next_date", "total_amount", "cz_date")
_ENTRY_KEY = ("person_name", "hospital", "medicine", "cz_date")
_ENTRY_VALUES = ("next_date", "total_amount", "exp_date")


def compute_high_water_marks(lists: DataFrame) -> DataFrame:
    """Return each list's row counts and first, last and second-last distinct dispensing dates."""
    daily_counts = lists.groupBy("list_id", slash_date("cz_date").alias("day")).count()
    days_desc = F.sort_array(F.collect_list("day"), asc=False)
    return daily_counts.groupBy("list_id").agg(
        F.sum("count").alias("row_count"),
        F.sum(F.when(F.isnull("day"), F.col("count")).otherwise(0)).alias("undated"),
        F.count("day").alias("distinct_days"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.get(days_desc, 1).alias("second_last_day"),
    )


def preview_lists(
    lists: DataFrame, head_size: int = 10, tail_size: int = 5
) -> DataFrame:
    """Return the first and last rows of each list, numbered from both ends.

    Spark applies the rank limit before the shuffle, so each task shuffles only a few rows per list.
    """

    def get_top_n(order: Column, limit: int, rank_col: str) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy("list_id").orderBy(order))
        ranked = lists.select(
            "list_id", "row_no", *_PREVIEW_FIELDS, rank.alias(rank_col)
        )
        return ranked.filter(F.col(rank_col) <= limit)

    head = get_top_n(F.asc("row_no"), head_size, "head_rank")
    tail = get_top_n(F.desc("row_no"), tail_size, "tail_rank")
    position = F.coalesce("head_rank", F.col("count") - F.col("tail_rank") + 1)
    return (
        head.unionByName(tail, allowMissingColumns=True)
        .join(lists.groupBy("list_id").count(), "list_id")
        .filter(F.col("head_rank").isNotNull() | (position > head_size))
        .select(
            "list_id",
            "row_no",
            position.alias("from_start"),
            (F.col("count") - position + 1).alias("from_end"),
            *_PREVIEW_FIELDS,
        )
    )


def diff_exports(lists: DataFrame) -> DataFrame:
    """Return entries added, removed or edited between consecutive exports of each pharmacy's sheet.

    Each row is exploded into up to two comparisons: as the new side for its own export and as the
    old side for the next. A single aggregation by comparison and entry key then covers both sides.
    """
    export_key = ["pharmacy_id", "list_id"]
    export_window = Window.partitionBy("pharmacy_id").orderBy("list_id")
    has_previous = F.lag("list_id").over(export_window).isNotNull()
    comparison_ids = F.array(
        F.when(has_previous, F.col("list_id")), F.lead("list_id").over(export_window)
    )
    exports = stage(
        lists.select(*export_key).distinct().withColumn("comparisons", comparison_ids)
    )

    is_new_side = F.col("list_id") == F.col("compared_at")
    row_struct = F.struct("row_no", F.struct(*_ENTRY_VALUES).alias("values"))
    entries = (
        skew_join(lists, exports, export_key)
        .withColumn("compared_at", F.explode("comparisons"))
        .filter(F.col("compared_at").isNotNull())
        .groupBy("pharmacy_id", "compared_at", *_ENTRY_KEY)
        .agg(
            F.max(F.when(~is_new_side, row_struct)).alias("old"),
            F.max(F.when(is_new_side, row_struct)).alias("new"),
        )
    )
    change_kind = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise("edited")
    )
    return entries.filter(~F.col("old.values").eqNullSafe(F.col("new.values"))).select(
        "pharmacy_id",
        F.col("compared_at").alias("list_id"),
        change_kind.alias("change_kind"),
        F.coalesce("new.row_no", "old.row_no").alias("row_no"),
        "person_name",
        "medicine",
        F.col("old.values.next_date").alias("old_next_date"),
        F.col("new.values.next_date").alias("new_next_date"),
    )


def list_high_water(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the high-water marks of each long-term list."""
    return compute_high_water_marks(table(spark, data_dir, "longterm_list"))


def list_head_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten and last five rows of each long-term list."""
    return preview_lists(table(spark, data_dir, "longterm_list"))


def list_export_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries added, removed or edited between consecutive sheet exports."""
    return diff_exports(table(spark, data_dir, "longterm_list"))
