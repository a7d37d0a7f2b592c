"""Daily reports on stored bookings: patient worklists, stock demand and open items."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refillbook.functions.dates import slash_date
from refillbook.operators.intervals import merge_intervals, compute_overlap_depth
from refillbook.operators.joins import skew_join
from refillbook.operators.ordering import with_group_row_number
from refillbook.sources.tables import table


def with_last_due_date(items: DataFrame) -> DataFrame:
    """Add ``last_due_date``, the latest ``due_date`` for the item's table key.

    Rescheduling a booking leaves a stale item. Few keys are rescheduled, so only those are joined.
    """
    rescheduled = (
        items.groupBy("table_key")
        .agg(F.min("due_date").alias("first"), F.max("due_date").alias("last_due_date"))
        .filter(F.col("first") < F.col("last_due_date"))
        .drop("first")
    )
    return skew_join(items, rescheduled, ["table_key"], "left").withColumn(
        "last_due_date", F.coalesce("last_due_date", "due_date")
    )


def get_current_bookings(items: DataFrame) -> DataFrame:
    """Return the items with the latest valid ``due_date`` for their table key."""
    dated = items.withColumn("due_date", slash_date("next_date"))
    return with_last_due_date(dated).filter(F.col("due_date") == F.col("last_due_date"))


def build_worklist(items: DataFrame) -> DataFrame:
    """List the patients due each day, ranked by name, with the medicines to prepare."""
    due_patients = (
        get_current_bookings(items.filter(F.col("person_name").isNotNull()))
        .groupBy("due_date", "person_name")
        .agg(
            F.count("*").alias("item_count"),
            F.array_join(F.sort_array(F.collect_set("medicine")), "|").alias(
                "medicines"
            ),
            F.min(slash_date("expiry")).alias("first_expiry"),
        )
    )
    return with_group_row_number(
        due_patients, ["due_date"], ["person_name"], "day_rank"
    ).select(
        "due_date", "person_name", "day_rank", "item_count", "medicines", "first_expiry"
    )


def compute_stock_demand(items: DataFrame) -> DataFrame:
    """Compute demand per medicine and due date, with a rolling 7-day total starting on that date."""
    week_window = (
        Window.partitionBy("medicine")
        .orderBy(F.unix_date("due_date"))
        .rangeBetween(0, 6)
    )
    return (
        get_current_bookings(items.dropna(subset=["medicine", "total_amount"]))
        .groupBy("medicine", "due_date")
        .agg(
            F.count_distinct("person_name").alias("persons"),
            F.sum("total_amount").alias("day_amount"),
        )
        .withColumn(
            "week_amount", F.sum("day_amount").over(week_window).cast("decimal(28,2)")
        )
    )


def _daily_overlap_counts(intervals: DataFrame, output_col: str) -> DataFrame:
    calendar_date = F.explode(F.sequence("first_day", "last_day")).alias(
        "calendar_date"
    )
    return compute_overlap_depth(intervals).select(
        calendar_date, F.col("depth").alias(output_col)
    )


def open_items(items: DataFrame) -> DataFrame:
    """Count open (due but not yet expired) items and persons, and expiring items, per day.

    Counts are derived from interval endpoints to avoid exploding each item into one row per day.
    Each person's intervals are merged first, which makes the person count exact.
    """
    intervals = items.select(
        "person_name",
        slash_date("next_date").alias("first_day"),
        slash_date("expiry").alias("last_day"),
    ).filter(F.col("first_day") <= F.col("last_day"))
    person_intervals = merge_intervals(
        intervals.filter(F.col("person_name").isNotNull()), ["person_name"]
    )
    expiring = intervals.groupBy(F.col("last_day").alias("calendar_date")).agg(
        F.count("*").alias("expiring_items")
    )
    return (
        _daily_overlap_counts(intervals, "open_items")
        .join(
            _daily_overlap_counts(person_intervals, "open_persons"),
            "calendar_date",
            "left",
        )
        .join(expiring, "calendar_date", "left")
        .fillna(0)
    )


def due_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily worklist for the pharmacy counter."""
    return build_worklist(table(spark, data_dir, "schedule_store"))


def stock_demand_by_due_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stock required for booked return visits, per medicine and due date."""
    return compute_stock_demand(table(spark, data_dir, "schedule_store"))


def open_items_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of open bookings and of persons with an open booking."""
    return open_items(table(spark, data_dir, "schedule_store"))
