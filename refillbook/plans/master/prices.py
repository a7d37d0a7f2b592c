"""Compute drug costs using the price in effect on each dispensing date."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refillbook.operators.claims import dispensings
from refillbook.plans.master.editions import CHANGED, NEW
from refillbook.sources.lookup_files import with_master_fields
from refillbook.sources.tables import tables


def build_price_periods(updates: DataFrame) -> DataFrame:
    """Return each code's prices, valid from ``edition`` until ``next_edition`` (null if latest)."""
    edition_window = Window.partitionBy("drug_code").orderBy("edition")
    return (
        with_master_fields(updates)
        .filter(F.col("change").isin(NEW, CHANGED))
        .dropna(subset=["drug_code", "price"])
        .groupBy("drug_code", "edition")
        .agg(F.max_by("price", "line_no").alias("price"))
        .withColumn("next_edition", F.lead("edition").over(edition_window))
    )


def _cost(price_col: str) -> Column:
    """Multiply quantity by a price column at its own decimal scale to avoid precision loss."""
    return (F.col("quantity") * F.col(price_col)).cast("decimal(38,10)")


def compute_monthly_cost(
    claim_lines: DataFrame, master: DataFrame, updates: DataFrame
) -> DataFrame:
    """Aggregate dispensing count, unpriced count and total cost by pharmacy and month.

    Falls back to the master's unit price before a code's first priced edition.
    """
    price_periods = build_price_periods(updates).withColumnRenamed(
        "drug_code", "priced_code"
    )
    as_of_condition = (
        (F.col("drug_code") == F.col("priced_code"))
        & (F.col("edition") <= F.col("cz_date"))
        & (F.col("next_edition").isNull() | (F.col("cz_date") < F.col("next_edition")))
    )
    return (
        dispensings(claim_lines)
        .join(price_periods, as_of_condition, "left")
        .join(master.select("drug_code", "unit_price"), "drug_code", "left")
        .withColumn("cost", F.coalesce(_cost("price"), _cost("unit_price")))
        .groupBy("pharmacy_id", F.trunc("cz_date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("dispensings"),
            F.count_if(F.isnull("cost")).alias("unpriced"),
            F.coalesce(F.sum("cost"), F.lit(0))
            .cast("decimal(28,2)")
            .alias("drug_cost"),
        )
    )


def drug_cost_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pharmacy's monthly drug cost, priced as of the dispensing date."""
    return compute_monthly_cost(
        *tables(spark, data_dir, "claim_lines", "drug_master", "master_lines")
    )
