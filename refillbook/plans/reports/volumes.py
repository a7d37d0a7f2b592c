"""Exact reports on dispensing volume, top drugs, patient retention and drug combinations."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refillbook.operators.claims import dispensings, events
from refillbook.operators.itemsets import find_frequent_itemsets
from refillbook.operators.partitions import stage_with_scaled_partitions
from refillbook.plans.schedule.rows import with_medicine
from refillbook.sources.scratch import stage
from refillbook.sources.tables import table, tables


def monthly_dispensings(lines: DataFrame) -> DataFrame:
    """Return the dispensings with ``month_start``, the first day of their month."""
    return dispensings(lines).withColumn("month_start", F.trunc("cz_date", "month"))


def volume_rollup(lines: DataFrame) -> DataFrame:
    """Count dispensings, receipts and patients by payer, month and form class, with subtotals.

    ``detail`` is the number of these dimensions that a row is grouped by.
    """
    dimensions = ["payer", "month_start", "form_class"]
    by_receipt = monthly_dispensings(lines).groupBy(
        *dimensions, "file_id", "re_line", "person_name"
    )
    return (
        by_receipt.count()
        .rollup(*dimensions)
        .agg(
            (len(dimensions) - F.bit_count(F.grouping_id())).alias("detail"),
            F.sum("count").alias("dispensings"),
            F.count_distinct("file_id", "re_line").alias("receipts"),
            F.count_distinct("person_name").alias("persons"),
        )
        .select("detail", *dimensions, "dispensings", "receipts", "persons")
    )


def top_drugs(lines: DataFrame, master: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top N drugs by distinct patient count for each hospital and month."""
    group_keys = ["hospital_code", "month_start"]
    rank_order = [F.desc("persons"), F.desc("dispensings"), "drug_code"]
    top_ranked = (
        monthly_dispensings(lines)
        .filter(F.col("hospital_code").isNotNull())
        .groupBy(*group_keys, "drug_code")
        .agg(
            F.count_distinct("person_name").alias("persons"),
            F.count("*").alias("dispensings"),
        )
        .withColumn(
            "drug_rank",
            F.row_number().over(Window.partitionBy(group_keys).orderBy(rank_order)),
        )
        .filter(F.col("drug_rank") <= top_n)
    )
    return with_medicine(
        stage_with_scaled_partitions(top_ranked, lines.count()), master
    ).select(
        *group_keys, "drug_rank", "drug_code", "medicine", "persons", "dispensings"
    )


def compute_cohort_retention(lines: DataFrame) -> DataFrame:
    """Compute active patients and retention rate by cohort month and months since that month."""
    active_months = (
        events(lines)
        .select("person_name", F.trunc("cz_date", "month").alias("month"))
        .dropna(subset="person_name")
        .distinct()
    )
    months_since = (
        F.months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    return (
        active_months.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("person_name"))
        )
        .groupBy("cohort_month", months_since)
        .agg(F.count("*").alias("active_persons"))
        .withColumn(
            "cohort_size",
            F.max("active_persons").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("retained", F.col("active_persons") / F.col("cohort_size"))
    )


def drug_combinations(
    lines: DataFrame,
    min_size: int = 2,
    max_size: int = 4,
    min_persons: int = 2,
    min_share: float = 0.001,
) -> DataFrame:
    """Find the drug sets received by at least ``min_persons`` and ``min_share`` of all patients."""
    basket_items = stage(
        dispensings(lines)
        .filter(F.col("person_name").isNotNull())
        .select(
            F.col("person_name").alias("basket"),
            F.col("drug_code").cast("int").alias("item"),
        )
        .distinct()
    )
    total_persons = basket_items.select("basket").distinct().count()
    min_support_count = max(
        min_persons, math.ceil(total_persons * Fraction(str(min_share)))
    )
    sorted_codes = F.sort_array(F.col("items").cast("array<string>"))
    return (
        find_frequent_itemsets(basket_items, min_support_count, max_size)
        .filter(F.size("items") >= min_size)
        .select(
            F.array_join(sorted_codes, ",").alias("drug_codes"),
            F.size("items").alias("set_size"),
            F.col("baskets").alias("persons"),
            (F.col("baskets") / total_persons).alias("person_share"),
        )
    )


def dispensing_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report dispensing volume by payer, month and form class, with subtotals and a grand total."""
    return volume_rollup(table(spark, data_dir, "claim_lines"))


def top_drugs_by_hospital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five drugs by patient count for each hospital and month."""
    return top_drugs(*tables(spark, data_dir, "claim_lines", "drug_master"))


def patient_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report patient retention for each monthly cohort."""
    return compute_cohort_retention(table(spark, data_dir, "claim_lines"))


def frequent_drug_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent combinations of two to four drugs received by the same patient."""
    return drug_combinations(table(spark, data_dir, "claim_lines"))
