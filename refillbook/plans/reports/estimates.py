"""Approximate reports that trade a bounded error for small, mergeable sketches."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refillbook.operators.claims import get_drug_code_lines
from refillbook.operators.joins import with_group_aggregates
from refillbook.operators.ordering import cumulative_frame
from refillbook.operators.partitions import stage_with_scaled_partitions
from refillbook.plans.patients.visits import visits
from refillbook.plans.reports.volumes import monthly_dispensings
from refillbook.sources.scratch import stage
from refillbook.sources.tables import table

# 2^13 registers: sketches of at most 8 KB, with a standard error of about 1.2 percent.
SKETCH_BITS = 13

GAP_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def patients_per_drug(lines: DataFrame) -> DataFrame:
    """Count dispensings and estimate monthly and cumulative distinct patients per drug and month.

    The cumulative estimate merges the monthly HyperLogLog sketches, so each patient counts once.
    """
    cumulative_window = cumulative_frame(
        Window.partitionBy("drug_code").orderBy("month_start")
    )
    cumulative_sketch = F.hll_union_agg("sketch").over(cumulative_window)
    estimates = (
        monthly_dispensings(lines)
        .filter(F.col("person_name").isNotNull())
        .groupBy("drug_code", "month_start")
        .agg(
            F.count("*").alias("dispensings"),
            F.hll_sketch_agg("person_name", SKETCH_BITS).alias("sketch"),
        )
        .withColumn("month_persons", F.hll_sketch_estimate("sketch"))
        .withColumn("persons_to_date", F.hll_sketch_estimate(cumulative_sketch))
        .drop("sketch")
    )
    return stage_with_scaled_partitions(estimates, lines.count())


def refill_gap_quantiles(lines: DataFrame) -> DataFrame:
    """Estimate quantiles of the days until a patient's next visit, grouped by days of supply."""
    gap_days = F.datediff("return_date", "cz_date")
    quantiles = F.percentile_approx(
        gap_days, list(GAP_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        visits(lines)
        .filter(F.col("return_date").isNotNull())
        .groupBy("supply_days")
        .agg(
            F.count("*").alias("gaps"),
            *[quantiles[index].alias(name) for index, name in enumerate(GAP_QUANTILES)],
        )
    )


def find_heavy_hitter_drugs(lines: DataFrame, min_percent: int = 1) -> DataFrame:
    """Return the drugs that make up at least ``min_percent`` of their pharmacy's drug lines.

    Counts per pharmacy and drug code are partially aggregated before the shuffle, just as a sketch
    would be, so ``estimated_lines`` is an exact count.
    """
    counts = stage(
        get_drug_code_lines(lines)
        .groupBy("pharmacy_id", "drug_code")
        .agg(F.count("*").alias("estimated_lines"))
    )
    return with_group_aggregates(
        counts, ["pharmacy_id"], total_lines=F.sum("estimated_lines")
    ).filter(F.col("estimated_lines") * 100 >= F.col("total_lines") * min_percent)


def approx_patients_per_drug(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct patients for each drug."""
    return patients_per_drug(table(spark, data_dir, "claim_lines"))


def approx_refill_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the observed refill interval, grouped by days of supply."""
    return refill_gap_quantiles(table(spark, data_dir, "claim_lines"))


def approx_heavy_drugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drugs that make up a large share of each pharmacy's drug lines."""
    return find_heavy_hitter_drugs(table(spark, data_dir, "claim_lines"))
