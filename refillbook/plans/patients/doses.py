"""Change and outlier detection for daily doses."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refillbook.operators.claims import drug_lines
from refillbook.operators.joins import skew_join
from refillbook.operators.ordering import with_running_totals
from refillbook.operators.partitions import repartition_by_row_count
from refillbook.plans.patients.supplies import THERAPY_KEY, daily_dispensings
from refillbook.sources.scratch import stage
from refillbook.sources.tables import table


def find_dose_changes(lines: DataFrame) -> DataFrame:
    """Find dates on which a person's maximum daily dose of a drug differs from the previous fill."""
    window = Window.partitionBy(*THERAPY_KEY).orderBy("cz_date")
    doses = (
        daily_dispensings(lines)
        .groupBy(*THERAPY_KEY, "cz_date")
        .agg(F.max("amount").alias("dose"))
    )
    return (
        repartition_by_row_count(doses, lines.count(), *THERAPY_KEY)
        .withColumns(
            {
                "previous_date": F.lag("cz_date").over(window),
                "previous_dose": F.lag("dose").over(window),
            }
        )
        .filter(F.col("dose") != F.col("previous_dose"))
    )


def compute_median_doses(doses: DataFrame, min_lines: int) -> DataFrame:
    """Compute the exact lower median of each drug's positive amounts as ``usual_amount``.

    Drugs with fewer than ``min_lines`` positive amounts are excluded. The median is computed from a
    histogram to avoid collecting or sorting a drug's lines.
    """
    histogram = stage(
        doses.filter(F.col("amount") > 0).groupBy("drug_code", "amount").count()
    )
    cumulative = with_running_totals(
        histogram,
        ["drug_code"],
        "amount",
        F.floor("amount"),
        lines_so_far=(F.sum, F.col("count")),
    )
    line_counts = histogram.groupBy("drug_code").agg(F.sum("count").alias("line_count"))
    return (
        skew_join(
            cumulative,
            line_counts.filter(F.col("line_count") >= min_lines),
            ["drug_code"],
        )
        .filter(F.col("lines_so_far") * 2 >= F.col("line_count"))
        .groupBy("drug_code")
        .agg(F.min("amount").alias("usual_amount"))
    )


def find_dose_outliers(
    lines: DataFrame, min_lines: int = 20, factor: int = 5
) -> DataFrame:
    """Find daily drug lines whose amount is non-positive or above ``factor`` times the drug's median."""
    daily_lines = drug_lines(lines).filter("is_daily")
    doses = stage(daily_lines.select("file_id", "line_no", "drug_code", "amount"))
    outlier_reason = F.when(F.col("amount") <= 0, "not_positive").when(
        F.col("amount") > F.col("usual_amount") * factor, "too_high"
    )
    return (
        skew_join(
            doses, stage(compute_median_doses(doses, min_lines)), ["drug_code"], "left"
        )
        .select(*doses.columns, "usual_amount", outlier_reason.alias("problem"))
        .filter(F.col("problem").isNotNull())
    )


def dose_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every change in a patient's daily dose of a drug."""
    return find_dose_changes(table(spark, data_dir, "claim_lines"))


def dose_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return drug lines whose daily amount is non-positive or over five times the drug's median."""
    return find_dose_outliers(table(spark, data_dir, "claim_lines"))
