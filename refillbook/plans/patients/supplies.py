"""Supply intervals: the date ranges covered by a patient's daily medication."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refillbook.operators.calendar import GRACE_DAYS
from refillbook.operators.claims import dispensings
from refillbook.operators.intervals import (
    merge_intervals,
    compute_overlap_depth,
    find_interval_overlaps,
)
from refillbook.operators.ordering import cumulative_frame
from refillbook.operators.partitions import repartition_by_row_count
from refillbook.sources.scratch import stage
from refillbook.sources.tables import table, tables

THERAPY_KEY = ("person_name", "drug_code")

# Length of the YJ code prefix that identifies the ingredient.
INGREDIENT_LENGTH = 7


def daily_dispensings(lines: DataFrame) -> DataFrame:
    """Return dispensings of daily drugs with a non-null ``person_name``."""
    return dispensings(lines).filter(
        F.col("is_daily") & F.col("person_name").isNotNull()
    )


def supply_intervals(lines: DataFrame) -> DataFrame:
    """Return daily dispensings that cover at least one day, with ``first_day`` and ``last_day``."""
    bounds = {
        "first_day": F.col("cz_date"),
        "last_day": F.date_add("cz_date", F.col("days") - 1),
    }
    return daily_dispensings(lines).filter(F.col("days") > 0).withColumns(bounds)


def ingredient_supply_intervals(lines: DataFrame, drug_master: DataFrame) -> DataFrame:
    """Return supply intervals with their ``ingredient``, excluding drugs without a YJ code."""
    ingredient = F.substring("yj_code", 1, INGREDIENT_LENGTH).alias("ingredient")
    return supply_intervals(lines).join(
        drug_master.select("drug_code", ingredient).dropna(), "drug_code"
    )


def _interval_days() -> Column:
    return F.datediff("last_day", "first_day") + 1


def _interval_bounds() -> list[Column]:
    return [F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day")]


def coverage(lines: DataFrame, drug_master: DataFrame) -> DataFrame:
    """Compute the proportion of days covered (PDC) per person and ingredient.

    The period runs from the first covered day to the last.
    """
    group_cols = ["person_name", "ingredient"]
    return (
        merge_intervals(
            ingredient_supply_intervals(lines, drug_master),
            group_cols,
            row_count=lines.count(),
        )
        .groupBy(*group_cols)
        .agg(*_interval_bounds(), F.sum(_interval_days()).alias("covered_days"))
        .withColumn("coverage", F.col("covered_days") / _interval_days())
    )


def build_treatment_episodes(lines: DataFrame, max_gap: int = GRACE_DAYS) -> DataFrame:
    """Merge supplies into episodes per person and drug, splitting at gaps over ``max_gap`` days."""
    merged = merge_intervals(
        supply_intervals(lines), THERAPY_KEY, max_gap, row_count=lines.count()
    )
    return merged.withColumnsRenamed({"span_no": "episode_no", "starts": "fills"})


def find_overlapping_supplies(lines: DataFrame, drug_master: DataFrame) -> DataFrame:
    """Count overlapping supply days per person, ingredient and pair of hospitals."""
    group_cols = ["person_name", "ingredient"]
    intervals = ingredient_supply_intervals(lines, drug_master).filter(
        F.col("hospital_code").isNotNull()
    )
    per_hospital = stage(
        merge_intervals(
            intervals, [*group_cols, "hospital_code"], row_count=lines.count()
        )
    )
    return (
        find_interval_overlaps(per_hospital, group_cols, "hospital_code")
        .groupBy(*group_cols, "hospital_code_a", "hospital_code_b")
        .agg(F.sum(_interval_days()).alias("overlap_days"), *_interval_bounds())
    )


def count_concurrent_drugs(
    lines: DataFrame, polypharmacy_threshold: int = 6
) -> DataFrame:
    """Return each person's peak concurrent drug count and the date it was first reached.

    ``heavy_days`` counts the days with at least ``polypharmacy_threshold`` concurrent drugs.
    """
    peak = F.min(F.struct((-F.col("depth")).alias("rank"), "first_day"))
    polypharmacy_days = F.when(
        F.col("depth") >= polypharmacy_threshold, _interval_days()
    ).otherwise(0)
    per_drug = merge_intervals(
        supply_intervals(lines), THERAPY_KEY, row_count=lines.count()
    )
    return (
        compute_overlap_depth(per_drug, ["person_name"])
        .groupBy("person_name")
        .agg(
            F.max("depth").cast("int").alias("peak_drugs"),
            peak["first_day"].alias("peak_day"),
            F.sum(polypharmacy_days).alias("heavy_days"),
        )
    )


def compute_run_out_dates(lines: DataFrame) -> DataFrame:
    """Compute each fill's run-out date, assuming leftover supply from earlier fills is used first.

    The recurrence has a closed form. Subtracting the days supplied by all earlier fills from a
    fill's date gives an implied start date of continuous use. The run-out date is the running
    maximum of that start date plus the cumulative days supplied.
    """
    window = cumulative_frame(Window.partitionBy(*THERAPY_KEY).orderBy("cz_date"))
    cumulative_supply = F.col("supplied")
    implied_start = F.date_sub("cz_date", cumulative_supply - F.col("supply_days"))
    leftover_days = F.datediff("run_out_date", "cz_date") - F.col("supply_days")
    per_day = daily_dispensings(lines).groupBy(*THERAPY_KEY, "cz_date")
    fills = per_day.agg(F.max("days").alias("supply_days"))
    return (
        repartition_by_row_count(fills, lines.count(), *THERAPY_KEY)
        .withColumn("supplied", F.sum("supply_days").over(window).cast("int"))
        .withColumn(
            "run_out_date",
            F.date_add(F.max(implied_start).over(window), cumulative_supply),
        )
        .withColumn("leftover_days", leftover_days)
        .select(*THERAPY_KEY, "cz_date", "supply_days", "leftover_days", "run_out_date")
    )


def medication_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return adherence per patient and ingredient as the proportion of days covered."""
    return coverage(*tables(spark, data_dir, "claim_lines", "drug_master"))


def therapy_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return treatment episodes per patient and drug, ending when a refill is over 14 days late."""
    return build_treatment_episodes(table(spark, data_dir, "claim_lines"))


def duplicate_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patients with overlapping supplies of the same ingredient from two hospitals."""
    return find_overlapping_supplies(
        *tables(spark, data_dir, "claim_lines", "drug_master")
    )


def concurrent_drug_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's peak concurrent drug count and number of days on six or more drugs."""
    return count_concurrent_drugs(table(spark, data_dir, "claim_lines"))


def supply_run_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fill's run-out date, with leftover supply carried forward."""
    return compute_run_out_dates(table(spark, data_dir, "claim_lines"))
