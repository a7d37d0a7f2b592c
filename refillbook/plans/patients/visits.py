"""Visits: dispensings of daily medication, grouped by person, hospital and date.

There is at most one visit per patient and day, so the date range bounds the size of each patient's
window partition.
"""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from refillbook.operators.calendar import GRACE_DAYS, with_next_business_day
from refillbook.operators.claims import events
from refillbook.sources.scratch import stage_with_metrics
from refillbook.sources.tables import tables

PATIENT_KEY = ("person_name", "hospital_code")
VISIT_KEY = (*PATIENT_KEY, "cz_date")


def visit_window() -> WindowSpec:
    """Return a window partitioned by patient and ordered by visit date."""
    return Window.partitionBy(*PATIENT_KEY).orderBy("cz_date")


def visits(lines: DataFrame) -> DataFrame:
    """Return one row per visit, with its maximum ``supply_days`` and the next ``return_date``."""
    return (
        events(lines)
        .filter("is_daily")
        .dropna(subset=list(PATIENT_KEY))
        .groupBy(*VISIT_KEY)
        .agg(F.max("days").alias("supply_days"))
        .withColumn("return_date", F.lead("cz_date").over(visit_window()))
    )


def stage_with_as_of_date(visits_df: DataFrame) -> tuple[DataFrame, date]:
    """Stage visits and return them with the as-of date: the latest visit date, or today if empty."""
    staged = stage_with_metrics(visits_df, today=F.max("cz_date"))
    return staged.rows, staged.metrics["today"] or date.today()


def with_outcomes(
    visits_df: DataFrame, as_of_date: date, holidays: DataFrame
) -> DataFrame:
    """Add ``due_date``, ``exp_date`` and the ``outcome``: on_time, late, open or missed."""
    return_date = F.col("return_date")
    expiry_date = F.col("exp_date")
    outcome = (
        F.when(return_date <= F.col("due_date"), "on_time")
        .when(return_date <= expiry_date, "late")
        .when(return_date.isNull() & (expiry_date > F.lit(as_of_date)), "open")
        .otherwise("missed")
    )
    return (
        with_next_business_day(
            visits_df, F.date_add("cz_date", "supply_days"), holidays, "due_date"
        )
        .withColumn("exp_date", F.date_add("due_date", GRACE_DAYS))
        .withColumn("outcome", outcome)
    )


def _business_day_offsets(holidays: DataFrame, start: date, num_days: int) -> list[int]:
    """Roll ``num_days`` dates from ``start`` forward to business days, as offsets from ``start``."""
    days = holidays.sparkSession.range(num_days).select(
        F.col("id").cast("int").alias("offset")
    )
    rolled = with_next_business_day(
        days, F.date_add(F.lit(start), "offset"), holidays, "open_day"
    )
    return sorted(
        row[0] for row in rolled.select(F.datediff("open_day", F.lit(start))).collect()
    )


def project_refills(
    lines: DataFrame, holidays: DataFrame, horizon_days: int = 180
) -> DataFrame:
    """Project visits up to ``horizon_days`` ahead for patients whose last supply has not expired.

    Each visit date is derived from the previous one and rolled forward to a business day, so shifts
    accumulate. Every step needs a calendar lookup; the horizon bounds the size of the lookup array.
    """
    last_visits, as_of_date = stage_with_as_of_date(
        visits(lines).filter(F.col("return_date").isNull())
    )
    start = as_of_date - timedelta(GRACE_DAYS)
    max_offset = GRACE_DAYS + horizon_days
    business_day_lookup = F.lit(
        np.array(_business_day_offsets(holidays, start, max_offset + 1), "int32")
    )

    supply_days = F.col("supply_days")
    first_due_offset = F.datediff("cz_date", F.lit(start)) + supply_days
    offsets = F.aggregate(
        F.array_repeat(
            supply_days, F.try_divide(F.lit(max_offset), supply_days).cast("int")
        ),
        F.array(F.get(business_day_lookup, first_due_offset)),
        lambda acc, days: F.array_append(
            acc, F.get(business_day_lookup, F.element_at(acc, -1) + days)
        ),
    )
    return (
        last_visits.filter((supply_days > 0) & (first_due_offset >= 0))
        .select(
            *PATIENT_KEY, "supply_days", F.posexplode(offsets).alias("index", "offset")
        )
        .filter(F.col("offset") <= max_offset)
        .select(
            *PATIENT_KEY,
            (F.col("index") + 1).alias("visit_no"),
            F.date_add(F.lit(start), "offset").alias("visit_date"),
            "supply_days",
        )
    )


def visit_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visit's refill outcome: on time, late, still open or missed."""
    lines, holidays = tables(spark, data_dir, "claim_lines", "holidays")
    return with_outcomes(*stage_with_as_of_date(visits(lines)), holidays).select(
        *VISIT_KEY, "supply_days", "due_date", "exp_date", "return_date", "outcome"
    )


def refill_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active patient's projected visits over the next 180 days."""
    return project_refills(*tables(spark, data_dir, "claim_lines", "holidays"))
