"""Reconcile each pharmacy's latest sheet with claims to find mismatches and missing patients."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refillbook.functions.names import normal_name
from refillbook.functions.numbers import round_to_two_decimals
from refillbook.operators.calendar import GRACE_DAYS
from refillbook.operators.claims import events
from refillbook.operators.joins import skew_join, with_match_flag
from refillbook.plans.lists.items import LIST_ORDER, with_typed_fields
from refillbook.plans.patients.visits import stage_with_as_of_date
from refillbook.plans.schedule.rows import SCHEDULE_INPUTS, schedule_rows
from refillbook.sources.scratch import stage
from refillbook.sources.tables import table, tables

_VISIT_KEY = ("pharmacy_id", "person_name", "cz_day")
_DISPENSING_KEY = ("pharmacy_id", "person_name", "medicine", "cz_day")


def get_latest_sheets(lists_df: DataFrame) -> DataFrame:
    """Return the rows of each pharmacy's latest export."""
    latest_ids_df = stage(
        lists_df.groupBy("pharmacy_id").agg(F.max("list_id").alias("list_id"))
    )
    return skew_join(lists_df, latest_ids_df, ["pharmacy_id", "list_id"], "left_semi")


def find_sheet_differences(
    lists_df: DataFrame, schedule_df: DataFrame, tolerance_days: int = 7
) -> DataFrame:
    """Return valid rows of the latest sheets that have no matching schedule row.

    ``difference`` is ``not_claimed`` if no claim matches the pharmacy, patient, medicine and date,
    ``other_amount`` if no such claim has the same amount, and ``rebooked`` if the return date is
    more than ``tolerance_days`` outside the range derived from the claims, which starts at
    ``claimed_next_date``. The tolerance is needed because staff often book a few days early or late.
    """
    valid_df = stage(
        with_typed_fields(get_latest_sheets(lists_df)).filter(F.col("bad_fields") == "")
    )
    visits_df = valid_df.select(*_VISIT_KEY).distinct()
    claimed_df = stage(
        skew_join(
            schedule_df.withColumnRenamed("cz_date", "cz_day"),
            visits_df,
            _VISIT_KEY,
            "left_semi",
        )
        .withColumn("amount", round_to_two_decimals("total_amount"))
        .groupBy(*_DISPENSING_KEY, "amount")
        .agg(
            F.min("next_date").alias("claimed_next_date"),
            F.max("next_date").alias("last_next"),
        )
    )
    joined_df = skew_join(valid_df, claimed_df, [*_DISPENSING_KEY, "amount"], "left")
    days_early = F.datediff("claimed_next_date", "next_day")
    days_late = F.datediff("next_day", "last_next")
    difference = (
        F.when(~F.col("is_claimed"), "not_claimed")
        .when(F.isnull("last_next"), "other_amount")
        .when(F.greatest(days_early, days_late) > tolerance_days, "rebooked")
    )
    return (
        with_match_flag(joined_df, claimed_df, _DISPENSING_KEY, "is_claimed")
        .withColumn("difference", difference)
        .filter(F.col("difference").isNotNull())
        .select(
            *LIST_ORDER, *_DISPENSING_KEY, "next_day", "claimed_next_date", "difference"
        )
        .withColumnsRenamed({"cz_day": "cz_date", "next_day": "next_date"})
    )


def find_unlisted_patients(
    lines_df: DataFrame, lists_df: DataFrame, min_days: int = 28, min_visits: int = 2
) -> DataFrame:
    """Return active long-term patients who are missing from their pharmacy's latest sheet.

    A patient qualifies with at least ``min_visits`` supplies of ``min_days`` or more, until the
    grace period after those supplies ends. Names are normalized so that spelling variants match.
    """
    long_supplies_df = events(lines_df).filter(
        F.col("is_daily") & (F.col("days") >= min_days)
    )
    patients_df, as_of_date = stage_with_as_of_date(
        long_supplies_df.dropna(subset="person_name")
        .groupBy("pharmacy_id", "person_name")
        .agg(
            F.count_distinct("cz_date").alias("long_visits"),
            F.max("cz_date").alias("cz_date"),
            F.max(F.date_add("cz_date", "days")).alias("runs_out"),
        )
    )
    is_active = F.date_add("runs_out", GRACE_DAYS) >= F.lit(as_of_date)
    active_df, listed_df = (
        df.withColumn("normal_name", normal_name("person_name"))
        for df in (
            patients_df.filter(is_active & (F.col("long_visits") >= min_visits)),
            get_latest_sheets(lists_df).select("pharmacy_id", "person_name").distinct(),
        )
    )
    return active_df.join(
        stage(listed_df), ["pharmacy_id", "normal_name"], "anti"
    ).drop("normal_name")


def list_claim_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows of the latest sheets with no claim, or a mismatched amount or return date."""
    schedule_df = schedule_rows(*tables(spark, data_dir, *SCHEDULE_INPUTS))
    return find_sheet_differences(table(spark, data_dir, "longterm_list"), schedule_df)


def list_missing_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active long-term patients who are missing from their pharmacy's latest sheet."""
    return find_unlisted_patients(
        *tables(spark, data_dir, "claim_lines", "longterm_list")
    )
