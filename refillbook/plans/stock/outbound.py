"""Read each pharmacy's latest outbound snapshot and reconcile it with the claims."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refillbook.functions.dates import slash_date
from refillbook.functions.numbers import read_amount
from refillbook.operators.claims import dispensings
from refillbook.operators.joins import skew_join
from refillbook.plans.schedule.rows import (
    SCHEDULE_INPUTS,
    SCHEDULE_KEY,
    schedule_rows,
    with_medicine,
)
from refillbook.sources import inputs
from refillbook.sources.inputs import Source
from refillbook.sources.runs import JobResult, Run
from refillbook.sources.scratch import new_scratch_path, stage
from refillbook.sources.stock_files import SNAPSHOT_PREFIX
from refillbook.sources.tables import table, tables

# The field of a stock file that holds the lot number.
LOT_FIELD = "c09"


def get_latest_snapshots(outbound: DataFrame) -> DataFrame:
    """Return each pharmacy's latest snapshot, defined as the ``file_name`` that sorts last."""
    snapshots = outbound.filter(F.col("file_name").startswith(SNAPSHOT_PREFIX))
    return snapshots.groupBy("pharmacy_id").agg(F.max("file_name").alias("file_name"))


def parse_movements(outbound: DataFrame, selected_files: DataFrame) -> DataFrame:
    """Return the selected files' rows with date and amount parsed. Invalid values become null."""
    return skew_join(
        outbound, selected_files, ["pharmacy_id", "file_name"], "left_semi"
    ).select(
        "pharmacy_id",
        "file_name",
        "row_no",
        slash_date("cz_date").alias("cz_date"),
        "standard",
        read_amount("total_amount").alias("total_amount"),
        "medicine",
        "yj_code",
        F.col(LOT_FIELD).alias("lot"),
    )


def get_valid_movements(outbound: DataFrame) -> DataFrame:
    """Return the rows of the latest snapshots with a non-null date, amount and medicine."""
    movements = parse_movements(outbound, stage(get_latest_snapshots(outbound)))
    return movements.dropna(subset=["cz_date", "total_amount", "medicine"])


def run_snapshot(spark: SparkSession, outbound: Source, output: str) -> JobResult:
    """Read each pharmacy's latest outbound snapshot and record its name in ``chosen_files``."""
    outbound_df = inputs.outbound_rows(spark, outbound)
    run = Run(spark, output)
    selected_files = run.write("chosen_files", get_latest_snapshots(outbound_df)).rows
    return run.finish(parse_movements(outbound_df, selected_files).drop("lot"))


def with_pack_details(schedule: DataFrame, outbound: DataFrame) -> DataFrame:
    """Left join each schedule row to the distinct pack size and product code pairs of its movements.

    The join key is pharmacy, date, amount and medicine. Duplicate movements are aggregated into
    ``match_count`` before the join, so they don't cause fan-out.
    """
    join_key = ["pharmacy_id", "cz_date", "total_amount", "medicine"]
    packs = (
        get_valid_movements(outbound)
        .groupBy(*join_key, "standard", "yj_code")
        .agg(F.count("*").alias("match_count"))
    )
    return skew_join(schedule, packs, join_key, "left").fillna(0, "match_count")


def dispensings_in_snapshot_range(
    lines: DataFrame, master: DataFrame, movements: DataFrame
) -> DataFrame:
    """Return dispensings with a known drug name in the date range of their pharmacy's movements."""
    date_ranges = movements.groupBy("pharmacy_id").agg(
        F.min("cz_date").alias("first_day"), F.max("cz_date").alias("last_day")
    )
    return (
        skew_join(
            with_medicine(dispensings(lines), master),
            stage(date_ranges),
            ["pharmacy_id"],
        )
        .filter(F.col("cz_date").between(F.col("first_day"), F.col("last_day")))
        .filter(F.col("medicine").isNotNull())
    )


def reconcile_quantities(
    lines: DataFrame, master: DataFrame, outbound: DataFrame
) -> DataFrame:
    """Find mismatches between claimed and issued quantities in each snapshot's date range."""
    key = ["pharmacy_id", "cz_date", "medicine"]
    movements = get_valid_movements(outbound)
    issued = movements.selectExpr(*key, "total_amount AS issued")
    claimed = dispensings_in_snapshot_range(lines, master, movements).selectExpr(
        *key, "quantity AS claimed"
    )
    totals = [
        F.coalesce(F.sum(name), F.lit(0)).cast("decimal(28,5)").alias(name)
        for name in ("claimed", "issued")
    ]
    return (
        claimed.unionByName(issued, allowMissingColumns=True)
        .groupBy(*key)
        .agg(*totals)
        .withColumn(
            "difference", (F.col("issued") - F.col("claimed")).cast("decimal(28,5)")
        )
        .filter(F.col("difference") != 0)
    )


def outbound_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed rows of each pharmacy's latest outbound snapshot."""
    return run_snapshot(
        spark, table(spark, data_dir, "outbound_rows"), new_scratch_path(spark)
    ).rows


def schedule_outbound_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the schedule rows with pack size and product code from the stock system."""
    schedule = schedule_rows(*tables(spark, data_dir, *SCHEDULE_INPUTS))
    value_cols = ["person_name", "medicine", "cz_date", "next_date", "total_amount"]
    enriched = with_pack_details(schedule, table(spark, data_dir, "outbound_rows"))
    return enriched.select(
        *SCHEDULE_KEY, *value_cols, "standard", "yj_code", "match_count"
    )


def outbound_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quantity mismatches between claims and stock by pharmacy, date and medicine."""
    return reconcile_quantities(
        *tables(spark, data_dir, "claim_lines", "drug_master", "outbound_rows")
    )
