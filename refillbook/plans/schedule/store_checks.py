"""Reconcile the schedule with the store by row, by day and by stage of the delta job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refillbook.functions.dates import slash_date, slash_text
from refillbook.functions.fields import has_record_type
from refillbook.functions.json_text import indent_json
from refillbook.functions.keys import build_composite_key
from refillbook.operators.claims import dispensings, segment, configured_chunk_id
from refillbook.operators.joins import skew_join, with_match_flag
from refillbook.operators.ordering import row_at, with_running_totals
from refillbook.plans.schedule.delta import EXCLUDED_CLINIC, PERSON_DAY_KEY, is_excluded
from refillbook.plans.schedule.flatten import load_schedule_outcomes
from refillbook.plans.schedule.rows import (
    SCHEDULE_COLUMNS,
    SCHEDULE_INPUTS,
    SCHEDULE_KEY,
    schedule_rows,
    slash_formatted_dates,
    source_order,
    with_medicine,
)
from refillbook.plans.store.exports import item_json
from refillbook.plans.store.lookups import find_items
from refillbook.sources import inputs
from refillbook.sources.claim_files import CLAIM_FILE_NAME
from refillbook.sources.inputs import Source
from refillbook.sources.runs import JobResult
from refillbook.sources.scratch import stage, stage_with_metrics
from refillbook.sources.store import STORE_KEY
from refillbook.sources.tables import table, tables

_FILES_PER_SLICE = 65_536


def _with_store_key(schedule: DataFrame) -> DataFrame:
    return schedule.withColumns(slash_formatted_dates()).withColumn(
        "table_key", build_composite_key("cz_date")
    )


def run_spot_check(
    spark: SparkSession,
    claims: Source,
    master: Source,
    holidays: Source,
    store: Source,
    position: int = 11,
    claim_file_name: str = CLAIM_FILE_NAME,
) -> JobResult:
    """Select the schedule row at a 1-based position and look up its item in the store.

    The report includes the matching item as indented JSON. A missing row or item is not an error.
    """
    outcomes = load_schedule_outcomes(spark, claims, master, holidays, claim_file_name)
    schedule = outcomes.filter(F.col("iy_line").isNotNull()).select(
        *SCHEDULE_COLUMNS, "payer"
    )
    keyed = _with_store_key(row_at(schedule, source_order(), position))
    sample, _, key = stage_with_metrics(
        keyed.select(*SCHEDULE_KEY, *STORE_KEY),
        **{name: F.max(name) for name in STORE_KEY},
    )
    item = find_items(inputs.read_store_items(spark, store, key["next_date"]), **key)
    json_row = item.select(item_json()).first()
    result = sample.join(item, list(STORE_KEY), "left").select(
        *SCHEDULE_KEY,
        *STORE_KEY,
        F.lit(json_row is not None).alias("is_found"),
        F.col("total_amount").alias("stored_amount"),
        F.col("expiry").alias("stored_expiry"),
    )
    return JobResult(
        result, {**key, "item": indent_json(json_row[0]) if json_row else None}
    )


def audit_keys(schedule: DataFrame, items: DataFrame) -> DataFrame:
    """Assign each schedule row a ``store_status`` by looking up its full key in the store.

    ``moved`` rows are stored under another return date. ``hidden`` rows are missing from the store,
    but the person-and-day delta never reports them because the person has another item that day.
    """
    df = with_match_flag(
        _with_store_key(schedule), items, PERSON_DAY_KEY, "has_person_day"
    )
    # Only valid dates can match, and collecting only those bounds the array size even for hot keys.
    valid_date = F.when(slash_date("next_date").isNotNull(), F.col("next_date"))
    bookings = items.groupBy("table_key").agg(
        F.collect_set(valid_date).alias("stored_days")
    )
    df = skew_join(df, bookings, ["table_key"], "left")
    status = (
        F.when(F.isnull("table_key"), "no_key")
        .when(F.array_contains("stored_days", F.col("next_date")), "stored")
        .when(F.isnotnull("stored_days"), "moved")
        .when(F.col("has_person_day"), "hidden")
        .otherwise("new")
    )
    return df.select(*SCHEDULE_KEY, *STORE_KEY, status.alias("store_status"))


def summarize_claim_days(lines: DataFrame) -> DataFrame:
    """Return the ``dispensings`` count and global ``first_position`` for each dispensing date.

    To avoid a global sort, dispensings are counted per file chunk, and per event only in chunks
    where a date first appears. There is at most one such chunk per distinct date.
    """
    claims = segment(lines)
    chunk_id = configured_chunk_id(lines.sparkSession).alias("strip")
    dispensed = claims.outcomes().filter(F.col("iy_line").isNotNull())
    event_counts = claims.per_receipt(
        dispensed, ["line_no", "cz_date"], F.count("*").alias("count")
    )
    events = stage(
        event_counts.select("file_id", chunk_id, "line_no", "cz_date", "count")
    )
    sort_key = F.struct("file_id", "strip", "line_no")
    daily_counts = stage(
        events.groupBy("cz_date").agg(
            F.sum("count").alias("dispensings"), F.min(sort_key).alias("place")
        )
    )
    flagged = with_match_flag(
        events, daily_counts.select("place.*"), ["file_id", "strip"], "has_first"
    )
    partial_counts = stage(
        flagged.withColumn("line_no", F.when(F.col("has_first"), F.col("line_no")))
        .groupBy(sort_key.alias("place"))
        .agg(F.sum("count").alias("count"))
    )
    slice_id = F.expr(f"place.file_id div {_FILES_PER_SLICE}")
    totals = with_running_totals(
        partial_counts, [], "place", slice_id, so_far=(F.sum, F.col("count"))
    )
    first_position = (F.col("so_far") - F.col("count") + 1).alias("first_position")
    return daily_counts.join(totals, "place").select(
        "cz_date", "dispensings", first_position
    )


def compare_days(lines: DataFrame, items: DataFrame) -> DataFrame:
    """Return the dispensing count, first position and stored item count per dispensing date."""
    claimed = summarize_claim_days(lines)
    stored = items.groupBy(F.col("cz_date").alias("day_text")).agg(
        F.count("*").alias("items")
    )
    return claimed.join(
        stored, slash_text("cz_date") == F.col("day_text"), "left"
    ).select(*claimed.columns, F.coalesce("items", F.lit(0)).alias("stored_items"))


def count_delta_stages(
    lines: DataFrame,
    master: DataFrame,
    items: DataFrame,
    exclude: str = EXCLUDED_CLINIC,
) -> DataFrame:
    """Count input lines, receipts and rows at each delta job stage, per pharmacy and payer."""
    group_cols = ["pharmacy_id", "payer"]
    input_counts = lines.groupBy(*group_cols).agg(
        F.count("*").alias("line_count"),
        F.count_if(has_record_type("RE")).alias("receipts"),
    )
    flattened = with_medicine(dispensings(lines), master).select(
        *group_cols,
        "person_name",
        slash_text("cz_date").alias("cz_date"),
        F.isnull("medicine").alias("is_unnamed"),
        is_excluded(exclude).alias("is_excluded"),
    )
    excluded = F.col("is_excluded")
    known = F.col("is_known")
    count_exprs = {
        "flat_rows": F.count("*"),
        "unnamed_drugs": F.count_if("is_unnamed"),
        "excluded_rows": F.count_if(excluded),
        "known_rows": F.count_if(~excluded & known),
        "new_rows": F.count_if(~excluded & ~known),
    }
    stage_counts = (
        with_match_flag(flattened, items, PERSON_DAY_KEY, "is_known")
        .groupBy(*group_cols)
        .agg(*[expr.alias(name) for name, expr in count_exprs.items()])
    )
    return input_counts.join(stage_counts, group_cols, "left").fillna(
        0, list(count_exprs)
    )


def schedule_spot_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eleventh schedule row's key and whether it exists in the store."""
    return run_spot_check(
        spark, *tables(spark, data_dir, *SCHEDULE_INPUTS, "schedule_store")
    ).rows


def schedule_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each schedule row as stored, moved, hidden, new or missing a key."""
    schedule = schedule_rows(*tables(spark, data_dir, *SCHEDULE_INPUTS))
    return audit_keys(schedule, table(spark, data_dir, "schedule_store"))


def claim_days_in_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare claim and store counts, with one row per dispensing date."""
    return compare_days(*tables(spark, data_dir, "claim_lines", "schedule_store"))


def delta_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts at each stage of the person-and-day delta, per pharmacy and payer."""
    sources = tables(spark, data_dir, "claim_lines", "drug_master", "schedule_store")
    return count_delta_stages(*sources)
