"""Validate and apply monthly drug master updates, and resolve successors of retired codes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refillbook.operators.claims import get_drug_code_lines
from refillbook.operators.graphs import resolve_chain_ends
from refillbook.operators.joins import deduplicate_keep_last, with_group_aggregates
from refillbook.session import run_concurrently
from refillbook.sources import inputs
from refillbook.sources.inputs import Source
from refillbook.sources.lookup_files import MASTER_COLUMNS, with_master_fields
from refillbook.sources.runs import JobResult, Run
from refillbook.sources.scratch import new_scratch_path, stage
from refillbook.sources.tables import table, tables

# Change type codes in field c00 of an update file.
NEW, CHANGED, RETIRED = "3", "5", "9"

_UPDATE_ORDER = ("edition", "line_no")


def deduplicate_listings(parsed_updates: DataFrame) -> DataFrame:
    """Keep the last listing per edition and code, adding a listing count and ``edition_ok``."""
    listings = (
        parsed_updates.filter(F.col("drug_code").isNotNull())
        .groupBy("edition", "drug_code")
        .agg(
            F.max_by("drug_name", "line_no").alias("drug_name"),
            F.max_by("yj_code", "line_no").alias("yj_code"),
            F.count("*").alias("listings"),
        )
    )
    return with_group_aggregates(
        listings, ["edition"], edition_ok=F.max("listings") == 1
    )


def run_master_load(spark: SparkSession, updates: Source, output: str) -> JobResult:
    """Validate that drug codes are unique within each edition.

    Writes valid editions to ``drugs``, duplicate codes to ``repeated_codes``, and lines without a
    parseable code to ``rejected_lines``.
    """
    update_lines = inputs.read_master_updates(spark, updates)
    parsed_updates = with_master_fields(update_lines)
    listings = stage(deduplicate_listings(parsed_updates))
    drugs = listings.filter("edition_ok").select(
        "edition", "drug_code", "drug_name", "yj_code"
    )
    duplicates = listings.filter(F.col("listings") > 1).select(
        "edition", "drug_code", "listings"
    )
    rejected_lines = parsed_updates.filter(F.col("drug_code").isNull()).select(
        *update_lines.columns
    )

    run = Run(spark, output)
    run_concurrently(
        spark,
        lambda: run.write("drugs", drugs),
        lambda: run.write("repeated_codes", duplicates),
        lambda: run.write("rejected_lines", rejected_lines),
    )
    return run.finish(listings)


def rejection_reason() -> Column:
    """Return the rejection reason for an update line, or null if it is valid."""
    is_valid_change = F.col("change").isin(NEW, CHANGED, RETIRED).eqNullSafe(True)
    return F.when(~is_valid_change, "bad_change").when(
        F.isnull("drug_code"), "bad_code"
    )


def get_latest_updates(parsed_updates: DataFrame) -> DataFrame:
    """Return the latest valid insert, update or retirement for each drug code."""
    return deduplicate_keep_last(
        parsed_updates.filter(rejection_reason().isNull()), ["drug_code"], _UPDATE_ORDER
    )


def apply_updates(master: DataFrame, parsed_updates: DataFrame) -> DataFrame:
    """Merge updates into the master, adding the ``edition`` of each row's last upsert, if any."""
    updates = get_latest_updates(parsed_updates)
    unchanged = master.select(*MASTER_COLUMNS).join(updates, "drug_code", "left_anti")
    upserts = updates.filter(F.col("change") != RETIRED).select(
        *MASTER_COLUMNS, "edition"
    )
    return upserts.unionByName(unchanged, allowMissingColumns=True)


def run_master_update(
    spark: SparkSession, master: Source, updates: Source, output: str
) -> JobResult:
    """Apply the update files and write ``drug_master`` and ``rejected_lines``."""
    update_lines = inputs.read_master_updates(spark, updates)
    parsed_updates = with_master_fields(update_lines)
    merged = apply_updates(inputs.drug_master(spark, master), parsed_updates)
    rejected_lines = parsed_updates.select(
        *update_lines.columns, rejection_reason().alias("reason")
    ).dropna(subset="reason")

    run = Run(spark, output)
    write_result, _ = run_concurrently(
        spark,
        lambda: run.write("drug_master", merged),
        lambda: run.write("rejected_lines", rejected_lines),
    )
    return run.finish(write_result.rows)


def resolve_code_successors(updates: DataFrame, claim_lines: DataFrame) -> DataFrame:
    """Return the final successor and claim line count for each retired code with a successor."""
    edges = (
        get_latest_updates(with_master_fields(updates))
        .filter((F.col("change") == RETIRED) & F.col("successor").isNotNull())
        .select(F.col("drug_code").alias("source"), F.col("successor").alias("target"))
    )
    line_counts = (
        get_drug_code_lines(claim_lines)
        .groupBy("drug_code")
        .agg(F.count("*").alias("line_count"))
    )
    final_successors = resolve_chain_ends(stage(edges)).toDF(
        "drug_code", "final_code", "hops"
    )
    return final_successors.join(line_counts, "drug_code", "left").fillna(
        0, "line_count"
    )


def master_files_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each edition's drugs, flagging whether the edition's codes are unique."""
    updates = table(spark, data_dir, "master_lines")
    return run_master_load(spark, updates, new_scratch_path(spark)).rows


def master_update_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drug master with all monthly updates applied."""
    sources = tables(spark, data_dir, "drug_master", "master_lines")
    return run_master_update(spark, *sources, new_scratch_path(spark)).rows


def drug_code_successors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retired drug codes with their final successors and claim line counts."""
    return resolve_code_successors(
        *tables(spark, data_dir, "master_lines", "claim_lines")
    )
