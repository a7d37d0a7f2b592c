"""Build an SCD Type 2 drug history from master update files as they arrive."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refillbook.plans.master.editions import RETIRED, rejection_reason
from refillbook.session import run_concurrently
from refillbook.sources import inputs
from refillbook.sources.files import join_path
from refillbook.sources.inputs import Source
from refillbook.sources.lookup_files import MASTER_COLUMNS, with_master_fields
from refillbook.sources.runs import JobResult, Run, get_latest_run_folder
from refillbook.sources.scratch import new_scratch_path, stage
from refillbook.sources.tables import tables


def build_drug_versions(master: DataFrame, updates: DataFrame) -> DataFrame:
    """Return one row per drug code and validity period, merging consecutive identical versions.

    ``updates`` must have at most one row per ``edition`` and code. ``valid_from`` is null for the
    initial master row, and ``valid_to`` is null for the current version.
    """
    attributes = F.struct(*MASTER_COLUMNS[1:])
    active_attributes = F.when(F.col("change") != RETIRED, attributes)
    states = updates.select(
        "drug_code", "edition", active_attributes.alias("listed")
    ).unionByName(
        master.select("drug_code", attributes.alias("listed")), allowMissingColumns=True
    )
    edition_window = Window.partitionBy("drug_code").orderBy(
        F.asc_nulls_first("edition")
    )
    return (
        states.withColumn(
            "is_change",
            ~F.col("listed").eqNullSafe(F.lag("listed").over(edition_window)),
        )
        .filter("is_change")
        .withColumn("valid_to", F.date_sub(F.lead("edition").over(edition_window), 1))
        .filter(F.col("listed").isNotNull())
        .select(
            "drug_code",
            F.row_number().over(edition_window).alias("version_no"),
            "listed.*",
            F.col("edition").alias("valid_from"),
            "valid_to",
        )
    )


def _with_earlier_editions(updates: DataFrame, output: str) -> DataFrame:
    spark = updates.sparkSession
    try:
        previous_path = join_path(get_latest_run_folder(spark, output), "updates")
    except FileNotFoundError:
        return updates
    previous_updates = spark.read.schema(updates.schema).parquet(previous_path)
    incoming_editions = updates.select("edition").distinct()
    return updates.unionByName(
        previous_updates.join(incoming_editions, "edition", "left_anti")
    )


def run_master_history(
    spark: SparkSession, master: Source, updates: Source, output: str
) -> JobResult:
    """Merge incoming editions with those already loaded into ``output`` and write ``history``.

    An edition with duplicate codes is rejected entirely, and ``refused_editions`` lists all its
    duplicates. Invalid update lines go to ``rejected_lines``. Editions may arrive out of order,
    and a valid redelivery replaces the previously loaded edition.
    """
    update_lines = inputs.read_master_updates(spark, updates)
    parsed_updates = stage(
        with_master_fields(update_lines).withColumn("reason", rejection_reason())
    )
    listing_counts = (
        parsed_updates.dropna(subset="drug_code")
        .groupBy("edition", "drug_code")
        .count()
    )
    duplicates_by_edition = listing_counts.filter(F.col("count") > 1).groupBy("edition")
    duplicate_codes = F.sort_array(F.collect_list("drug_code")).alias("repeated_codes")
    rejected_lines = parsed_updates.dropna(subset="reason").select(
        *update_lines.columns, "reason"
    )

    run = Run(spark, output)
    rejected_editions, _ = run_concurrently(
        spark,
        lambda: run.write(
            "refused_editions", duplicates_by_edition.agg(duplicate_codes)
        ),
        lambda: run.write("rejected_lines", rejected_lines),
    )
    valid_updates = parsed_updates.filter(F.col("reason").isNull()).join(
        rejected_editions.rows, "edition", "left_anti"
    )
    merged_updates = _with_earlier_editions(
        valid_updates.select("edition", "change", *MASTER_COLUMNS), output
    )
    history = build_drug_versions(
        inputs.drug_master(spark, master), run.write("updates", merged_updates).rows
    )
    return run.finish(run.write("history", history).rows)


def master_history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every drug's version history from the master and editions without duplicate codes."""
    sources = tables(spark, data_dir, "drug_master", "master_lines")
    return run_master_history(spark, *sources, new_scratch_path(spark)).rows
