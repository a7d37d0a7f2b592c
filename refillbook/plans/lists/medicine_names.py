"""Suggest corrections for misspelled medicine names by fuzzy matching against the drug master."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refillbook.functions.names import normal_name
from refillbook.operators.similarity import edit_distance_join
from refillbook.session import run_concurrently
from refillbook.sources.scratch import stage
from refillbook.sources.tables import tables


def suggest_medicines(
    lists: DataFrame, master: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Return each medicine missing from the master with its closest match by edit distance, if any.

    Names are normalized before comparison. Ties are broken by the smallest drug code.
    """
    drug_names = master.select("drug_code", "drug_name").dropna()
    unmatched = (
        lists.filter(F.col("medicine").isNotNull())
        .groupBy("medicine")
        .agg(F.count("*").alias("row_count"))
        .join(drug_names, F.col("medicine") == F.col("drug_name"), "left_anti")
    )
    normalized_unmatched, normalized_drugs = run_concurrently(
        lists.sparkSession,
        lambda: stage(unmatched.withColumn("typed", normal_name("medicine"))),
        lambda: stage(drug_names.withColumn("listed", normal_name("drug_name"))),
    )
    best_matches = (
        edit_distance_join(
            normalized_unmatched, "typed", normalized_drugs, "listed", max_distance
        )
        .groupBy("medicine")
        .agg(F.min(F.struct("edit_distance", "drug_code", "drug_name")).alias("drug"))
    )
    return normalized_unmatched.join(best_matches, "medicine", "left").select(
        "medicine",
        "row_count",
        "drug.drug_code",
        "drug.drug_name",
        "drug.edit_distance",
    )


def medicine_name_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unmatched medicine names with the closest master drug within edit distance 2."""
    return suggest_medicines(*tables(spark, data_dir, "longterm_list", "drug_master"))
