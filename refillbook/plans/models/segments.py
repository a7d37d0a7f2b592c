"""Patient segmentation by pharmacy usage, to identify candidates for the long-term list."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refillbook.operators.claims import dispensings
from refillbook.operators.partitions import scaled_shuffle_partitions
from refillbook.plans.models.linear import feature_vector
from refillbook.session import run_concurrently
from refillbook.sources import inputs
from refillbook.sources.inputs import Source
from refillbook.sources.runs import JobResult, Run
from refillbook.sources.scratch import new_scratch_path, stage_with_metrics
from refillbook.sources.tables import table

FEATURE_COLUMNS = ("visit_days", "drugs", "longest_days")

# k-means can converge to a poor local optimum, so fit once per seed and keep the best model.
_SEEDS = (1, 2, 3, 4)


def usage_figures(lines: DataFrame) -> DataFrame:
    """Compute each person's distinct dispensing day count, distinct drug count and longest supply."""
    return (
        dispensings(lines)
        .filter(F.col("person_name").isNotNull())
        .groupBy("person_name")
        .agg(
            F.count_distinct("cz_date").alias("visit_days"),
            F.count_distinct("drug_code").alias("drugs"),
            F.max("days").alias("longest_days"),
        )
    )


def _fit_centroids(
    persons: DataFrame, features: dict[str, Column], segments: int
) -> list[list[float]]:
    """Fit k-means on distinct feature vectors, weighted by person count, to keep the input small."""
    weighted_vectors = (
        persons.groupBy(*FEATURE_COLUMNS)
        .count()
        .select(feature_vector(features), "count")
    )
    train_df, row_count, _ = stage_with_metrics(weighted_vectors)
    if row_count == 0:
        return [[0.0] * len(FEATURE_COLUMNS)]
    estimators = [
        KMeans(k=segments, weightCol="count", maxIter=60, seed=seed) for seed in _SEEDS
    ]
    models = run_concurrently(
        persons.sparkSession, *[partial(kmeans.fit, train_df) for kmeans in estimators]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(
        (centroid.tolist() for centroid in best_model.clusterCenters()), key=sum
    )


def segment_persons(lines: DataFrame, segments: int = 5) -> DataFrame:
    """Return each person's usage features and ``segment``, numbered from lowest to highest usage.

    Segments come from k-means on the log-transformed, standardized features.
    """
    usage_df = usage_figures(lines)
    metrics = {
        name: F.array(F.avg(F.log1p(name)), F.stddev_pop(F.log1p(name)))
        for name in FEATURE_COLUMNS
    }
    with scaled_shuffle_partitions(lines.sparkSession, lines.count()):
        persons, _, feature_stats = stage_with_metrics(usage_df, **metrics)
    features = {
        name: (F.log1p(name) - mean) / stddev if (stddev or 0) > 1e-9 else F.lit(0.0)
        for name, (mean, stddev) in sorted(feature_stats.items())
    }
    distances = F.array(
        *[
            sum(
                F.pow(x - coord, 2)
                for x, coord in zip(features.values(), centroid, strict=True)
            )
            for centroid in _fit_centroids(persons, features, segments)
        ]
    )
    nearest_index = F.array_position("distances", F.array_min("distances")) - 1
    return persons.withColumn("distances", distances).select(
        *persons.columns, nearest_index.cast("int").alias("segment")
    )


def run_patient_segments(
    spark: SparkSession, claims: Source, output: str, segments: int = 5
) -> JobResult:
    """Write segment assignments as ``persons``, and report each segment's size and feature means."""
    run = Run(spark, output)
    lines = inputs.claim_lines(spark, claims)
    persons = run.write("persons", segment_persons(lines, segments)).rows
    profiles = persons.groupBy("segment").agg(
        F.count("*").alias("persons"),
        *[F.avg(name).alias(name) for name in FEATURE_COLUMNS]
    )
    run.note(segments=[profile.asDict() for profile in sorted(profiles.collect())])
    return run.finish(persons)


def patient_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each patient to one of five segments, from one-off visitors to long-term patients."""
    lines = table(spark, data_dir, "claim_lines")
    return run_patient_segments(spark, lines, new_scratch_path(spark)).rows
