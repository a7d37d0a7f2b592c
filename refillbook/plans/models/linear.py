"""Linear models whose features and predictions are native column expressions."""

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refillbook.sources.scratch import stage_with_metrics


def feature_vector(features: Mapping[str, Column]) -> Column:
    """Assemble numeric or boolean features into an ML vector, filling nulls with 0."""
    return array_to_vector(F.array(*map(_to_double_or_zero, features.values()))).alias(
        "features"
    )


def weighted_sum(
    features: Mapping[str, Column], weights: Mapping[str, float]
) -> Column:
    """Build a column expression that scores a fitted linear model without a UDF."""
    terms = (
        _to_double_or_zero(value) * weights.get(name, 0.0)
        for name, value in features.items()
    )
    return sum(terms, F.lit(weights.get("intercept", 0.0)))


def _to_double_or_zero(value: Column) -> Column:
    return F.coalesce(value.cast("double"), F.lit(0.0))


def fit_probability_model(
    train_df: DataFrame, features: Mapping[str, Column], label: Column
) -> tuple[Column, dict[str, float]]:
    """Fit a binary logistic regression and return its probability expression and weights.

    Falls back to the Laplace-smoothed positive rate if either class is missing. Duplicate examples
    are collapsed into count-weighted rows, so each iteration reads only distinct examples.
    """
    feature_cols = [
        _to_double_or_zero(value).alias(name) for name, value in features.items()
    ]
    weighted_examples, _, counts = stage_with_metrics(
        train_df.groupBy(*feature_cols, label.cast("int").alias("label")).count(),
        total=F.sum("count"),
        positive=F.sum(F.col("count") * F.col("label")),
    )
    total_count = counts["total"] or 0
    positive_count = counts["positive"] or 0
    if positive_count in (0, total_count):
        return F.lit((positive_count + 1) / (total_count + 2)), {}

    vector = feature_vector({name: F.col(name) for name in features})
    estimator = LogisticRegression(regParam=0.001, maxIter=50, weightCol="count")
    model = estimator.fit(weighted_examples.select(vector, "label", "count"))
    weights = dict(zip(features, model.coefficients.toArray().tolist(), strict=True))
    weights["intercept"] = model.intercept
    return 1 / (1 + F.exp(-weighted_sum(features, weights))), weights
