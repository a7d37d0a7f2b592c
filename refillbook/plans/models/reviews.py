"""Manual review labels for ambiguous pairs of person records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refillbook.operators.joins import skew_join
from refillbook.sources.tables import REVIEW_SIDE


def person_key(suffix: str = "") -> Column:
    """Build a null-safe join key from the fields that identify a person in a review."""
    return F.md5(
        F.to_json(F.struct(*[F.col(name + suffix).alias(name) for name in REVIEW_SIDE]))
    )


def resolve_review_labels(reviews: DataFrame, patients: DataFrame) -> DataFrame:
    """Return the ``is_same`` label for each reviewed ``person`` and ``candidate`` pair.

    A review applies when either side resolves to exactly one ``patient`` in ``patients``. The
    latest review of a pair takes precedence, and undated reviews are treated as the oldest.
    Verdicts other than same or different are ignored.
    """
    person_keys = person_key("_a"), person_key("_b")
    pairs = [
        F.struct(a.alias("person"), b.alias("other"))
        for a, b in (person_keys, person_keys[::-1])
    ]
    reviewed_pairs = reviews.filter(F.col("verdict").isin("same", "different")).select(
        "review_id", "reviewed_on", "verdict", F.inline(F.array(*pairs))
    )
    unique_patient = F.when(F.min("patient") == F.max("patient"), F.min("patient"))
    patient_lookup = patients.groupBy(person_key().alias("other")).agg(
        unique_patient.alias("candidate")
    )
    latest_label = F.max_by(
        F.col("verdict") == "same", F.struct("reviewed_on", "review_id")
    )
    return (
        skew_join(reviewed_pairs, patient_lookup.dropna(), ["other"])
        .groupBy("person", "candidate")
        .agg(latest_label.alias("is_same"))
    )
