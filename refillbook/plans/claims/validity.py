"""Find dispensings outside their prescription's validity period, which payers reject."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refillbook.functions.dates import era_date
from refillbook.operators.claims import events
from refillbook.sources.tables import table

# A prescription is valid for four days, including the issue date.
VALID_DAYS = 4


def find_invalid_prescriptions(
    lines_df: DataFrame, valid_days: int = VALID_DAYS
) -> DataFrame:
    """Return events dispensed on an ``undated``, ``postdated`` or ``expired`` prescription."""
    age_days = F.col("age_days")
    invalid_reason = (
        F.when(age_days.isNull(), "undated")
        .when(age_days < 0, "postdated")
        .when(age_days >= valid_days, "expired")
    )
    return (
        events(lines_df)
        .withColumn("prescribed", era_date("c02"))
        .select(
            "file_id", "line_no", "pharmacy_id", "person_name", "prescribed", "cz_date"
        )
        .withColumn("age_days", F.datediff("cz_date", "prescribed"))
        .withColumn("problem", invalid_reason)
        .filter(F.col("problem").isNotNull())
    )


def prescription_validity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events not dispensed within their prescription's four-day validity period."""
    return find_invalid_prescriptions(table(spark, data_dir, "claim_lines"))
