"""Hospital name history. A hospital rename breaks exclusion patterns and store keys."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refillbook.operators.claims import events
from refillbook.sources.tables import table


def build_name_history(lines_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of the most frequent daily name for each hospital code.

    Rows are first aggregated to one per code and day, so the date range bounds the size of each
    window partition.
    """
    most_frequent_name = F.min(F.struct((-F.col("count")).alias("rank"), "hospital"))[
        "hospital"
    ]
    window = Window.partitionBy("hospital_code").orderBy("cz_date")
    return (
        events(lines_df)
        .dropna(subset=["hospital_code", "hospital"])
        .groupBy("hospital_code", "cz_date", "hospital")
        .count()
        .groupBy("hospital_code", "cz_date")
        .agg(most_frequent_name.alias("hospital"))
        .withColumn("name_before", F.lag("hospital").over(window))
        .filter(~F.col("hospital").eqNullSafe(F.col("name_before")))
        .select(
            "hospital_code",
            F.row_number().over(window).alias("name_no"),
            "hospital",
            F.col("cz_date").alias("valid_from"),
            F.date_sub(F.lead("cz_date").over(window), 1).alias("valid_to"),
        )
    )


def hospital_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hospital's names over time."""
    return build_name_history(table(spark, data_dir, "claim_lines"))
