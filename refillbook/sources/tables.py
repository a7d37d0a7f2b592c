"""Schemas and readers for the Parquet input tables, and a writer that collects metrics."""

from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from refillbook.sources.files import join_path

# The ten fields of a long-term list, in sheet order.
LIST_FIELDS = (
    "person_name",
    "mark",
    "hospital",
    "medicine",
    "next_date",
    "total_amount",
    "mark2",
    "exp_date",
    "standard",
    "cz_date",
)

# The eighteen fields of a stock system file, in file order.
OUTBOUND_FIELDS = tuple(
    "c00 cz_date c02 c03 standard c05 total_amount c07 c08 c09 c10 medicine c12 yj_code "
    "c14 c15 c16 c17".split()
)

# The fields that identify each of the two persons in a review.
REVIEW_SIDE = ("source", "person_name", "hospital", "birth")


def text_schema(columns: tuple[str, ...]) -> str:
    """Build a DDL schema in which every column is a string."""
    return ", ".join(f"{name} string" for name in columns)


SCHEMAS = {
    "claim_lines": "file_id long, line_no long, pharmacy_id long, payer string, "
    "received_at timestamp_ntz, line_text string",
    "claim_uploads": "upload_id long, file_path string, file_bytes binary",
    "drug_master": "drug_code string, drug_name string, yj_code string, unit_name string, "
    "unit_price decimal(18,2)",
    "master_lines": "edition date, line_no long, line_text string",
    "holidays": "hdate date",
    "longterm_list": "list_id long, row_no long, pharmacy_id long, exported_at timestamp_ntz, "
    + text_schema(LIST_FIELDS),
    "legacy_list": "row_no long, " + text_schema(LIST_FIELDS),
    "outbound_rows": "pharmacy_id long, file_name string, row_no long, "
    + text_schema(OUTBOUND_FIELDS),
    "schedule_store": "table_key string, next_date string, person_name string, hospital string, "
    "medicine string, total_amount decimal(18,2), expiry string, cz_date string",
    "store_requests": "request_id long, lookup string, table_key string, next_date string, "
    "cz_date string, person_name string, hospital string, medicine string",
    "dump_lines": "line_no long, line_text string",
    "person_reviews": "review_id long, reviewed_on date, verdict string, "
    + text_schema(tuple(f"{name}_{side}" for side in "ab" for name in REVIEW_SIDE)),
}


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read Parquet with the named table's schema. ``scan_items`` varies, so it is inferred."""
    reader = spark.read if name == "scan_items" else spark.read.schema(SCHEMAS[name])
    return reader.parquet(location)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table stored at ``<data_dir>/<name>.parquet``."""
    return read_table(spark, join_path(data_dir, f"{name}.parquet"), name)


def tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables from ``data_dir``, in the given order."""
    return [table(spark, data_dir, name) for name in names]


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_cols = [F.lit(None).cast(field.dataType).alias(field.name) for field in fields]
    return spark.range(1).select(*null_cols).limit(0)


class WriteResult(NamedTuple):
    """A table read back after writing, with its row count and the requested metrics."""

    rows: DataFrame
    row_count: int
    metrics: dict[str, Any]


def observe_metrics(df: DataFrame, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach an observation that collects ``row_count`` and ``metrics`` on the next action."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return (
        df.observe(observation, F.count("*").alias("row_count"), *metric_cols),
        observation,
    )


def write_table(
    df: DataFrame, location: str, partition_by: str | None = None, **metrics: Column
) -> WriteResult:
    """Write a new Parquet table, collecting metrics in the same pass."""
    observed_df, observation = observe_metrics(df, **metrics)
    observed_df.write.parquet(location, partitionBy=partition_by)
    metric_values = dict(observation.get)
    written_df = df.sparkSession.read.schema(df.schema).parquet(location)
    return WriteResult(written_df, metric_values.pop("row_count"), metric_values)
