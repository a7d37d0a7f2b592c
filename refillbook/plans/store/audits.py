"""Item counts and data integrity checks for the store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refillbook.functions.dates import slash_date
from refillbook.functions.keys import build_composite_key
from refillbook.plans.store.bookings import with_last_due_date
from refillbook.sources import inputs
from refillbook.sources.inputs import Source
from refillbook.sources.runs import JobResult
from refillbook.sources.store import ITEM_ATTRIBUTES, STORE_KEY
from refillbook.sources.tables import table


def count_items(items: DataFrame) -> DataFrame:
    """Return one row with exact item, key and person counts and the dispensing date range."""
    return items.withColumn("day", slash_date("cz_date")).agg(
        F.count("*").alias("item_count"),
        F.count_distinct("table_key").alias("table_keys"),
        F.count_distinct("person_name").alias("persons"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count_if(F.isnull("day")).alias("undated"),
    )


def run_count(spark: SparkSession, store: Source) -> JobResult:
    """Compute exact store counts. Fails on an unreadable store, so it doubles as a health check."""
    counts = count_items(inputs.read_store_items(spark, store))
    return JobResult(counts, counts.first().asDict())


def find_integrity_violations(items: DataFrame) -> DataFrame:
    """Return one row per item and failed check (``problem``). Valid items produce no rows."""
    date_cols = {"next_date": "due_date", "expiry": "expiry_day", "cz_date": "cz_day"}
    parse_failures = [
        F.isnotnull(raw) & F.isnull(parsed) for raw, parsed in date_cols.items()
    ]
    due_date = F.col("due_date")
    checks = {
        "missing_attribute": F.greatest(*[F.isnull(name) for name in ITEM_ATTRIBUTES]),
        "bad_date": F.greatest(*parse_failures),
        "key_mismatch": build_composite_key("cz_date") != F.col("table_key"),
        "date_order": (due_date < F.col("cz_day")) | (due_date > F.col("expiry_day")),
        "superseded": due_date < F.col("last_due_date"),
    }
    violations = F.array(
        *[F.when(condition, name) for name, condition in checks.items()]
    )
    dated = items.withColumns(
        {parsed: slash_date(raw) for raw, parsed in date_cols.items()}
    )
    return (
        with_last_due_date(dated)
        .select(*STORE_KEY, F.explode(violations).alias("problem"))
        .dropna()
    )


def store_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact store counts that are checked before and after every load."""
    return count_items(table(spark, data_dir, "schedule_store"))


def store_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items that are incomplete, have invalid dates or mismatched keys, or are superseded."""
    return find_integrity_violations(table(spark, data_dir, "schedule_store"))
