"""Validate long-term list rows and convert them to store items."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refillbook.functions.columns import with_pushdown_barrier
from refillbook.functions.dates import parse_delimited_date, slash_text
from refillbook.functions.keys import build_composite_key
from refillbook.functions.numbers import read_amount, round_to_two_decimals
from refillbook.operators.joins import skew_join
from refillbook.sources import inputs
from refillbook.sources.inputs import Source
from refillbook.sources.runs import JobResult, Run
from refillbook.sources.scratch import new_scratch_path
from refillbook.sources.store import ITEM_COLUMNS, STORE_KEY
from refillbook.sources.tables import table

# When rows map to the same item, the one that sorts last by these columns takes precedence.
LIST_ORDER = ("list_id", "row_no")

NAME_FIELDS = ("person_name", "hospital", "medicine")

# Fields that must parse successfully: raw field -> parsed column.
TYPED_FIELDS = {
    "next_date": "next_day",
    "total_amount": "amount",
    "exp_date": "exp_day",
    "cz_date": "cz_day",
}


def with_typed_fields(lists: DataFrame, date_separator: str = "/") -> DataFrame:
    """Add the parsed ``TYPED_FIELDS`` columns, null where parsing fails, and ``bad_fields``.

    A missing dispensing date is filled with the earliest valid one in the same list; only those
    rows are joined. ``bad_fields`` lists the missing or invalid fields and is empty for valid rows.
    """
    cz_day = parse_delimited_date("cz_date", date_separator)
    earliest_df = lists.groupBy("list_id").agg(F.min(cz_day).alias("cz_day"))
    dated_df = lists.filter(F.col("cz_date").isNotNull()).withColumn("cz_day", cz_day)
    filled_df = skew_join(
        lists.filter(F.col("cz_date").isNull()), earliest_df, ["list_id"], "left"
    )
    required_fields = {name: name for name in NAME_FIELDS} | TYPED_FIELDS
    bad_fields = [
        F.when(F.isnull(column), field) for field, column in required_fields.items()
    ]
    return (
        dated_df.unionByName(filled_df)
        .withColumns(
            {
                "next_day": parse_delimited_date("next_date", date_separator),
                "exp_day": parse_delimited_date("exp_date", date_separator),
                "amount": round_to_two_decimals(read_amount("total_amount")),
            }
        )
        .withColumn("bad_fields", with_pushdown_barrier(F.concat_ws(",", *bad_fields)))
    )


def rejected_rows(typed_df: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with their original fields and ``bad_fields``."""
    return typed_df.filter(F.col("bad_fields") != "").drop(*TYPED_FIELDS.values())


def to_store_items(typed_df: DataFrame) -> DataFrame:
    """Convert valid rows to store items, keeping ``list_id`` and ``row_no``. Keys may repeat."""
    return (
        typed_df.filter(F.col("bad_fields") == "")
        .withColumns(
            {
                "next_date": slash_text("next_day"),
                "total_amount": F.col("amount"),
                "expiry": slash_text("exp_day"),
                "cz_date": slash_text("cz_day"),
            }
        )
        .withColumn("table_key", build_composite_key("cz_date"))
        .select(*ITEM_COLUMNS, *LIST_ORDER)
    )


def find_key_collisions(lists: DataFrame) -> DataFrame:
    """The keys that different rows share because the key has no separators, and the row kept."""
    return (
        to_store_items(with_typed_fields(lists))
        .groupBy(*STORE_KEY)
        .agg(
            F.count_distinct("cz_date", *NAME_FIELDS, "total_amount").alias("variants"),
            F.count("*").alias("row_count"),
            F.max(F.struct(*LIST_ORDER)).alias("winner"),
        )
        .filter(F.col("variants") > 1)
        .withColumns({f"winner_{name}": F.col("winner")[name] for name in LIST_ORDER})
        .drop("winner")
    )


def run_list_rejects(spark: SparkSession, lists: Source, output: str) -> JobResult:
    """Write the list rows that a load would reject to ``rejected_rows``, for staff to correct."""
    rejected_df = rejected_rows(
        with_typed_fields(inputs.read_longterm_lists(spark, lists))
    )
    run = Run(spark, output)
    return run.finish(run.write("rejected_rows", rejected_df).rows)


def list_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the list rows that fail validation, each with all its invalid fields."""
    result = run_list_rejects(
        spark, table(spark, data_dir, "longterm_list"), new_scratch_path(spark)
    )
    return result.rows.select(*LIST_ORDER, "pharmacy_id", "person_name", "bad_fields")


def store_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store keys where a load would overwrite one list row with a different one."""
    return find_key_collisions(table(spark, data_dir, "longterm_list"))
