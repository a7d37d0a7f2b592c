"""Export the store as JSON lines, and low-level scans of it as flat CSV."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refillbook.functions.json_text import json_object
from refillbook.functions.numbers import shortest_decimal_text
from refillbook.operators.nested import flatten_struct
from refillbook.sources import inputs
from refillbook.sources.inputs import Source
from refillbook.sources.runs import JobResult, Run
from refillbook.sources.scratch import new_scratch_path
from refillbook.sources.store import JSON_NAMES, STORE_KEY
from refillbook.sources.tables import observe_metrics, table
from refillbook.sources.text_files import write_csv


def item_json() -> Column:
    """Serialize an item as a JSON object, formatting whole-number amounts as integers."""
    string_fields = {
        name: F.col(column)
        for column, name in JSON_NAMES.items()
        if column != "total_amount"
    }
    return json_object(
        string_fields,
        {JSON_NAMES["total_amount"]: shortest_decimal_text("total_amount")},
    )


def run_json_export(spark: SparkSession, store: Source, output: str) -> JobResult:
    """Write the whole store as JSON-lines files under ``items_json``."""
    exported = inputs.read_store_items(spark, store).select(
        *STORE_KEY,
        shortest_decimal_text("total_amount").alias("amount_json"),
        item_json().alias("item_json"),
    )
    run = Run(spark, output)
    json_lines, observation = observe_metrics(exported.select("item_json"))
    json_lines.write.text(run.location("items_json"))
    run.note(rows_written=observation.get["row_count"])
    return run.finish(exported)


def run_scan_export(
    spark: SparkSession, scan: Source, output: str, item_column: str = "item"
) -> JobResult:
    """Flatten the scanned items' nested attributes and write UTF-8 CSV under ``items_csv``.

    The header uses dotted paths such as ``total_amount.n``. The result's column names use
    underscores instead, so they need no quoting in queries.
    """
    items = inputs.read_source_table(spark, scan, "scan_items")
    run = Run(spark, output)
    run.note(
        rows_written=write_csv(
            flatten_struct(items, item_column), run.location("items_csv")
        )
    )
    return run.finish(flatten_struct(items, item_column, separator="_"))


def store_export_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every item serialized as JSON."""
    items = table(spark, data_dir, "schedule_store")
    return run_json_export(spark, items, new_scratch_path(spark)).rows


def store_export_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the type-tagged items of the low-level scan into top-level columns."""
    return run_scan_export(
        spark, table(spark, data_dir, "scan_items"), new_scratch_path(spark)
    ).rows
