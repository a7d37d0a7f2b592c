"""Store a dump's objects as semi-structured documents that can be queried by path.

The schema evolves over time, so attributes have no dedicated columns. Each document is a single
``VARIANT`` value that preserves the types of numbers, booleans, arrays and objects.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refillbook.functions.documents import (
    untagged_document,
    usual_untagged_document,
    get_variant_value,
)
from refillbook.plans.store.dumps import parse_with_fallback
from refillbook.session import run_concurrently
from refillbook.sources import inputs
from refillbook.sources.files import join_path
from refillbook.sources.inputs import Source
from refillbook.sources.runs import JobResult, Run, get_latest_run_folder
from refillbook.sources.scratch import new_scratch_path
from refillbook.sources.tables import table

# Fields that staff commonly query, as column name -> (path, type).
DEFAULT_PATHS = {
    "person_name": ("name", "string"),
    "total_amount": ("total_amount", "decimal(18,5)"),
    "contact_note": ("contact.note", "string"),
    "contact_calls": ("contact.calls", "decimal(18,5)"),
}

_DOCUMENTS = "documents"


def run_documents_load(spark: SparkSession, dump: Source, output: str) -> JobResult:
    """Write a dump's objects to ``documents`` without type tags, and quarantine ``malformed_lines``.

    The table has ``line_no``, ``document`` and ``attribute_count``. The rare document that a
    variant can't represent losslessly also keeps its ``exact_json`` and is reported as ``inexact``.
    """
    lines = inputs.dump_lines(spark, dump)
    parsed = parse_with_fallback(
        lines, "untagged", usual_untagged_document, untagged_document
    )
    is_object = F.col("untagged").isNotNull()
    exact_json = F.coalesce("exact_json", F.when(F.isnull("document"), F.col("json")))
    documents = (
        parsed.filter(is_object)
        .select(
            "line_no", F.try_parse_json("untagged.json").alias("document"), "untagged.*"
        )
        .select(
            "line_no", "document", "attribute_count", exact_json.alias("exact_json")
        )
    )
    run = Run(spark, output)
    write_result, _ = run_concurrently(
        spark,
        lambda: run.write(_DOCUMENTS, documents, inexact=F.count("exact_json")),
        lambda: run.write(
            "malformed_lines", parsed.filter(~is_object).drop("untagged")
        ),
    )
    return run.finish(write_result.rows)


def with_path_columns(
    documents: DataFrame, paths: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Extract a column for each (path, type) pair, null where the document has no such value."""
    return documents.withColumns(
        {name: get_variant_value("document", *spec) for name, spec in paths.items()}
    )


def run_path_read(
    spark: SparkSession, documents: str, path: str, value_type: str = "string"
) -> JobResult:
    """Read any path, such as contact.calls, from the output of the last load of documents.

    The result has each document's ``line_no`` and ``value``, which is null where the path is absent
    or holds something that the type can't represent exactly.
    """
    stored = spark.read.parquet(
        join_path(get_latest_run_folder(spark, documents), _DOCUMENTS)
    )
    values = with_path_columns(stored, {"value": (path, value_type)}).select(
        "line_no", "value"
    )
    counts = values.agg(
        F.count("*").alias("documents"), F.count("value").alias("with_value")
    )
    return JobResult(values, counts.first().asDict())


def dump_documents_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dump and return each stored document as JSON, with the default paths extracted."""
    dump = table(spark, data_dir, "dump_lines")
    stored = run_documents_load(spark, dump, new_scratch_path(spark)).rows
    document_json = F.coalesce("exact_json", F.to_json("document")).alias(
        "document_json"
    )
    extracted = with_path_columns(stored, DEFAULT_PATHS)
    return extracted.select("line_no", document_json, "attribute_count", *DEFAULT_PATHS)
