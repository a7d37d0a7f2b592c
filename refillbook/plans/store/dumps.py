"""Import and restore legacy text dumps of the store: JSON lines, mostly single-quoted."""

from collections.abc import Callable, Iterator
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refillbook.functions.columns import sql_text
from refillbook.functions.json_text import json_leaves, usual_json_leaves
from refillbook.functions.numbers import read_amount, round_to_two_decimals
from refillbook.operators.joins import deduplicate_keep_last, with_match_flag
from refillbook.operators.ordering import with_global_row_number
from refillbook.session import run_concurrently
from refillbook.sources import inputs
from refillbook.sources.inputs import Source
from refillbook.sources.runs import JobResult, Run
from refillbook.sources.scratch import new_scratch_path, stage, stage_with_metrics
from refillbook.sources.shipping import ship_library
from refillbook.sources.store import (
    ITEM_COLUMNS,
    JSON_NAMES,
    STORE_KEY,
    ItemStore,
    create_working_copy,
)
from refillbook.sources.tables import table, tables

Parser = Callable[[str], Column]


def parse_with_fallback(
    lines: DataFrame, name: str, fast_parser: Parser, fallback_parser: Parser
) -> DataFrame:
    """Parse non-blank lines into column ``name`` and stage them. Non-objects parse to null.

    The Python ``fallback_parser`` runs only on lines for which ``fast_parser`` returns null.
    """
    non_blank = lines.filter(F.col("line_text").rlike(r"\S"))
    needs_fallback = F.col(name).isNull()
    parsed, _, metrics = stage_with_metrics(
        non_blank.withColumn(name, fast_parser("line_text")),
        unusual=F.count_if(needs_fallback),
    )
    if not metrics["unusual"]:
        return parsed
    ship_library(lines.sparkSession)
    reparsed = parsed.filter(needs_fallback).withColumn(
        name, fallback_parser("line_text")
    )
    return parsed.filter(~needs_fallback).union(stage(reparsed))


def parse_dump(lines: DataFrame) -> DataFrame:
    """Parse non-blank lines into ``leaves``, which is null if a line is not a JSON object."""
    return parse_with_fallback(lines, "leaves", usual_json_leaves, json_leaves)


def _leaves_to_map(leaves: Column) -> Column:
    return F.map_from_arrays(leaves["leaf_path"], leaves["leaf_value"])


def _in_case_sensitive_session(df: DataFrame) -> DataFrame:
    """Copy a DataFrame into a new session that allows column names differing only in case."""
    location = new_scratch_path(df.sparkSession)
    session = df.sparkSession.newSession()
    df.write.parquet(location)
    session.conf.set("spark.sql.caseSensitive", "true")
    return session.read.schema(df.schema).parquet(location)


def _wide_table(objects: DataFrame, paths: list[str], line_column: str) -> DataFrame:
    values = objects.select("line_no", _leaves_to_map(F.col("leaves")).alias("values"))
    if len({path.lower() for path in paths}) < len(paths):
        values = _in_case_sensitive_session(values)
    value_exprs = [f"values[{sql_text(path)}]" for path in paths]
    return values.selectExpr("line_no", *value_exprs).toDF(line_column, *paths)


def iter_wide_tables(objects: DataFrame, table_columns: int) -> Iterator[DataFrame]:
    """Yield wide tables with one row per object, a ``_line_no`` column and one column per path.

    Paths are sorted by code point and split across tables, at most ``table_columns`` in each.
    """
    underscore_count = F.length(F.regexp_extract("path", r"(?i)\A(_+)line_no\z", 1))
    paths, path_count, metrics = stage_with_metrics(
        objects.select(F.explode("leaves.leaf_path").alias("path")).distinct(),
        underscores=F.zeroifnull(F.max(underscore_count)),
    )
    line_column = "_" * metrics["underscores"] + "_line_no"
    batches = [paths]
    if path_count > table_columns:
        numbered = with_global_row_number(paths, ["path"], "place")
        batch_index = F.expr(f"(place - 1) div {table_columns:d}")
        batches = [
            numbered.filter(batch_index == i)
            for i in range(ceil(path_count / table_columns))
        ]
    for batch_index in batches:
        yield _wide_table(
            objects, sorted(row.path for row in batch_index.collect()), line_column
        )


def run_dump_import(
    spark: SparkSession, dump: Source, output: str, table_columns: int = 2000
) -> JobResult:
    """Flatten a dump into the wide table ``objects``, writing bad lines to ``malformed_lines``.

    Paths beyond ``table_columns`` overflow into ``objects_2``, ``objects_3`` and so on, which have
    the same rows. The result contains the same values in long format, one row per line and leaf.
    """
    parsed = parse_dump(inputs.dump_lines(spark, dump))
    objects = parsed.filter(F.col("leaves").isNotNull())
    malformed = parsed.filter(F.col("leaves").isNull()).drop("leaves")
    run = Run(spark, output)

    def write_wide_tables() -> None:
        for table_no, wide_table in enumerate(
            iter_wide_tables(objects, table_columns), 1
        ):
            run.write(f"objects_{table_no}" if table_no > 1 else "objects", wide_table)

    run_concurrently(
        spark, write_wide_tables, lambda: run.write("malformed_lines", malformed)
    )
    return run.finish(objects.select("line_no", F.inline("leaves")).drop("is_text"))


def extract_dump_items(parsed: DataFrame) -> DataFrame:
    """Extract the item columns from each parsed line, with a rejection ``reason`` if invalid."""
    leaf_values = F.col("texts")
    item_exprs = {
        column: leaf_values[f"{name}.S"] for column, name in JSON_NAMES.items()
    }
    item_exprs["total_amount"] = round_to_two_decimals(
        read_amount(leaf_values["total_amount.N"])
    )
    reason = (
        F.when(F.isnull("leaves"), "not_an_object")
        .when(F.isnull("table_key"), "no_table_key")
        .when(F.isnull("next_date"), "no_next_date")
    )
    valid_leaves = F.filter(
        "leaves", lambda leaf: leaf["is_text"] | leaf["leaf_path"].endswith(".N")
    )
    return (
        parsed.withColumn("texts", _leaves_to_map(valid_leaves))
        .withColumns(item_exprs)
        .select("line_no", "line_text", *ITEM_COLUMNS, reason.alias("reason"))
    )


def run_restore(
    spark: SparkSession, dump: Source, store: str, output: str
) -> JobResult:
    """Insert dump items whose keys are missing from the store, keeping the last line per key.

    Writes ``rejected_lines``. The result contains the restored store with each item's ``origin``.
    """
    item_store = ItemStore.existing(spark, store)
    lines = extract_dump_items(parse_dump(inputs.dump_lines(spark, dump)))
    items = lines.filter(F.col("reason").isNull()).select("line_no", *ITEM_COLUMNS)
    rejected = lines.filter(F.col("reason").isNotNull()).select(
        "line_no", "reason", "line_text"
    )
    deduplicated = deduplicate_keep_last(items, STORE_KEY, ["line_no"]).drop("line_no")

    run = Run(spark, output)
    missing, _ = run_concurrently(
        spark,
        lambda: stage_with_metrics(
            deduplicated.join(item_store.items(), list(STORE_KEY), "left_anti")
        ),
        lambda: run.write("rejected_lines", rejected),
    )
    item_store.add(missing.rows)
    run.note(restored_items=missing.row_count)
    origin = F.when(F.col("is_restored"), "dump").otherwise("store").alias("origin")
    restored = with_match_flag(
        item_store.items(), missing.rows, STORE_KEY, "is_restored"
    )
    return run.finish(restored.select(*ITEM_COLUMNS, origin))


def dump_import_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every leaf value in the dump with its dotted path."""
    return run_dump_import(
        spark, table(spark, data_dir, "dump_lines"), new_scratch_path(spark)
    ).rows


def store_restore_from_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the store with missing items restored from the dump."""
    dump, items = tables(spark, data_dir, "dump_lines", "schedule_store")
    return run_restore(
        spark, dump, create_working_copy(items), new_scratch_path(spark)
    ).rows
