"""Find exact duplicates with an extendible hash index on shared storage, using only DataFrames.

A text's key is a prefix of its SHA-256. A directory maps the leading bits of each key to a bucket,
and is doubled until no bucket overflows (Fagin, Nievergelt, Pippenger and Strong, "Extendible
hashing", 1979). Each bucket is a key range processed by one task, which resolves collisions by
chaining. Duplicates are always confirmed by comparing bytes, and only texts that share a key are
shuffled for that. Small groups store their member IDs in the index entry. Rows with a hot key must
not be collected in a single task, so they are joined back to their entry afterwards.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refillbook.llm.tables import (
    WHITE_SPACE,
    bloom_join,
    broadcast_if_small,
    kept_rows,
    null_to_empty,
)
from refillbook.operators.joins import skew_join
from refillbook.sources.scratch import stage, stage_with_metrics

KEY_BITS = 60
# The directory has at most 2**20 slots of two numbers each, so it can always be broadcast.
MAX_DEPTH = 20

_ENTRY_BYTES = 128
# Keys with more rows than this are pre-aggregated map-side before being shuffled to their bucket.
_HOT_KEY_ROWS = 8


class Directory(NamedTuple):
    """Mapping from each ``slot`` (the first ``depth`` bits of a key) to its ``local_depth``."""

    slots: DataFrame
    depth: int

    def buckets(self) -> DataFrame:
        """Return the slots with their ``bucket`` ID: a sentinel 1 bit, then the key prefix."""
        slot_with_sentinel = f"slot + {1 << self.depth}"
        bucket = F.expr(f"shiftright({slot_with_sentinel}, {self.depth} - local_depth)")
        return self.slots.withColumn("bucket", bucket)

    def route(self, df: DataFrame) -> DataFrame:
        """Add the ``bucket`` for each row's ``key``."""
        with_slot = df.withColumn("slot", F.shiftright("key", KEY_BITS - self.depth))
        return with_slot.join(F.broadcast(self.buckets()), "slot").drop(
            "slot", "local_depth"
        )


class HashIndex(NamedTuple):
    """The directory, one entry per distinct text, and the hot-key and null-ID rows.

    Entries have ``bucket``, ``key``, ``link`` (position in the key's collision chain),
    ``text_sha256``, ``keep_id``, ``group_size``, ``members`` (IDs of the rows not in ``hot``) and,
    if multiple rows share the key, ``content``.
    """

    directory: Directory
    entries: DataFrame
    hot: DataFrame
    nameless: DataFrame


def _leading_bits(key: Column, num_bits: int) -> Column:
    return F.shiftleft(F.shiftright(key, KEY_BITS - num_bits), KEY_BITS - num_bits)


def grow_directory(key_loads: DataFrame, bucket_bytes: int) -> Directory:
    """Double the directory and split overflowing buckets, given the ``load`` of each ``key``."""
    key_prefix = _leading_bits(F.col("key"), MAX_DEPTH).alias("key")
    prefix_loads = stage(key_loads.groupBy(key_prefix).agg(F.sum("load").alias("load")))
    first_slot = key_loads.sparkSession.range(1, numPartitions=1).toDF("slot")
    directory = Directory(first_slot.withColumn("local_depth", F.lit(0)), 0)
    while True:
        should_split = (F.sum("load") > bucket_bytes) & (F.count("*") > 1)
        by_bucket = (
            directory.route(prefix_loads)
            .groupBy("bucket")
            .agg(should_split.alias("splits"))
        )
        overflowing = stage_with_metrics(by_bucket.filter("splits"))
        if not overflowing.row_count:
            return directory
        slots = directory.buckets().join(
            F.broadcast(overflowing.rows), "bucket", "left"
        )
        doubled_slots = slots.select(
            F.explode(F.array(2 * F.col("slot"), 2 * F.col("slot") + 1)).alias("slot"),
            (F.col("local_depth") + F.col("splits").isNotNull().cast("int")).alias(
                "local_depth"
            ),
        )
        directory = Directory(stage(doubled_slots), directory.depth + 1)


def _normalize_content() -> Column:
    return F.regexp_replace(null_to_empty("text"), f"[{WHITE_SPACE}]+", "").cast(
        "binary"
    )


def _with_fingerprints(docs: DataFrame, key_bits: int) -> DataFrame:
    hash_prefix = F.conv(F.substring("text_sha256", 1, KEY_BITS // 4), 16, 10).cast(
        "long"
    )
    return (
        docs.withColumns(
            {"length": F.length(null_to_empty("text")), "content": _normalize_content()}
        )
        .withColumn("text_sha256", F.sha2("content", 256))
        .withColumn("key", _leading_bits(hash_prefix, key_bits))
        .drop("text")
    )


def _to_index_entries(df: DataFrame) -> DataFrame:
    keep_priority = F.struct((-F.col("length")).alias("shortness"), "doc_id").alias(
        "claim"
    )
    group_size = F.lit(1).cast("long").alias("group_size")
    return df.select("key", "text_sha256", "content", group_size, keep_priority)


def _merged(entries: DataFrame, *group_cols: str, **aggregates: Column) -> DataFrame:
    aggregates = {
        "group_size": F.sum("group_size"),
        "claim": F.min("claim"),
    } | aggregates
    by_text = entries.groupBy(*group_cols, "key", "text_sha256", "content")
    return by_text.agg(*[expr.alias(name) for name, expr in aggregates.items()])


def build_index(
    docs: DataFrame, bucket_bytes: int = 8 << 20, key_bits: int = KEY_BITS
) -> HashIndex:
    """Index every ``text`` with whitespace removed, in buckets of about ``bucket_bytes``.

    Lowering ``key_bits`` causes more collisions and shuffles more text, but gives the same results.
    """
    docs = docs.select("doc_id", "text")
    fingerprints = stage(
        _with_fingerprints(docs, key_bits)
        .withColumn("size", F.length("content"))
        .drop("content")
    )
    rows_with_id = fingerprints.filter(F.col("doc_id").isNotNull())
    key_stats = stage(
        rows_with_id.groupBy("key").agg(
            F.count("*").alias("rows"), F.max("size").alias("size")
        )
    )
    is_shared = F.col("rows") > 1
    is_hot = F.col("rows") > _HOT_KEY_ROWS
    num_shuffled_texts = F.when(is_hot, 1).when(is_shared, F.col("rows")).otherwise(0)
    load = (_ENTRY_BYTES + num_shuffled_texts * F.col("size")).alias("load")
    directory = grow_directory(key_stats.select("key", load), bucket_bytes)

    candidate_ids = stage_with_metrics(
        skew_join(rows_with_id, key_stats.filter(is_shared).drop("size"), ["key"])
        .groupBy("doc_id")
        .agg(F.bool_or(is_hot).alias("hot"))
    )
    candidates = stage(_with_fingerprints(bloom_join(docs, candidate_ids), key_bits))
    unique_rows = rows_with_id.join(
        broadcast_if_small(candidate_ids), "doc_id", "left_anti"
    )
    hot_rows = candidates.filter("hot")
    partial_entries = (
        _to_index_entries(candidates.filter(~F.col("hot")))
        .union(
            _to_index_entries(
                unique_rows.withColumn("content", F.lit(None).cast("binary"))
            )
        )
        .withColumn("member", F.col("claim.doc_id"))
        .unionByName(_merged(_to_index_entries(hot_rows)), allowMissingColumns=True)
    )
    partitioned = directory.route(partial_entries).repartition("bucket")
    chain_window = Window.partitionBy("bucket", "key").orderBy("text_sha256", "content")
    entries = (
        _merged(partitioned, "bucket", members=F.collect_list("member"))
        .withColumns(
            {
                "link": F.row_number().over(chain_window),
                "keep_id": F.col("claim.doc_id"),
            }
        )
        .drop("claim")
    )
    return HashIndex(
        directory,
        stage(entries),
        hot_rows,
        fingerprints.filter(F.col("doc_id").isNull()),
    )


def find_exact_duplicates(docs: DataFrame, **index_options: int) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Texts of any length are duplicates if they are identical after removing ASCII whitespace; null
    is treated as empty. Each group keeps the text with the most code points, breaking ties by
    smallest ``doc_id``. The digest is computed after removing whitespace.

    Identical rows each count towards the group size and get the same result. A row with a null ID
    can't be referenced by other rows, so it forms its own group and is kept. Extra columns are
    ignored, and empty input returns no rows.
    """
    index = build_index(docs, **index_options)
    member_rows = index.entries.withColumn("doc_id", F.explode("members"))
    has_hot_rows = F.size("members") < F.col("group_size")
    hot_entries = index.entries.filter(has_hot_rows).withColumnRenamed(
        "content", "stored"
    )
    probes = index.directory.route(index.hot.select("doc_id", "key", "content"))
    hot_matches = skew_join(probes, hot_entries, ["bucket", "key"]).filter(
        F.col("content") == F.col("stored")
    )
    null_id_rows = index.nameless.withColumns(
        {"keep_id": F.col("doc_id"), "group_size": F.lit(1)}
    )
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    columns = ["doc_id", "keep_id", "group_size", is_kept, "text_sha256"]
    return (
        hot_matches.select(columns)
        .union(member_rows.select(columns))
        .union(null_id_rows.select(columns))
    )


def drop_exact_duplicates(docs: DataFrame, **index_options: int) -> DataFrame:
    """Return one copy of each row kept by :func:`find_exact_duplicates`, with all its columns."""
    dedup_results = stage(find_exact_duplicates(docs, **index_options))
    return kept_rows(docs, dedup_results, text_sha256=F.sha2(_normalize_content(), 256))
