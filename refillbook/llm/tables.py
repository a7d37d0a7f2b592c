"""Read corpus tables, and join narrow results back to documents with minimal shuffling."""

from math import ceil
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refillbook.functions.columns import ColumnOrName
from refillbook.operators.joins import deduplicate_keep_last, with_group_aggregates
from refillbook.operators.partitions import get_shuffle_partitions
from refillbook.sources.files import join_path, full_uri
from refillbook.sources.scratch import stage, stage_with_metrics
from refillbook.sources.tables import WriteResult

# The six ASCII whitespace characters, for use inside a regex character class.
WHITE_SPACE = r"\x20\x09-\x0D"

BROADCAST_ROWS = 1_000_000
# Maximum Bloom filter size in 64-bit words, so that the filter can always be broadcast.
BLOOM_WORDS = 1 << 22


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table stored as ``<name>.parquet`` in ``data_dir``."""
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with the empty string."""
    return F.coalesce(text, F.lit(""))


def is_broadcastable(row_count: int) -> bool:
    """Return whether a narrow table (a few numeric columns) is small enough to broadcast."""
    return row_count <= BROADCAST_ROWS


def broadcast_if_small(lookup: WriteResult) -> DataFrame:
    """Prepare a narrow, materialized table for a join with a much larger one.

    Tables of up to ``BROADCAST_ROWS`` rows get a broadcast hint, which avoids shuffling the large
    side. Larger tables fall back to a shuffle join.
    """
    return (
        F.broadcast(lookup.rows) if is_broadcastable(lookup.row_count) else lookup.rows
    )


def _bloom_position(num_words: int) -> tuple[Column, Column]:
    """Return the Bloom filter word index and three-bit mask for ``doc_id``."""
    hash_expr = "xxhash64(bigint(doc_id))"
    bits = [
        f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
        for shift in (0, 6, 12)
    ]
    return F.expr(f"shiftrightunsigned({hash_expr}, 18) % {num_words}"), F.expr(
        " | ".join(bits)
    )


def split_by_bloom_filter(
    docs: DataFrame, ids: WriteResult
) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into rows whose ``doc_id`` may be in ``ids`` and definite non-matches.

    ``docs`` is not shuffled. The false positive rate is about 1%, and rises beyond 25 million ids.
    """
    word, mask = _bloom_position(min(ids.row_count // 6 + 1, BLOOM_WORDS))
    bloom = stage(
        ids.rows.groupBy(word.alias("word")).agg(F.bit_or(mask).alias("bits"))
    )
    is_set = (word == bloom["word"]) & (bloom["bits"].bitwiseAND(mask) == mask)
    return tuple(
        docs.join(F.broadcast(bloom), is_set, how) for how in ("left_semi", "left_anti")
    )


def bloom_join(docs: DataFrame, lookup: WriteResult, how: str = "inner") -> DataFrame:
    """Join on ``doc_id``, using a broadcast or Bloom filter to avoid shuffling unmatched docs."""
    if not is_broadcastable(lookup.row_count):
        docs, _ = split_by_bloom_filter(docs, lookup)
    return docs.join(broadcast_if_small(lookup), "doc_id", how)


def bloom_anti_join(docs: DataFrame, ids: WriteResult) -> DataFrame:
    """Anti-join ``docs`` with ``ids`` on ``doc_id``, shuffling at most the Bloom filter matches."""
    if is_broadcastable(ids.row_count):
        return docs.join(broadcast_if_small(ids), "doc_id", "left_anti").select(
            docs["*"]
        )
    candidates, unmatched = split_by_bloom_filter(docs, ids)
    return unmatched.union(
        candidates.join(ids.rows, "doc_id", "left_anti").select(candidates["*"])
    )


def write_by_id(docs: DataFrame, location: str) -> WriteResult:
    """Write documents bucketed by ``doc_id``, one bucket per shuffle partition, and read them back.

    Later joins on ``doc_id`` then don't shuffle the text. The input should already be partitioned
    the same way, or each task writes a file for every bucket.
    """
    spark = docs.sparkSession
    table_name = f"documents_{uuid4().hex}"
    writer = docs.write.bucketBy(get_shuffle_partitions(spark), "doc_id")
    writer.saveAsTable(table_name, "parquet", path=full_uri(spark, location))
    bucketed = spark.table(table_name)
    # The table is external, so dropping it keeps the files, and the DataFrame stays bucketed.
    spark.sql(f"DROP TABLE {table_name}")
    return WriteResult(bucketed, bucketed.count(), {})


def assign_blocks(
    members: DataFrame, group_key: Column, block_weight: int, id_col: str = "doc_id"
) -> WriteResult:
    """Assign each row a ``block``. Groups over ``block_weight`` are salted and marked ``split``."""
    members, _, metrics = stage_with_metrics(
        members.withColumn("group", group_key), weight=F.sum("weight")
    )
    num_blocks = ceil((metrics["weight"] or 1) / block_weight)
    num_salts = F.ceil(F.col("group_weight") / block_weight)
    salted = F.xxhash64("group", F.pmod(F.xxhash64(id_col), num_salts))
    block = F.when(num_salts > 1, salted).otherwise(
        F.pmod(F.xxhash64("group"), F.lit(num_blocks))
    )
    return stage_with_metrics(
        with_group_aggregates(members, ["group"], group_weight=F.sum("weight"))
        .withColumns({"block": block, "split": num_salts > 1})
        .drop("group", "group_weight"),
        split=F.count_if("split"),
    )


def kept_rows(docs: DataFrame, verdicts: DataFrame, **extra_keys: Column) -> DataFrame:
    """Filter ``docs`` to the rows marked ``kept`` in ``verdicts``, which has one row per input row.

    Rows are deduplicated on ``doc_id`` and ``extra_keys``, keeping the longest text. Each extra
    key must also be a column of ``verdicts``. Rows with a null id are always kept.
    """
    verdicts_by_id = verdicts.groupBy("doc_id").agg(
        (F.count("*") > 1).alias("repeated"), F.bool_or("kept").alias("kept")
    )
    flagged_ids = stage_with_metrics(
        verdicts_by_id.filter(F.col("repeated") | ~F.col("kept")),
        repeated=F.count_if("repeated"),
    )
    unflagged_docs = bloom_anti_join(docs, flagged_ids)
    if not flagged_ids.metrics["repeated"]:
        return unflagged_docs

    keys = ["doc_id", *extra_keys]
    duplicate_ids = stage_with_metrics(flagged_ids.rows.filter("repeated"))
    duplicates = bloom_join(docs, duplicate_ids, "left_semi").select(
        "doc_id",
        *[column.alias(name) for name, column in extra_keys.items()],
        F.struct(docs["*"]).alias("row"),
    )
    candidates = duplicates.join(verdicts.filter("kept"), keys, "left_semi")
    deduplicated = deduplicate_keep_last(
        candidates, keys, [F.length("row.text"), F.to_json("row")]
    )
    return unflagged_docs.union(deduplicated.select("row.*"))
