"""Exact top-k inner product search, using MaxScore over shards of candidates.

One shard is searched first. Each query's k-th score there becomes its initial threshold in all
other shards, so pruning starts at their first candidate. The results are then merged.
"""

from functools import partial
from math import ceil, inf

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from refillbook.llm.maxscore import Shard, to_python_ints
from refillbook.llm.ragged import Ragged, expand_spans
from refillbook.operators.partitions import spread
from refillbook.sources.scratch import stage
from refillbook.sources.shipping import ship_library

_DOUBLE_EXACT_LIMIT = 2.0**52
_HIT_FIELDS = {
    "query_id": pa.int64(),
    "vec_id": pa.int64(),
    "score": pa.int64(),
    "rough": pa.float64(),
}


def _quantise_vectors(
    table: pa.Table, scale: int, num_dims: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ids and their quantised, zero-padded vectors."""
    ids = table["vec_id"].to_numpy()
    embeddings = Ragged.from_arrow(table["embedding"])
    vectors = np.zeros((len(ids), num_dims))
    flat_indices = expand_spans(np.arange(len(ids)) * num_dims, embeddings.sizes)
    vectors.flat[flat_indices] = np.floor(scale * embeddings.values.astype(float))
    has_duplicates = len(np.unique(ids)) < len(ids)
    order = np.lexsort([*vectors.T[::-1], ids]) if has_duplicates else np.argsort(ids)
    ids, first_indices = np.unique(ids[order], return_index=True)
    return ids, vectors[order[first_indices]]


def _search_tile(
    queries: pa.Table,
    candidates: pa.Table,
    *,
    k: int,
    scale: int,
    work: Accumulator | None,
) -> pa.Table:
    if not len(queries) or not len(candidates):
        return pa.schema(_HIT_FIELDS).empty_table()
    num_dims = max(
        Ragged.from_arrow(table["embedding"]).sizes.max()
        for table in (queries, candidates)
    )
    query_ids, query_vectors = _quantise_vectors(queries, scale, num_dims)
    candidate_ids, candidate_vectors = _quantise_vectors(candidates, scale, num_dims)
    if (
        np.abs(query_vectors).max(axis=0) @ np.abs(candidate_vectors).max(axis=0)
        >= _DOUBLE_EXACT_LIMIT
    ):
        query_vectors, candidate_vectors = to_python_ints(
            query_vectors
        ), to_python_ints(candidate_vectors)

    thresholds = dict(
        zip(*queries.select(["vec_id", "floor"]).drop_null().to_pydict().values())
    )
    shard = Shard(candidate_ids, candidate_vectors, bool(thresholds))
    hits = [
        (query_id, vec_id, score if -(2**63) <= score < 2**63 else None, float(score))
        for query_id, query in zip(query_ids.tolist(), query_vectors)
        for vec_id, score in shard.best(
            query, query_id, k, thresholds.get(query_id, -inf)
        )
    ]
    if work:
        work.add(shard.work.total())
    return pa.Table.from_struct_array(pa.array(hits, pa.struct(_HIT_FIELDS)))


def _filter_valid_embeddings(vectors: DataFrame) -> DataFrame:
    float32_max = float(np.finfo(np.float32).max)
    is_finite = F.forall(
        "embedding", lambda x: x.isNotNull() & (F.abs(x) <= float32_max)
    )
    projected = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), "embedding"
    )
    return projected.filter(F.col("vec_id").isNotNull() & is_finite)


def _group_into_tiles(
    df: DataFrame, partition_col: str, partition_ids: range
) -> GroupedData:
    """Replicate rows across the other side's ``partition_ids`` and group by block and shard."""
    # Both sides may come from one table, so alias the columns to avoid ambiguity in the cogroup.
    aliased_columns = [F.col(name).alias(name) for name in df.columns]
    exploded_ids = F.explode(
        F.sequence(F.lit(partition_ids[0]), F.lit(partition_ids[-1]))
    ).alias(partition_col)
    return spread(df.select(*aliased_columns, exploded_ids), "block", "shard").groupBy(
        "block", "shard"
    )


def _rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    window = Window.partitionBy("query_id").orderBy(
        F.desc("rough"), F.desc("score"), "vec_id"
    )
    ranked = hits.select(
        "query_id", F.row_number().over(window).alias("rank"), "vec_id", "score"
    )
    return ranked.filter(F.col("rank") <= k)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    scale: int = 256,
    block_rows: int = 16_384,
    shard_rows: int = 65_536,
    postings_read: Accumulator | None = None,
) -> DataFrame:
    """Return each query's top ``k`` hits: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    Both inputs have ``vec_id`` and ``embedding``. A component x is quantised to
    floor(``scale`` * x), and the score is the exact inner product; a score that overflows a long
    is ranked but returned as null. Ties go to the smaller id, and self-matches are excluded. A task
    searches at most about ``shard_rows`` candidates for about ``block_rows`` queries. Tasks add the
    number of postings they traverse and probe to ``postings_read``.

    Rows are skipped if the id or vector is null, or if any component is null or not finite as a
    32-bit float. Shorter vectors are zero-padded. Duplicate ids are deduplicated, keeping the
    lexicographically smallest vector. A query with no candidates returns no rows. Extra columns
    are ignored.
    """
    if k < 1:
        raise ValueError("k is the number of results per query, 1 or more")
    spark = candidates.sparkSession
    ship_library(spark)
    num_blocks = max(ceil(queries.count() / block_rows), 1)
    min_shards = 1 + ceil(spark.sparkContext.defaultParallelism / num_blocks)
    num_shards = max(ceil(candidates.count() / shard_rows), min_shards)
    queries = _filter_valid_embeddings(queries).withColumn(
        "block", F.pmod(F.hash("vec_id"), F.lit(num_blocks))
    )
    candidates = _filter_valid_embeddings(candidates).withColumn(
        "shard", F.pmod(F.hash("vec_id"), F.lit(num_shards))
    )

    def search_shards(queries_df: DataFrame, shard_ids: range) -> DataFrame:
        shard_candidates = candidates.filter(
            F.col("shard").between(shard_ids[0], shard_ids[-1])
        )
        query_tiles = _group_into_tiles(queries_df, "shard", shard_ids)
        return query_tiles.cogroup(
            _group_into_tiles(shard_candidates, "block", range(num_blocks))
        ).applyInArrow(
            partial(_search_tile, k=k, scale=scale, work=postings_read),
            "query_id long, vec_id long, score long, rough double",
        )

    initial_hits = stage(
        search_shards(queries.withColumn("floor", F.lit(None).cast("long")), range(1))
    )
    thresholds = (
        _rank_top_k(initial_hits, k)
        .filter(F.col("rank") == k)
        .select("query_id", "score")
    )
    seeded_queries = queries.join(thresholds.toDF("vec_id", "floor"), "vec_id", "left")
    return _rank_top_k(
        initial_hits.union(search_shards(seeded_queries, range(1, num_shards))), k
    )
