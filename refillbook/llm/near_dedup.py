"""Cluster near duplicates with min-max hashing, verifying every edge on the full shingle sets.

Documents whose signatures match in a band share an LSH bucket and are candidates. Buckets are
never capped or expanded into pairs:

1. Documents with identical shingle sets are deduplicated to one representative.
2. Candidates connected through buckets form a cluster. A task compares a block of whole clusters,
   or part of a large cluster plus the first document of each of its buckets. This connects a group
   of near duplicates of any size in linear work.
3. If a bucket still spans multiple components and blocks, documents outside the cluster's largest
   component are compared with the rest of their buckets, two blocks at a time.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refillbook.llm.components import find_connected_components
from refillbook.llm.minmax import SimilarityConfig
from refillbook.llm.tables import (
    assign_blocks,
    bloom_join,
    broadcast_if_small,
    kept_rows,
)
from refillbook.llm.tasks import map_groups, make_text_udf
from refillbook.operators.joins import skew_join
from refillbook.sources.scratch import stage, stage_with_metrics
from refillbook.sources.tables import WriteResult

# Per-document overhead added to the shingle count, so blocks of short documents are bounded too.
DOCUMENT_WEIGHT = 1024

_SKETCH_SCHEMA = "n_shingles long, digest binary, buckets array<long>"
_SHINGLE_SET_SCHEMA = "shingles array<long>, buckets array<long>"


def _has_multiple_values(name: str) -> Column:
    return F.min(name) < F.max(name)


def _with_first_doc_id(df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose key is shared by multiple documents, adding the smallest id as ``first``."""
    groups = df.groupBy(key).agg(
        F.when(_has_multiple_values("doc_id"), F.min("doc_id")).alias("first")
    )
    return df.join(
        broadcast_if_small(
            stage_with_metrics(groups.filter(F.col("first").isNotNull()))
        ),
        key,
    )


def _build_star_edges(df: DataFrame) -> DataFrame:
    leaves = df.filter(F.col("doc_id") != F.col("first"))
    return leaves.select(
        F.col("doc_id").alias("source"), F.col("first").alias("target")
    )


def _with_component(
    df: DataFrame, components: WriteResult, name: str = "component"
) -> DataFrame:
    labelled = df.join(broadcast_if_small(components), "doc_id", "left")
    return labelled.select(*df.columns, F.coalesce("component", "doc_id").alias(name))


def _find_links_in_groups(
    assignments: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find near-duplicate edges within each comparison group (``meeting``) in a single task."""
    assigned_sets = shingle_sets.join(
        broadcast_if_small(stage_with_metrics(assignments.distinct())), "doc_id"
    )
    return map_groups(
        assigned_sets, "meeting", similarity.spanning_links, "source long, target long"
    )


def _assign_block_groups(members: DataFrame, blocks: WriteResult) -> DataFrame:
    """Group documents by block, adding the first document of each of their buckets."""
    representatives = members.join(broadcast_if_small(blocks), "doc_id").select(
        F.col("block").alias("meeting"), F.col("first").alias("doc_id")
    )
    block_members = blocks.rows.select("block", "doc_id")
    return representatives.union(block_members).withColumn("component", F.col("doc_id"))


def _find_unresolved_members(
    members: DataFrame, blocks: WriteResult, components: WriteResult
) -> WriteResult:
    """Return the members of buckets that still have unconnected documents to compare."""
    split_docs = stage_with_metrics(
        _with_component(blocks.rows.filter("split"), components)
    )
    split_members = members.join(broadcast_if_small(split_docs), "doc_id")
    is_unresolved = (
        _has_multiple_values("component")
        & _has_multiple_values("block")
        & (F.count("*") > 2)
    )
    buckets = (
        split_members.groupBy("bucket").agg(is_unresolved.alias("open")).filter("open")
    )
    unresolved = skew_join(split_members, buckets, ["bucket"], "left_semi")
    return stage_with_metrics(
        unresolved.select("bucket", "doc_id", "cluster", "component", "weight")
    )


def _assign_remaining_groups(unresolved: DataFrame, block_weight: int) -> DataFrame:
    """Assign groups covering each bucket's pairs, except within a cluster's largest component."""
    docs = stage(unresolved.drop("bucket").distinct())
    largest_components = (
        docs.groupBy("cluster", "component")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("cluster")
        .agg(F.max(F.struct("weight", "component"))["component"].alias("core"))
    )
    in_largest = F.col("component") == F.col("core")
    docs_with_largest = skew_join(docs, largest_components, ["cluster"])
    blocks = assign_blocks(
        docs_with_largest, F.xxhash64("cluster", in_largest), block_weight
    )
    members = unresolved.select("bucket", "doc_id").join(
        broadcast_if_small(blocks), "doc_id"
    )
    bucket_blocks = stage(
        members.select(
            "bucket", F.col("block").alias("other"), in_largest.alias("of_core")
        ).distinct()
    )
    assignments = skew_join(
        members.filter(~in_largest), bucket_blocks, ["bucket"]
    ).union(
        skew_join(
            members.filter(in_largest),
            bucket_blocks.filter(~F.col("of_core")),
            ["bucket"],
        )
    )
    group_key = F.xxhash64(F.least("block", "other"), F.greatest("block", "other"))
    return assignments.select(group_key.alias("meeting"), "doc_id", "component")


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_weight: int = 1 << 20,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    The component id is the smallest id in a connected component of near duplicates, and that
    document is kept. Words are split on ASCII whitespace, and texts are never truncated. A text
    shorter than the shingle width yields one shingle of all its words; a null or blank text yields
    none and matches nothing. The similarity threshold is inclusive. ``block_weight``, roughly the
    number of shingles per block, bounds task memory and does not affect the result.

    Rows with a duplicate id each get an output row, but count as one document that can match on
    any of their texts. A row with a null id matches nothing and is kept. Extra columns are
    ignored, and empty input returns no rows.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sketch_col = make_text_udf(spark, similarity.sketch, _SKETCH_SCHEMA)("text")
    sketches = stage(
        docs.select("doc_id", sketch_col.alias("of")).select("doc_id", "of.*")
    )
    valid_sketches = sketches.filter(
        F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    )

    identical_sets = _with_first_doc_id(
        valid_sketches.select("doc_id", "digest"), "digest"
    )
    duplicates = stage_with_metrics(
        identical_sets.filter(F.col("doc_id") != F.col("first"))
    )
    deduplicated = valid_sketches.join(
        broadcast_if_small(duplicates), ["doc_id", "digest"], "left_anti"
    )
    doc_buckets = deduplicated.select(
        "doc_id", "n_shingles", F.explode("buckets").alias("bucket")
    )
    members = stage(_with_first_doc_id(doc_buckets, "bucket"))

    clusters = find_connected_components(_build_star_edges(members).distinct())
    weights = members.groupBy("doc_id").agg(
        (F.max("n_shingles") + DOCUMENT_WEIGHT).alias("weight")
    )
    clustered = _with_component(weights, clusters, "cluster")
    blocks = assign_blocks(clustered, F.col("cluster"), block_weight)
    shingle_set_col = make_text_udf(spark, similarity.describe, _SHINGLE_SET_SCHEMA)(
        "text"
    )
    candidates = bloom_join(docs, blocks, "left_semi")
    shingle_sets = stage(
        candidates.select("doc_id", shingle_set_col.alias("of")).select(
            "doc_id", "of.*"
        )
    )
    edges = _find_links_in_groups(
        _assign_block_groups(members, blocks), shingle_sets, similarity
    )
    components = find_connected_components(
        edges.union(_build_star_edges(duplicates.rows))
    )

    if (
        blocks.metrics["split"]
        and (
            unresolved := _find_unresolved_members(members, blocks, components)
        ).row_count
    ):
        edges = _find_links_in_groups(
            _assign_remaining_groups(unresolved.rows, block_weight),
            shingle_sets,
            similarity,
        )
        components = find_connected_components(edges.union(components.rows))

    labelled = _with_component(
        sketches.select("doc_id", "n_shingles"), components, "component_id"
    )
    return labelled.withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the full rows kept by :func:`find_near_duplicates`, deduplicating repeated ids."""
    return kept_rows(docs, find_near_duplicates(docs, similarity))
