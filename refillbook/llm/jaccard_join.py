"""Exact Jaccard similarity self-join of documents on their sets of word n-grams.

Pairwise overlaps are the product of the document-shingle incidence matrix and its transpose. The
product is computed in blocks, nearly all of which are pruned using bounds on set sizes. At
threshold t, a set of n shingles shares at least t * n with any match, whose size lies between
t * n and n / t. The steps are:

1. Deduplicate documents with identical sets into one matrix row.
2. Prune rows with more than (1 - t) * n unshared columns, since they cannot match. For most rows
   the leading columns are enough to decide, so their other entries are never shuffled.
3. Drop unshared columns from the remaining rows, and merge rows that become equivalent.
4. Apply prefix filtering: matching rows share one of their (1 - t) * n + 1 rarest columns. Rows
   connected by these columns form a cluster, which stays in one block unless it is too large.
5. In each task, multiply a block by itself, or the rows of two blocks that share a prefix column
   and have compatible sizes. Tasks return link counts and a spanning forest, never the pairs.
"""

from functools import partial
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refillbook.llm.components import find_connected_components
from refillbook.llm.incidence import (
    JaccardMeasure,
    count_columns,
    deal_columns,
    find_sharers,
    sum_by_key,
)
from refillbook.llm.tables import assign_blocks, bloom_join, broadcast_if_small
from refillbook.llm.tasks import (
    SLICE_BYTES,
    map_groups,
    stream_groups,
    sanitize_text,
    make_text_udf,
)
from refillbook.operators.joins import (
    deduplicate_keep_last,
    skew_join,
    with_group_aggregates,
)
from refillbook.operators.partitions import spread
from refillbook.sources.scratch import stage, stage_with_metrics
from refillbook.sources.tables import WriteResult

# Fixed weight per row, on top of its entries, so blocks of short rows are also bounded in size.
ROW_WEIGHT = 512

# Weight per set when sizing blocks that only sum counts.
_KEY_WEIGHT = 32
_SET_KEY_COLUMNS = ["key", "check"]


def _min_overlap(size: str, measure: JaccardMeasure) -> Column:
    """Return the minimum overlap for a set of this size, which is also a match's minimum size."""
    numerator, denominator = measure.ratio.as_integer_ratio()
    return F.expr(f"({numerator} * {size} + {denominator - 1}) div {denominator}")


def _find_candidate_sets(
    docs: DataFrame, sets: WriteResult, measure: JaccardMeasure, block_entries: int
) -> WriteResult:
    """Filter out sets that have too many unshared leading columns to match another set."""
    n_blocks = ceil(
        (sets.metrics["entries"] or 1) * measure.leading_share / block_entries
    )
    leading_columns = docs.select(sanitize_text("text")).mapInArrow(
        partial(measure.deal_leading_columns, n_blocks),
        "block long, columns array<long>, owners array<long>",
    )
    n_key_blocks = sets.row_count * _KEY_WEIGHT // block_entries + 1
    partial_counts = stream_groups(
        leading_columns,
        "block",
        partial(find_sharers, n_key_blocks),
        "block long, keys array<long>, counts array<long>",
    )
    shared_counts = stream_groups(
        partial_counts, "block", sum_by_key, "key long, shared long"
    )
    # If two sets collide on this half of the digest, the count is not valid for either.
    is_unique_key = (F.count("*").over(Window.partitionBy("key")) == 1) & (
        F.col("key") != 0
    )
    n_unshared = F.when(
        is_unique_key, F.col("leading") - F.zeroifnull("shared")
    ).otherwise(0)
    max_overlap = F.col("n_shingles") - n_unshared
    return stage_with_metrics(
        sets.rows.join(shared_counts, "key", "left")
        .withColumn("possible", max_overlap >= _min_overlap("n_shingles", measure))
        .filter("possible")
        .select("doc_id", "key", "row", "documents", "n_shingles"),
        entries=F.sum("n_shingles"),
    )


def _build_shared_column_rows(
    docs: DataFrame,
    candidates: WriteResult,
    measure: JaccardMeasure,
    block_entries: int,
) -> DataFrame:
    """Return each candidate set's shared ``columns``, rarest first, dropping sets with too few.

    Counts are looked up per row strip and column block, so entries are shuffled as lists, not rows.
    """
    texts = bloom_join(docs, candidates).withColumn("text", sanitize_text("text"))
    expanded, expanded_count, _ = stage_with_metrics(
        texts.mapInArrow(
            partial(measure.expand, min(block_entries, SLICE_BYTES)),
            "row long, documents long, columns array<long>, strip long",
        )
    )
    # Duplicate document rows cause the same set to be fetched more than once.
    if expanded_count > candidates.row_count:
        expanded = stage(deduplicate_keep_last(expanded, ["row"], ["strip"]))
    n_blocks = ceil((candidates.metrics["entries"] or 1) / block_entries)
    counts_schema = "columns array<long>, counts array<int>"
    partial_counts = expanded.mapInArrow(
        partial(deal_columns, n_blocks), f"block long, {counts_schema}, strip long"
    )
    column_counts = map_groups(
        partial_counts, "block", count_columns, f"strip long, {counts_schema}"
    )
    rows_by_strip, counts_by_strip = (
        spread(df, "strip").groupBy("strip") for df in (expanded, column_counts)
    )
    return stage(
        rows_by_strip.cogroup(counts_by_strip).applyInArrow(
            lambda strip, counts: measure.keep_shared(strip, counts),
            "row long, documents long, n_shingles long, columns array<long>, kind binary",
        )
    )


def _group_equivalent_rows(rows: DataFrame, measure: JaccardMeasure) -> DataFrame:
    """Group rows that differ only in unshared columns under one representative, the ``head``.

    Rows in a group have the same external matches, and either all match each other or none do. A
    million documents generated from one template therefore become one row of the product.
    """
    numerator, denominator = measure.ratio.as_integer_ratio()
    meets_threshold = (numerator + denominator) * F.size("columns").cast(
        "long"
    ) >= 2 * numerator * F.col("n_shingles")
    projected = stage(
        rows.select("row", "kind", "documents", meets_threshold.alias("is_close"))
    )
    row_groups = with_group_aggregates(
        projected, ["kind"], head=F.min("row"), of_kind=F.sum("documents")
    )
    inner_links = F.when(
        F.col("is_close"), F.col("of_kind") - F.col("documents")
    ).otherwise(0)
    return stage(
        row_groups.select("row", "head", "of_kind", inner_links.alias("inner_links"))
    )


def _with_component(rows: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``component`` column holding the smallest ``row`` in each connected component."""
    components = broadcast_if_small(
        find_connected_components(edges.toDF("source", "target"))
    )
    labelled = rows.join(components.toDF("row", "component"), "row", "left")
    return labelled.withColumn("component", F.coalesce("component", "row"))


def _assign_block_pairs(
    heads: DataFrame, measure: JaccardMeasure, block_entries: int
) -> DataFrame:
    """Assign each row a ``block`` and pair it with every ``other`` block that may hold a match."""
    prefix_length = F.size("columns") - _min_overlap("n_shingles", measure) + 1
    prefix_column = F.explode(F.slice("columns", 1, prefix_length.cast("int"))).alias(
        "column"
    )
    weight = (F.size("columns") + ROW_WEIGHT).alias("weight")
    entries = stage(heads.select("row", "n_shingles", weight, prefix_column))
    edges = with_group_aggregates(entries, ["column"], first=F.min("row")).select(
        "row", "first"
    )
    clustered = _with_component(
        entries.select("row", "weight").distinct(), edges.distinct()
    )
    blocks = assign_blocks(clustered, F.col("component"), block_entries, "row")
    diagonal_pairs = blocks.rows.select("row", "block", F.col("block").alias("other"))
    if not blocks.metrics["split"]:
        return diagonal_pairs

    split_entries = stage(
        entries.join(blocks.rows.filter("split").select("row", "block"), "row")
    )
    size_bounds = split_entries.groupBy("column", F.col("block").alias("other")).agg(
        F.min("n_shingles").alias("smallest"), F.max("n_shingles").alias("largest")
    )
    cross_block_pairs = skew_join(split_entries, size_bounds, ["column"]).filter(
        (F.col("block") != F.col("other"))
        & (F.col("largest") >= _min_overlap("n_shingles", measure))
        & (F.col("n_shingles") >= _min_overlap("smallest", measure))
    )
    return diagonal_pairs.union(
        cross_block_pairs.select(*diagonal_pairs.columns).distinct()
    )


def _products(
    heads: DataFrame, measure: JaccardMeasure, block_entries: int
) -> DataFrame:
    """Compute each linked ``row``'s ``links`` count and ``root`` per tile of the matrix product."""
    block_pairs = stage_with_metrics(_assign_block_pairs(heads, measure, block_entries))
    tiles = heads.join(broadcast_if_small(block_pairs), "row").withColumns(
        {
            "tile": F.concat_ws(
                " ", F.least("block", "other"), F.greatest("block", "other")
            ),
            "at_home": F.col("block") == F.col("other"),
        }
    )
    return stage(
        map_groups(tiles, "tile", measure.link_tile, "row long, root long, links long")
    )


def _find_linked_sets(
    docs: DataFrame, sets: WriteResult, measure: JaccardMeasure, block_entries: int
) -> DataFrame:
    """Return ``component_id`` and ``n_links`` for sets whose documents have at least one link."""
    candidates = _find_candidate_sets(docs, sets, measure, block_entries)
    rows = _build_shared_column_rows(docs, candidates, measure, block_entries)
    row_groups = _group_equivalent_rows(rows, measure)
    head_weights = row_groups.filter("row = head").select(
        "row", F.col("of_kind").alias("documents")
    )
    heads = rows.select("row", "n_shingles", "columns").join(head_weights, "row")
    tile_links = _products(heads, measure, block_entries)

    outer_links = tile_links.groupBy(F.col("row").alias("head")).agg(
        F.sum("links").alias("outer_links")
    )
    near_duplicates = stage(
        skew_join(row_groups, outer_links, ["head"], "left")
        .select(
            "row",
            "head",
            (F.col("inner_links") + F.zeroifnull("outer_links")).alias("links"),
        )
        .filter("links > 0")
    )
    linked_sets = (
        sets.rows.join(near_duplicates, "row", "left")
        .withColumn("n_links", F.zeroifnull("links") + F.col("documents") - 1)
        .filter("n_links > 0")
    )
    edges = tile_links.select("row", "root").union(
        near_duplicates.select("row", "head")
    )
    labelled = stage(_with_component(linked_sets, edges))
    with_component_ids = with_group_aggregates(
        labelled, ["component"], component_id=F.min("doc_id")
    )
    return stage(
        with_component_ids.select(*_SET_KEY_COLUMNS, "component_id", "n_links")
    )


def jaccard_join(
    docs: DataFrame,
    measure: JaccardMeasure = JaccardMeasure(),
    block_entries: int = 1 << 20,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each input row.

    ``n_links`` counts the other rows with similarity at or above the threshold, and
    ``component_id`` is the smallest id in the row's connected component. Texts are split on ASCII
    whitespace, with A-Z lowercased, and are never truncated. A text shorter than the shingle width
    yields one shingle of all its words; a null or blank text has no shingles and no links.
    ``block_entries`` bounds per-task memory and does not affect the result.

    Every input row is counted separately, including duplicate ids and duplicate rows. A row with a
    null id has no links and no component. Extra columns are ignored; empty input returns no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    summary_schema = "n_shingles long, leading long, key long, check long"
    summarise_udf = make_text_udf(docs.sparkSession, measure.summarise, summary_schema)
    summaries = stage(
        docs.select("doc_id", summarise_udf("text").alias("of")).select(
            "doc_id", "of.*"
        )
    )
    has_id = F.col("doc_id").isNotNull()
    sets = stage_with_metrics(
        summaries.filter(has_id & (F.col("n_shingles") > 0))
        .groupBy(*_SET_KEY_COLUMNS, "n_shingles", "leading")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("documents"))
        .withColumn("row", F.monotonically_increasing_id()),
        entries=F.sum("n_shingles"),
    )
    linked_sets = _find_linked_sets(docs.filter(has_id), sets, measure, block_entries)
    return skew_join(summaries, linked_sets, _SET_KEY_COLUMNS, "left").select(
        "doc_id",
        "n_shingles",
        F.when(has_id, F.coalesce("component_id", "doc_id")).alias("component_id"),
        F.zeroifnull(F.when(has_id, F.col("n_links"))).alias("n_links"),
    )
