"""Mix sources to target weights by resampling whole documents, using only DataFrame operations.

All documents in a source have the same sampling rate. Its fractional part is rounded with the
pivotal method (Deville and Tillé, 1998): two undecided documents randomly exchange probability
mass, measured in words, until one is decided. This preserves each document's expected number of
copies and keeps the source's total fixed. Small groups of documents are sampled in parallel, and
each group's remaining undecided document moves to the next level of a reduction tree.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refillbook.llm.tables import WHITE_SPACE, broadcast_if_small, null_to_empty
from refillbook.operators.ordering import with_global_row_number
from refillbook.sources.scratch import stage, stage_with_metrics

Weights = Mapping[str | None, float] | Sequence[float]

_NODE_SCHEMA = "struct<holder: struct<size: long, doc_id: long, mass: double>, winners: array<long>>"


def _source_weight(weights: Weights) -> Column:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("a mix needs weights, and none of them negative")
    weight_idx = F.pmod(F.col("source_no") - 1, F.lit(len(values)))
    if isinstance(weights, Mapping):
        # Wrap each name in an array to make the comparison null-safe.
        names = F.array(*[F.array(F.lit(name).cast("string")) for name in weights])
        weight_idx = F.array_position(names, F.array("source")) - 1
    return F.coalesce(
        F.get(F.lit(list(map(float, values))), weight_idx.cast("int")), F.lit(0.0)
    )


def with_targets(sources: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Allocate target word counts by ``weight``, capped at ``max_copies`` times each source's size.

    The excess from capped sources is redistributed among the others until none exceeds its cap.
    """
    cap = (max_copies * F.col("source_size")).cast("double")
    weight = F.col("weight")
    scale, prev_num_capped = 0.0, -1
    while True:
        is_capped = cap <= scale * weight
        total_words, capped_words, uncapped_weight, num_capped = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
            F.count_if(is_capped),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(scale * weight, cap))
        scale = (share * total_words - (capped_words or 0)) / uncapped_weight
        prev_num_capped = num_capped


def _pivotal_step(state: Column, candidate: Column, random_draw: Column) -> Column:
    """Transfer mass between the undecided document and a candidate, deciding one of them."""
    pending = state["holder"]
    selected_ids = state["winners"]
    total_mass = pending["mass"] + candidate["mass"]

    def transfer_mass(recipient: Column, donor: Column) -> Column:
        recipient_selected = F.struct(
            donor.withField("mass", total_mass - recipient["size"]).alias("holder"),
            F.array_append(selected_ids, recipient["doc_id"]).alias("winners"),
        )
        donor_rejected = F.struct(
            recipient.withField("mass", total_mass).alias("holder"),
            selected_ids.alias("winners"),
        )
        return F.when(total_mass >= recipient["size"], recipient_selected).otherwise(
            donor_rejected
        )

    max_mass = F.least(pending["size"], total_mass)
    min_mass = F.greatest(total_mass - candidate["size"], F.lit(0.0))
    pending_is_recipient = (
        random_draw * (max_mass - min_mass) < pending["mass"] - min_mass
    )
    return F.when(pending_is_recipient, transfer_mass(pending, candidate)).otherwise(
        transfer_mass(candidate, pending)
    )


def _sample_tree_nodes(candidates: DataFrame, *seeds: int) -> DataFrame:
    """Sample each tree node, returning ``winners`` (one extra copy) and the undecided ``holder``."""

    def merge_candidate(state: Column, candidate: Column) -> Column:
        random_bits = F.shiftrightunsigned(
            F.xxhash64(*map(F.lit, seeds), candidate["doc_id"]), 11
        )
        return _pivotal_step(state, candidate, random_bits / float(1 << 53))

    # Process the longest documents first, which tends to leave a short one undecided.
    sorted_candidates = F.sort_array(
        F.collect_list(F.struct("size", "doc_id", "mass")), asc=False
    )
    empty_ids = F.array().cast("array<long>")
    initial_state = F.struct(
        F.get("field", 0).alias("holder"), empty_ids.alias("winners")
    )
    final_state = F.aggregate(
        F.slice("field", 2, F.size("field")),
        initial_state.cast(_NODE_SCHEMA),
        merge_candidate,
    )
    return (
        candidates.groupBy("source_no", "node")
        .agg(sorted_candidates.alias("field"))
        .select("source_no", "node", F.inline(F.array(final_state)))
    )


def pivotal_sample(fractions: DataFrame, seed: int, fan_in: int) -> DataFrame:
    """Return the ``source_no`` and ``doc_id`` of the documents whose ``fraction`` is rounded up.

    Input rows also need a positive ``size`` and their source's row count in ``source_rows``. Each
    tree node holds about ``fan_in`` documents regardless of source size. The document still
    undecided at the root is rounded to the nearest integer.
    """
    leaf = F.pmod(
        F.xxhash64(F.lit(seed), "doc_id"), F.ceil(F.col("source_rows") / fan_in)
    )
    candidates = fractions.withColumns(
        {"node": leaf, "mass": F.col("fraction") * F.col("size")}
    )
    selected_by_level = []
    while True:
        nodes, _, metrics = stage_with_metrics(
            _sample_tree_nodes(candidates, seed, len(selected_by_level)),
            last_node=F.max("node"),
        )
        selected_by_level.append(
            nodes.select("source_no", F.explode("winners").alias("doc_id"))
        )
        parent = F.floor(F.col("node") / fan_in).alias("node")
        candidates = nodes.select("source_no", parent, "holder.*")
        if not metrics["last_node"]:
            selected_at_root = candidates.filter(2 * F.col("mass") >= F.col("size"))
            return reduce(
                DataFrame.union,
                selected_by_level,
                selected_at_root.select("source_no", "doc_id"),
            )


def _null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality."""
    right = right.withColumnsRenamed({key: f"other_{key}" for key in keys})
    conditions = [F.col(key).eqNullSafe(F.col(f"other_{key}")) for key in keys]
    return left.join(right, conditions, how).drop(*[f"other_{key}" for key in keys])


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    fan_in: int = 128,
) -> DataFrame:
    """Compute each row's number of copies in a mix of ``share`` times the total word count.

    Returns ``doc_id``, ``size`` (word count), ``source_size``, the source's ``target``, ``taken``
    (words sampled), ``source`` and ``copies``. ``weights`` is either a mapping by source name, where
    omitted sources get zero weight, or a sequence cycled over the sources in code point order, nulls
    last. No document is sampled more than ``max_copies`` times, and each source is within half a
    document of its target. The result is deterministic for a given seed, regardless of partitioning.

    A null source is treated as its own source. Null or blank texts have size 0, and their number of
    copies is the source's rate rounded down. Rows with the same source and id, including nulls, are
    rounded as one document. Other columns are ignored, and empty input returns no rows.
    """
    if fan_in < 2:
        raise ValueError("a node of the tree must join at least two documents")
    word_count = F.regexp_count(
        null_to_empty("text"), F.lit(f"[^{WHITE_SPACE}]+")
    ).cast("long")
    doc_sizes = stage(
        docs.select(F.col("doc_id").cast("long"), "source", word_count.alias("size"))
    )
    source_totals = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("source_rows")
    )
    numbered_sources = with_global_row_number(
        source_totals, [F.asc_nulls_last("source")], "source_no"
    )
    weighted_sources = stage(
        numbered_sources.withColumn("weight", _source_weight(weights))
    )

    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    docs_with_targets = _null_safe_join(
        doc_sizes,
        with_targets(weighted_sources, share, max_copies),
        ["source"],
        "inner",
    )
    fractions = (
        docs_with_targets.withColumn("fraction", rate - F.floor(rate))
        .filter((F.col("fraction") > 0) & (F.col("size") > 0))
        .groupBy("source_no", "doc_id", "source_rows", "fraction")
        .agg(F.sum("size").alias("size"))
    )
    selected_docs = pivotal_sample(fractions, seed, fan_in).withColumn(
        "extra", F.lit(1)
    )
    copies = F.floor(rate) + F.coalesce("extra", F.lit(0))
    return _null_safe_join(
        docs_with_targets, selected_docs, ["source_no", "doc_id"], "left"
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (copies * F.col("size")).alias("taken"),
        "source",
        copies.cast("int").alias("copies"),
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each row of ``docs``, unchanged, as many times as ``plan`` specifies.

    The join key is ``doc_id`` alone, so documents bucketed by id are not shuffled.
    """
    source_hash = F.xxhash64("source")
    has_id = F.isnotnull("doc_id")
    copy_counts = plan.filter("copies > 0").select(
        "doc_id", source_hash.alias("planned"), "copies"
    )
    staged_plan = stage_with_metrics(
        copy_counts.distinct(), without_id=F.count_if(~has_id)
    )
    keyed_docs = docs.select(
        "doc_id", source_hash.alias("own"), F.struct("*").alias("row")
    )
    joined = keyed_docs.join(broadcast_if_small(staged_plan), "doc_id")
    if staged_plan.metrics["without_id"]:
        null_id_plan = staged_plan.rows.filter(~has_id).drop("doc_id")
        joined = joined.union(
            keyed_docs.filter(~has_id).join(null_id_plan, F.expr("own = planned"))
        )
    return joined.selectExpr("inline(array_repeat(row, if(own = planned, copies, 0)))")
