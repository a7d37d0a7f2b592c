"""Connected components and chain resolution in O(log n) iterations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refillbook.operators.joins import skew_join, with_match_flag
from refillbook.sources.scratch import stage, stage_with_metrics


def _relabel(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component from ``mapping``, if it has one."""
    lookup = mapping.select(
        F.col("node").alias(column), F.col("component").alias("_merged")
    )
    return (
        skew_join(df, lookup, [column], "left")
        .withColumn(column, F.coalesce("_merged", column))
        .drop("_merged")
    )


def _distinct_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("source", "target"), F.greatest("source", "target")
    without_self_loops = edges.filter(F.col("source") != F.col("target"))
    return without_self_loops.select(*endpoints).toDF("source", "target").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a ``component`` label for every ``node`` that has an edge to another node.

    ``edges`` has ``source`` and ``target``. Each iteration contracts every node into its
    lowest-hash neighbor, unless its own hash is lower, and drops the resulting self-loops.
    Rehashing in each iteration shrinks even long chains by a constant factor (Bögeholz, Brand and
    Todor, "In-database connected component analysis", 2020). Each label is a node of its component.
    """
    remaining_edges = stage(_distinct_edges(edges))
    mappings: list[DataFrame] = []
    while True:
        ranked_endpoints = [
            F.struct(
                F.xxhash64(F.lit(len(mappings)), name).alias("rank"),
                F.col(name).alias("node"),
            )
            for name in ("source", "target")
        ]
        endpoints = F.explode(F.array("source", "target")).alias("node")
        mapping = stage(
            remaining_edges.select(
                endpoints, F.least(*ranked_endpoints).alias("lowest")
            )
            .groupBy("node")
            .agg(F.min("lowest")["node"].alias("component"))
        )
        mappings.append(mapping)
        contracted = _relabel(
            _relabel(remaining_edges, "source", mapping), "target", mapping
        )
        remaining_edges, edge_count, _ = stage_with_metrics(_distinct_edges(contracted))
        if edge_count == 0:
            break

    components = mappings.pop()
    for mapping in reversed(mappings):
        components = _relabel(mapping, "component", components)
    return components.select("node", "component")


def resolve_chain_ends(edges: DataFrame) -> DataFrame:
    """Resolve each ``source`` to the ``final`` node of its chain and the number of ``hops``.

    ``edges`` maps each ``source`` to one ``target``. Pointer jumping doubles the distance covered
    in each iteration. Both outputs are null for chains that lead into a cycle.
    """
    sources = edges.select(F.col("source").alias("target"))
    paths = with_match_flag(edges, sources, ["target"], "goes_on").withColumn(
        "hops", F.lit(1)
    )
    prev_unfinished = None
    while True:
        paths, _, metrics = stage_with_metrics(paths, unfinished=F.count_if("goes_on"))
        # Each iteration resolves at least one acyclic path, so no progress means only cycles remain.
        if metrics["unfinished"] in (0, prev_unfinished):
            break
        prev_unfinished = metrics["unfinished"]
        successors = paths.select(
            F.col("source").alias("target"),
            F.struct("target", "goes_on", "hops").alias("onward"),
        )
        paths = skew_join(paths, successors, ["target"], "left").select(
            "source",
            F.coalesce("onward.target", "target").alias("target"),
            F.coalesce("onward.goes_on", F.lit(False)).alias("goes_on"),
            (F.col("hops") + F.coalesce("onward.hops", F.lit(0))).alias("hops"),
        )

    is_resolved = ~F.col("goes_on")
    return paths.select(
        "source",
        F.when(is_resolved, F.col("target")).alias("final"),
        F.when(is_resolved, F.col("hops")).alias("hops"),
    )
