"""Label linked documents with the smallest ID in their connected component."""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refillbook.llm.tasks import map_groups
from refillbook.operators.graphs import connected_components
from refillbook.operators.joins import with_group_aggregates
from refillbook.sources.scratch import stage, stage_with_metrics
from refillbook.sources.tables import WriteResult


def union_roots(roots: np.ndarray, endpoints: np.ndarray) -> np.ndarray:
    """Merge edges into the union-find ``roots`` and return each node's smallest connected node."""
    endpoints = roots[endpoints]
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    return roots


def _contract_to_stars(edges: pa.Table) -> pa.Table:
    """Replace the edges with one edge from each node to the smallest node in its component."""
    endpoints = np.concatenate([edges["source"].to_numpy(), edges["target"].to_numpy()])
    nodes, endpoints = np.unique(endpoints, return_inverse=True)
    roots = union_roots(np.arange(len(nodes)), endpoints.reshape(2, -1))
    return pa.table({"source": nodes, "target": nodes[roots]})


def find_connected_components(
    edges: DataFrame, edges_per_task: int = 500_000
) -> WriteResult:
    """Return the ``component`` of each non-root ``doc_id``, given ``source``/``target`` edges.

    Edges are hashed into partitions of about ``edges_per_task``, and each partition is contracted
    into stars. If there are several, their stars are merged in a logarithmic number of passes.
    """
    edges, num_edges, _ = stage_with_metrics(edges.select("source", "target"))
    num_partitions = max(ceil(num_edges / edges_per_task), 1)
    partitioned = edges.withColumn(
        "share", F.pmod(F.xxhash64("source", "target"), F.lit(num_partitions))
    )
    stars = map_groups(
        partitioned, "share", _contract_to_stars, "source long, target long"
    )
    if num_partitions > 1:
        labelled = stage(connected_components(stars))
        stars = with_group_aggregates(labelled, ["component"], root=F.min("node")).drop(
            "component"
        )
    members = stars.toDF("doc_id", "component")
    return stage_with_metrics(members.filter(F.col("doc_id") != F.col("component")))
