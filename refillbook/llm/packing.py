"""Bin-pack document pieces into as few training sequences as possible and report lower bounds.

Each partition is packed with best-fit decreasing and checked against a lower bound. A partition
that meets its bound is certified optimal and is final. In the others, the least-filled sequences
are pooled with those of neighbouring partitions and repacked.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from functools import partial, reduce
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from refillbook.llm.tables import broadcast_if_small
from refillbook.llm.tasks import map_groups
from refillbook.sources.scratch import stage, stage_with_metrics

_POOLED_PARTITIONS = 4
_ROUNDING_STEPS = 20
_SEQUENCE_BITS = 32
_PLACEMENT_SCHEMA = "sequence_id long, offset long, _partition long, _sequences long, _bound long, _offered boolean"


class PackingResult(NamedTuple):
    """The packed pieces, with an optimality certificate for each partition in each pass."""

    pieces: DataFrame
    certificates: DataFrame


def lower_bound(counts: np.ndarray) -> int:
    """Return a lower bound on the sequences needed for ``counts[n]`` pieces of each length ``n``.

    The last index of ``counts`` is the capacity. A dual-feasible function rescales pieces so that
    any that fit together still do; their total size then bounds the number of sequences. This
    tries the identity and the Fekete-Schepers step functions, each after every Martello-Toth
    threshold, which discards small pieces and counts those that leave room only for small pieces
    as a full sequence.
    """
    capacity = len(counts) - 1
    lengths = np.arange(capacity + 1)
    thresholds = np.arange(1, (capacity + 1) // 2 + 1)
    large_counts = counts.sum() - np.cumsum(counts)[capacity - thresholds]
    size_functions = [lengths]
    for steps in range(1, _ROUNDING_STEPS + 1):
        quotient, remainder = np.divmod((steps + 1) * lengths, capacity)
        size_functions.append(
            np.where(remainder == 0, steps * lengths, quotient * capacity)
        )

    bound = 0
    for sizes in size_functions:
        totals = np.cumsum(counts * sizes)
        rescaled = (
            totals[capacity - thresholds]
            - totals[thresholds - 1]
            + large_counts * sizes[capacity]
        )
        bound = max(bound, -(-int(rescaled.max()) // int(sizes[capacity])))
    return bound


def pack_best_fit(lengths: list[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack each length in order into the fullest sequence it fits; return sequence ids, offsets."""
    free_spaces: list[int] = []
    sequences_by_space: dict[int, list[int]] = defaultdict(list)
    sequence_ids, offsets, num_sequences = [], [], 0
    for length in lengths:
        index = bisect_left(free_spaces, length)
        if index == len(free_spaces):
            free_space = capacity
            sequence_id = num_sequences
            num_sequences = num_sequences + 1
        else:
            free_space = free_spaces[index]
            sequence_id = sequences_by_space[free_spaces[index]].pop()
            if not sequences_by_space[free_space]:
                del free_spaces[index]
        sequence_ids.append(sequence_id)
        offsets.append(capacity - free_space)
        if not sequences_by_space[free_space - length]:
            insort(free_spaces, free_space - length)
        sequences_by_space[free_space - length].append(sequence_id)
    return np.array(sequence_ids, np.int64), np.array(offsets, np.int64)


def _mark_repack_candidates(
    sequence_ids: np.ndarray, lengths: np.ndarray, capacity: int, max_pieces: int
) -> np.ndarray:
    """Return a mask of up to ``max_pieces`` pieces from the least-filled, non-full sequences."""
    fill_levels = np.bincount(sequence_ids, lengths)
    order = np.argsort(fill_levels, kind="stable")
    selected = np.zeros(len(fill_levels), bool)
    selected[order] = np.cumsum(np.bincount(sequence_ids)[order]) <= max_pieces
    return (selected & (fill_levels < capacity))[sequence_ids]


def _pack_partition(
    pieces: pa.Table,
    *,
    columns: list[str],
    capacity: int,
    first_number: int,
    offer: int,
) -> pa.Table:
    sort_keys = [
        ("length", "descending"),
        *[(name, "ascending") for name in pieces.column_names],
    ]
    pieces = pieces.sort_by(sort_keys)
    lengths = pieces["length"].to_numpy()
    partition_ids = pieces["_partition"].to_numpy()
    sequence_ids, offsets = pack_best_fit(lengths.tolist(), capacity)
    if "sequence_id" in pieces.column_names:
        previous_ids = np.unique(pieces["sequence_id"].to_numpy(), return_inverse=True)[
            1
        ]
        if previous_ids.max() < sequence_ids.max():
            sequence_ids = previous_ids
            offsets = pieces["offset"].to_numpy()

    num_sequences = sequence_ids.max() + 1
    bound = lower_bound(np.bincount(lengths, minlength=capacity + 1))
    placement = {
        "sequence_id": ((first_number + partition_ids) << _SEQUENCE_BITS)
        + sequence_ids,
        "offset": offsets,
        "_partition": partition_ids,
        "_sequences": np.full(len(lengths), num_sequences),
        "_bound": np.full(len(lengths), bound),
        "_offered": _mark_repack_candidates(
            sequence_ids, lengths, capacity, offer if num_sequences > bound else 0
        ),
    }
    return pa.table({name: pieces[name] for name in columns} | placement)


def _build_certificates(packed: DataFrame, pass_index: int) -> DataFrame:
    group_keys = F.lit(pass_index).alias("exchange"), F.col("_partition").alias(
        "partition"
    )
    return packed.groupBy(*group_keys).agg(
        F.count("*").alias("pieces"),
        F.max("_sequences").alias("sequences"),
        F.max("_bound").alias("lower_bound"),
        (F.max("_sequences") <= F.max("_bound")).alias("certified"),
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    partition_pieces: int = 16_384,
    max_repacks: int = 3,
) -> PackingResult:
    """Assign each piece a ``sequence_id`` and a gapless ``offset`` in a sequence of ``capacity``.

    ``pieces`` has a ``length`` and a few scalar columns that identify a piece. Rows are
    hash-partitioned into groups of about ``partition_pieces``, and no repacking pool is larger,
    regardless of document or source skew. Up to ``max_repacks`` repacking passes run, and none
    increases the sequence count. The certificates have ``exchange`` (the pass index, 0 for the
    initial packing), ``partition``, ``pieces``, ``sequences``, ``lower_bound`` and ``certified``.

    Ties on length are broken by the other columns, so results are deterministic. Duplicate rows
    are each packed, a null length counts as 0, and a length outside 0 to ``capacity`` raises
    ``ValueError``. Existing output columns are overwritten, and empty input returns no rows.
    """
    placement_schema = StructType.fromDDL(_PLACEMENT_SCHEMA)
    length = F.coalesce(F.col("length").cast("long"), F.lit(0))
    pending, row_count, metrics = stage_with_metrics(
        pieces.drop(*placement_schema.names).withColumn("length", length),
        misfits=F.count_if(~F.col("length").between(0, capacity)),
    )
    if metrics["misfits"]:
        raise ValueError(
            f"{metrics['misfits']} pieces have a length outside 0 to {capacity}"
        )

    columns = pending.columns
    schema = StructType([*pending.schema, *placement_schema])
    num_partitions = max(ceil(row_count / partition_pieces), 1)
    partition_offset = 0
    # The row index in the staged table distinguishes duplicate rows and is stable on task retries.
    row_hash = F.xxhash64(*columns, pending.metadataColumn("_metadata")["row_index"])
    pending = pending.select(
        *columns, F.pmod(row_hash, F.lit(num_partitions)).alias("_partition")
    )
    completed, certificates = [], []
    for pass_index in range(max_repacks + 1):
        can_repack = pass_index < max_repacks and num_partitions > 1
        pack = partial(
            _pack_partition,
            columns=columns,
            capacity=capacity,
            first_number=partition_offset,
            offer=partition_pieces // _POOLED_PARTITIONS if can_repack else 0,
        )
        packed, _, metrics = stage_with_metrics(
            map_groups(pending, "_partition", pack, schema),
            offered=F.count_if("_offered"),
        )
        completed.append(
            packed.filter(~F.col("_offered")).select(*columns, "sequence_id", "offset")
        )
        certificates.append(_build_certificates(packed, pass_index))
        if not metrics["offered"]:
            break
        pool_id = F.floor(F.col("_partition") / _POOLED_PARTITIONS)
        pending = packed.filter("_offered").withColumn("_partition", pool_id)
        num_partitions, partition_offset = (
            ceil(num_partitions / _POOLED_PARTITIONS),
            partition_offset + num_partitions,
        )
    return PackingResult(
        reduce(DataFrame.union, completed), reduce(DataFrame.union, certificates)
    )


def sequence_count_lower_bound(pieces: DataFrame, capacity: int) -> int:
    """Return a lower bound on the number of sequences needed to pack all pieces."""
    counts = np.zeros(capacity + 1, np.int64)
    valid_pieces = pieces.filter(F.col("length").between(1, capacity))
    for length, count in valid_pieces.groupBy("length").count().collect():
        counts[length] = count
    return lower_bound(counts)


def build_packed_sequences(
    pieces: DataFrame, capacity: int, **options: int
) -> DataFrame:
    """Pack token pieces into rows of ``sequence_id``, ``ids`` and ``pieces`` ordered by offset.

    Packing uses only the lengths. Token ids are joined back afterwards on a unique surrogate key,
    so duplicate texts do not create a hot key.
    """
    piece_columns = ["doc_id", "piece", "start", "length"]
    staged = stage(
        pieces.select(
            *piece_columns, F.monotonically_increasing_id().alias("serial"), "ids"
        )
    )
    packed = pack_pieces(staged.drop("ids"), capacity, **options).pieces
    return (
        staged.join(
            broadcast_if_small(stage_with_metrics(packed.drop(*piece_columns))),
            "serial",
        )
        .groupBy("sequence_id")
        .agg(
            F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
            F.sort_array(F.collect_list(F.struct("offset", *piece_columns))).alias(
                "pieces"
            ),
        )
    )
