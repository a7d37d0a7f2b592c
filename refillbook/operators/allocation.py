"""FIFO allocation of supplies to demands without a range join.

Cumulative quantities map each demand and supply of a key to a range, and a demand is filled by the
supplies whose ranges overlap its own. A range join would compare every demand of a key with every
supply. Since each overlap begins at the start of a demand or a supply, it is enough to sort the
start offsets and forward-fill the latest demand and supply.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refillbook.operators.ordering import with_ordered_running_totals
from refillbook.session import run_concurrently
from refillbook.sources.scratch import stage


def _with_cumulative_ranges(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], side: str
) -> DataFrame:
    """Return each row's keys, ``_start`` offset and a ``side`` struct of ``end`` and payload."""
    payload = F.struct(
        *[name for name in df.columns if name not in (*keys, "quantity")]
    )
    cumulative = with_ordered_running_totals(
        df, keys, order_by, "_at", _end=(F.sum, F.col("quantity"))
    )
    range_struct = F.struct(F.col("_end").alias("end"), payload.alias("own"))
    return cumulative.select(
        *keys, F.expr("_end - quantity AS _start"), range_struct.alias(side)
    )


def allocate_fifo(
    demands: DataFrame,
    supplies: DataFrame,
    keys: Sequence[str],
    demand_order: Sequence[str],
    supply_order: Sequence[str],
) -> DataFrame:
    """Return one row per matched demand and supply, with ``part_no`` and ``allocated`` quantity.

    Both inputs must be tables with non-null keys and a positive ``quantity`` of an exact numeric
    type. Other columns are passed through and must not share names. Within a key, demands consume
    the earliest remaining supplies in order. Any shortfall becomes a final part with null supply
    columns, so a demand's parts sum to its quantity. Unused supplies produce no rows. Keys may be
    arbitrarily skewed, and one demand may consume any number of supplies.
    """
    demand_ranges, supply_ranges = run_concurrently(
        demands.sparkSession,
        lambda: _with_cumulative_ranges(demands, keys, demand_order, "_demand"),
        lambda: _with_cumulative_ranges(supplies, keys, supply_order, "_supply"),
    )
    end_markers = supplies.groupBy(*keys).agg(F.sum("quantity").alias("_start"))
    supply_boundaries = supply_ranges.unionByName(end_markers, allowMissingColumns=True)
    boundaries = stage(
        demand_ranges.unionByName(supply_boundaries, allowMissingColumns=True)
    )

    # On tied offsets the supply sorts first, so its overlap with the previous demand is empty.
    is_demand = F.col("_demand").isNotNull()
    forward_filled = with_ordered_running_totals(
        boundaries,
        keys,
        ["_start", is_demand],
        "_at",
        _taker=(F.max, F.when(is_demand, F.struct("_at", "_demand.*"))),
        _giver=(F.max, F.when(~is_demand, F.struct("_at", "_supply.*"))),
    )
    return forward_filled.selectExpr(
        *keys,
        "_taker.own.*",
        "_giver.own.*",
        "_at - _taker._at + 1 AS part_no",
        "least(_taker.end, _giver.end) - _start AS allocated",
    ).filter("part_no IS NOT NULL AND allocated > 0")
