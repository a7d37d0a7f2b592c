"""Running totals and row numbers over groups that are too large for one task.

A window sends each group to a single task. These operators split the sort order into slices,
aggregate each slice, and run the group-wide window over those partial aggregates only.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from refillbook.functions.columns import ColumnOrName
from refillbook.operators.joins import with_group_aggregates
from refillbook.operators.partitions import sort_with_scaled_partitions
from refillbook.sources.scratch import stage, stage_with_metrics

AggregateFunction = Callable[[ColumnOrName], Column]

# Rows per slice when the sort order has no natural slice boundaries.
SLICE_ROWS = 65_536

_TOP_ROWS_LIMIT = 1000


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return the window frame from the partition's first row through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_frame(window: WindowSpec) -> WindowSpec:
    """Return the window frame from the partition's first row through the previous row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    slice_expr: Column,
    **totals: tuple[AggregateFunction, Column],
) -> DataFrame:
    """Add running totals per key, such as ``lines=(F.sum, F.lit(1))``.

    Each total pairs an aggregate function (``F.sum``, ``F.min`` or ``F.max``) with its input.
    ``slice_expr`` must be non-decreasing in the non-null ``order`` column, and bounds the rows per
    task. Each slice is seeded with an opening row that holds the totals of all preceding slices.
    The input is scanned twice, so pass a materialized table rather than an expensive plan.
    """
    slice_keys = [*keys, "_slice"]
    values_df = df.withColumns(
        {"_slice": slice_expr, "_opening": F.lit(False)}
        | {name: value for name, (_, value) in totals.items()}
    )
    agg_exprs = {name: agg_func(name) for name, (agg_func, _) in totals.items()}
    preceding_slices = preceding_frame(Window.partitionBy(*keys).orderBy("_slice"))
    opening_totals_df = (
        values_df.groupBy(*slice_keys)
        .agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
        .withColumns(
            {name: expr.over(preceding_slices) for name, expr in agg_exprs.items()}
        )
        .withColumn("_opening", F.lit(True))
    )
    window = cumulative_frame(
        Window.partitionBy(*slice_keys).orderBy(F.asc_nulls_first(order))
    )
    return (
        values_df.unionByName(opening_totals_df, allowMissingColumns=True)
        .withColumns({name: expr.over(window) for name, expr in agg_exprs.items()})
        .filter(~F.col("_opening"))
        .drop("_slice", "_opening")
    )


def with_global_row_number(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    name: str,
    row_count: int = 0,
    reused: bool = False,
) -> DataFrame:
    """Add a global 1-based row number in the given order, using one range shuffle.

    The sorted rows are staged, so the numbering is stable across task retries.
    An approximate ``row_count`` keeps the partitions of a large sort small. If ``reused`` is set,
    the partition offsets are collected eagerly instead of being recomputed on each use.
    """
    id_cols = {
        "_slice": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    sorted_df = stage(
        sort_with_scaled_partitions(df, row_count, *order).withColumns(id_cols)
    )
    prior_count = F.sum("_rows").over(
        cumulative_frame(Window.orderBy("_slice"))
    ) - F.col("_rows")
    offsets_df = (
        sorted_df.groupBy("_slice")
        .agg(F.count("*").alias("_rows"), F.min("_serial").alias("_first"))
        .select("_slice", (prior_count - F.col("_first") + 1).alias("_shift"))
    )
    # Safe to collect or broadcast: there is one offset per shuffle partition at any row count.
    if reused:
        offsets = dict(offsets_df.collect())
        offset_array = F.lit(
            [offsets.get(i, 0) for i in range(max(offsets, default=0) + 1)]
        )
        with_offset_df = sorted_df.withColumn("_shift", offset_array[F.col("_slice")])
    else:
        with_offset_df = sorted_df.join(F.broadcast(offsets_df), "_slice")
    return with_offset_df.select(
        *df.columns, (F.col("_serial") + F.col("_shift")).alias(name)
    )


def with_group_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    name: str,
    row_count: int = 0,
    reused: bool = False,
) -> DataFrame:
    """Add a 1-based row number per non-null key in the given order, for groups of any size.

    If ``reused`` is set, each group's start offset is computed once instead of on each use.
    """
    numbered_df = with_global_row_number(df, [*keys, *order], name, row_count, reused)
    return (
        with_group_aggregates(numbered_df, keys, reused, _start=F.min(name))
        .withColumn(name, F.col(name) - F.col("_start") + 1)
        .drop("_start")
    )


def with_ordered_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    position: str,
    **totals: tuple[AggregateFunction, Column],
) -> DataFrame:
    """Apply :func:`with_running_totals` over an arbitrary sort order.

    Totals may reference the ``position`` column, which holds the global row number.
    """
    numbered_df = with_global_row_number(df, [*keys, *order], position)
    slice_expr = F.expr(f"{position} div {SLICE_ROWS}")
    return with_running_totals(numbered_df, keys, position, slice_expr, **totals)


def row_at(df: DataFrame, order: Sequence[ColumnOrName], position: int) -> DataFrame:
    """Return the row at a 1-based position, if any. Small positions avoid a full sort."""
    if position < 1:
        raise ValueError("positions count from 1")
    if position <= _TOP_ROWS_LIMIT:
        return df.orderBy(*order).offset(position - 1).limit(1)
    staged_df, row_count, _ = stage_with_metrics(df)
    numbered_df = with_global_row_number(staged_df, order, "_at", row_count)
    return numbered_df.filter(F.col("_at") == position).drop("_at")
