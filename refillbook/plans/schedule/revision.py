"""Incrementally compute schedule changes as new claim lines arrive.

A late-arriving line can reassign other lines to another receipt or prescription, or change an
inherited return date, but its effect is bounded by the surrounding RE lines. Only the receipts that
receive a new line are flattened, in their before and after states, and the two results are diffed.
Cost scales with the new data: a file that grows for years only requires processing its appended
lines and the receipts with late-arriving lines, and the existing schedule is never read.

Arrivals are input batches, numbered from 0 in the order in which they are applied.
"""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refillbook.functions.fields import has_record_type
from refillbook.operators.claims import line_chunk_id
from refillbook.operators.joins import skew_join
from refillbook.operators.ordering import preceding_frame, cumulative_frame
from refillbook.operators.partitions import repartition_by_row_count
from refillbook.plans.schedule.rows import (
    SCHEDULE_COLUMNS,
    repartition_by_block,
    schedule_rows,
)
from refillbook.sources.files import join_path
from refillbook.sources.scratch import stage, stage_with_metrics
from refillbook.sources.tables import observe_metrics
from refillbook.sources.versioned import VersionedTable

_FILE_KEY = ("arrival", "file_id")
_CHUNK_KEY = (*_FILE_KEY, "strip")
_REVISED_LINE_COLUMNS = ("view_no", *_FILE_KEY, "landed_in", "line_no", "line_text")
# Lines before a file's first RE line are treated as a receipt starting at this line number.
_PREAMBLE_SENTINEL = -(2**63)
# Persisted extents depend on the chunk size, so it is fixed rather than read from session config.
_STRIP_LINES = 16_384


class ArrivalTable:
    """A table partitioned by ``arrival``. Rewriting an arrival overwrites its partition."""

    def __init__(self, spark: SparkSession, location: str):
        self._table = VersionedTable(spark, location, F.col("arrival"), regroup=False)

    def write(self, df: DataFrame, arrivals: Iterable[int]) -> None:
        """Overwrite the given arrivals. Every row must belong to one of them."""
        self._table.write(df, replacing=set(map(str, arrivals)))

    def read(self, arrivals: Iterable[int]) -> DataFrame:
        """Read only the partitions for the given arrivals."""
        return self._table.read(set(map(str, arrivals)))

    def compact(self, finalized: range, max_partitions: int = 32) -> None:
        """Compact the finalized arrivals once they span more than ``max_partitions`` partitions.

        These arrivals must not be rewritten, and can only be read together after compaction.
        """
        names = self._table.partitions.keys() & set(map(str, finalized))
        if len(names) > max_partitions:
            self._table.write(
                self._table.read(names), replacing=names, into=str(finalized[0])
            )


class Revision(NamedTuple):
    """The ``lines`` of the receipts affected by each new ``arrival``.

    Receipts are complete, so the lines of one file and arrival, which share a ``view_no``, can be
    parsed as a standalone claim file. ``landed_in`` is the arrival in which a line was ingested.
    ``line_bound`` is an upper bound on the line count.
    """

    lines: DataFrame
    line_bound: int

    def views(self) -> DataFrame:
        """Expand view n into two claim files: 2n for the after state, 2n + 1 for the before state."""
        is_old_flags = F.expr("if(landed_in < arrival, array(0, 1), array(0))")
        return self.lines.withColumn("is_old", F.explode(is_old_flags)).selectExpr(
            "2 * view_no + is_old AS file_id",
            "line_no",
            "line_text",
            "arrival",
            "file_id AS own",
        )

    def receipts_from_before(self, arrival: int) -> DataFrame:
        """Return ``file_id`` and ``re_line`` for the earlier receipts that may have changed."""
        headers = self.lines.filter(
            (F.col("landed_in") < arrival) & has_record_type("RE")
        )
        return headers.selectExpr("file_id", "line_no AS re_line")

    def schedule_changes(self, master: DataFrame, holidays: DataFrame) -> DataFrame:
        """Return the schedule rows that each ``arrival`` inserts (``weight`` 1) or retracts (-1).

        An update appears as a retraction plus an insert.
        """
        weighted = schedule_rows(self.views(), master, holidays).withColumns(
            {"weight": F.expr("1 - 2 * (file_id % 2)"), "file_id": F.col("own")}
        )
        return (
            repartition_by_block(weighted, self.line_bound)
            .groupBy("block", "arrival", *SCHEDULE_COLUMNS, "re_line")
            .agg(F.sum("weight").alias("weight"))
            .filter(F.col("weight") != 0)
            .drop("block")
        )


def _find_affected_chunks(new_extents: DataFrame, so_far: DataFrame) -> DataFrame:
    """Use the extents to find chunks that receive new lines or overlap a receipt that does.

    ``head`` is the receipt open at the start of the chunk. Only it and the chunk's last receipt can
    cross chunk boundaries; ``revised`` lists which of the two receive a new line in any chunk.
    An extent stored without a ``line_count`` is assumed to be contiguous.
    """
    all_extents = so_far.withColumnRenamed("arrival", "landed_in")
    chunks = (
        skew_join(all_extents, new_extents.select(*_FILE_KEY).distinct(), ["file_id"])
        .filter("landed_in <= arrival")
        .groupBy(*_CHUNK_KEY)
        .agg(
            F.expr("min(first_line) FILTER (WHERE landed_in = arrival) AS first_new"),
            F.expr("max(last_line) FILTER (WHERE landed_in = arrival) AS last_new"),
            F.expr("min(first_re) FILTER (WHERE landed_in < arrival) AS first_re"),
            F.expr("max(last_re) FILTER (WHERE landed_in < arrival) AS last_re"),
            F.collect_set("landed_in").alias("landings"),
            F.expr(
                "sum(coalesce(line_count, last_line - first_line + 1)) AS line_count"
            ),
        )
    )
    file_window = Window.partitionBy(*_FILE_KEY)
    prev_re_line = F.max("last_re").over(preceding_frame(file_window.orderBy("strip")))
    boundary_receipts_expr = """stack(2,
        head, first_new IS NOT NULL AND (first_new > first_re) IS NOT TRUE,
        coalesce(last_re, head), (last_new > last_re) IS TRUE) AS (receipt, gains)"""
    return (
        chunks.withColumn("head", F.coalesce(prev_re_line, F.lit(_PREAMBLE_SENTINEL)))
        .selectExpr("*", boundary_receipts_expr)
        .withColumn(
            "gains", F.max("gains").over(Window.partitionBy(*_FILE_KEY, "receipt"))
        )
        .groupBy(*_CHUNK_KEY, "head", "first_new", "first_re", "landings", "line_count")
        .agg(F.collect_set(F.when(F.col("gains"), F.col("receipt"))).alias("revised"))
        .filter("first_new IS NOT NULL OR size(revised) > 0")
        .withColumn("view_no", F.monotonically_increasing_id())
        .withColumn("view_no", F.min("view_no").over(file_window))
    )


def _filter_to_updated_receipts(lines: DataFrame, max_lines: int) -> DataFrame:
    """Filter the lines of multi-receipt chunks to the receipts that receive a new line."""
    is_new = F.col("landed_in") == F.col("arrival")
    running_window = cumulative_frame(
        Window.partitionBy(*_CHUNK_KEY).orderBy("line_no")
    )
    last_re = F.max(F.when(has_record_type("RE") & ~is_new, F.col("line_no"))).over(
        running_window
    )
    return (
        repartition_by_row_count(lines, max_lines, *_CHUNK_KEY)
        .withColumn("receipt", F.coalesce(last_re, "head"))
        .withColumn(
            "gains", F.max(is_new).over(Window.partitionBy(*_CHUNK_KEY, "receipt"))
        )
        .filter("gains OR array_contains(revised, receipt)")
    )


class LandedLines:
    """Storage for all claim lines ingested so far.

    An extents table indexes each arrival's line range in each file chunk (``strip``), so that a
    revision can skip the arrivals it doesn't need.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.lines = ArrivalTable(spark, join_path(location, "lines"))
        self._extents = ArrivalTable(spark, join_path(location, "extents"))

    def land(self, lines: DataFrame, arrivals: range) -> None:
        """Write the lines and their extents. Each line's ``arrival`` must be in ``arrivals``."""
        self.lines.write(lines.select(*_FILE_KEY, "line_no", "line_text"), arrivals)
        re_line = F.when(has_record_type("RE"), F.col("line_no"))
        extents = (
            self._in_strips(arrivals)
            .groupBy(*_CHUNK_KEY)
            .agg(
                F.min("line_no").alias("first_line"),
                F.max("line_no").alias("last_line"),
                F.min(re_line).alias("first_re"),
                F.max(re_line).alias("last_re"),
                F.count("*").alias("line_count"),
            )
        )
        self._extents.write(extents, arrivals)
        self._extents.compact(range(arrivals.start))

    def revision(self, arrivals: range) -> Revision:
        """Find the receipts each ingested arrival may change, relative to the arrivals before it.

        Lines needed from earlier arrivals are staged so that downstream queries don't rescan
        those arrivals.
        """
        extents = self._extents.read(arrivals), self._extents.read(range(arrivals.stop))
        is_split = F.isnotnull("first_re")
        exploded_chunks, observation = observe_metrics(
            _find_affected_chunks(*extents).withColumn(
                "landing", F.explode("landings")
            ),
            whole=F.collect_set(F.when(~is_split, F.col("landing"))),
            divided=F.collect_set(F.when(is_split, F.col("landing"))),
        )
        chunks, _, metrics = stage_with_metrics(
            exploded_chunks.filter("landing = landings[0]").drop("landing", "landings"),
            lines=F.zeroifnull(F.sum("line_count")),
            divided=F.sum(F.when(is_split, F.col("line_count"))),
        )

        def read_lines(condition: Column, arrival_ids: Iterable[int]) -> DataFrame:
            ingested = self._in_strips(arrival_ids).withColumnRenamed(
                "arrival", "landed_in"
            )
            matched = skew_join(
                ingested, chunks.filter(condition), ["file_id", "strip"]
            )
            return matched.filter("landed_in <= arrival")

        unsplit_arrivals = set(observation.get["whole"])
        lines = read_lines(~is_split, unsplit_arrivals.intersection(arrivals)).select(
            *_REVISED_LINE_COLUMNS
        )
        if prior_arrivals := unsplit_arrivals.difference(arrivals):
            lines = lines.union(
                stage(
                    read_lines(~is_split, prior_arrivals).select(*_REVISED_LINE_COLUMNS)
                )
            )
        if metrics["divided"]:
            split_chunk_lines = read_lines(is_split, observation.get["divided"])
            affected_lines = _filter_to_updated_receipts(
                split_chunk_lines, metrics["divided"]
            )
            lines = lines.union(stage(affected_lines.select(*_REVISED_LINE_COLUMNS)))
        return Revision(lines, metrics["lines"])

    def _in_strips(self, arrivals: Iterable[int]) -> DataFrame:
        return self.lines.read(arrivals).withColumn(
            "strip", line_chunk_id(_STRIP_LINES)
        )
