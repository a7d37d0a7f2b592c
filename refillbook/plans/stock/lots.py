"""Trace dispensings to their source lots to identify the patients affected by a recall.

Claims have no lot number, and stock movements have no patient. A pharmacy dispenses each medicine
in the order in which it leaves stock, so the two are matched first in, first out (FIFO).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refillbook.operators.allocation import allocate_fifo
from refillbook.plans.schedule.rows import SCHEDULE_KEY, require_unique_codes
from refillbook.plans.stock.outbound import (
    dispensings_in_snapshot_range,
    get_valid_movements,
)
from refillbook.sources import inputs
from refillbook.sources.files import join_path
from refillbook.sources.inputs import Source
from refillbook.sources.runs import JobResult, Run, get_latest_run_folder
from refillbook.sources.scratch import stage
from refillbook.sources.tables import tables

_STOCK_KEY = ("pharmacy_id", "medicine")
_TRACE = "lot_trace"


def trace_lots(lines: DataFrame, master: DataFrame, outbound: DataFrame) -> DataFrame:
    """Return one row per dispensing and matched stock movement, with the ``allocated`` quantity.

    Only positive quantities in the date range of each pharmacy's latest snapshot are traced.
    Movements are ordered by date and row number, dispensings by date and position in the claims.
    Any unallocated remainder becomes a final part with null ``row_no`` and ``lot``.
    """
    movements = stage(
        get_valid_movements(outbound).drop("file_name", "standard", "yj_code")
    )
    supplies = movements.selectExpr(
        *_STOCK_KEY, "cz_date AS moved_on", "row_no", "lot", "total_amount AS quantity"
    )
    demands = dispensings_in_snapshot_range(lines, master, movements).select(
        *_STOCK_KEY, *SCHEDULE_KEY, "person_name", "cz_date", "quantity"
    )
    allocations = allocate_fifo(
        stage(demands.filter("quantity > 0")),
        supplies.filter("quantity > 0"),
        _STOCK_KEY,
        demand_order=["cz_date", *SCHEDULE_KEY],
        supply_order=["moved_on", "row_no"],
    )
    return allocations.select(
        *SCHEDULE_KEY,
        F.col("part_no").cast("int"),
        *("pharmacy_id", "person_name", "medicine", "cz_date", "row_no", "lot"),
        F.col("allocated").cast("decimal(18,5)"),
    )


def run_lot_trace(
    spark: SparkSession, claims: Source, master: Source, outbound: Source, output: str
) -> JobResult:
    """Trace each dispensing to its stock movements and lots, and write the result as ``lot_trace``.

    Files are sorted by lot to enable data skipping in recall queries. The report counts all
    dispensings and those not fully covered by stock.
    """
    master = inputs.drug_master(spark, master)
    require_unique_codes(master)
    lines = inputs.read_source_table(spark, claims, "claim_lines")
    trace = trace_lots(lines, master, inputs.outbound_rows(spark, outbound))
    run = Run(spark, output)
    write_result = run.write(
        _TRACE,
        trace.sortWithinPartitions("lot"),
        dispensings=F.count_if(F.col("part_no") == 1),
        not_covered=F.count_if(F.isnull("row_no")),
    )
    return run.finish(write_result.rows)


def run_recall(
    spark: SparkSession, trace: str, lot: str, medicine: str | None = None
) -> JobResult:
    """List the patients who received a lot, with quantities and dates, from the latest lot trace.

    Manufacturers assign lot numbers independently, so pass ``medicine`` unless the number is unique.
    """
    allocations = spark.read.parquet(
        join_path(get_latest_run_folder(spark, trace), _TRACE)
    ).filter(F.col("lot") == lot)
    if medicine is not None:
        allocations = allocations.filter(F.col("medicine") == medicine)
    patients = allocations.groupBy(*_STOCK_KEY, "person_name").agg(
        F.sum("allocated").alias("received"),
        F.min("cz_date").alias("first_day"),
        F.max("cz_date").alias("last_day"),
    )
    return JobResult(patients, {"patients": patients.count()})


def dispensing_lot_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stock movements and lots allocated to each dispensing."""
    return trace_lots(
        *tables(spark, data_dir, "claim_lines", "drug_master", "outbound_rows")
    )
