"""Tests for FIFO allocation and lot-to-patient tracing."""

import random
from collections import deque
from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from refillbook.operators import ordering
from refillbook.operators.allocation import allocate_fifo
from refillbook.plans.stock.lots import run_lot_trace, run_recall
from tests.helpers import to_multiset, make_df, make_lookups, receipt


def allocate_sequentially(demands, supplies):
    supply_queues = {
        key: deque([n, q] for k, n, q in supplies if k == key) for key, _, _ in demands
    }
    for key, demand_no, remaining in demands:
        queue, part_no = supply_queues[key], 0
        while remaining:
            supply = queue[0] if queue else [None, remaining]
            allocated = min(remaining, supply[1])
            part_no = part_no + 1
            yield key, demand_no, supply[0], part_no, allocated
            remaining, supply[1] = remaining - allocated, supply[1] - allocated
            if queue and not supply[1]:
                queue.popleft()


def test_allocate_fifo_matches_sequential_allocation(spark, monkeypatch):
    monkeypatch.setattr(ordering, "SLICE_ROWS", 7)
    rng = random.Random(5)
    quantities = list(map(Decimal, ["1", "1", "2", "0.5", "0.00001", "40"]))
    demands, supplies = (
        [(rng.choice(keys), seq_no, rng.choice(quantities)) for seq_no in range(300)]
        for keys in ("hhhaab", "hhhaccc")
    )
    actual_df = allocate_fifo(
        make_df(spark, demands, "key string, demand_no int, quantity decimal(18,5)"),
        make_df(spark, supplies, "key string, supply_no int, quantity decimal(18,5)"),
        ["key"],
        ["demand_no"],
        ["supply_no"],
    )
    assert to_multiset(actual_df) == to_multiset(
        allocate_sequentially(demands, supplies)
    )


def test_allocate_fifo_avoids_cartesian_product_on_hot_key(spark):
    demands = spark.range(300_000).selectExpr(
        "0 AS key", "id AS demand_no", "2L AS quantity"
    )
    supplies = spark.range(200_000).selectExpr(
        "0 AS key", "id AS supply_no", "3L AS quantity"
    )
    allocations = allocate_fifo(
        demands, supplies, ["key"], ["demand_no"], ["supply_no"]
    )
    is_fifo_order = F.expr("supply_no = (2 * demand_no + part_no - 1) div 3")
    totals = allocations.agg(
        F.count("*"), F.sum("allocated"), F.bool_and(is_fifo_order)
    )
    assert tuple(totals.first()) == (400_000, 600_000, True)


def test_recall_returns_patients_who_received_lot(spark, output):
    records = []
    for name, day in (
        ("P3", "4300409"),
        ("P1", "4300402"),
        ("P2", "4300403"),
        ("P4", "4300410"),
    ):
        records += [receipt(name), "SH,1,1", f"CZ,1,,{day},1,7", "IY,1,610000001,1"]
    lines = make_df(
        spark,
        [(1, n, 1, "tokyo", None, t) for n, t in enumerate(records)],
        "claim_lines",
    )
    movements = [
        ("2018/4/9", "8", "B"),
        ("2018/4/2", "10", "A"),
        ("2018/4/2", "-3", "returned"),
    ]
    base_row = {"pharmacy_id": 1, "file_name": "出庫1.csv", "medicine": "DrugA"}
    outbound = [
        base_row
        | {"row_no": row_no, "cz_date": day, "total_amount": amount, "c09": lot}
        for row_no, (day, amount, lot) in enumerate(movements)
    ]

    drug_master, _ = make_lookups(spark)
    trace = run_lot_trace(
        spark, lines, drug_master, make_df(spark, outbound, "outbound_rows"), output
    )

    assert trace.report == {"lot_trace": 5, "dispensings": 3, "not_covered": 1}
    patients = run_recall(spark, output, "B").rows.select(
        "person_name", "received", "last_day"
    )
    assert to_multiset(patients) == to_multiset(
        [("P2", 4, date(2018, 4, 3)), ("P3", 4, date(2018, 4, 9))]
    )
    assert run_recall(spark, output, "B", medicine="DrugB").report == {"patients": 0}
