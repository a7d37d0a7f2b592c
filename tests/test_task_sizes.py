"""Tests that task count, not task size, scales with claim volume and that results are unchanged."""

import re
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from refillbook.catalog import all_queries
from refillbook.operators.claims import (
    CHUNK_SIZE_SETTING,
    Claims,
    parse_receipt_headers,
    segment,
)
from refillbook.operators.intervals import merge_intervals
from refillbook.operators.ordering import row_at
from refillbook.plans.claims.landing import rejected_lines
from refillbook.plans.claims.repeats import CLAIM_KEY
from refillbook.plans.models.segments import usage_figures
from refillbook.plans.reports.estimates import patients_per_drug
from refillbook.plans.schedule.revision import LandedLines
from refillbook.session import session_options
from refillbook.sources.runs import Run
from refillbook.sources.tables import table, tables
from tests.helpers import (
    to_multiset,
    make_claims_df,
    fetch_definition_rows,
    get_physical_plan,
    read_csv_parts,
    receipt,
)


@pytest.fixture
def small_tasks(spark, odd_dir):
    """Configure one shuffle partition and a per-task row limit of 1/16 of the claim lines."""
    options = {
        "spark.sql.shuffle.partitions": "1",
        "spark.refillbook.taskRows": str(
            table(spark, odd_dir, "claim_lines").count() // 16
        ),
        CHUNK_SIZE_SETTING: "48",
    }
    with session_options(spark, options):
        yield


@pytest.fixture
def segmented(small_tasks, monkeypatch):
    """Capture the segmented ``records`` DataFrame of each new ``Claims`` instance in a list."""
    record_dfs, original_init = [], Claims.__init__

    def spy_init(claims, labelled):
        original_init(claims, labelled)
        record_dfs.append(claims.records)

    monkeypatch.setattr(Claims, "__init__", spy_init)
    return record_dfs


def max_task_share(df):
    partition_sizes = [
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_schedule_change_aggregation_has_bounded_task_size(
    spark, odd_dir, small_tasks, output
):
    lines_df, drug_master_df, holidays_df = tables(
        spark, odd_dir, "claim_lines", "drug_master", "holidays"
    )
    landed_lines = LandedLines(spark, output)
    landed_lines.land(
        lines_df.withColumn("arrival", F.expr("int(pmod(line_no, 2))")), range(2)
    )
    assert (
        max_task_share(
            landed_lines.revision(range(2)).schedule_changes(
                drug_master_df, holidays_df
            )
        )
        < 1 / 3
    )


@pytest.fixture
def run_folders(monkeypatch):
    """Capture the output directory of each finished run in a list."""
    run_dirs, original_finish = [], Run.finish

    def spy_finish(run, rows):
        run_dirs.append(Path(urlparse(run.folder).path))
        return original_finish(run, rows)

    monkeypatch.setattr(Run, "finish", spy_finish)
    return run_dirs


def read_sheet_parts(sheet_dir):
    part_dirs = {part_file.parent for part_file in sheet_dir.rglob("part-*")}
    return {part_dir.name: read_csv_parts(part_dir) for part_dir in part_dirs}


@pytest.mark.parametrize(
    ("name", "sheet"),
    [
        ("claims_flatten", "schedule_csv"),
        ("daily_chain", "new_rows_csv"),
        ("delta_by_day", "new_rows_csv"),
        ("sheet_append_sort", "sheets_csv"),
    ],
)
def test_sheet_sort_has_bounded_task_size(spark, odd_dir, run_folders, name, sheet):
    with session_options(spark, {"spark.sql.shuffle.partitions": "1"}):
        row_count = all_queries()[name](spark, odd_dir).count()
        with session_options(spark, {"spark.refillbook.taskRows": str(row_count // 4)}):
            all_queries()[name](spark, odd_dir)
    single_task_dir, multi_task_dir = (run_dir / sheet for run_dir in run_folders)
    assert read_sheet_parts(multi_task_dir) == read_sheet_parts(single_task_dir)
    assert (
        len(list(multi_task_dir.rglob("part-*")))
        >= len(list(single_task_dir.rglob("part-*"))) + 2
    )


def run_in_single_task(spark, report_fn, lines_df):
    with session_options(spark, {"spark.refillbook.taskRows": str(lines_df.count())}):
        return to_multiset(report_fn(lines_df))


def test_usage_aggregation_has_bounded_task_size(spark, odd_dir, segmented):
    lines_df = table(spark, odd_dir, "claim_lines")
    assert to_multiset(usage_figures(lines_df)) == run_in_single_task(
        spark, usage_figures, lines_df
    )
    assert max_task_share(segmented[0]) < 1 / 3


def test_interval_merge_has_bounded_task_size(spark):
    date_expr = "date_add(DATE'2018-04-02', int(id % 3))"
    intervals_df = spark.range(900).selectExpr(
        "id div 3 AS key", f"{date_expr} first_day", f"{date_expr} last_day"
    )
    options = {"spark.sql.shuffle.partitions": "1", "spark.refillbook.taskRows": "100"}
    with session_options(spark, options):
        merged_df = merge_intervals(intervals_df, ["key"], row_count=900)
        assert to_multiset(merged_df.select("span_no", "starts")) == {(1, 3): 300}
        assert max_task_share(merged_df) < 1 / 3


@pytest.mark.parametrize(
    "name",
    [
        "concurrent_drug_peak",
        "supply_run_out",
        "therapy_episodes",
        "dose_changes",
        "medication_coverage",
    ],
)
def test_patient_history_sort_has_bounded_task_size(spark, odd_dir, small_tasks, name):
    plan = get_physical_plan(all_queries()[name](spark, odd_dir))
    shuffle_pattern = (
        r"hashpartitioning\(person_name#\d+, (?:drug_code|ingredient)#\d+, (\d+)\)"
    )
    (num_partitions,) = re.findall(shuffle_pattern, plan)
    assert int(num_partitions) >= 16


def test_patient_sketch_build_has_bounded_task_size(spark, odd_dir, segmented):
    lines_df = table(spark, odd_dir, "claim_lines")
    assert to_multiset(patients_per_drug(lines_df)) == run_in_single_task(
        spark, patients_per_drug, lines_df
    )
    assert max_task_share(segmented[0]) < 1 / 3


@pytest.mark.parametrize(("split", "tasks"), [(None, 8), ("1g", 1)])
def test_large_input_uses_small_splits_unless_max_partition_bytes_is_set(
    spark, odd_dir, small_tasks, output, split, tasks
):
    table(spark, odd_dir, "claim_lines").repartition(32).write.parquet(output)
    conf_key = "spark.sql.files.maxPartitionBytes"
    with session_options(
        spark, {"spark.sql.files.minPartitionNum": "1", conf_key: split or "1g"}
    ):
        if split is None:
            spark.conf.unset(conf_key)
        lines_df = spark.read.parquet(output)
        segment(lines_df)
        assert lines_df.rdd.getNumPartitions() == tasks


@pytest.fixture
def written_plans(spark, small_tasks, monkeypatch):
    """Capture the physical plan of each Parquet write, with automatic broadcast joins disabled."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    with session_options(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield plans


def min_shuffle_partitions(plans, key):
    """Return the minimum partition count across all shuffles on ``key`` in the given plans."""
    shuffle_pattern = rf"Exchange \w+partitioning\(.*\b{key}#.*, (\d+)\), [A-Z]"
    return min(map(int, re.findall(shuffle_pattern, "\n".join(plans))))


def test_receipt_numbering_has_bounded_task_size(spark, odd_dir, written_plans):
    query_name = "claim_lines_segment"
    receipt_count = parse_receipt_headers(table(spark, odd_dir, "claim_lines")).count()
    with session_options(spark, {"spark.refillbook.taskRows": str(receipt_count // 4)}):
        assert to_multiset(all_queries()[query_name](spark, odd_dir)) == to_multiset(
            fetch_definition_rows(odd_dir, query_name)
        )
    numbering_plans = [plan for plan in written_plans if "AS prescription_seq" in plan]
    assert min_shuffle_partitions(numbering_plans, "_slice") > 3


def test_drug_ranking_has_bounded_task_size(spark, odd_dir, written_plans):
    ranked_df = all_queries()["top_drugs_by_hospital"](spark, odd_dir)
    assert (
        min_shuffle_partitions(
            [*written_plans, get_physical_plan(ranked_df)], "hospital_code"
        )
        >= 16
    )


def test_patient_aggregation_has_bounded_task_size(spark, odd_dir, written_plans):
    patients_df = all_queries()["patient_segments"](spark, odd_dir)
    assert min_shuffle_partitions(written_plans, "person_name") >= 16
    lines_df = table(spark, odd_dir, "claim_lines")
    assert to_multiset(patients_df.drop("segment")) == run_in_single_task(
        spark, usage_figures, lines_df
    )


def test_row_lookup_at_large_offset_has_bounded_task_size(spark, written_plans):
    with session_options(spark, {"spark.refillbook.taskRows": "500"}):
        assert to_multiset(row_at(spark.range(4000), [F.desc("id")], 1500)) == {
            (2500,): 1
        }
    assert min_shuffle_partitions(written_plans, "id") == 8


def test_large_receipt_validation_has_bounded_task_size(spark, written_plans):
    raw_lines = [
        receipt("P"),
        "SH,1,1",
        "CZ,1,,4300402,1,7",
        "IY,1,x,1",
        *["IY,1,7,1"] * 796,
    ]
    with session_options(spark, {"spark.refillbook.taskRows": "100"}):
        rejected_df = rejected_lines(make_claims_df(spark, raw_lines))
    plans = [*written_plans, get_physical_plan(rejected_df)]
    assert to_multiset(rejected_df.select("line_no", "reason")) == {(4, "bad_code"): 1}
    assert [min_shuffle_partitions(plans, key) for key in ("_slice", "sh_line")] == [
        8,
        8,
    ]


def test_resubmission_detection_has_bounded_task_size(spark, odd_dir, written_plans):
    query_name = "receipt_resubmissions"
    receipts_df = parse_receipt_headers(table(spark, odd_dir, "claim_lines")).dropna(
        subset=CLAIM_KEY
    )
    with session_options(
        spark, {"spark.refillbook.taskRows": str(receipts_df.count() // 4)}
    ):
        resubmissions_df = all_queries()[query_name](spark, odd_dir)
    assert (
        min_shuffle_partitions(
            [*written_plans, get_physical_plan(resubmissions_df)], "_key_hash#.*birth"
        )
        > 3
    )
    assert to_multiset(resubmissions_df) == to_multiset(
        fetch_definition_rows(odd_dir, query_name)
    )


def test_patient_sketch_merge_has_bounded_task_size(spark, odd_dir, written_plans):
    estimates_df = all_queries()["approx_patients_per_drug"](spark, odd_dir)
    assert (
        min_shuffle_partitions(
            [*written_plans, get_physical_plan(estimates_df)], "drug_code"
        )
        >= 16
    )
