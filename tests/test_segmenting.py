"""Tests that segmentation results are independent of chunking and skewed files run in parallel."""

import pytest
from pyspark.sql import functions as F

from refillbook.catalog import all_queries
from refillbook.operators.claims import CHUNK_SIZE_SETTING, segment
from refillbook.plans.schedule.rows import (
    SCHEDULE_COLUMNS,
    SCHEDULE_INPUTS,
    schedule_rows,
)
from refillbook.session import session_options
from refillbook.sources.tables import table, tables
from tests.helpers import (
    to_multiset,
    make_claims_df,
    fetch_definition_rows,
    make_lookups,
    receipt,
)


def is_sectioned(claims):
    return "is_split" not in claims.records.columns


@pytest.mark.parametrize(
    "name",
    [
        "claims_flatten",
        "claim_line_rejects",
        "claim_lines_segment",
        "receipt_resubmissions",
    ],
)
def test_results_are_unchanged_when_receipts_exceed_chunk_size(spark, odd_dir, name):
    with session_options(spark, {CHUNK_SIZE_SETTING: "2"}):
        assert not is_sectioned(segment(table(spark, odd_dir, "claim_lines")))
        assert to_multiset(all_queries()[name](spark, odd_dir)) == to_multiset(
            fetch_definition_rows(odd_dir, name)
        )


def test_typical_receipts_are_not_split_across_sections(spark, data_dir):
    assert is_sectioned(segment(table(spark, data_dir, "claim_lines")))


PRESCRIPTION = ["SH,1,1", "CZ,1,,4300402,1,7", "IY,1,7,1"]


@pytest.mark.parametrize(
    "texts",
    [
        [receipt("P"), *PRESCRIPTION] * 3000,
        [receipt("P"), *PRESCRIPTION * 3000],
        [receipt("P"), *PRESCRIPTION[:2], *PRESCRIPTION[2:] * 3000],
    ],
    ids=["one file", "one receipt", "one prescription"],
)
def test_skewed_input_is_distributed_across_partitions(spark, texts):
    options = {
        CHUNK_SIZE_SETTING: "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_options(spark, options):
        claims = segment(make_claims_df(spark, texts))
        partition_sizes = (
            claims.records.groupBy(F.spark_partition_id()).count().collect()
        )
        assert max(count for _, count in partition_sizes) < len(texts) / 3
        assert (
            claims.outcomes().filter("reason IS NULL AND quantity = 7").count() == 3000
        )


def test_only_section_with_oversized_receipt_skips_single_shuffle_plan(spark):
    visit_lines = [receipt("P"), *PRESCRIPTION]
    lines_df = make_claims_df(
        spark,
        [*visit_lines * 50, receipt("huge"), *PRESCRIPTION * 100],
        visit_lines * 50,
    )
    with session_options(spark, {CHUNK_SIZE_SETTING: "32"}):
        schedule_df = schedule_rows(lines_df, *make_lookups(spark))
    assert to_multiset(schedule_df.select("file_id", "person_name", "is_split")) == {
        (1, "P", False): 48,
        (1, "P", True): 2,
        (1, "huge", True): 100,
        (2, "P", False): 50,
    }
    unsplit_plan = (
        schedule_df.filter("NOT is_split")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert unsplit_plan.count("Exchange hashpartitioning(file_id") == 1


def test_prescription_pairs_within_one_chunk_are_distributed_across_partitions(spark):
    texts = [receipt("P"), PRESCRIPTION[0], *PRESCRIPTION[1:] * 400]
    with session_options(spark, {CHUNK_SIZE_SETTING: "1024"}):
        pairs_df = segment(make_claims_df(spark, texts)).outcomes()
        partition_sizes = [
            count
            for _, count in pairs_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert (
        sum(partition_sizes) == 400 * 400
        and max(partition_sizes) < sum(partition_sizes) / 2
    )


def test_flatten_shuffles_lines_once_and_prunes_columns(spark, small_dir):
    schedule_df = schedule_rows(*tables(spark, small_dir, *SCHEDULE_INPUTS)).select(
        *SCHEDULE_COLUMNS
    )
    plan = schedule_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(file_id") == 1
    assert "SortMergeJoin" not in plan and "Python" not in plan
    assert "ReadSchema: struct<file_id:bigint,line_no:bigint,line_text:string>" in plan
