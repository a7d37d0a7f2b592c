"""Tests for each pipeline stage on a corpus seeded with low-quality documents and duplicates."""

import json
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from refillbook.llm import tables
from refillbook.llm.queries import END_OF_DOCUMENT, TOKENIZER_FILE
from refillbook.session import session_options
from refillbook.sources.runs import get_latest_run_folder
from refillbook.sources.scratch import stage
from tests.helpers import (
    to_multiset,
    make_df,
    fail_first_task_attempts,
    get_physical_plan,
    get_scan_ancestors,
)
from tests.llm.corpus import documents, junk, prose, with_conflicting_columns


def write_labels(spark, rows, corpus_dir):
    make_df(spark, rows, "doc_id long, quality int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )


@pytest.mark.parametrize("broadcast_rows", [tables.BROADCAST_ROWS, 0])
def test_drops_low_quality_and_duplicate_documents_and_keeps_clean_ones(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(tables, "BROADCAST_ROWS", broadcast_rows)
    clean_rows = [(n, prose(n, 100 + 3 * n), None, "ab"[n > 9]) for n in range(100)]
    edge_cases = [
        (100, prose(100, 2500), None, None),
        (None, prose(101, 150), None, "a"),
        clean_rows[3],
    ]
    low_quality_rows = [(n, junk(n, n - 100), None, "b") for n in range(200, 230)]
    exact_duplicates = [
        (300, clean_rows[0][1].replace(" ", "\n", 1), None, "b"),
        (301, *clean_rows[1][1:]),
    ]
    near_duplicates = [
        (400, clean_rows[2][1] + " more", None, "b"),
        (401, "more " + clean_rows[2][1], None, "a"),
    ]
    labels = [(n, 1) for n in range(0, 101, 2)] + [(n, 0) for n in range(200, 220)]
    write_labels(spark, labels, tmp_path)
    rows = (
        clean_rows + edge_cases + low_quality_rows + exact_duplicates + near_duplicates
    )
    docs_df = with_conflicting_columns(
        documents(spark, rows), "score", "kept", "key", "bucket", "size", "length"
    )

    columns, results = docs_df.columns, {}
    for stage_name, stage_fn in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = stage(stage_fn(spark, docs_df, str(tmp_path)))
        results[stage_name] = docs_df.collect()

    def get_stage_output(stage_name):
        return to_multiset(row[:4] for row in results[stage_name])

    assert get_stage_output("quality") == to_multiset(
        clean_rows + edge_cases + exact_duplicates + near_duplicates
    )
    assert get_stage_output("exact_dedup") == to_multiset(
        clean_rows + edge_cases[:2] + near_duplicates
    )
    assert get_stage_output("near_dedup") == to_multiset(clean_rows + edge_cases[:2])
    copy_counts = Counter(row.doc_id for row in results["mixing"])
    assert {copy_counts[n] for n in [None, *range(10)]} == {3}
    assert {copy_counts[n] for n in range(10, 100)} == {0, 1}
    assert (
        Counter(row.doc_id for row in results["packing"] if row.piece == 0)
        == copy_counts
    )


def test_output_is_unchanged_and_text_is_shuffled_once_without_broadcast(
    spark, small_dir, monkeypatch
):
    expected = to_multiset(corpus_pipeline.run(spark, small_dir))
    plans = []

    def record_plan_and_write(docs_df, location):
        plans.append(get_physical_plan(docs_df))
        return tables.write_by_id(docs_df, location)

    monkeypatch.setattr(corpus_pipeline, "write_by_id", record_plan_and_write)
    monkeypatch.setattr(tables, "BROADCAST_ROWS", 0)
    with session_options(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert to_multiset(corpus_pipeline.run(spark, small_dir)) == expected
    text_scan_ancestors = [get_scan_ancestors(plan, "text:string") for plan in plans]
    assert [operators.count("Exchange") for operators in text_scan_ancestors] == [
        1,
        0,
        0,
        0,
    ]
    assert all("SortMergeJoin" in operators for operators in text_scan_ancestors[1:])


@pytest.fixture
def two_texts(spark, tmp_path):
    """Write two texts plus an exact and a near duplicate; return the corpus path and both texts."""
    corpus_dir = tmp_path / "corpus"
    texts = [prose(1, 200), prose(2, 90)]
    rows = enumerate([*texts, texts[0], texts[1] + " more"])
    documents(spark, rows).coalesce(1).write.parquet(f"{corpus_dir}/documents.parquet")
    write_labels(spark, [(0, 1), (1, 1)], corpus_dir)
    return str(corpus_dir), texts


def encode_texts(tokenizer_dir, texts):
    encode = Tokenizer.from_file(str(tokenizer_dir / TOKENIZER_FILE)).encode
    return [
        encode(text, add_special_tokens=False).ids + [END_OF_DOCUMENT] for text in texts
    ]


def test_cli_writes_exact_tokens_and_counts_despite_task_retries(
    spark, two_texts, tokenizer_dir, output, monkeypatch, capsys
):
    corpus_dir, texts = two_texts
    fail_first_task_attempts(monkeypatch)
    corpus_pipeline.main(["--corpus", corpus_dir, "--output", output])

    long_tokens, short_tokens = encode_texts(tokenizer_dir, texts)
    (sequence,) = spark.read.parquet(
        f"{get_latest_run_folder(spark, output)}/sequences"
    ).collect()
    assert np.frombuffer(sequence.ids, "<u4").tolist() == long_tokens + short_tokens
    expected_counts = {
        "documents": 4,
        "quality": 4,
        "exact_dedup": 3,
        "near_dedup": 2,
        "mixing": 2,
    }
    report = json.loads(capsys.readouterr().out)
    assert report == expected_counts | {
        "sequences": 1,
        "tokens": len(long_tokens + short_tokens),
    }


def test_pipeline_handles_null_texts_and_labels(spark, tmp_path):
    rows = [(1, None), (2, ""), (3, "word")]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    write_labels(spark, [(1, None)], tmp_path)
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert to_multiset(packed_df.select("doc_id", "length", "offset")) == to_multiset(
        [(3, 2, 0), (1, 1, 2)]
    )
