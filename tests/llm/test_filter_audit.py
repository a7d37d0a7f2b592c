"""Tests for the byte transducer and filter-order audit against pure-Python references."""

import re
import tracemalloc
from collections import Counter
from itertools import permutations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from refillbook.llm.filter_audit import (
    SYMBOLS,
    audit_filters,
    profile_documents,
    default_filters,
)
from refillbook.llm.transducer import Transducer
from tests.helpers import to_multiset, make_df
from tests.llm.corpus import documents, junk, prose, with_conflicting_columns, words_of

LABELS_SCHEMA = "doc_id long, quality int, toxic int"
TEXT_FRAGMENTS = [
    *"aAZz@[#|\0 \t\n\v\f\r\x1c\x85\xa0É語😀",
    "abcdefgh",
    "abcdefgi",
    " abcdefghabcdefgh ",
]


def counts_of(text):
    words = words_of(text)
    uppercase, symbols = (
        len(re.findall(f"[{chars}]", text)) for chars in ("A-Z", SYMBOLS)
    )
    return len(words), len(set(words)), len(text), uppercase, symbols


def run_transducer(texts, **options):
    return [
        tuple(row.values()) for row in Transducer(SYMBOLS, **options)(texts).to_pylist()
    ]


def get_failed_filters(row, rows):
    text = row[1] or ""
    words, distinct, length, uppercase, symbols = counts_of(text)
    ids = [
        other[0] for other in rows if (other[1] or "") == text and other[0] is not None
    ]
    is_duplicate = row[0] is not None and min(ids) < row[0]
    failures = [
        words < 100,
        100 * distinct < 80 * words,
        10 * uppercase > length,
        symbols,
        is_duplicate,
    ]
    return {filter_id for filter_id, failed in zip("ABCDE", failures) if failed}


def brute_force_audit(rows, labels):
    good_ids, toxic_ids = (
        {label[0] for label in labels if label[i] == 1} - {None} for i in (1, 2)
    )
    evaluated = [(row[0], row[2] or "", get_failed_filters(row, rows)) for row in rows]
    report = []
    for group in {group for _, group, _ in evaluated}:
        docs = [
            (doc_id, failed)
            for doc_id, doc_group, failed in evaluated
            if doc_group == group
        ]
        steps, shapley = [], Counter()
        for order in map("".join, permutations("ABCDE")):
            remaining = docs
            for step, filter_id in enumerate(order, 1):
                removed = [
                    doc_id for doc_id, failed in remaining if filter_id in failed
                ]
                remaining = [doc for doc in remaining if filter_id not in doc[1]]
                shapley[filter_id] += len(removed)
                redundant = sum(filter_id in failed for _, failed in docs) - len(
                    removed
                )
                unique = sum(failed == {filter_id} for _, failed in docs)
                label_counts = [
                    sum(doc_id in ids for doc_id in removed)
                    for ids in (good_ids, toxic_ids)
                ]
                steps.append(
                    (
                        order,
                        step,
                        len(remaining),
                        len(removed),
                        redundant,
                        unique,
                        *label_counts,
                    )
                )
        report += [(group, *row, shapley[row[0][row[1] - 1]]) for row in steps]
    return report


@settings(max_examples=300, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join), max_size=6
    ),
    window_bytes=st.sampled_from([1, 3, 16, 4096]),
    hash_bits=st.sampled_from([1, 32]),
)
def test_counts_are_independent_of_window_size_and_hash_collisions(
    texts, window_bytes, hash_bits
):
    sliced = pa.array(["not counted", *texts], pa.string())[1:]
    counts = run_transducer(sliced, window_bytes=window_bytes, hash_bits=hash_bits)
    assert counts == list(map(counts_of, texts))


@pytest.mark.parametrize("separator", [" ", ""])
def test_counts_very_long_text_within_memory_limit(separator):
    text = separator.join(f"W{i % 700_000:06d}é" for i in range(2_000_000))
    texts = pa.array([text, "after it"])
    tracemalloc.start()
    counts = run_transducer(texts)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert counts == [counts_of(text), (2, 2, 8, 0, 0)]
    assert peak < 200 << 20


def test_audit_matches_brute_force_for_every_filter_order(spark):
    words = [f"w{i}" for i in range(100)]
    boundary_cases = [
        words,
        words[:99],
        words[:80] + words[:20],
        words[:79] + words[:21],
    ]
    texts = [
        *map(" ".join, boundary_cases),
        "Aéééééééé語",
        "Aéééééééé",
        None,
        "",
        " ",
        "a|b",
    ]
    texts += [
        make_text(seed, 30 * seed) for make_text in (prose, junk) for seed in range(9)
    ]
    texts += texts[::3] + [prose(1, 30_000)]
    rows = [
        (i, text, ["en", "de", None, ""][i % 4], "s") for i, text in enumerate(texts)
    ]
    rows += [
        rows[0],
        rows[-2],
        (None, texts[0], "fr", None),
        (2, "another text", "en", None),
    ]
    labels = [(i, i % 2, i % 3 or None) for i in range(0, 60)]
    labels += [(1, 1, 1), (2, 1, None), (None, 1, 1)]

    docs = with_conflicting_columns(
        documents(spark, rows), "part", "words", "digest", "of", "failed", "good"
    )
    labels_df = with_conflicting_columns(
        make_df(spark, labels, LABELS_SCHEMA), "part", "good", "failed"
    )
    report = audit_filters(profile_documents(docs), labels_df, default_filters())
    assert to_multiset(report) == to_multiset(brute_force_audit(rows, labels))


def test_audit_supports_custom_filters_and_grouping_column(spark):
    docs = documents(
        spark, [(1, "a b?", "en", "web"), (2, "c?", "de", "web"), (3, "d", "", "web")]
    )
    filters = {"s": F.col("words") < 2, "q": F.col("symbols") > 0}
    profiles = profile_documents(docs, "source", "?")
    report = audit_filters(profiles, make_df(spark, [], LABELS_SCHEMA), filters)
    assert sorted(map(tuple, report.collect())) == [
        ("web", "qs", 1, 1, 2, 0, 1, 0, 0, 3),
        ("web", "qs", 2, 0, 1, 1, 1, 0, 0, 3),
        ("web", "sq", 1, 1, 2, 0, 1, 0, 0, 3),
        ("web", "sq", 2, 0, 1, 1, 1, 0, 0, 3),
    ]
