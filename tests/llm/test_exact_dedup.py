"""Tests for exact deduplication by extendible hashing, including key collisions and hot keys."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from refillbook.llm.exact_dedup import (
    KEY_BITS,
    build_index,
    drop_exact_duplicates,
    find_exact_duplicates,
    grow_directory,
)
from refillbook.sources.scratch import stage
from tests.helpers import to_multiset, make_df
from tests.llm.corpus import documents, prose, with_conflicting_columns, words_of

LONG_TEXT = prose(1, 100_000)
TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "a b",
    "ab ",
    "ab",
    "AB",
    "a\u00a0b",
    "😀 é",
    "😀é  ",
]
TEXTS += [
    LONG_TEXT,
    LONG_TEXT + "\n",
    LONG_TEXT + "x",
    *[prose(n, 5) for n in range(40)],
    *["hot text"] * 30,
]
ROWS = [*enumerate(TEXTS), (3, "a b"), (20, "same id, other text"), (21, "ab")]


def brute_force_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups["".join(words_of(text))].append((-len(text or ""), doc_id))
    for content, members in groups.items():
        keep_id, digest = min(members)[1], hashlib.sha256(content.encode()).hexdigest()
        yield from (
            (n, keep_id, len(members), n == keep_id, digest) for _, n in members
        )


@pytest.mark.parametrize(
    "options", [{}, {"key_bits": 2, "bucket_bytes": 1000}], ids=str
)
def test_duplicate_groups_match_brute_force(spark, written_plans, options):
    input_df = with_conflicting_columns(
        documents(spark, [*ROWS, (None, "ab")]), "key", "content", "hot"
    )
    docs = stage(input_df)
    written_plans.clear()
    null_id_row = (None, None, 1, True, hashlib.sha256(b"ab").hexdigest())
    assert to_multiset(stage(find_exact_duplicates(docs, **options))) == to_multiset(
        [*brute_force_dedup(ROWS), null_id_row]
    )
    assert not re.search("Python|Pandas|Arrow|RDD", "".join(written_plans))


def test_directory_doubling_splits_only_overflowing_buckets(spark):
    prefixes = {0b000: 6, 0b001: 6, 0b010: 3, 0b011: 3, 0b110: 99}
    loads = [(prefix << KEY_BITS - 3, load) for prefix, load in prefixes.items()]
    directory = grow_directory(
        make_df(spark, loads, "key long, load long"), bucket_bytes=10
    )
    slots = sorted(directory.buckets().collect())
    assert directory.depth == 3
    assert [row.local_depth for row in slots] == [3, 3, 2, 2, 1, 1, 1, 1]
    assert [row.bucket for row in slots] == [0b1000, 0b1001, 0b101, 0b101, *[0b11] * 4]


def test_colliding_texts_are_chained_in_same_bucket_file(spark):
    rows = [(n, prose(n % 20, 5)) for n in range(40)]
    entries = build_index(documents(spark, rows), bucket_bytes=1, key_bits=1).entries
    actual = entries.select(
        "bucket", "key", "link", "group_size", F.input_file_name()
    ).collect()
    chain_lengths = Counter(row.key for row in actual)
    assert len(chain_lengths) == len({(row.bucket, row[-1]) for row in actual}) == 2
    assert to_multiset(row[1:4] for row in actual) == to_multiset(
        (key, link + 1, 2)
        for key, length in chain_lengths.items()
        for link in range(length)
    )


def test_deduplication_keeps_one_complete_row_per_text(spark):
    unique_rows = [
        (1, "a  b"),
        (2, "other"),
        (3, "twice"),
        (4, None),
        (None, "ab"),
        (6, "alone"),
    ]
    rows = [*unique_rows, (0, "ab"), (2, "a b"), (3, "twice"), (5, "")]
    docs, expected = (
        with_conflicting_columns(documents(spark, data), "kept", "row")
        for data in (rows, unique_rows)
    )
    result = drop_exact_duplicates(docs.select(docs.columns[::-1]))
    assert result.columns == docs.columns[::-1]
    assert to_multiset(result.select(docs.columns)) == to_multiset(expected)


def test_only_hot_key_rows_need_index_lookup(spark):
    rows = [
        (doc_id, "common" if doc_id < 50 else f"pair {doc_id // 2}")
        for doc_id in range(56)
    ]
    index = build_index(documents(spark, [*rows, (56, "single")]))
    assert to_multiset(index.hot.select("doc_id")) == to_multiset(
        (doc_id,) for doc_id in range(50)
    )
    members = sorted(sorted(entry.members) for entry in index.entries.collect())
    assert members == [[], [50, 51], [52, 53], [54, 55], [56]]


def test_id_with_hot_and_rare_texts_appears_in_both_groups(spark):
    rows = [
        *((doc_id, "common") for doc_id in range(20)),
        (3, "rare"),
        (30, "ra re"),
        (4, "own"),
    ]
    actual = find_exact_duplicates(documents(spark, rows)).select(
        "doc_id", "keep_id", "group_size"
    )
    hot_group = [(doc_id, 0, 20) for doc_id in range(20)]
    assert to_multiset(actual) == to_multiset(
        [*hot_group, (3, 30, 2), (30, 30, 2), (4, 4, 1)]
    )
