"""Tests that source mixing meets its targets and preserves each document's expected copy count."""

import random
import re
from collections import Counter, defaultdict
from itertools import cycle

import pytest

from refillbook.llm.mixing import apply_mix, pivotal_sample, plan_mix, with_targets
from refillbook.llm.queries import source_mix
from refillbook.sources.scratch import stage
from tests.helpers import to_multiset, make_df, fetch_sql_rows
from tests.llm.corpus import documents, with_conflicting_columns, words_of


def test_excess_from_capped_sources_is_redistributed(spark):
    rows = [(10, 5.0), (90, 2.0), (0, 1.0), (400, 1.0), (400, 3.0), (100, 0.0)]
    sources_df = make_df(spark, rows, "source_size long, weight double")
    targets = [row.target for row in with_targets(sources_df, 1.0, 3).collect()]
    assert targets == pytest.approx([30, 270, 0, 175, 525, 0])
    capped_targets = [row.target for row in with_targets(sources_df, 5.0, 3).collect()]
    assert capped_targets == [30, 270, 0, 1200, 1200, 0]


def test_pivotal_sampling_preserves_inclusion_probabilities_and_totals(spark):
    fractions = [0.1, 0.2, 0.3, 0.5, 0.5, 0.7, 0.8, 0.9] * 4
    sizes = [1] * 8 + [2] * 8 + [3] * 8 + [4] * 8
    rows = [
        (source, 100 * source + n, size, fraction, len(sizes))
        for source in range(1000)
        for n, (size, fraction) in enumerate(zip(sizes, fractions))
    ]
    schema = "source_no long, doc_id long, size long, fraction double, source_rows long"

    sampled_rows = pivotal_sample(
        make_df(spark, rows, schema), seed=1, fan_in=4
    ).collect()

    sample_counts = Counter(row.doc_id % 100 for row in sampled_rows)
    totals = Counter()
    for row in sampled_rows:
        totals[row.source_no] += sizes[row.doc_id % 100]
    assert [sample_counts[n] / 1000 for n in range(len(sizes))] == pytest.approx(
        fractions, abs=0.06
    )
    assert all(abs(totals[source] - 40) <= 2 for source in range(1000))


def test_sources_meet_targets_regardless_of_partitioning(spark, written_plans):
    rng = random.Random(1)
    sources = ["a"] * 600 + ["B", "ｱ", "𠀋", None] * 100
    rows = [
        (n, "w " * rng.randint(0, 40), None, source) for n, source in enumerate(sources)
    ]
    docs_df = stage(
        with_conflicting_columns(documents(spark, rows), "size", "target", "copies")
    )
    written_plans.clear()

    plan_rows = stage(plan_mix(docs_df, (5, 2, 1), share=0.5, fan_in=16)).collect()

    assert not re.search("Python|Pandas|Arrow|RDD", "".join(written_plans))
    assert to_multiset(row[:2] for row in plan_rows) == to_multiset(
        (row[0], len(words_of(row[1]))) for row in rows
    )
    budget = sum(row.size for row in plan_rows) / 2
    for source, weight in {"B": 5, "a": 2, "ｱ": 1, "𠀋": 5, None: 2}.items():
        source_rows = [row for row in plan_rows if row.source == source]
        size, target = sum(row.size for row in source_rows), budget * weight / 15
        assert all(
            (row.source_size, row.target) == (size, pytest.approx(target))
            for row in source_rows
        )
        assert all(abs(row.copies - target / size) < 1 for row in source_rows)
        assert abs(sum(row.taken for row in source_rows) - target) <= 20
    assert to_multiset(
        plan_mix(docs_df.repartition(5), (5, 2, 1), share=0.5, fan_in=16)
    ) == to_multiset(plan_rows)


def test_edge_case_rows_are_replicated_as_planned(spark):
    rows = [
        (1, "w\x0bw\u00a0w " * 100_000, None, "long"),
        (2, None, None, "blank"),
        *[(3, "a b", None, None)] * 2,
        (None, "a", None, None),
        (4, "", None, None),
        (5, "a b c", None, "unnamed"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "copies", "row", "source_hash"
    )

    plan_df = plan_mix(docs_df, {"long": 1, "blank": 1, None: 1})

    tripled_rows = [(3, 2, 3), (3, 2, 3), (None, 1, 3), (4, 0, 3)]
    expected = [(1, 200_000, 1), (2, 0, 0), *tripled_rows, (5, 3, 0)]
    assert to_multiset(plan_df.select("doc_id", "size", "copies")) == to_multiset(
        expected
    )
    mixed_df = apply_mix(docs_df, plan_df)
    assert mixed_df.columns == docs_df.columns
    assert to_multiset(mixed_df.select("doc_id")) == {
        (1,): 1,
        (3,): 6,
        (None,): 3,
        (4,): 3,
    }


def test_targets_with_skewed_source_match_reference_allocation(
    spark, medium_dir, tmp_path
):
    columns = "doc_id, text, lang, if(doc_id % 3 = 0, 'hot', source)"
    doc_rows = fetch_sql_rows(medium_dir, f"SELECT {columns} FROM documents")
    sizes_by_source = defaultdict(dict)
    documents(spark, doc_rows).write.parquet(f"{tmp_path}/documents.parquet")
    for doc_id, text, _, source in doc_rows:
        sizes_by_source[source][doc_id] = len(words_of(text))
    totals = {
        source: sum(doc_sizes.values()) for source, doc_sizes in sizes_by_source.items()
    }
    weights = dict(zip(sorted(sizes_by_source), cycle([5, 2, 1])))
    capped_targets = {}
    while True:
        budget_per_weight = (sum(totals.values()) - sum(capped_targets.values())) / sum(
            weights.values()
        )
        over_cap = [
            source
            for source, weight in weights.items()
            if budget_per_weight * weight > 3 * totals[source]
        ]
        if not over_cap:
            break
        capped_targets[over_cap[0]] = 3 * totals[over_cap[0]]
        del weights[over_cap[0]]

    rows_by_id = {row.doc_id: row for row in source_mix(spark, str(tmp_path)).collect()}

    assert len(rows_by_id) == sum(map(len, sizes_by_source.values())) and capped_targets
    for source, doc_sizes in sizes_by_source.items():
        target = (
            capped_targets[source]
            if source in capped_targets
            else budget_per_weight * weights[source]
        )
        for doc_id, size in doc_sizes.items():
            assert rows_by_id[doc_id][1:4] == (
                size,
                totals[source],
                pytest.approx(target),
            )
            assert (
                abs(rows_by_id[doc_id].taken - size * target / totals[source]) <= size
            )
        sampled_size = sum(rows_by_id[doc_id].taken for doc_id in doc_sizes)
        assert abs(sampled_size - target) <= max(doc_sizes.values()) / 2
