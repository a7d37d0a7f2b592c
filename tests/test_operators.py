"""Tests for the generic operators, using brute-force references and skewed keys."""

import random
from collections import Counter
from datetime import date, timedelta
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from refillbook.operators import graphs, intervals, joins, ordering
from refillbook.operators.calendar import with_next_business_day
from refillbook.operators.itemsets import find_frequent_itemsets
from refillbook.operators.nested import flatten_struct
from refillbook.operators.similarity import edit_distance_join
from refillbook.session import session_options
from tests.helpers import to_multiset, make_df
from tests.plain_python import components, edit_distance

NO_COALESCE = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def draw():
    return random.Random(7)


def test_running_totals_accumulate_across_slices(spark, draw):
    keys = ["hot", "hot", "a", None]
    values = [None, 1, 5, 9]
    rows = [
        (draw.choice(keys), position, draw.choice(values)) for position in range(300)
    ]
    result = ordering.with_running_totals(
        make_df(spark, rows, "key string, at int, value int"),
        ["key"],
        "at",
        F.floor(F.col("at") / 7),
        total=(F.sum, F.col("value")),
        top=(F.max, F.col("value")),
    )
    expected = []
    for key, position, value in rows:
        window = [v for k, p, v in rows if k == key and p <= position and v is not None]
        expected.append(
            (
                key,
                position,
                value,
                sum(window) if window else None,
                max(window, default=None),
            )
        )
    assert to_multiset(result) == to_multiset(expected)


def test_row_numbers_are_consecutive_across_partitions(spark, draw):
    rows = [
        (draw.choice(["hot"] * 5 + ["a", "z"]), f"{number:x}") for number in range(3000)
    ]
    df = make_df(spark, rows, "key string, text string")
    key_counts = Counter()
    expected = [
        (*row, key_counts.update([row[0]]) or key_counts[row[0]])
        for row in sorted(rows)
    ]
    with session_options(spark, NO_COALESCE):
        assert to_multiset(
            ordering.with_group_row_number(df, ["key"], ["text"], "n")
        ) == to_multiset(expected)
        for position in (1, 11, 2500, 3001):
            actual_df = ordering.row_at(df, ["key", "text"], position)
            assert to_multiset(actual_df) == to_multiset(
                sorted(rows)[position - 1 : position]
            )


@pytest.mark.parametrize("reused", [False, True])
def test_group_row_number_handles_null_keys_duplicates_and_empty_input(spark, reused):
    def add_row_numbers(rows):
        df = make_df(spark, rows, "key string, text string")
        return to_multiset(
            ordering.with_group_row_number(df, ["key"], ["text"], "n", reused=reused)
        )

    expected = [
        (None, "x", None),
        ("a", None, 1),
        ("a", "x", 2),
        ("a", "x", 3),
        ("b", "", 1),
    ]
    with session_options(spark, NO_COALESCE):
        assert add_row_numbers([row[:2] for row in expected]) == to_multiset(expected)
        assert add_row_numbers([]) == to_multiset([])


def test_group_aggregates_use_skew_join_for_hot_key(spark):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000).alias("key")
    df = spark.range(0, 60_000, numPartitions=8).select(
        key, F.sha1(F.bin("id")).alias("text")
    )
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    with session_options(spark, skew_join_conf):
        joined = joins.with_group_aggregates(df, ["key"], size=F.count("*"))
        regrouped = joined.groupBy("key").agg(F.max("size"), F.max("text"))
        assert max(row[1] for row in regrouped.collect()) == 20_040
    assert "skew=true" in regrouped._jdf.queryExecution().executedPlan().toString()


def test_deduplicate_keep_last_preserves_whole_row_including_nulls(spark):
    rows = [("a", 1, "x"), ("a", 2, None), (None, 1, "y")]
    df = make_df(spark, rows, "k string, n int, v string")
    assert to_multiset(joins.deduplicate_keep_last(df, ["k"], ["n"])) == to_multiset(
        [("a", 2, None), (None, 1, "y")]
    )


def test_next_business_day_skips_closures_of_any_length(spark, draw):
    days = [date(2019, 11, 1) + timedelta(offset) for offset in range(700)]
    closed_days = set(days[40:500]) | set(draw.sample(days, 300))
    expected = []
    for day in days:
        business_day = day
        while business_day in closed_days or business_day.weekday() == 6:
            business_day += timedelta(1)
        expected.append((day, business_day))
    holidays = make_df(
        spark, [(day,) for day in (*closed_days, *closed_days, None)], "holidays"
    )
    df = make_df(spark, [(day,) for day in (*days, None)], "day date")
    assert to_multiset(
        with_next_business_day(df, "day", holidays, "open")
    ) == to_multiset([*expected, (None, None)])


def test_interval_overlaps_have_no_duplicates_in_dense_bucket(spark, draw):
    starts = [date(2019, 1, 1) + timedelta(draw.randrange(70)) for _ in range(400)]
    rows = [
        ("hot", n, day, day + timedelta(draw.randrange(40)))
        for n, day in enumerate(starts)
    ]
    df = make_df(spark, rows, "key string, label int, first_day date, last_day date")
    expected = [
        ("hot", a[1], b[1], max(a[2], b[2]), min(a[3], b[3]))
        for a, b in combinations(rows, 2)
        if max(a[2], b[2]) <= min(a[3], b[3])
    ]
    assert to_multiset(
        intervals.find_interval_overlaps(df, ["key"], "label")
    ) == to_multiset(expected)


def test_connected_components_on_chain_star_and_random_graphs(spark, draw):
    edges = [(n, n + 1) for n in range(300)] + [(1000, n) for n in range(1001, 1200)]
    edges += [tuple(draw.sample(range(2000, 2200), 2)) for _ in range(120)]
    components_df = graphs.connected_components(
        make_df(spark, edges * 2, "source int, target int")
    )
    actual = components_df.groupBy("component").agg(F.collect_list("node")).collect()
    assert sorted(sorted(nodes) for _, nodes in actual) == sorted(
        map(sorted, components(edges))
    )


def test_resolve_chain_ends_returns_terminal_node_or_null_for_cycles(spark):
    cyclic_edges = [(100, 100), (101, 102), (102, 103), (103, 101), (104, 101)]
    edges_df = make_df(
        spark, [(n, n + 1) for n in range(37)] + cyclic_edges, "source int, target int"
    )
    expected = [(n, 37, 37 - n) for n in range(37)] + [
        (n, None, None) for n, _ in cyclic_edges
    ]
    assert to_multiset(graphs.resolve_chain_ends(edges_df)) == to_multiset(expected)


def test_frequent_itemsets_handle_baskets_containing_all_items(spark, draw):
    baskets = [draw.sample(range(14), draw.randint(1, 6)) for _ in range(60)] + [
        range(25)
    ] * 2
    support_counts = Counter(
        items
        for basket, size in product(baskets, range(1, 5))
        for items in combinations(sorted(basket), size)
    )
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    actual = find_frequent_itemsets(
        make_df(spark, basket_items, "basket int, item int"), 4, 4
    ).collect()
    assert to_multiset(
        (tuple(sorted(items)), count) for items, count in actual
    ) == to_multiset(
        (items, count) for items, count in support_counts.items() if count >= 4
    )


@pytest.mark.parametrize("max_distance", [0, 2])
def test_edit_distance_join_finds_all_pairs_within_max_distance(spark, max_distance):
    words = [
        "".join(letters) for size in range(8) for letters in product("a𠀋", repeat=size)
    ]
    df = make_df(spark, [(word,) for word in words], "word string")
    actual_df = edit_distance_join(df.toDF("a"), "a", df.toDF("b"), "b", max_distance)
    pairs = [(a, b, edit_distance(a, b)) for a, b in product(words, repeat=2)]
    assert to_multiset(actual_df) == to_multiset(
        pair for pair in pairs if pair[2] <= max_distance
    )


def test_flattens_structs_at_any_depth(spark):
    schema = (
        "id int, item struct<a: struct<`b.c`: struct<d: int>>, tags: array<string>>"
    )
    df = make_df(
        spark, [(1, {"a": {"b.c": {"d": 5}}, "tags": ["x"]}), (2, None)], schema
    )
    flat_df = flatten_struct(df, "item")
    assert flat_df.columns == ["id", "a.b.c.d", "tags"]
    assert to_multiset(flat_df) == to_multiset([(1, 5, '["x"]'), (2, None, None)])
