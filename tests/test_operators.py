"""Compare distributed operators with brute-force results on data spanning many partitions."""

from __future__ import annotations

from collections import Counter
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    collect_dicts,
    create_df,
    collect_sorted_tuples,
    capture_job_metrics,
)
from tillhouse.operators.graph import connected_components, page_rank
from tillhouse.operators.ordering import (
    as_of_join,
    max_before,
    min_after,
    with_row_numbers,
    with_running_aggregates,
    sum_before,
)
from tillhouse.operators.pairs import SMALL_BASKET_SIZE, find_frequent_pairs
from tillhouse.operators.skew import skew_join

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def test_rows_are_numbered_without_gaps(spark):
    values = Random(1).sample(range(10_000), 500)
    df = create_df(spark, "value bigint", [(value,) for value in values])
    numbered_df = with_row_numbers(df, [F.desc("value")], "place", first=41)
    assert collect_sorted_tuples(numbered_df, "place", "value") == list(
        enumerate(sorted(values, reverse=True), 41)
    )


def test_running_aggregates_handle_hot_key_across_range_partitions(spark):
    rng = Random(2)
    rows = [
        (
            rng.choice([5, 5, rng.randrange(10)]),
            position,
            position if rng.random() < 0.02 else None,
        )
        for position in range(600)
    ]
    aggregates = {
        "count": sum_before("1"),
        "last": max_before("mark"),
        "next": min_after("mark"),
    }
    result_df = with_running_aggregates(
        create_df(spark, "key int, at int, mark int", rows), ["key"], ["at"], aggregates
    )
    assert result_df.count() == len(rows)
    for row in collect_dicts(result_df):
        group = [(position, mark) for key, position, mark in rows if key == row["key"]]
        marks = [mark for _, mark in group if mark is not None]
        assert row["count"] == sum(position < row["at"] for position, _ in group)
        assert row["last"] == max(
            (mark for mark in marks if mark < row["at"]), default=None
        )
        assert row["next"] == min(
            (mark for mark in marks if mark > row["at"]), default=None
        )


def test_as_of_join_handles_many_tied_timestamps(spark):
    tied_rows = [(probe, 1, 10) for probe in range(300)]
    left = create_df(
        spark,
        "probe int, key int, time int",
        [*tied_rows, (300, None, 10), (301, 2, 10)],
    )
    right = [
        (1, 9, 9),
        (1, 10, 1),
        (1, 10, 2),
        (1, 11, 4),
        (1, 11, 3),
        (None, 10, 7),
        (2, 12, 8),
    ]
    right = create_df(spark, "key int, time int, id int", right)
    joined = as_of_join(left, right, ["key"], "time", look_ahead=True)
    expected = [
        *((probe, 2, 3) for probe in range(300)),
        (300, None, None),
        (301, None, 8),
    ]
    matches = joined.selectExpr("probe", "before.id AS before", "after.id AS after")
    assert collect_sorted_tuples(matches) == expected


def test_connected_components_on_path_and_star_graphs(spark):
    path_edges = [(node, node + 1) for node in range(200)]
    star_edges = [(leaf, 1000) for leaf in range(1001, 1200)]
    edges = create_df(
        spark,
        "source bigint, target bigint",
        [*path_edges, *star_edges, (3, 2), (5000, 5000)],
    )
    components = (
        connected_components(edges)
        .groupBy("component")
        .agg(F.min("node"), F.count("*"))
    )
    assert collect_sorted_tuples(components.drop("component")) == [
        (0, 201),
        (1000, 200),
    ]


@pytest.mark.parametrize("min_baskets", [2, 3])
def test_frequent_pairs_match_brute_force_counts(spark, min_baskets):
    rng = Random(3)
    baskets = [rng.sample(range(40), size) for size in [40, 25, 25, *[1, 2, 3, 6] * 12]]
    rows = [
        (order, product) for order, basket in enumerate(baskets) for product in basket
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    result_df = find_frequent_pairs(
        create_df(spark, "order_id bigint, product_id bigint", rows), min_baskets, 4
    )
    assert collect_sorted_tuples(
        result_df, "product_a", "product_b", "pair_orders"
    ) == sorted(
        (*pair, count) for pair, count in pair_counts.items() if count >= min_baskets
    )


def test_large_basket_is_counted_without_enumerating_all_pairs(spark):
    large_basket = spark.range(200_000).selectExpr("0L AS order_id", "id AS product_id")
    small_baskets = create_df(
        spark, "order_id bigint, product_id bigint", [(1, 7), (1, 9), (2, 7), (2, -1)]
    )
    assert collect_sorted_tuples(
        find_frequent_pairs(large_basket.union(small_baskets), 2)
    ) == [(7, 9, 2, 3, 2)]


def test_pairing_small_baskets_has_bounded_shuffle_volume(spark):
    baskets = spark.range(30_000).selectExpr(
        "id DIV 3 AS order_id", "id % 30 AS product_id"
    )
    with capture_job_metrics(spark) as metrics:
        pairs = collect_sorted_tuples(
            find_frequent_pairs(baskets, 2), "pair_orders", "orders_a", "orders_b"
        )
    assert pairs == [(1000, 1000, 1000)] * 30
    assert 0 < metrics["rows_shuffled"] < 4.5 * 30_000


@pytest.mark.parametrize("min_baskets", [2, 3])
def test_pair_counts_combine_small_and_large_baskets_and_ignore_nulls(
    spark, min_baskets
):
    rng = Random(4)
    sizes = [
        SMALL_BASKET_SIZE,
        SMALL_BASKET_SIZE + 1,
        SMALL_BASKET_SIZE + 1,
        30,
        *[2, 9] * 8,
    ]
    baskets = [rng.sample(range(60), size) for size in sizes]
    rows = [
        (order, product)
        for order, basket in enumerate(baskets)
        for product in [*basket, None]
    ]
    rows += [(None, product) for product in range(5)]
    item_counts = Counter(product for basket in baskets for product in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    result_df = find_frequent_pairs(
        create_df(spark, "order_id bigint, product_id bigint", rows), min_baskets
    )
    assert collect_sorted_tuples(result_df) == sorted(
        (a, b, count, item_counts[a], item_counts[b])
        for (a, b), count in pair_counts.items()
        if count >= min_baskets
    )


def test_skew_join_matches_int_and_bigint_keys(spark):
    int_df = create_df(spark, "id int", [(7,), (None,)])
    bigint_df = create_df(spark, "id bigint", [(7,), (2**40,), (None,)])
    assert (
        collect_sorted_tuples(skew_join(int_df, bigint_df, ["id"]))
        == collect_sorted_tuples(skew_join(bigint_df, int_df, ["id"]))
        == [(7,)]
    )


def test_page_rank_is_independent_of_hub_chunk_size(spark):
    star_edges = [(0, node, node) for node in range(1, 30)] + [
        (node, 0, 1) for node in range(1, 20)
    ]
    edges = create_df(spark, "source bigint, target bigint, weight bigint", star_edges)
    unchunked, chunked = (
        collect_dicts(page_rank(edges, 3, 0.85, size)) for size in (100, 4)
    )
    assert_same_rows(chunked, unchunked)
    assert sum(node["score"] for node in unchunked) == pytest.approx(1)
