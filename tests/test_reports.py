"""Test what the SQL comparisons omit: sorting, arguments, JSON output and approximation error."""

from __future__ import annotations

import json
import re
from bisect import bisect_left, bisect_right
from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support import collect_dicts, create_df, run_sql, collect_sorted_tuples
from tillhouse.analytics import queries
from tillhouse.analytics.estimates import heavy_hitters
from tillhouse.analytics.products import top_products_recent
from tillhouse.analytics.revenue import daily_revenue_between
from tillhouse.plain_sql import load_sql
from tillhouse.plans.queries import approx_active_users, user_orders_json
from tillhouse.schema import ORDER_ITEMS, ORDERS, PRODUCTS


@pytest.mark.parametrize(
    "query, column, descending",
    [
        (queries.daily_revenue, "order_day", True),
        (queries.daily_revenue_range, "order_day", False),
        (queries.product_revenue, "total_revenue", True),
        (queries.top_products, "total_revenue", True),
        (queries.retention_d7, "signup_day", False),
    ],
)
def test_report_sort_order(spark, sample, like_a_cluster, query, column, descending):
    values = [row[column] for row in collect_dicts(query(spark, sample))]
    assert values == sorted(values, reverse=descending)


def test_date_range_includes_entire_end_date(shop):
    orders = shop.read("orders")
    day = date(2024, 3, 2)
    assert collect_sorted_tuples(daily_revenue_between(orders, day, "2024-03-02")) == [
        (day, 35, 2)
    ]
    assert daily_revenue_between(orders, "2024-12-31", "2024-01-01").isEmpty()


@pytest.mark.parametrize(
    "day", [None, "", "2024-3-2", "20240302", "2024-02-30", datetime.min]
)
def test_rejects_invalid_date(shop, day):
    with pytest.raises(ValueError):
        daily_revenue_between(shop.read("orders"), "2024-01-01", day)


@pytest.mark.parametrize("limit", [0, -1, 1.5, "5", None])
def test_rejects_invalid_limit(spark, empty, limit):
    with pytest.raises(ValueError, match="limit"):
        queries.top_products(spark, empty, limit)


def test_recent_window_ends_at_latest_order_of_any_status(spark):
    orders = [
        (1, 1, "2024-03-14T12:00:00", "cancelled", "1"),
        (2, 1, "2024-03-07T12:00:00", "paid", "1"),
        (3, 1, "2024-03-07T11:59:59.999999", "paid", "1"),
    ]
    result_df = top_products_recent(
        create_df(
            spark, PRODUCTS.schema, [(product_id, "Pan") for product_id in (1, 2, 3)]
        ),
        create_df(spark, ORDER_ITEMS.schema, [(n, n, n, 2, "4") for n in (1, 2, 3)]),
        create_df(spark, ORDERS.schema, orders),
    )
    assert collect_sorted_tuples(result_df) == [(2, "Pan", 2, 8)]


def sort_newest_first(orders):
    return sorted(
        orders, key=lambda order: (order["order_date"], order["order_id"]), reverse=True
    )


def test_user_orders_filters_by_user_id(spark, awkward):
    expected = run_sql(
        awkward, f"FROM ({load_sql('analytics/user_orders')}) WHERE user_id = 1"
    )
    assert collect_dicts(
        queries.user_orders(spark, awkward, user_id=1)
    ) == sort_newest_first(expected)
    assert queries.user_orders(spark, awkward, user_id=404).isEmpty()


def test_json_documents_match_order_history(spark, dataset):
    histories = {user["user_id"]: [] for user in run_sql(dataset, "FROM shop_users")}
    for order in sort_newest_first(run_sql(dataset, load_sql("analytics/user_orders"))):
        histories.get(order.pop("user_id"), []).append(order)
    exported = collect_dicts(user_orders_json(spark, dataset))
    assert sorted(row["user_id"] for row in exported) == sorted(histories)
    for row in exported:
        document = json.loads(row["document"], parse_float=Decimal)
        for order in document["orders"]:
            order["order_date"] = datetime.strptime(
                order["order_date"], "%Y-%m-%dT%H:%M:%S.%f"
            )
        orders = histories[row["user_id"]]
        message = {} if orders else {"message": "No orders found for this user"}
        assert document == {"orders": orders, **message}
        assert row["order_count"] == len(orders)
        assert row["item_count"] == sum(len(order["items"]) for order in orders)


def test_each_request_returns_document_or_validation_error(spark, dataset):
    documents = {
        row["user_id"]: row["document"]
        for row in collect_dicts(user_orders_json(spark, dataset))
    }
    results = {
        row["line_no"]: row
        for row in collect_dicts(queries.order_history_requests(spark, dataset))
    }
    for request in run_sql(dataset, "FROM raw_orders"):
        result = results.pop(request["line_no"])
        raw_user_id = request["user_id"]
        response = json.loads(result["response"])
        if not re.fullmatch(" *[+-]?[0-9]+ *", raw_user_id or ""):
            reason = (
                "user_id must be an integer"
                if raw_user_id
                else "user_id parameter is required"
            )
            assert (result["status_code"], response) == (400, {"error": reason})
            assert result["order_ids"] is None and result["item_count"] is None
            continue
        assert result["status_code"] == 200 and ("message" in response) != bool(
            response["orders"]
        )
        assert int(raw_user_id) not in documents or response == json.loads(
            documents[int(raw_user_id)]
        )
        assert result["order_ids"] == [
            order["order_id"] for order in response["orders"]
        ]
        assert result["item_count"] == sum(
            len(order["items"]) for order in response["orders"]
        )
    assert not results


def test_active_user_estimates(spark, dataset):
    exact_counts = run_sql(
        dataset,
        """SELECT event_type, period, count(*) AS events, count(DISTINCT user_id) AS users
        FROM (
            SELECT *, unnest([left(time, 10), left(time, 7), 'all']) AS period
            FROM (SELECT *, event_timestamp::varchar AS time FROM shop_events)
        ) GROUP BY ALL ORDER BY ALL""",
    )
    for row, expected in zip(
        collect_sorted_tuples(approx_active_users(spark, dataset)),
        exact_counts,
        strict=True,
    ):
        assert row[:3] == tuple(expected.values())[:3]
        assert row[3] == pytest.approx(expected["users"], rel=0.03, abs=1)


def test_order_value_quantiles(spark, dataset):
    periods = run_sql(
        dataset,
        """SELECT period, list(total_amount ORDER BY total_amount) AS amounts
        FROM (SELECT *, unnest([strftime(order_date, '%Y-%m'), 'all']) AS period FROM shop_orders)
        WHERE status = 'paid' GROUP BY ALL""",
    )
    amounts = {row["period"]: row["amounts"] for row in periods}
    estimates = collect_sorted_tuples(
        queries.approx_order_value_quantiles(spark, dataset)
    )
    expected_keys = [
        (period, percentile)
        for period in sorted(amounts)
        for percentile in (25, 50, 75, 90, 99)
    ]
    assert [row[:2] for row in estimates] == expected_keys
    for period, percentile, count, amount in estimates:
        min_rank = bisect_left(amounts[period], amount) + 1
        max_rank = bisect_right(amounts[period], amount)
        tolerance = count / 1000 + 1
        assert count == len(amounts[period]) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    total = 400_000
    events = spark.range(total, numPartitions=5).selectExpr(
        "CASE WHEN id % 1000 < 5 THEN -1 WHEN id % 1001 < 4 THEN -2 ELSE id END AS user_id",
        "CASE id % 4 WHEN 0 THEN -3 WHEN 1 THEN id END AS product_id",
    )
    assert collect_sorted_tuples(heavy_hitters(events)) == [
        ("product", -3, pytest.approx(total / 4, abs=total / 2000), total / 2),
        ("user", -1, pytest.approx(total / 200, abs=total / 1000), total),
    ]
    assert heavy_hitters(events.filter("id < 0")).isEmpty()


def test_category_overlap(spark, dataset):
    audiences = run_sql(
        dataset,
        """SELECT category, list(DISTINCT user_id) AS users
        FROM shop_events JOIN shop_products USING (product_id)
        WHERE category IS NOT NULL GROUP BY ALL""",
    )
    users = {row["category"]: set(row["users"]) for row in audiences}
    overlaps = collect_sorted_tuples(queries.approx_category_overlap(spark, dataset))
    assert [row[:2] for row in overlaps] == sorted(
        (a, b) for a in users for b in users if a < b
    )
    for a, b, union_size, intersection_size in overlaps:
        tolerance = 0.03 * len(users[a] | users[b]) + 1
        assert union_size == pytest.approx(len(users[a] | users[b]), abs=tolerance)
        assert intersection_size == pytest.approx(
            len(users[a] & users[b]), abs=tolerance
        )
