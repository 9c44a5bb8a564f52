"""The five data quality checks that must pass before an export."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.cells import is_negative, parse_id
from tillhouse.operators.frames import union_all
from tillhouse.operators.integrity import get_delivered_keys
from tillhouse.operators.skew import skew_join
from tillhouse.schema import (
    EVENT_TYPES,
    EVENTS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    USERS,
    Table,
)


class QualityError(RuntimeError):
    """Raised when at least one quality check fails."""


def find_orphan_items(order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the order items with no matching order."""
    orphans = skew_join(
        order_items, orders.select("order_id"), ["order_id"], "left_anti"
    )
    return orphans.select(order_items.columns)


def find_orphan_lines(item_lines: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Return the item lines whose order id is missing, unparseable or not in `order_lines`."""
    items = item_lines.select(
        F.struct("*").alias("line"), parse_id("order_id").alias("order_id")
    )
    return find_orphan_items(items, get_delivered_keys(order_lines, ORDERS)).select(
        "line.*"
    )


def check_stored_tables(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Return `check_name`, `observed` and `passed` for each quality check on typed tables."""
    return _build_report(
        tables,
        negative_orders=tables[ORDERS].filter("total_amount < 0"),
        item_orders=tables[ORDER_ITEMS],
        order_ids=tables[ORDERS],
    )


def check_delivery(delivery: Mapping[Table, DataFrame]) -> DataFrame:
    """Return the quality report for all raw lines of a delivery, including invalid ones."""
    return _build_report(
        {**delivery, EVENTS: delivery[EVENTS].filter("event_type != ''")},
        negative_orders=delivery[ORDERS].filter(is_negative("total_amount")),
        item_orders=delivery[ORDER_ITEMS].select(
            parse_id("order_id").alias("order_id")
        ),
        order_ids=get_delivered_keys(delivery[ORDERS], ORDERS),
    )


def _build_report(
    tables: Mapping[Table, DataFrame],
    negative_orders: DataFrame,
    item_orders: DataFrame,
    order_ids: DataFrame,
) -> DataFrame:
    invalid_events = tables[EVENTS].filter(~F.col("event_type").isin(*EVENT_TYPES))
    orphan_counts = find_orphan_items(
        item_orders.groupBy("order_id").count(), order_ids
    )
    checks = [
        ("users_populated", tables[USERS], "count(*)", "> 0"),
        ("products_populated", tables[PRODUCTS], "count(*)", "> 0"),
        ("negative_amounts", negative_orders, "count(*)", "= 0"),
        ("invalid_event_types", invalid_events, "count(*)", "= 0"),
        ("orphan_order_items", orphan_counts, "coalesce(sum(count), 0)", "= 0"),
    ]
    return union_all(
        df.selectExpr(
            f"'{name}' AS check_name",
            f"{count_sql} AS observed",
            f"{count_sql} {expectation} AS passed",
        )
        for name, df, count_sql, expectation in checks
    )


def enforce_checks(report: DataFrame) -> None:
    """Evaluate all checks in the report and raise a single `QualityError` listing any failures."""
    failures = sorted(
        (row.check_name, row.observed) for row in report.collect() if not row.passed
    )
    if failures:
        details = ", ".join(
            f"{name} (observed {observed})" for name, observed in failures
        )
        raise QualityError(f"quality checks failed: {details}")
