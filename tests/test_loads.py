"""Tests for the validated load, full reload and daily refresh, from CSV files to warehouse tables."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path

import pytest

from tests.shop import CSV_CONTENTS, write_delivery
from tests.support import collect_sorted_tuples, capture_job_metrics, write_dataset
from tillhouse.analytics.products import product_revenue
from tillhouse.analytics.revenue import daily_revenue
from tillhouse.operators.validation import ERRORS_COLUMN
from tillhouse.plans.event_log import compact_events
from tillhouse.plans.exports import read_daily_revenue
from tillhouse.plans.orders import delete_orders
from tillhouse.plans.refresh import daily_refresh
from tillhouse.plans.reload import reload_delivery, reload_folder
from tillhouse.schema import EVENTS, ORDER_ITEMS, ORDERS, PRODUCTS, TABLES, USERS
from tillhouse.sources.dataset import Dataset

# Synthetic rows: a user with an invalid email, their order, its order item and a malformed event.
BAD_LINES = {
    "users": "3,nobody,Cy,2024-03-01\n",
    "orders": "5,3,2024-03-05,paid,1\n",
    "order_items": "5,5,1,0.4,1\n",
    "events": "8,1,purchase,1,2024-03-05,surplus\n",
}

# Synthetic events with null, unparseable, duplicate and unknown IDs, some equal across columns.
EDGE_CASE_EVENTS = [
    (line_number, event_id, user_id, "page_view", product_id, "2024-03-02")
    for line_number, event_id, user_id, product_id in [
        (1, "1", "1", None),
        (2, "01", "1", "1"),
        (3, None, "1", None),
        (4, None, None, "x"),
        (5, "9", "1", "1"),
        (6, "1", "9", "9"),
        (7, "7", "1", "9"),
    ]
]


def get_row_counts(warehouse):
    return [df.count() for df in warehouse.snapshot().shop_tables().values()]


def create_event_delivery(spark, folder, events):
    """Create a dataset with the given raw events, one synthetic user and one product."""
    user = (1, "1", "ann@x.example", "Ann", "2024-03-01")
    product = (1, "1", "Pan", None, "2")
    tables = {"raw_users": [user], "raw_products": [product], "raw_events": events}
    return Dataset(spark, write_dataset(folder, **tables))


def page_views(count):
    return [
        (line_number, str(line_number), "1", "page_view", "1", "2024-03-02")
        for line_number in range(1, count + 1)
    ]


def test_valid_reload_scans_input_once_to_write_and_once_to_audit(
    spark, warehouse, tmp_path
):
    dataset = create_event_delivery(spark, tmp_path / "data", page_views(2000))
    with capture_job_metrics(spark) as metrics:
        events_result = reload_delivery(dataset.delivery(), warehouse)[-1]
    assert (events_result.status, events_result.rows_read, events_result.rows_bad) == (
        "loaded",
        2000,
        0,
    )
    assert 2000 <= metrics["rows_read"] < 2.1 * 2000
    assert metrics["rows_shuffled"] < 1.1 * 2000


def test_reload_fails_on_single_unique_or_foreign_key_violation(warehouse, tmp_path):
    # Synthetic rows with valid field values: a duplicate email, a duplicate ID, and three foreign
    # keys that only match IDs in tables other than the referenced one.
    violations = {
        "users": "5,bo@x.example,Cy,2024-03-01\n",
        "products": "1,2,Pot,\n",
        "orders": "5,4,2024-03-05,paid,1\n",
        "order_items": "5,1,4,1,1\n",
        "events": "8,7,purchase,1,2024-03-05\n",
    }
    results = reload_folder(write_delivery(tmp_path / "in", **violations), warehouse)
    assert [(result.status, result.rows_bad) for result in results] == [
        ("failed", 1)
    ] * 5


def test_daily_refresh_exports_single_file_after_crash(
    spark, warehouse, tmp_path, crash
):
    input_dir = write_delivery(tmp_path / "in")
    export_dir = str(tmp_path / "exports")
    with crash(after=True):
        daily_refresh(input_dir, warehouse, export_dir)
    export = daily_refresh(input_dir, warehouse, export_dir).export
    assert (export.row_count, export.total_revenue) == (2, 55)
    (csv_file,) = Path(export.path.removeprefix("file:")).glob("*.csv")
    assert csv_file.read_text().splitlines() == [
        "order_day,daily_revenue,total_orders",
        "2024-03-02,35.00,2",
        "2024-03-11,20.00,1",
    ]
    assert collect_sorted_tuples(read_daily_revenue(spark, export_dir))[1] == (
        date(2024, 3, 11),
        20,
        1,
        2,
    )
    assert collect_sorted_tuples(
        warehouse.read("users"), "full_name", "signup_date"
    ) == [
        (" Bo ", datetime(2024, 3, 10, 2, 30, 0, 1)),
        ('Lee, "Ann"\nthe elder', datetime(2024, 3, 1, 9)),
    ]


def test_failed_constraint_or_quality_check_blocks_export(warehouse, tmp_path):
    export_dir = tmp_path / "exports"
    invalid_input_dir = write_delivery(
        tmp_path / "broken", orders="5,1,2024-03-05,paid,-1\n"
    )
    assert (
        "orders (1)"
        in daily_refresh(invalid_input_dir, warehouse, str(export_dir)).failure
    )
    for table in TABLES:
        (tmp_path / f"{table.name}.csv").write_text(",".join(table.columns))
    assert (
        "users_populated"
        in daily_refresh(str(tmp_path), warehouse, str(export_dir)).failure
    )
    assert not export_dir.exists()
