"""Test table maintenance: compaction, partition pruning and incremental sketch refresh."""

from __future__ import annotations

from datetime import date

import pytest
from tests.support import assert_matches_sql, create_df, collect_sorted_tuples
from tillhouse.analytics.estimates import active_user_estimates
from tillhouse.analytics.revenue import daily_revenue
from tillhouse.plain_sql import load_sql
from tillhouse.plans import event_log
from tillhouse.plans.orders import delete_orders, upsert_orders
from tillhouse.schema import EVENTS, ORDERS
from tillhouse.sources.dataset import Dataset

CORRECTIONS = [
    (1, "3", "2", "2024-03-11T08:00:00", "paid", "99"),
    (2, "3.0", "2", "2024-03-11T08:00:00", "shipped", "20"),
    (3, "3", "77", "2024-03-11T08:00:00", "paid", "20"),
    (4, "9", "1", "2020-01-01", "paid", "1.005"),
    (5, "1", "1", "2024-03-02 10:00", "paid", "3e1"),
]


def test_compaction_preserves_all_rows_after_crash(spark, awkward, crash):
    data = Dataset(spark, awkward)
    warehouse = data.new_warehouse()
    with crash():
        event_log.compact_events(warehouse)
    event_log.compact_events(warehouse)
    assert collect_sorted_tuples(warehouse.read("events")) == collect_sorted_tuples(
        data.events
    )
    summary_df = event_log.summarize_monthly_partitions(warehouse)
    assert_matches_sql(
        summary_df.drop("file_count"), awkward, load_sql("plans/event_months")
    )
    partition_dirs = {
        file.split("/")[-2] for file in warehouse.read("events").inputFiles()
    }
    assert partition_dirs == {
        f"event_month={month}"
        for (month,) in collect_sorted_tuples(summary_df, "event_month")
    }


def test_date_range_prunes_partitions_and_includes_later_appends(spark, shop, tmp_path):
    event_log.compact_events(shop)
    with shop.change() as txn:
        late_events = create_df(
            spark, EVENTS.schema, [(8, 2, "purchase", 1, "2024-04-30T23")]
        )
        txn.append("events", late_events)
    (march_file,) = tmp_path.glob("**/event_month=2024-03-01/*.parquet")
    march_file.write_bytes(b"made up damage that fails any read")
    april_events = event_log.read_events_between(shop, "2024-04-08", "2024-04-30")
    assert collect_sorted_tuples(april_events, "event_id") == [(7,), (8,)]


def test_incremental_compaction_skips_compacted_files(spark, shop):
    def get_input_files():
        return {
            file
            for (file,) in collect_sorted_tuples(
                shop.read("events").selectExpr("input_file_name()")
            )
        }

    event_log.compact_events(shop)
    compacted_files = get_input_files()
    for event_id in (8, 9):
        with shop.change() as txn:
            late_events = create_df(
                spark, EVENTS.schema, [(event_id, 2, "purchase", 1, "2024-03-30")]
            )
            txn.append("events", late_events)
    for _ in range(2):
        event_log.compact_events(shop, only_new=True)
        (new_file,) = get_input_files() ^ compacted_files
        assert (
            "/event_month=2024-03-01/" in new_file and shop.read("events").count() == 5
        )


def test_user_sketches_refresh_incrementally(spark, shop):
    event_log.write_user_sketches(shop)
    with shop.change() as txn:
        txn.append(
            "events",
            create_df(spark, EVENTS.schema, [(8, 2, "page_view", 1, "2024-04-08")]),
        )
    event_log.write_user_sketches(shop, since="2024-04-01")
    estimates = active_user_estimates(shop.read(event_log.USER_SKETCHES))
    assert ("page_view", "all", 3, 2) in collect_sorted_tuples(estimates)
