"""Check that streaming results are independent of arrival order, batch boundaries and restarts."""

from __future__ import annotations

from collections import Counter
from random import Random

import pyarrow.parquet as pq
import pytest

from tests.support import SCHEMAS, assert_matches_sql, collect_sorted_tuples
from tillhouse.plain_sql import load_sql
from tillhouse.plans import feed, ingest
from tillhouse.schema import ORDERS
from tillhouse.sources.dataset import Dataset
from tillhouse.streaming import events, intake, queries, revenue, shoppers
from tillhouse.streaming.sink import Sink

NUM_BATCHES = 3


class StreamSimulator:
    """Deliver a dataset's tables in out-of-order batches, injecting crashes between deliveries."""

    def __init__(self, data, folder, crash):
        self.data = data
        self.folder = folder
        self.crash = crash
        self.sink = Sink(data.new_warehouse())

    def stream(self, table):
        (self.folder / table).mkdir(exist_ok=True)
        return self.data.spark.readStream.load(
            str(self.folder / table), "parquet", SCHEMAS[table]
        )

    def run(self, start_query):
        start_query().awaitTermination()
        self._deliver(0)
        with self.crash(after=True):
            start_query().awaitTermination()
        start_query().awaitTermination()
        self._deliver(1)
        with self.crash():
            start_query().awaitTermination()
        self._deliver(2)
        start_query().awaitTermination()

    def expect(self, table, sql_name):
        assert_matches_sql(
            self.sink.warehouse.read(table), self.data.folder, load_sql(sql_name)
        )

    def _deliver(self, batch_index):
        for folder in self.folder.iterdir():
            rows = pq.read_table(f"{self.data.folder}/{folder.name}.parquet")
            shuffled_indices = Random(folder.name).sample(range(len(rows)), len(rows))
            pq.write_table(
                rows.take(shuffled_indices[batch_index::NUM_BATCHES]),
                folder / f"{batch_index}.parquet",
            )


@pytest.fixture
def arrivals(spark, awkward, tmp_path, crash):
    return StreamSimulator(Dataset(spark, awkward), tmp_path, crash)


def test_daily_revenue(arrivals):
    orders = arrivals.stream("shop_orders")
    arrivals.run(lambda: revenue.start_daily_revenue_stream(orders, arrivals.sink))
    arrivals.expect(revenue.DAILY_REVENUE, "analytics/daily_revenue")


def test_product_revenue(arrivals):
    products = arrivals.data.products
    sink = arrivals.sink
    items = arrivals.stream("shop_order_items")
    orders = arrivals.stream("shop_orders")
    arrivals.run(
        lambda: revenue.start_product_revenue_stream(products, items, orders, sink)
    )
    arrivals.expect(revenue.PRODUCT_REVENUE, "analytics/product_revenue")


def test_hourly_funnel(arrivals):
    arrivals.run(
        lambda: events.start_hourly_funnel_stream(
            arrivals.stream("shop_events"), arrivals.sink
        )
    )
    arrivals.expect(events.HOURLY_FUNNEL, "streaming/hourly_funnel")


def test_retention(arrivals):
    users = arrivals.data.users
    stream = arrivals.stream("shop_events")
    arrivals.run(lambda: events.start_retention_stream(users, stream, arrivals.sink))
    arrivals.expect(events.RETENTION, "analytics/day_seven_retention")


def test_open_carts(arrivals):
    arrivals.run(
        lambda: shoppers.start_open_carts_stream(
            arrivals.stream("shop_events"), arrivals.sink
        )
    )
    arrivals.expect(shoppers.OPEN_CARTS, "streaming/open_carts")


def test_sessions(arrivals, awkward):
    arrivals.run(
        lambda: shoppers.start_sessions_stream(
            arrivals.stream("shop_events"), arrivals.sink
        )
    )
    sessions = arrivals.sink.warehouse.read(shoppers.SESSIONS).drop(
        "page_views", "add_to_carts"
    )
    assert_matches_sql(sessions, awkward, load_sql("streaming/sessions"))


def test_small_batch_writes_incrementally_between_compactions(spark, sample, tmp_path):
    data = Dataset(spark, sample)
    root = tmp_path / "warehouse"
    sink = Sink(data.new_warehouse(str(root)), compact_every=3)
    simulator = StreamSimulator(data, tmp_path, None)
    event_stream, items, orders = map(
        simulator.stream, ("shop_events", "shop_order_items", "shop_orders")
    )

    def run_batch(batch_index, **table_slices):
        existing_files = set(root.glob("live_*/**/*.parquet"))
        for table, row_slice in table_slices.items():
            rows = pq.read_table(f"{sample}/shop_{table}.parquet")[row_slice]
            pq.write_table(rows, tmp_path / f"shop_{table}/{batch_index}.parquet")
        for query in [
            shoppers.start_sessions_stream(event_stream, sink),
            shoppers.start_open_carts_stream(event_stream, sink),
            revenue.start_product_revenue_stream(data.products, items, orders, sink),
        ]:
            query.awaitTermination()
        rows_written = Counter()
        for file in set(root.glob("live_*/**/*.parquet")) - existing_files:
            rows_written[file.relative_to(root).parts[0]] += pq.read_metadata(
                file
            ).num_rows
        return rows_written

    initial_counts = run_batch(0, events=slice(-200), order_items=slice(-50))
    assert (
        min(
            initial_counts[f"live_{name}"]
            for name in ("sessions", "open_carts", "waiting_items")
        )
        > 1000
    )
    incremental_counts = run_batch(
        1, events=slice(-200, None), order_items=slice(-50, None), orders=slice(9)
    )
    assert (
        max(incremental_counts.values()) <= 200
        and incremental_counts["live_waiting_items_removed"] > 0
    )
    run_batch(2, orders=slice(9, None))
    assert not sink.warehouse.snapshot().removals(revenue.PRODUCT_REVENUE)
    revenue_df = sink.warehouse.read(revenue.PRODUCT_REVENUE)
    assert_matches_sql(revenue_df, sample, load_sql("analytics/product_revenue"))


def assert_events_deduplicated(events_df, data):
    assert_matches_sql(
        events_df.drop("event_id"), data.folder, load_sql("streaming/distinct_events")
    )
    assert events_df.subtract(data.events.select(events_df.columns)).isEmpty()


def test_event_dedup_across_restarts(arrivals):
    stream = arrivals.stream("shop_events")
    arrivals.run(lambda: events.start_event_dedup_stream(stream, arrivals.sink))
    assert_events_deduplicated(
        arrivals.sink.warehouse.read(events.DISTINCT_EVENTS), arrivals.data
    )


def test_event_dedup_query(spark, dataset):
    assert_events_deduplicated(
        queries.stream_event_dedup(spark, dataset), Dataset(spark, dataset)
    )


def test_event_batch_ingestion(arrivals, awkward):
    batches = arrivals.stream("event_batches")
    arrivals.run(lambda: intake.start_event_batch_stream(batches, arrivals.sink))
    ingested_df = ingest.read_ingested_events(arrivals.sink.warehouse)
    expected_sql = (
        f"SELECT * EXCLUDE (event_id) FROM ({load_sql('plans/ingested_events')})"
    )
    assert_matches_sql(ingested_df.drop("event_id"), awkward, expected_sql)
    expected_count = arrivals.data.events.count() + ingested_df.count()
    ids = collect_sorted_tuples(arrivals.sink.warehouse.read("events"), "event_id")
    assert ids == [(n + 1,) for n in range(expected_count)]


def test_feed_file_ingestion(arrivals, awkward):
    arrivals.run(
        lambda: intake.start_feed_stream(arrivals.stream("feed_files"), arrivals.sink)
    )
    jobs = feed.audit_jobs(arrivals.sink.warehouse.snapshot())
    columns = "file_name, status, raw_lines, records_ok AS records_stored"
    expected_sql = f"SELECT {columns} FROM ({load_sql('plans/feed_jobs')})"
    assert_matches_sql(jobs.drop("job_id"), awkward, expected_sql)
    assert set(collect_sorted_tuples(jobs, "job_id")) == {
        (f"JOB_{n + 1}",) for n in range(jobs.count())
    }


def test_micro_batch_is_retried_on_write_conflict(spark, awkward, warehouse):
    attempts = []

    def write_batch(batch, txn):
        txn.append("orders", batch)
        if not attempts:
            with warehouse.change() as concurrent_txn:
                concurrent_txn.append("orders", batch.limit(1))
        attempts.append(txn)

    data = Dataset(spark, awkward)
    Sink(warehouse).start("orders", data.stream(ORDERS), write_batch).awaitTermination()
    assert len(attempts) == 2
    assert warehouse.read("orders").count() == data.orders.count() + 1
