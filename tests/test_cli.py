"""End-to-end CLI tests, from an empty warehouse to reports. Requests and payments are synthetic."""

from __future__ import annotations

import json
from inspect import signature

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tests.shop import make_payment_record, write_delivery
from tests.support import create_arrow_table, collect_sorted_tuples
from tillhouse import catalog, cli
from tillhouse.schema import ORDERS, TABLES


@pytest.fixture
def run(spark, warehouse, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)

    def run_command(*args, exit_code=0):
        assert cli.main(["--warehouse", warehouse.root, *map(str, args)]) == exit_code
        return "".join(capsys.readouterr())

    return run_command


def test_load_check_and_report(run, tmp_path):
    run("init")
    assert "users_populated" in run("check", exit_code=1)
    folder = write_delivery(tmp_path / "in")
    assert '"rows_inserted": 4' in run("load", folder, "--quarantine", tmp_path)
    run("init")
    run("check")
    assert "order_item_id" in run("inspect", "keys", folder)
    rerun_output = run(
        "load", folder, "--quarantine", tmp_path, "--strict", exit_code=1
    )
    assert "nothing was stored" in rerun_output
    assert "Trowel" not in run("report", "top_products", "limit=1")
    assert "Trowel" in run("report", "order_history", "user_id= 001")
    assert "must be an integer" in run("report", "order_history", "user_id=1.0")
    assert "No orders found" in run("report", "user_orders_json", "user_id=9")
    assert "accepted" in run("inspect", "headers", folder)
    assert "Trowel" in run("sql", "SELECT * FROM v_top_products")

    run(
        "report",
        "daily_revenue_range",
        "start=2024-03-03",
        "end=2024-12-31",
        "--export",
        tmp_path,
    )
    exported_json = "".join(
        file.read_text() for file in tmp_path.glob("run-000001/*.json")
    )
    assert json.loads(exported_json) == {
        "order_day": "2024-03-11",
        "daily_revenue": 20,
        "total_orders": 1,
    }


def test_invalid_options_print_error_messages(run):
    assert "missing options ['end', 'start']" in run(
        "report", "daily_revenue_range", exit_code=1
    )
    assert "unknown options ['days']" in run(
        "report", "top_products", "days=7", exit_code=1
    )
    assert "positive integer" in run("report", "top_products", "limit=0", exit_code=1)


def test_ingestion_and_maintenance_commands(run, shop, tmp_path):
    for name in ("requests", "payments", "orders"):
        (tmp_path / name).mkdir()
    event = {"user_id": 2, "event_type": "purchase", "event_timestamp": "2024-05-01"}
    (tmp_path / "requests/17.json").write_text(json.dumps([event]))
    (tmp_path / "payments/a.txt").write_text(make_payment_record("T1"))
    new_orders = create_arrow_table(ORDERS.schema, [(5, 1, "2024-05-01", "paid", "2")])
    pq.write_table(new_orders, tmp_path / "orders/1.parquet")

    run("ingest", tmp_path / "requests")
    assert "processed 1 files" in run("feed", tmp_path / "payments", "--site", "north")
    run("follow", "daily_revenue", tmp_path)
    run("delete-orders", "--status", "cancelled")
    run("compact")
    run("summarise")
    run("compact", "feed_jobs")
    assert "/feed_jobs/" in run("unused")
    assert "north" in run("report", "feed_site_daily")
    assert "T1" in run("report", "feed_latest_transactions")
    assert "2024-05" in run("report", "approx_active_users")
    assert collect_sorted_tuples(
        shop.read("ingest_requests"), "batch_id", "status_code"
    ) == [(17, 201)]
    expected_counts = {
        "orders": 3,
        "events": 4,
        "live_daily_revenue": 1,
        "daily_revenue": 2,
    }
    assert {
        table: shop.read(table).count() for table in expected_counts
    } == expected_counts
    run("init", "--reset")
    assert shop.read("orders").isEmpty() and shop.read("daily_revenue").isEmpty()


def test_catalog_functions_depend_only_on_stored_tables():
    for function in (*catalog.REPORTS.values(), *catalog.STREAMS.values()):
        parameters = signature(function, eval_str=True).parameters.values()
        input_tables = {
            parameter.name
            for parameter in parameters
            if parameter.annotation is DataFrame
        }
        derived_tables = {"files", "routed", "records", "sketches"}
        assert input_tables and input_tables <= derived_tables | {
            table.name for table in TABLES
        }
