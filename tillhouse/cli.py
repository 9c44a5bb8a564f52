"""The command line: one command per job, all working on one warehouse folder."""

from __future__ import annotations

import json
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict
from functools import partial
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse import catalog
from tillhouse.operators import quality
from tillhouse.operators.frames import empty_dataframe
from tillhouse.plans import database_sync, event_log, exports, feed, orders, upkeep
from tillhouse.plans.load import load_folder
from tillhouse.plans.refresh import daily_refresh
from tillhouse.plans.reload import reload_folder
from tillhouse.plans.replay import replay_quarantine
from tillhouse.plans.summary import build_summary, rebuild_summary
from tillhouse.plans.views import publish_views
from tillhouse.schema import (
    EVENT_BATCH_SCHEMA,
    EVENTS,
    ORDER_STATUSES,
    ORDERS,
    PRODUCTS,
    TABLES,
    USERS,
)
from tillhouse.session import build_session, pin_file_splits
from tillhouse.sources.arrivals import read_file_stream
from tillhouse.sources.database import Database
from tillhouse.sources.delivery import validate_files, read_delivery, scan_table
from tillhouse.sources.scratch import written
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import intake
from tillhouse.streaming.sink import Sink


class JobFailed(RuntimeError):
    """Raised when a job runs to completion but rejects its input."""


def _print_outcomes(outcomes: Sequence[Any]) -> None:
    for outcome in outcomes:
        print(json.dumps(asdict(outcome), default=str))


def _print_and_check_table_outcomes(outcomes: Sequence[Any]) -> None:
    _print_outcomes(outcomes)
    if bad_header_tables := [
        outcome.table_name for outcome in outcomes if outcome.files_refused
    ]:
        raise JobFailed(
            f"files have no header or a wrong one: {', '.join(bad_header_tables)}"
        )
    if failed_tables := [
        outcome.table_name for outcome in outcomes if outcome.status == "failed"
    ]:
        raise JobFailed(f"nothing was stored for {', '.join(failed_tables)}")


def _deliver(rows: DataFrame, args: Namespace) -> None:
    if args.export:
        print(exports.export_json(rows, args.export))
    else:
        rows.show(args.show, truncate=False)


def _build_database(warehouse: Warehouse, args: Namespace) -> Database:
    options = (
        json.loads(Path(args.options_file).read_text()) if args.options_file else {}
    )
    return Database(warehouse.spark, args.url, options, args.connections)


def _init(warehouse: Warehouse, args: Namespace) -> None:
    """Create the five shop tables."""
    if args.reset:
        warehouse.create_tables()
        with warehouse.change() as transaction:
            rebuild_summary(transaction)
    else:
        warehouse.ensure_tables({table.name: table.schema for table in TABLES})


def _load(warehouse: Warehouse, args: Namespace) -> None:
    """Validate a CSV delivery, append its good lines and quarantine the rest."""
    outcomes = load_folder(
        args.folder, warehouse, args.quarantine, args.strict, args.extra_columns
    )
    _print_and_check_table_outcomes(outcomes)


def _replay(warehouse: Warehouse, args: Namespace) -> None:
    """Append the quarantined lines that have become acceptable."""
    replay_quarantine(args.quarantine, warehouse).groupBy(
        "table_name", "outcome"
    ).count().show()


def _reload(warehouse: Warehouse, args: Namespace) -> None:
    """Replace all tables with a CSV delivery, unless one of its lines is bad."""
    _print_and_check_table_outcomes(
        reload_folder(args.folder, warehouse, args.quarantine, args.extra_columns)
    )


def _refresh(warehouse: Warehouse, args: Namespace) -> None:
    """Run the daily job: reload, views, quality gate and revenue export."""
    outcome = daily_refresh(
        args.folder, warehouse, args.export, args.quarantine, args.extra_columns
    )
    _print_outcomes(outcome.tables)
    if outcome.failure:
        raise JobFailed(outcome.failure)
    _print_outcomes([outcome.export])


def _check(warehouse: Warehouse, args: Namespace) -> None:
    """Run the quality gate on the stored tables."""
    quality.enforce_checks(
        quality.check_stored_tables(warehouse.snapshot().shop_tables())
    )
    print("all checks passed")


def _merge_orders(warehouse: Warehouse, args: Namespace) -> None:
    """Merge a CSV file of new and corrected orders into the stored ones."""
    with pin_file_splits(warehouse.spark):
        scan = scan_table(warehouse.spark, args.file, ORDERS, args.extra_columns)
        if scan.refused_files:
            raise JobFailed(f"{scan.refused_files} files have no header or a wrong one")
        lines_df = written(scan.lines())
    orders.upsert_orders(lines_df, warehouse, args.quarantine).groupBy(
        "merge_action"
    ).count().show()


def _delete_orders(warehouse: Warehouse, args: Namespace) -> None:
    """Delete orders together with their items."""
    predicate = (
        F.col("order_id").isin(args.ids) if args.ids else F.col("status") == args.status
    )
    orders.delete_orders(
        warehouse.read(ORDERS.name).filter(predicate).select("order_id"), warehouse
    )


def _ingest(warehouse: Warehouse, args: Namespace) -> None:
    """Ingest the event batches that have arrived in a folder since the last run."""
    sink = Sink(warehouse, args.every)
    if args.format == "bodies":
        query = intake.start_request_folder_stream(
            args.folder, sink, args.strict, args.upload_prefix
        )
    else:
        batches_df = read_file_stream(
            warehouse.spark, args.folder, EVENT_BATCH_SCHEMA, args.format
        )
        query = intake.start_event_batch_stream(batches_df, sink, args.strict)
    query.awaitTermination()


def _feed(warehouse: Warehouse, args: Namespace) -> None:
    """Process the pending payment files of a folder."""
    options = feed.FeedOptions(
        args.ok,
        args.error,
        args.reverse,
        args.site,
        args.escaped_names,
        args.upload_prefix,
    )
    if args.every:
        sink = Sink(warehouse, args.every)
        intake.start_feed_folder_stream(args.folder, sink, options).awaitTermination()
    else:
        print(f"processed {feed.process_folder(args.folder, warehouse, options)} files")


def _follow(warehouse: Warehouse, args: Namespace) -> None:
    """Keep a live table current from Parquet files that arrive in FOLDER/<table>."""
    schemas = {table.name: table.schema for table in TABLES}

    def read_source(name: str) -> DataFrame:
        if name in (USERS.name, PRODUCTS.name):
            return warehouse.read(name)
        return read_file_stream(warehouse.spark, f"{args.folder}/{name}", schemas[name])

    sink = Sink(warehouse, args.every)
    catalog.call_with_tables(
        catalog.STREAMS[args.name], read_source, {}, sink=sink
    ).awaitTermination()


def _compact(warehouse: Warehouse, args: Namespace) -> None:
    """Rewrite a table of many small files into a few large ones; the event log by month."""
    if args.table == EVENTS.name:
        event_log.compact_events(warehouse, args.only_new)
    else:
        with warehouse.change() as transaction:
            upkeep.compact_table(transaction, args.table)


def _unused(warehouse: Warehouse, args: Namespace) -> None:
    """List the data folders that no table uses any more."""
    for folder in upkeep.find_unused_folders(warehouse):
        print(folder)


def _summarise(warehouse: Warehouse, args: Namespace) -> None:
    """Store daily revenue and the daily user sketches as tables."""
    with warehouse.change() as transaction:
        build_summary(transaction)
    event_log.write_user_sketches(warehouse)


def _report(warehouse: Warehouse, args: Namespace) -> None:
    """Run a report or model on the stored tables."""
    options = dict(option.partition("=")[::2] for option in args.options)
    resolve_table = partial(catalog.resolve_report_input, warehouse.snapshot(), options)
    _deliver(
        catalog.call_with_tables(catalog.REPORTS[args.name], resolve_table, options),
        args,
    )


def _inspect(warehouse: Warehouse, args: Namespace) -> None:
    """Examine a CSV delivery without loading it."""
    if args.name == "headers":
        _deliver(validate_files(warehouse.spark, args.folder, args.extra_columns), args)
        return
    delivery = read_delivery(
        warehouse.spark, args.folder, extra_columns=args.extra_columns
    )
    empty_dfs = {
        table: empty_dataframe(warehouse.spark, table.line_schema) for table in TABLES
    }
    table_dfs = empty_dfs | delivery.lines
    _deliver(
        catalog.INSPECTIONS[args.name](table_dfs, warehouse.snapshot().shop_tables()),
        args,
    )


def _views(warehouse: Warehouse, args: Namespace) -> None:
    """Publish the tables and the revenue views in a database of Spark's catalog."""
    publish_views(warehouse, args.database)


def _sql(warehouse: Warehouse, args: Namespace) -> None:
    """Run a SQL query on the stored tables and the revenue views."""
    publish_views(warehouse)
    _deliver(warehouse.spark.sql(args.query), args)


def _pull(warehouse: Warehouse, args: Namespace) -> None:
    """Replace the shop tables with those of a relational database."""
    database_sync.pull_tables(_build_database(warehouse, args), warehouse)


def _push(warehouse: Warehouse, args: Namespace) -> None:
    """Write the rows that a relational database lacks to it."""
    database = _build_database(warehouse, args)
    database.create_missing_tables()
    _print_outcomes(database_sync.push_new_rows(warehouse, database))


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tillhouse", description=__doc__)
    parser.add_argument(
        "--warehouse", required=True, help="folder that holds the tables"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[Warehouse, Namespace], None]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    init = add_command("init", _init)
    init.add_argument(
        "--reset", action="store_true", help="start existing tables afresh, empty"
    )

    load = add_command("load", _load)
    reload = add_command("reload", _reload)
    refresh = add_command("refresh", _refresh)
    merge = add_command("merge-orders", _merge_orders)
    for cmd in (load, reload, refresh):
        cmd.add_argument("folder", help="folder with users.csv, products.csv and so on")
    for cmd in (load, reload, refresh, merge):
        cmd.add_argument(
            "--quarantine", required=cmd in (load, merge), help="folder for bad lines"
        )
    load.add_argument(
        "--strict", action="store_true", help="one broken constraint fails a table"
    )
    refresh.add_argument(
        "--export", required=True, help="folder for the revenue export"
    )
    merge.add_argument("file", help="CSV file, or a folder of them")

    add_command("replay", _replay).add_argument(
        "quarantine", help="quarantine folder of a load"
    )

    filter_group = add_command(
        "delete-orders", _delete_orders
    ).add_mutually_exclusive_group(required=True)
    filter_group.add_argument("--ids", type=int, nargs="+")
    filter_group.add_argument("--status", choices=ORDER_STATUSES)

    ingest = add_command("ingest", _ingest)
    payments = add_command("feed", _feed)
    follow = add_command("follow", _follow)
    follow.add_argument("name", choices=catalog.STREAMS)
    for cmd in (ingest, payments, follow):
        cmd.add_argument("folder", help="folder in which the input arrives")
        cmd.add_argument(
            "--every", help="keep running, and look again this often: '1 minute'"
        )
    for cmd in (ingest, payments):
        cmd.add_argument(
            "--upload-prefix", help="files named like this are still being written"
        )
    ingest.add_argument(
        "--strict", action="store_true", help="store each request all or nothing"
    )
    ingest.add_argument(
        "--format",
        choices=("bodies", "parquet", "json"),
        default="bodies",
        help="one request body per file (default), or a log of batch_id, received_at and body",
    )
    payments.add_argument("--ok", help="folder for the files that have a good record")
    payments.add_argument("--error", help="folder for the files that have none")
    payments.add_argument("--site", help="name of the sending site")
    payments.add_argument(
        "--reverse", action="store_true", help="number jobs from the last name"
    )
    payments.add_argument(
        "--escaped-names", action="store_true", help="names are URL-encoded"
    )

    add_command("check", _check)
    add_command("views", _views).add_argument("database")
    compact = add_command("compact", _compact)
    compact.add_argument("table", nargs="?", default=EVENTS.name)
    compact.add_argument(
        "--only-new", action="store_true", help="skip events compacted before"
    )
    add_command("unused", _unused)
    add_command("summarise", _summarise)

    report = add_command("report", _report)
    sql = add_command("sql", _sql)
    report.add_argument(
        "name", choices=catalog.REPORTS, metavar="name", help="one of %(choices)s"
    )
    report.add_argument("options", nargs="*", metavar="option=value")
    sql.add_argument("query")
    inspect = add_command("inspect", _inspect)
    inspect.add_argument("name", choices=["headers", *catalog.INSPECTIONS])
    inspect.add_argument("folder", help="folder with users.csv, products.csv and so on")
    for cmd in (load, reload, refresh, merge, inspect):
        cmd.add_argument(
            "--extra-columns", action="store_true", help="ignore surplus CSV columns"
        )
    for cmd in (report, sql, inspect):
        cmd.add_argument("--export", help="write all rows to this folder as JSON lines")
        cmd.add_argument(
            "--show", type=int, default=20, help="rows to print without --export"
        )

    for cmd in (add_command("pull", _pull), add_command("push", _push)):
        cmd.add_argument("url", help="JDBC URL")
        cmd.add_argument(
            "--options-file", help="JSON file of JDBC options, like user and password"
        )
        cmd.add_argument(
            "--connections", type=int, default=8, help="connections per table"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 if it rejects its arguments or data, else 0."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    try:
        args.run(Warehouse(build_session("tillhouse"), args.warehouse), args)
    except (JobFailed, quality.QualityError, FileNotFoundError, ValueError) as error:
        print(f"tillhouse: {error}", file=sys.stderr)
        return 1
    return 0
