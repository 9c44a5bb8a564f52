"""Views that expose warehouse tables to SQL by name."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import TYPE_CHECKING

if TYPE_CHECKING:
    from tillhouse.sources.warehouse import Snapshot

# Session config key that identifies the warehouse backing the session's temporary views.
REGISTERED_WAREHOUSE_KEY = "tillhouse.registeredWarehouse"

# Warehouse marker that records which catalog database holds the permanent views.
VIEW_DATABASE_MARKER = "database of the views"


def build_batch_filter(batch_ranges: Sequence[Sequence[int]]) -> str:
    """Build a SQL partition filter that matches the given inclusive batch ranges."""
    return (
        " OR ".join(f"batch BETWEEN {first} AND {last}" for first, last in batch_ranges)
        or "false"
    )


def refresh_views(snapshot: Snapshot, root: str, tables: Iterable[str]) -> None:
    """Update any registered views of `tables` to read the active batches in `snapshot`."""
    spark = snapshot.spark
    for table in filter(
        snapshot.has, {name.removesuffix("_removed") for name in tables}
    ):
        if spark.conf.get(REGISTERED_WAREHOUSE_KEY, None) == root:
            snapshot.read(table).createOrReplaceTempView(table)
        if database := snapshot.mark(VIEW_DATABASE_MARKER, None):
            spark.sql(
                f"CREATE OR REPLACE VIEW {database}.{table} AS {_build_view_query(snapshot, table)}"
            )


def _build_view_query(snapshot: Snapshot, table: str) -> str:
    """Build a SQL query that reads the table without depending on this library."""
    query = f"SELECT {', '.join(snapshot.schema(table).names)} FROM ({_scan(snapshot, table)}) AS kept"
    if tombstone_table := snapshot.removals(table):
        *join_keys, _ = snapshot.schema(tombstone_table).names
        query += f" ANTI JOIN ({_scan(snapshot, tombstone_table)}) AS gone ON kept.batch <= through_batch"
        query += "".join(f" AND kept.{key} = gone.{key}" for key in join_keys)
    return query


def _scan(snapshot: Snapshot, table: str) -> str:
    schema = snapshot.schema(table)
    columns = ", ".join(schema.names)
    subqueries = [
        f"SELECT inline(CAST(array() AS array<{schema.simpleString()}>)), 0 AS batch"
    ]
    for path, batch_ranges in snapshot.folders(table).items():
        if batch_ranges is None:
            subqueries.append(f"SELECT {columns}, 0 FROM parquet.`{path}`")
        # An empty partitioned write produces no files, so Spark SQL cannot infer the schema.
        elif not snapshot.spark.read.schema(schema).parquet(path).isEmpty():
            batch_filter = build_batch_filter(batch_ranges)
            subqueries.append(
                f"SELECT {columns}, batch FROM parquet.`{path}` WHERE {batch_filter}"
            )
    return " UNION ALL ".join(subqueries)
