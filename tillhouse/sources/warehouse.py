"""Partitioned Parquet tables under one root folder, with atomic commits.

Spark writes each change to a table as a new partition `batch=<n>`. A small pointer file records
the committed batches and readers filter on it, so partial writes from a failed job are never
visible. No file is ever overwritten or deleted.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from datetime import date
from itertools import count
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.clock import month_of
from tillhouse.operators.frames import empty_dataframe, union_all
from tillhouse.schema import MONTH_PARTITIONS, TABLES, Table
from tillhouse.sources.folders import HadoopPath
from tillhouse.sources.scratch import checkpoint
from tillhouse.sources.sql_names import (
    VIEW_DATABASE_MARKER,
    REGISTERED_WAREHOUSE_KEY,
    build_batch_filter,
    refresh_views,
)


class ConcurrentWriteError(RuntimeError):
    """Another job changed a table that this one wrote. Nothing was committed; retry the job."""


class Snapshot:
    """A read-only view of the warehouse tables as of one commit."""

    def __init__(self, spark: SparkSession, pointer: Mapping[str, Any]):
        self.spark = spark
        self._pointer = pointer

    def names(self) -> list[str]:
        return sorted(filter(self.has, self._pointer))

    def has(self, table: str) -> bool:
        return "schema" in self._entry(table)

    def schema(self, table: str) -> StructType:
        return StructType.fromDDL(self._table(table)["schema"])

    def version(self, table: str) -> tuple[str, int]:
        """Return the table's location, which changes on a full replace, and its last batch ID."""
        entry = self._table(table)
        return entry["home"], entry["last_batch"]

    def folders(self, table: str) -> dict[str, list[list[int]] | None]:
        """Return the committed batch ranges per folder, or `None` for external Parquet."""
        return dict(self._table(table)["folders"])

    def removals(self, table: str) -> str | None:
        """Return the tombstone table's name if `table` has deletes since its last rewrite."""
        return f"{table}_removed" if self.has(f"{table}_removed") else None

    def read(self, table: str, after_batch: int | None = None) -> DataFrame:
        """Read the whole table, or only the rows written after `after_batch`."""
        df = self._scan(table)
        if after_batch is not None:
            df = df.filter(f"batch > {after_batch}")
        return self._current(table, df)

    def read_between(self, table: str, start: date, end: date = date.max) -> DataFrame:
        """Read the rows dated `start` to `end` inclusive, pruning other months' partitions."""
        month_col, time_col = MONTH_PARTITIONS[table]
        month_filter = (
            f"{month_col} BETWEEN DATE '{start.replace(day=1)}' AND DATE '{end}'"
        )
        date_filter = f"date({time_col}) BETWEEN DATE '{start}' AND DATE '{end}'"
        return self._current(
            table, self._scan(table).filter(month_filter).filter(date_filter)
        )

    def shop_tables(self) -> dict[Table, DataFrame]:
        return {table: self.read(table.name) for table in TABLES}

    def mark(self, name: str, default: Any) -> Any:
        """Return a small marker committed with a job's data, such as a stream's last batch ID."""
        return self._entry(name).get("mark", default)

    def _scan(self, table: str) -> DataFrame:
        """Read the rows of all visible batches, including their partition columns."""
        schema = self._table(table)["schema"]
        part_cols = {"batch": F.lit(0), **_get_month_partition_column(table)}
        full_schema = ", ".join(
            [schema, "batch int", *(f"{c} date" for c in list(part_cols)[1:])]
        )
        dfs = [
            (
                self.spark.read.schema(schema).parquet(path).withColumns(part_cols)
                if ranges is None
                else self.spark.read.schema(full_schema)
                .parquet(path)
                .filter(build_batch_filter(ranges))
            )
            for path, ranges in self.folders(table).items()
        ]
        return union_all(dfs or [empty_dataframe(self.spark, full_schema)])

    def _current(self, table: str, df: DataFrame) -> DataFrame:
        if tombstone_table := self.removals(table):
            tombstones = self._scan(tombstone_table).drop("batch")
            keys_match = [df[key] == tombstones[key] for key in tombstones.columns[:-1]]
            df = df.join(
                tombstones, [*keys_match, F.expr("batch <= through_batch")], "left_anti"
            )
        return df.drop("batch", *_get_month_partition_column(table))

    def _table(self, table: str) -> Mapping[str, Any]:
        if not self.has(table):
            raise FileNotFoundError(f"the warehouse has no table {table}")
        return self._entry(table)

    def _entry(self, name: str) -> Mapping[str, Any]:
        return self._pointer.get(name, {})


class Transaction(Snapshot):
    """A set of writes committed atomically. Reads include the transaction's own pending writes.

    Different tables may be written from different threads.
    """

    def __init__(self, spark: SparkSession, pointer: Mapping[str, Any], root: str):
        super().__init__(spark, pointer)
        self._root = root
        self.written: dict[str, Any] = {}

    def create(self, table: str, schema: str, external_path: str | None = None) -> None:
        """Create or replace the table, empty or backed in place by Parquet at `external_path`."""
        if tombstone_table := self.removals(table):
            self.written[tombstone_table] = {}
        self.written[table] = {
            "schema": schema,
            "home": f"{self._root}/{table}/{uuid4().hex}",
            "folders": (
                {str(HadoopPath(self.spark, external_path)): None}
                if external_path
                else {}
            ),
            "last_batch": 0,
        }

    def narrow(self, table: str, schema: str) -> None:
        """Restrict the table to the columns in `schema` without rewriting its files."""
        self._update(table, schema=schema)

    def set_mark(self, name: str, value: Any) -> None:
        self.written[name] = {"mark": value}

    def append(self, table: str, df: DataFrame, folder: str | None = None) -> None:
        """Append `df`, matching columns by name, in the table's location or in `folder`."""
        location, last_batch = self.version(table)
        target = HadoopPath(self.spark, folder or location)
        # An interrupted or concurrent job may already have claimed the next batch IDs.
        batch_id = next(
            n for n in count(last_batch + 1) if (target / f"_claim-{n}").claim()
        )
        schema = self.schema(table)
        part_cols = _get_month_partition_column(table)
        typed_df = df.selectExpr(
            *(
                f"CAST({c.name} AS {c.dataType.simpleString()}) AS {c.name}"
                for c in schema
            )
        )
        typed_df.withColumns(part_cols).write.partitionBy(*part_cols).parquet(
            f"{target}/batch={batch_id}"
        )

        folders = self.folders(table)
        ranges = list(folders.get(str(target), []))
        range_start = (
            ranges.pop()[0] if ranges and ranges[-1][1] == batch_id - 1 else batch_id
        )
        folders[str(target)] = [*ranges, [range_start, batch_id]]
        self._update(table, folders=folders, last_batch=batch_id)

    def replace(
        self, table: str, df: DataFrame, after_batch: int | None = None
    ) -> None:
        """Overwrite the whole table, or only the batches after `after_batch`, with `df`."""
        if after_batch is None:
            self.create(table, self._table(table)["schema"])
        else:
            retained_ranges = {
                path: ranges
                and [[a, min(b, after_batch)] for a, b in ranges if a <= after_batch]
                for path, ranges in self.folders(table).items()
            }
            self._update(table, folders=retained_ranges)
        self.append(table, df)

    def remove(self, table: str, keys: DataFrame) -> None:
        """Delete existing rows that match `keys`. Always use the same key columns for a table.

        Only tombstones are written. Reads filter out matching rows until the table is replaced.
        """
        if self.folders(table):
            tombstones = keys.withColumn("through_batch", F.lit(self.version(table)[1]))
            if not self.removals(table):
                self.create(
                    f"{table}_removed", ", ".join(map(" ".join, tombstones.dtypes))
                )
            self.append(self.removals(table), tombstones)
            self._update(table, last_removal=self.version(self.removals(table))[1])

    def upsert(self, table: str, df: DataFrame, keys: Sequence[str]) -> None:
        """Insert the rows of `df`, replacing existing rows with the same `keys`."""
        df = checkpoint(df) if self.folders(table) else df
        self.remove(table, df.select(*keys).distinct())
        self.append(table, df)

    def discard(self) -> None:
        """Roll back all pending writes so that none are committed."""
        self.written.clear()

    def _update(self, table: str, **fields: Any) -> None:
        self.written[table] = {**self._table(table), **fields}

    def _entry(self, name: str) -> Mapping[str, Any]:
        return self.written.get(name, super()._entry(name))


class Warehouse:
    """The tables stored under the folder `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._folder = HadoopPath(spark, root)
        self.root = str(self._folder)
        pointers = (
            name
            for name in (self._folder / "_pointers").names()
            if name.endswith(".json")
        )
        self._number = max(
            (int(name.removesuffix(".json")) for name in pointers), default=0
        )

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest commit, isolated from later writes."""
        return Snapshot(self.spark, self._newest()[1])

    def read(self, table: str) -> DataFrame:
        return self.snapshot().read(table)

    @contextmanager
    def change(self) -> Iterator[Transaction]:
        """Open a transaction and commit it if the block exits without an exception.

        Jobs may run concurrently as long as they write different tables.
        """
        base = self._newest()[1]
        change = Transaction(self.spark, base, self.root)
        yield change
        while change.written:
            version, latest = self._newest()
            if conflicts := [
                name for name in change.written if latest.get(name) != base.get(name)
            ]:
                raise ConcurrentWriteError(
                    f"another job has changed {', '.join(conflicts)}"
                )
            with suppress(FileExistsError):
                self._pointer(version + 1).publish_text(
                    json.dumps(latest | change.written)
                )
                break
        refresh_views(self.snapshot(), self.root, change.written)

    def create_tables(self, tables: Sequence[Table] = TABLES) -> None:
        """Create empty shop tables, replacing any that already exist."""
        with self.change() as change:
            for table in tables:
                change.create(table.name, table.schema)

    def ensure_tables(self, schemas: Mapping[str, str]) -> None:
        """Create each table in `schemas` if it does not exist."""
        with self.change() as change:
            for table, schema in schemas.items():
                if not change.has(table):
                    change.create(table, schema)

    def register_tables(self, database: str | None = None) -> None:
        """Register the tables as SQL views.

        Without `database`, these are temporary views refreshed by this session's commits. With it,
        they are catalog views visible to all users and refreshed by every job's commits.
        """
        if database:
            self.spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(?)", [database])
            with self.change() as change:
                change.set_mark(VIEW_DATABASE_MARKER, database)
        else:
            self.spark.conf.set(REGISTERED_WAREHOUSE_KEY, self.root)
        snapshot = self.snapshot()
        refresh_views(snapshot, self.root, snapshot.names())

    def _pointer(self, version: int) -> HadoopPath:
        return self._folder / f"_pointers/{version:010d}.json"

    def _newest(self) -> tuple[int, dict[str, Any]]:
        version = self._number
        while self._pointer(version + 1).exists():
            version += 1
        self._number = version
        return version, (
            json.loads(self._pointer(version).read_text()) if version else {}
        )


def _get_month_partition_column(table: str) -> dict[str, Column]:
    """Return the month partition column nested under `batch`, if the table has one."""
    if table not in MONTH_PARTITIONS:
        return {}
    month_col, time_col = MONTH_PARTITIONS[table]
    return {month_col: month_of(time_col)}
