"""Input dataset for the built-in queries: a directory with one Parquet path per table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillhouse import schema
from tillhouse.schema import EVENT_BATCH_SCHEMA, FEED_FILE_SCHEMA, TABLES, Table
from tillhouse.sources.arrivals import read_file_stream
from tillhouse.sources.scratch import new_scratch_path
from tillhouse.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Dataset:
    """Reader for stored tables (`shop_*`), a delivery (`raw_*`), `event_batches` and `feed_files`."""

    spark: SparkSession
    folder: str

    @property
    def users(self) -> DataFrame:
        return self.stored(schema.USERS)

    @property
    def products(self) -> DataFrame:
        return self.stored(schema.PRODUCTS)

    @property
    def orders(self) -> DataFrame:
        return self.stored(schema.ORDERS)

    @property
    def order_items(self) -> DataFrame:
        return self.stored(schema.ORDER_ITEMS)

    @property
    def events(self) -> DataFrame:
        return self.stored(schema.EVENTS)

    @property
    def event_batches(self) -> DataFrame:
        return self._read("event_batches", EVENT_BATCH_SCHEMA)

    @property
    def feed_files(self) -> DataFrame:
        return self._read("feed_files", FEED_FILE_SCHEMA)

    def stored(self, table: Table) -> DataFrame:
        return self._read(f"shop_{table.name}", table.schema)

    def stored_tables(self) -> dict[Table, DataFrame]:
        return {table: self.stored(table) for table in TABLES}

    def delivered(self, table: Table) -> DataFrame:
        """Read the raw input rows for `table`: `line_no` plus each column as a string."""
        return self._read(f"raw_{table.name}", table.line_schema)

    def delivery(self) -> dict[Table, DataFrame]:
        return {table: self.delivered(table) for table in TABLES}

    def stream(self, table: Table) -> DataFrame:
        return self._read_stream(f"shop_{table.name}", table.schema)

    def event_batch_stream(self) -> DataFrame:
        return self._read_stream("event_batches", EVENT_BATCH_SCHEMA)

    def new_warehouse(self, root: str | None = None) -> Warehouse:
        """Create a warehouse initialized from the stored tables, without copying or modifying them.

        If `root` is omitted, it lives in the shared scratch directory until the application exits.
        """
        warehouse = Warehouse(
            self.spark, root or new_scratch_path(self.spark, "warehouse")
        )
        with warehouse.change() as txn:
            for table in TABLES:
                path = f"{self.folder}/shop_{table.name}.parquet"
                txn.create(table.name, table.schema, path)
        return warehouse

    def _read(self, name: str, schema_ddl: str) -> DataFrame:
        return self.spark.read.schema(schema_ddl).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def _read_stream(self, name: str, schema_ddl: str) -> DataFrame:
        # File streams require a directory or a glob; using a glob also supports a single file.
        return read_file_stream(
            self.spark, f"{self.folder}/{{{name}.parquet}}", schema_ddl
        )
