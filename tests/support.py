"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from typing import Any
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillhouse.schema import EVENT_BATCH_SCHEMA, FEED_FILE_SCHEMA, TABLES

SCHEMAS = {
    **{f"shop_{table.name}": table.schema for table in TABLES},
    **{f"raw_{table.name}": table.line_schema for table in TABLES},
    "event_batches": EVENT_BATCH_SCHEMA,
    "feed_files": FEED_FILE_SCHEMA,
}

# Make small inputs use the same query plans as large ones: many partitions, no broadcast joins.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "decimal(10,2)": pa.decimal128(10, 2),
    "timestamp_ntz": pa.timestamp("us"),
}
_STRING_PARSERS = {"decimal(10,2)": Decimal, "timestamp_ntz": datetime.fromisoformat}


def get_sample_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(f"set TEST_DATA_DIR to the folder that holds {scale}")
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def create_arrow_table(schema: str, rows: Iterable[Sequence[Any]]) -> pa.Table:
    """Build an Arrow table from a DDL schema and rows.

    Decimals and timestamps may be given as strings. Omitted trailing columns default to null.
    """
    rows = list(rows)
    columns = {}
    for i, (name, dtype) in enumerate(column.split() for column in schema.split(", ")):
        values = [row[i] if i < len(row) else None for row in rows]
        if dtype in _STRING_PARSERS:
            values = [
                _STRING_PARSERS[dtype](v) if isinstance(v, str) else v for v in values
            ]
        columns[name] = pa.array(values, _ARROW_TYPES[dtype])
    return pa.table(columns)


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence[Any]]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def write_dataset(folder: Path, **tables: Iterable[Sequence[Any]]) -> str:
    """Write one Parquet file per table to `folder`. Tables that are not provided are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.pop(name, [])), folder / f"{name}.parquet"
        )
    assert not tables, f"unknown tables: {list(tables)}"
    return str(folder)


def run_sql(folder: str, query: str) -> list[dict[str, Any]]:
    """Run a DuckDB query against the tables in a dataset folder and return the rows as dicts."""
    with duckdb.connect() as conn:
        for table_path in Path(folder).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        result = conn.execute(query)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row)) for row in result.fetchall()]


def collect_dicts(df: DataFrame) -> list[dict[str, Any]]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple[Any, ...]]:
    """Collect the rows as a sorted list of tuples, optionally selecting only `columns`."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        (tuple(row.values()) for row in collect_dicts(selected_df)), key=_sort_key
    )


def assert_same_rows(
    actual: list[dict[str, Any]], expected: list[dict[str, Any]]
) -> None:
    """Assert that the rows match in any order. Only floats are compared with a tolerance."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert list(actual_row) == list(expected_row)
        for name, value in expected_row.items():
            if isinstance(value, float):
                assert math.isclose(actual_row[name], value, rel_tol=1e-9), (
                    actual_row,
                    expected_row,
                )
            else:
                assert actual_row[name] == value, (actual_row, expected_row)


def assert_matches_sql(df: DataFrame, folder: str, query: str) -> None:
    assert_same_rows(collect_dicts(df), run_sql(folder, query))


@contextmanager
def capture_job_metrics(spark: SparkSession) -> Iterator[Counter[str]]:
    """Sum `rows_read`, `rows_shuffled` and `bytes_shuffled` over all Spark jobs run in the block.

    The yielded counter is only populated after the block exits.
    """
    sc = spark.sparkContext
    job_group_id = uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    # Stage info may be missing: in long sessions, Spark quickly evicts skipped stages.
    for stage_id in filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    ):
        stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        metrics["rows_read"] += stage.inputRecords()
        metrics["rows_shuffled"] += stage.shuffleWriteRecords()
        metrics["bytes_shuffled"] += stage.shuffleWriteBytes()


def _sort_key(value: Any) -> Any:
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return (1, [_sort_key(item) for item in value])
    return (0, 0) if value is None else (1, value)
