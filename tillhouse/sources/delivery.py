"""Read a delivery: a directory of CSV files named `<table>.csv` or `<table>_<anything>.csv`.

Each path may also be a directory of files. An entire file is rejected if its header is missing,
lacks a required column or has an unknown column, since loading it could empty a table or null out
a column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.frames import empty_dataframe, union_all
from tillhouse.operators.integrity import with_typed_values
from tillhouse.schema import TABLES, Table
from tillhouse.session import pin_file_splits, run_concurrently
from tillhouse.sources.csv_files import CsvFiles
from tillhouse.sources.folders import HadoopPath
from tillhouse.sources.scratch import written

FILE_VALIDATION_SCHEMA = (
    "file_name string, table_name string, status string, missing_columns array<string>, "
    "unknown_columns array<string>, row_count bigint"
)


@dataclass(frozen=True)
class Delivery:
    """The scanned files for each delivered table, and the rows read from the accepted files."""

    files: Mapping[Table, CsvFiles]
    lines: Mapping[Table, DataFrame]

    def refused_files(self, table: Table) -> int:
        return self.files[table].refused_files if table in self.files else 0


def csv_path(directory: str, table: Table) -> str:
    return f"{directory}/{table.name}.csv"


def scan_table(
    spark: SparkSession, path: str, table: Table, extra_columns: bool = False
) -> CsvFiles:
    """Validate the headers of the CSV files at `path`.

    If `extra_columns` is set, unknown columns are ignored as long as no table column is missing.
    """
    required_columns = F.lit([field.name for field in table.fields if field.required])
    has_disallowed_columns = F.expr(
        f"size(unknown_columns) > 0 AND (size(missing_columns) > 0 OR NOT {extra_columns})"
    )
    reject_condition = (
        F.arrays_overlap("missing_columns", required_columns) | has_disallowed_columns
    )
    return CsvFiles.scan(spark, path, table.columns, reject_condition)


def read_delivery(
    spark: SparkSession,
    delivery_dir: str,
    tables: Sequence[Table] = TABLES,
    extra_columns: bool = False,
) -> Delivery:
    """Validate and read the files of each table present in `delivery_dir`.

    Rows are materialized once with their typed values, so later checks read only what they need.
    """
    paths = _find_delivered_paths(spark, delivery_dir, tables)
    files = {}
    table_dfs = {}

    def read_table(table: Table) -> None:
        files[table] = scan_table(spark, paths[table], table, extra_columns)
        table_dfs[table] = written(
            with_typed_values(files[table].lines(), table.fields)
        )

    with pin_file_splits(spark):
        run_concurrently(spark, (partial(read_table, table) for table in paths))
    return Delivery(files, table_dfs)


def validate_files(
    spark: SparkSession, delivery_dir: str, extra_columns: bool = False
) -> DataFrame:
    """Return the file validation report for a delivery without parsing its field values."""
    paths = _find_delivered_paths(spark, delivery_dir, TABLES)
    scan_tasks = (
        partial(scan_table, spark, paths[table], table, extra_columns)
        for table in paths
    )
    return build_file_validation_report(
        spark, dict(zip(paths, run_concurrently(spark, scan_tasks)))
    )


def build_file_validation_report(
    spark: SparkSession, files: Mapping[Table, CsvFiles]
) -> DataFrame:
    """Report each file's status (`accepted` or `refused`), column mismatches and row count."""
    report_dfs = [
        csv_files.files().selectExpr(
            rf"regexp_extract(path, r'/({table.name}(_[^/]*)?\.csv(/[^/]*)?)\z') AS file_name",
            f"'{table.name}' AS table_name",
            "IF(refused, 'refused', 'accepted') AS status",
            "missing_columns",
            "unknown_columns",
            "row_count",
        )
        for table, csv_files in files.items()
    ]
    return union_all(report_dfs or [empty_dataframe(spark, FILE_VALIDATION_SCHEMA)])


def _find_delivered_paths(
    spark: SparkSession, delivery_dir: str, tables: Sequence[Table]
) -> dict[Table, str]:
    patterns = {table: f"{delivery_dir}/{table.name}{{,_*}}.csv" for table in tables}
    return {
        table: path
        for table, path in patterns.items()
        if HadoopPath(spark, path).has_matches()
    }
