"""Full reload: atomically replace all five tables with the contents of a delivery.

Only table constraints are enforced, not the validation rules, and a single invalid row fails the
whole delivery. The write-audit-publish pattern avoids shuffling full rows: uniqueness and foreign
key checks read only the key columns of the staged tables, and the input rows are revisited only if
a violation is found.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillhouse.functions.clock import now
from tillhouse.operators import integrity, validation
from tillhouse.operators.validation import ERRORS_COLUMN, Rule
from tillhouse.plans.quarantine import record_refusals, write_quarantine
from tillhouse.plans.summary import rebuild_summary
from tillhouse.schema import TABLES, Table
from tillhouse.session import run_concurrently
from tillhouse.sources.delivery import read_delivery
from tillhouse.sources.scratch import checkpoint_with_metrics, materialize_with_metrics
from tillhouse.sources.warehouse import Transaction, Snapshot, Warehouse


@dataclass(frozen=True)
class TableReloadResult:
    """Reload result for one table. All tables share the same `status`: `loaded` or `failed`."""

    table_name: str
    status: str
    rows_read: int = 0
    rows_bad: int = 0
    files_refused: int = 0


def reload_folder(
    delivery_dir: str,
    warehouse: Warehouse,
    quarantine: str | None = None,
    extra_columns: bool = False,
) -> list[TableReloadResult]:
    """Run `reload_delivery` on the CSV files in `delivery_dir`, unless any file is rejected."""
    delivery = read_delivery(warehouse.spark, delivery_dir, extra_columns=extra_columns)
    if quarantine:
        record_refusals(warehouse.spark, delivery, quarantine)
    rejected_counts = {table.name: delivery.refused_files(table) for table in TABLES}
    if any(rejected_counts.values()):
        return [
            TableReloadResult(name, "failed", files_refused=count)
            for name, count in rejected_counts.items()
        ]
    return reload_delivery(delivery.lines, warehouse, quarantine)


def reload_delivery(
    delivery: Mapping[Table, DataFrame],
    warehouse: Warehouse,
    quarantine: str | None = None,
    loaded_at: datetime | None = None,
) -> list[TableReloadResult]:
    """Validate all five inputs and, if every row is valid, replace the tables atomically.

    If a `quarantine` directory is given, invalid rows are written there with their errors.
    """
    if missing_tables := [table.name for table in TABLES if table not in delivery]:
        raise FileNotFoundError(
            f"a reload needs every table; missing: {', '.join(missing_tables)}"
        )
    loaded_at = loaded_at or now()
    with warehouse.change() as txn:
        staging_tasks = (
            partial(_draft, txn, table, delivery[table], loaded_at) for table in TABLES
        )
        row_counts, column_error_counts = zip(
            *run_concurrently(txn.spark, staging_tasks)
        )
        audit_tasks = (
            partial(
                _audit_staged_table,
                txn,
                table,
                delivery[table],
                column_error_count,
                quarantine,
            )
            for table, column_error_count in zip(TABLES, column_error_counts)
        )
        invalid_counts = run_concurrently(txn.spark, audit_tasks)
        failed = any(invalid_counts)
        if failed:
            txn.discard()
        else:
            _promote_staged_tables(txn)
    status = "failed" if failed else "loaded"
    return [
        TableReloadResult(table.name, status, row_count, invalid_count)
        for table, row_count, invalid_count in zip(TABLES, row_counts, invalid_counts)
    ]


def _draft(
    change: Transaction, table: Table, lines: DataFrame, loaded_at: datetime
) -> tuple[int, int]:
    """Stage the typed rows along with their line numbers and column-level errors.

    Returns the total row count and the number of rows with column-level errors.
    """
    typed_df = integrity.with_typed_values(lines, table.fields)
    validated_df = validation.with_errors(typed_df, validation.column_rules(table))
    change.create(table.name, f"{table.schema}, line_no bigint, {ERRORS_COLUMN} string")
    observation = Observation()
    staged_df = (
        integrity.to_stored_rows(validated_df, table, loaded_at)
        .select(change.schema(table.name).names)
        .observe(
            observation,
            F.expr("count(*) AS lines"),
            F.expr(f"count({ERRORS_COLUMN}) AS unfit"),
        )
    )
    change.append(table.name, staged_df)
    return observation.get["lines"], observation.get["unfit"]


def _audit_staged_table(
    drafts: Snapshot, table: Table, lines: DataFrame, unfit: int, quarantine: str | None
) -> int:
    """Count a staged table's invalid rows. Foreign keys must resolve within the same delivery."""
    staged_df = integrity.to_input_lines(drafts.read(table.name), table)
    parent_keys = {
        parent: drafts.read(parent.name).select(parent.key).distinct()
        for parent in table.parents
    }
    violations_df, violation_metrics = materialize_with_metrics(
        integrity.find_violating_values(staged_df, table, parent_keys),
        values=F.count("*"),
    )
    rules = [
        *validation.duplicate_rules(table),
        Rule(F.col(ERRORS_COLUMN), F.isnotnull(ERRORS_COLUMN)),
        *validation.foreign_key_rules(table),
    ]
    invalid_df, invalid_metrics = checkpoint_with_metrics(
        staged_df.filter(F.lit(unfit > 0 or violation_metrics["values"] > 0))
        .transform(integrity.flag_violations, table, violations_df)
        .transform(validation.with_errors, rules)
        .filter(f"{ERRORS_COLUMN} IS NOT NULL")
        .select("line_no", ERRORS_COLUMN),
        lines=F.count("*"),
    )
    if quarantine:
        write_quarantine(lines.join(invalid_df, "line_no"), table, quarantine)
    return invalid_metrics["lines"]


def _promote_staged_tables(change: Transaction) -> None:
    """Promote the staged tables in place, dropping the audit-only columns from their schemas."""
    for table in TABLES:
        change.narrow(table.name, table.schema)
    rebuild_summary(change)
