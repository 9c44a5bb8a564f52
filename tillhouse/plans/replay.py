"""Reprocess quarantined rows against the current state of the tables.

A load keeps the first row per key even if that row is invalid, so a later correction is rejected
as a duplicate, and every row that references it is rejected too. A replay recovers those rows.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.clock import now
from tillhouse.operators import integrity, validation
from tillhouse.operators.frames import empty_dataframe, union_all
from tillhouse.operators.skew import skew_join
from tillhouse.operators.validation import ERRORS_COLUMN
from tillhouse.plans.load import append_lines, with_key_marks
from tillhouse.plans.quarantine import has_quarantine, read_quarantine, write_quarantine
from tillhouse.schema import DEPENDENCY_LEVELS, Table
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import written
from tillhouse.sources.warehouse import Transaction, Snapshot, Warehouse

SUPERSEDED = "A later line has the same key"
_OUTCOME_SCHEMA = "table_name string, line_no bigint, row_id bigint, outcome string"


def replay_quarantine(
    quarantine: str, warehouse: Warehouse, loaded_at: datetime | None = None
) -> DataFrame:
    """Append quarantined rows that are now valid, parent tables first; the rest stay quarantined.

    Valid rows are deduplicated by ID and then by email, keeping the last row. Returns each row's
    `outcome`: `recovered`, `superseded` if another stored row has its ID, or otherwise
    `quarantined`. Existing keys are never reinserted, so an interrupted replay is safe to rerun.
    """
    spark, loaded_at = warehouse.spark, loaded_at or now()

    def replay_table(txn: Transaction, table: Table) -> DataFrame:
        validated_df = _revalidate_lines(
            written(read_quarantine(spark, table, quarantine)), table, txn
        )
        append_lines(
            txn, table, validated_df.filter(F.isnull(ERRORS_COLUMN)), loaded_at
        )
        return validated_df

    outcome_dfs = [empty_dataframe(spark, _OUTCOME_SCHEMA)]
    for level in DEPENDENCY_LEVELS:
        tables = [table for table in level if has_quarantine(spark, table, quarantine)]
        with warehouse.change() as txn:
            validated_dfs = run_concurrently(
                spark, (partial(replay_table, txn, table) for table in tables)
            )
        # Remove rows from the quarantine only after they have been committed.
        df_table_pairs = list(zip(validated_dfs, tables))
        run_concurrently(
            spark,
            (partial(write_quarantine, *pair, quarantine) for pair in df_table_pairs),
        )
        outcome_dfs += [_build_outcomes(*pair) for pair in df_table_pairs]
    return union_all(outcome_dfs)


def _revalidate_lines(
    quarantined_df: DataFrame, table: Table, snapshot: Snapshot
) -> DataFrame:
    """Return the rows with typed values, setting errors on those that should not be inserted."""
    rules = [
        *validation.format_rules(table),
        *validation.column_rules(table),
        *validation.stored_key_rules(table),
        *validation.foreign_key_rules(table),
    ]
    flagged_df = integrity.with_typed_values(
        with_key_marks(quarantined_df, table, snapshot), table.fields
    )
    validated_df = written(validation.with_errors(flagged_df, rules))
    dedup_keys = [f"{field.name}_value" for field in table.unique_fields]
    deduplicated_df = validated_df.filter(F.isnull(ERRORS_COLUMN))
    for key in dedup_keys:
        last_row = F.max(F.struct("line_no", *dedup_keys)).alias("last")
        deduplicated_df = deduplicated_df.groupBy(key).agg(last_row).select("last.*")
    errors_col = F.when(F.isnull("won"), F.coalesce(ERRORS_COLUMN, F.lit(SUPERSEDED)))
    joined_df = validated_df.join(
        deduplicated_df.selectExpr("line_no", "true AS won"), "line_no", "left"
    )
    return written(joined_df.withColumn(ERRORS_COLUMN, errors_col))


def _build_outcomes(validated_df: DataFrame, table: Table) -> DataFrame:
    id_column = f"{table.key}_value"
    recovered_ids_df = validated_df.filter("won").selectExpr(
        id_column, "true AS id_recovered"
    )
    return skew_join(validated_df, recovered_ids_df, [id_column], "left").selectExpr(
        f"'{table.name}' AS table_name",
        "line_no",
        f"{id_column} AS row_id",
        f"""CASE
            WHEN won THEN 'recovered'
            WHEN id_recovered OR {table.key}_stored THEN 'superseded'
            ELSE 'quarantined'
        END AS outcome""",
    )
