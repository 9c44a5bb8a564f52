"""Column profiling and constraint checks for a whole delivery before it is loaded."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators import integrity
from tillhouse.operators.frames import union_all
from tillhouse.schema import Table

Tables = Mapping[Table, DataFrame]


def find_schema_violations(delivery: Tables) -> DataFrame:
    """Return the cells that do not conform to their column's schema."""
    return union_all(
        integrity.schema_violations(lines, table) for table, lines in delivery.items()
    )


def find_domain_violations(delivery: Tables) -> DataFrame:
    """Return the values that violate a range or allowed-values constraint."""
    return union_all(
        integrity.domain_violations(lines, table)
        for table, lines in delivery.items()
        if integrity.domain_violation_conditions(table)
    )


def find_unique_violations(delivery: Tables, stored: Tables) -> DataFrame:
    """Return the keys that are duplicated in the delivery or conflict with stored rows."""
    return union_all(
        integrity.unique_violations(lines, table, stored[table])
        for table, lines in delivery.items()
    )


def find_foreign_key_violations(delivery: Tables, stored: Tables) -> DataFrame:
    """Return the foreign keys with no parent row in either the stored tables or the delivery."""
    parent_keys = {
        parent: integrity.get_delivered_keys(delivery[parent], parent)
        .union(stored[parent].select(parent.key))
        .distinct()
        for parent in {parent for table in delivery for parent in table.parents}
    }
    return union_all(
        integrity.reference_violations(lines, table, parent_keys)
        for table, lines in delivery.items()
        if table.parents
    )


def profile_columns(delivery: Tables) -> DataFrame:
    """Compute each column's missing count, distinct count, maximum length and most frequent value.

    Cells are compared as exact strings. Each table is scanned once, and value counts are partially
    aggregated before the shuffle.
    """
    value_counts = (
        union_all(_unpivot_cells(lines, table) for table, lines in delivery.items())
        .groupBy("table_name", "column_name", "cell")
        .agg(F.expr("sum(weight) AS lines"))
    )
    return (
        value_counts.groupBy("table_name", "column_name")
        .agg(
            F.expr("sum(lines) AS row_count"),
            F.expr("sum(IF(cell IS NULL, lines, 0)) AS missing_count"),
            F.expr("count(cell) AS distinct_count"),
            F.expr("max(length(cell)) AS max_length"),
            F.expr(
                "min(struct(-lines AS rarity, cell)) FILTER (WHERE cell IS NOT NULL) AS top"
            ),
        )
        .selectExpr(
            "* EXCEPT (top)",
            "top.cell AS top_value",
            "coalesce(-top.rarity, 0) AS top_count",
        )
    )


def _unpivot_cells(lines: DataFrame, table: Table) -> DataFrame:
    """Unpivot to one row per cell, adding a zero-weight row so empty tables are still profiled."""
    placeholder_row = lines.sparkSession.sql("SELECT 0 AS weight")
    stack_args = ", ".join(
        f"'{column}', nullif({column}, '')" for column in table.columns
    )
    return (
        lines.selectExpr(*table.columns, "1 AS weight")
        .unionByName(placeholder_row, allowMissingColumns=True)
        .selectExpr(
            f"'{table.name}' AS table_name",
            f"stack({len(table.columns)}, {stack_args}) AS (column_name, cell)",
            "weight",
        )
    )
