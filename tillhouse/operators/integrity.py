"""Set-based checks of table constraints on input lines.

Parquet does not enforce types, ranges, unique keys or foreign keys, so loads check them before
writing. Each line has a unique `line_no` and one string cell per column. `with_typed_values` adds
the parsed values, the `flag_*` functions add flags that need a lookup, and the `*_violations`
checks return the failing cells. Cells are parsed only when needed, to keep shuffled rows narrow.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.cells import parse_field, parse_id
from tillhouse.functions.clock import timestamp_literal
from tillhouse.operators.ordering import with_row_numbers
from tillhouse.operators.pruning import prune_to_batch_keys
from tillhouse.operators.skew import (
    aggregate_with_salts,
    join_group_aggregates,
    skew_join,
)
from tillhouse.schema import Field, FieldType, Table

_LINE_STATS_COLUMNS = ("_first_line", "_lines", "_salts")


def with_typed_values(lines: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Add `<column>_value` if absent, holding the cell parsed to its schema type or null."""
    unparsed_fields = [
        field for field in fields if f"{field.name}_value" not in lines.columns
    ]
    if not unparsed_fields:
        return lines
    return lines.withColumns(
        {f"{field.name}_value": parse_field(field) for field in unparsed_fields}
    )


def to_stored_rows(lines: DataFrame, table: Table, loaded_at: datetime) -> DataFrame:
    """Replace the raw cells with their typed values and add `created_at`."""
    typed_columns = {column: F.col(f"{column}_value") for column in table.columns}
    return lines.withColumns(
        {**typed_columns, "created_at": timestamp_literal(loaded_at)}
    )


def to_input_lines(df: DataFrame, table: Table) -> DataFrame:
    """Add `<column>_value` aliases so typed rows with a `line_no` can be checked as input lines."""
    return df.selectExpr(
        "*", *(f"{column} AS {column}_value" for column in table.columns)
    )


def with_generated_ids(
    df: DataFrame,
    table: Table,
    order_by: Sequence[str],
    last_id: int,
    loaded_at: datetime,
) -> DataFrame:
    """Assign consecutive primary keys after `last_id`, sorted by `order_by`, and add `created_at`."""
    numbered = with_row_numbers(df, order_by, table.key, first=last_id + 1)
    return numbered.withColumn("created_at", timestamp_literal(loaded_at))


def get_delivered_keys(lines: DataFrame, table: Table) -> DataFrame:
    """Return the distinct parsed primary keys of all lines, including invalid lines."""
    return lines.select(parse_id(table.key).alias(table.key)).distinct()


def get_referenced_parent_keys(
    lines: DataFrame, table: Table, read_table: Callable[[Table], DataFrame]
) -> dict[Table, DataFrame]:
    """Return the stored parent keys that the lines reference, for use with `flag_foreign_keys`.

    A single scan collects the ids for all parents, with a bitmask of the columns each id occurs in.
    """
    if not table.parents:
        return {}
    value_cols_sql = ", ".join(
        f"{field.name}_value" for field in table.reference_fields
    )
    ids = (
        with_typed_values(lines, table.reference_fields)
        .selectExpr(f"posexplode(array({value_cols_sql})) AS (_at, _id)")
        .groupBy("_id")
        .agg(F.expr("bit_or(shiftleft(1L, _at)) AS _columns"))
    )
    parents = {}
    for index, parent in enumerate(table.parents):
        referenced_keys = ids.filter(f"bit_get(_columns, {index}) = 1").selectExpr(
            f"_id AS {parent.key}"
        )
        stored_keys = read_table(parent).select(parent.key)
        parents[parent] = prune_to_batch_keys(
            stored_keys, referenced_keys, [parent.key], grouped=True
        )
    return parents


def flag_duplicate_keys(
    lines: DataFrame,
    table: Table,
    stored: DataFrame | None = None,
    faults: DataFrame | None = None,
) -> DataFrame:
    """Add `<column>_first_line` and `<column>_stored` for each unique column.

    These hold the lowest line number with the same value and whether the value exists in `stored`.
    The first occurrence counts even if that line is rejected. Missing and unparseable values never
    match. Without `stored`, pass the result of `find_violating_values` as `faults` to avoid
    counting the values again.
    """
    if stored is not None and faults is not None:
        raise ValueError(
            "faults hold only repeated keys, so they cannot be checked against stored"
        )
    flagged = lines
    for field in table.unique_fields:
        conflicts = _find_conflicting_values(lines, field, table, stored, faults)
        flagged = join_group_aggregates(
            with_typed_values(flagged, [field]),
            conflicts,
            [f"{field.name}_value"],
            "line_no",
            "left",
        ).selectExpr(
            "* EXCEPT (_first_line, _lines, _stored)",
            f"coalesce(_first_line, line_no) AS {field.name}_first_line",
            f"_stored IS TRUE AS {field.name}_stored",
        )
    return flagged


def _find_conflicting_values(
    lines: DataFrame,
    field: Field,
    table: Table,
    stored: DataFrame | None,
    faults: DataFrame | None,
) -> DataFrame:
    """Return the distinct input values that are duplicated or already stored, usually few."""
    value_col = f"{field.name}_value"
    if faults is None:
        value_stats = _aggregate_line_stats(
            with_typed_values(lines, [field]), [value_col]
        )
    else:
        value_stats = faults.select(value_col, *_LINE_STATS_COLUMNS)
    if stored is None:
        return value_stats.filter("_lines > 1").withColumn("_stored", F.lit(False))
    stored_values = stored.selectExpr(f"{field.name} AS {value_col}", "true AS _stored")
    stored_values = prune_to_batch_keys(stored_values, value_stats, [value_col])
    if field.name != table.key:
        stored_values = stored_values.distinct()
    return value_stats.join(stored_values, value_col, "left").filter(
        "_lines > 1 OR _stored"
    )


def _aggregate_line_stats(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    aggregates = [F.expr("min(line_no) AS _first_line"), F.expr("count(*) AS _lines")]
    return aggregate_with_salts(lines, keys, aggregates, salt_by="line_no")


def flag_foreign_keys(
    lines: DataFrame, table: Table, parents: Mapping[Table, DataFrame]
) -> DataFrame:
    """Add `<column>_known` per foreign key. Each DataFrame in `parents` must have unique keys."""
    for field in table.reference_fields:
        value_col = f"{field.name}_value"
        parent = field.references
        parent_keys = parents[parent].selectExpr(
            f"{parent.key} AS {value_col}", "true AS _found"
        )
        lines = skew_join(
            with_typed_values(lines, [field]), parent_keys, [value_col], "left"
        ).selectExpr("* EXCEPT (_found)", f"_found IS NOT NULL AS {field.name}_known")
    return lines


def find_violating_values(
    lines: DataFrame, table: Table, parents: Mapping[Table, DataFrame]
) -> DataFrame:
    """Return the distinct values that violate a unique constraint or have no match in `parents`.

    Each row has one non-null `<column>_value`. Primary and foreign keys are counted in the same
    scan, and each distinct foreign key is looked up once, however many lines contain it.
    """
    key_field, *other_unique_fields = table.unique_fields
    id_fields = [key_field, *table.reference_fields]
    value_cols = [f"{field.name}_value" for field in id_fields]
    match_conditions = (
        f"_at = {index} AND {field.name}_known"
        for index, field in enumerate(id_fields)
        if index
    )
    violations = (
        with_typed_values(lines, id_fields)
        .selectExpr(
            "line_no", f"posexplode(array({', '.join(value_cols)})) AS (_at, _id)"
        )
        .filter("_id IS NOT NULL")
        .transform(_aggregate_line_stats, ["_at", "_id"])
        .filter("_at > 0 OR _lines > 1")
        # Copy the id into every column for the lookups, because null would be a hot join key.
        .withColumns(dict.fromkeys(value_cols, F.col("_id")))
        .transform(flag_foreign_keys, table, parents)
        .filter(f"NOT ({' OR '.join(match_conditions) or 'false'})")
        .selectExpr(
            *(
                f"IF(_at = {index}, _id, NULL) AS {value_col}"
                for index, value_col in enumerate(value_cols)
            ),
            *_LINE_STATS_COLUMNS,
        )
    )
    for field in other_unique_fields:
        value_stats = _aggregate_line_stats(
            with_typed_values(lines, [field]), [f"{field.name}_value"]
        )
        duplicates = value_stats.filter(
            f"_lines > 1 AND {field.name}_value IS NOT NULL"
        )
        violations = violations.unionByName(duplicates, allowMissingColumns=True)
    return violations


def flag_violations(lines: DataFrame, table: Table, faults: DataFrame) -> DataFrame:
    """Add the duplicate key and foreign key flags from the result of `find_violating_values`."""
    flagged = flag_duplicate_keys(lines, table, faults=faults)
    for field in table.reference_fields:
        value_col = f"{field.name}_value"
        unmatched_keys = faults.selectExpr(value_col, "true AS _unknown")
        flagged = skew_join(
            with_typed_values(flagged, [field]), unmatched_keys, [value_col], "left"
        ).selectExpr(
            "* EXCEPT (_unknown)",
            f"{value_col} IS NOT NULL AND _unknown IS NULL AS {field.name}_known",
        )
    return flagged


def cell_error(field: Field) -> Column:
    """Return `missing`, `too_long` or `wrong_type` if the cell violates the schema, else null."""
    missing_sql = "'missing'" if field.required else "NULL"
    if field.kind is FieldType.TEXT:
        invalid_clause = (
            f"WHEN length({field.name}) > {field.max_length} THEN 'too_long'"
        )
    else:
        invalid_clause = f"WHEN {field.name}_value IS NULL THEN 'wrong_type'"
    return F.expr(
        f"CASE WHEN coalesce({field.name}, '') = '' THEN {missing_sql} {invalid_clause} END"
    )


def domain_violation_conditions(table: Table) -> dict[str, Column]:
    """Map each column with a range or allowed-values constraint to its violation condition."""
    conditions = {}
    for field in table.fields:
        if field.kind is FieldType.MONEY:
            conditions[field.name] = F.expr(f"{field.name}_value < 0")
        elif field.kind is FieldType.QUANTITY:
            conditions[field.name] = F.expr(f"{field.name}_value <= 0")
        elif field.allowed:
            conditions[field.name] = ~F.col(f"{field.name}_value").isin(*field.allowed)
    return conditions


def _select_failing_cells(
    lines: DataFrame, table: Table, findings: Mapping[str, Column]
) -> DataFrame:
    """Unpivot `findings` to one row per line and column with a non-null `finding`."""
    finding_cols = [finding.alias(column) for column, finding in findings.items()]
    stack_args = ", ".join(f"'{column}', {column}" for column in findings)
    return (
        lines.select("line_no", *finding_cols)
        .selectExpr(
            f"'{table.name}' AS table_name",
            "line_no",
            f"stack({len(findings)}, {stack_args}) AS (column_name, finding)",
        )
        .filter("finding IS NOT NULL")
    )


def schema_violations(lines: DataFrame, table: Table) -> DataFrame:
    """Return the cells that do not conform to the schema, with the error code as `problem`."""
    findings = {field.name: cell_error(field) for field in table.fields}
    violations = _select_failing_cells(
        with_typed_values(lines, table.fields), table, findings
    )
    return violations.withColumnRenamed("finding", "problem")


def domain_violations(lines: DataFrame, table: Table) -> DataFrame:
    """Return the range and allowed-values violations, with the raw value as `cell`."""
    findings = {
        name: F.when(condition, F.col(name))
        for name, condition in domain_violation_conditions(table).items()
    }
    violations = _select_failing_cells(
        with_typed_values(lines, table.fields), table, findings
    )
    return violations.withColumnRenamed("finding", "cell")


def unique_violations(lines: DataFrame, table: Table, stored: DataFrame) -> DataFrame:
    """Return the cells in unique columns that duplicate an earlier line or a stored row."""
    flagged = flag_duplicate_keys(lines, table, stored)
    findings = {name: F.expr(f"""CASE WHEN {name}_first_line < line_no OR {name}_stored
                THEN struct({name}_first_line AS first_line_no, {name}_stored AS is_stored)
            END""") for name in (field.name for field in table.unique_fields)}
    return (
        _select_failing_cells(flagged, table, findings)
        .select("*", "finding.*")
        .drop("finding")
    )


def reference_violations(
    lines: DataFrame, table: Table, parents: Mapping[Table, DataFrame]
) -> DataFrame:
    """Return the parseable foreign keys that have no parent row, with the key as `missing_id`."""
    flagged = flag_foreign_keys(lines, table, parents)
    findings = {
        field.name: F.expr(f"IF({field.name}_known, NULL, {field.name}_value)")
        for field in table.reference_fields
    }
    return _select_failing_cells(flagged, table, findings).withColumnRenamed(
        "finding", "missing_id"
    )
