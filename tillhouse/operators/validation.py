"""Row-level validation rules and error messages for delivered data.

Every rule is evaluated on every row, and error messages are collected in rule order.
Validation rules check only the raw text of a delivery. Constraint rules enforce the constraints
of the stored tables and depend on the columns added by `integrity`.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import cells
from tillhouse.operators.integrity import (
    cell_error,
    domain_violation_conditions,
    flag_duplicate_keys,
    with_typed_values,
)
from tillhouse.schema import Field, FieldType, Table

ERRORS_COLUMN = "validation_errors"
ERROR_SEPARATOR = "; "
MALFORMED_ROW = "Malformed row (more fields than the header)"

# Error message for each validated column, by table and in reporting order.
_ERROR_MESSAGES = {
    "users": {
        "email": "Invalid email format",
        "signup_date": "Invalid signup_date timestamp",
    },
    "products": {
        "price": "Invalid price (must be non-negative)",
    },
    "orders": {
        "order_date": "Invalid order_date timestamp",
        "total_amount": "Invalid total_amount (must be non-negative)",
        "status": "Invalid status (must be one of ['pending', 'paid', 'cancelled', 'shipped'])",
    },
    "order_items": {
        "quantity": "Invalid quantity (must be positive)",
        "unit_price": "Invalid unit_price (must be non-negative)",
    },
    "events": {
        "event_timestamp": "Invalid event_timestamp",
        "event_type": (
            "Invalid event_type (must be one of ['page_view', 'add_to_cart', 'purchase'])"
        ),
    },
}


class Rule(NamedTuple):
    """A rule that reports `message` for rows where `broken` is true."""

    message: str | Column
    broken: Column


class ValidationSplit(NamedTuple):
    valid: DataFrame
    invalid: DataFrame


def error_messages(rules: Sequence[Rule]) -> Column:
    """Return the messages of the failed rules as an array."""
    messages = (F.when(rule.broken, rule.message).otherwise("") for rule in rules)
    return F.array_remove(F.array(*messages), "")


def concat_error_messages(rules: Sequence[Rule]) -> Column:
    """Concatenate the messages of the failed rules, returning an empty string if none failed."""
    return F.concat_ws(
        ERROR_SEPARATOR, *(F.when(rule.broken, rule.message) for rule in rules)
    )


def with_errors(lines: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add `validation_errors`, which is null for rows that pass every rule.

    A CSV row that could not be mapped to its header has no values to check and only gets the
    `MALFORMED_ROW` error.
    """
    errors = concat_error_messages(rules)
    if "malformed_row" in lines.columns:
        errors = F.nvl2("malformed_row", F.lit(MALFORMED_ROW), errors)
    return lines.withColumn(ERRORS_COLUMN, F.nullif(errors, F.lit("")))


def _has_valid_format(field: Field) -> Column:
    if field.kind is FieldType.TIME:
        return F.expr(f"{field.name}_value IS NOT NULL")
    if field.kind is FieldType.MONEY:
        return cells.is_non_negative(field.name)
    if field.kind is FieldType.QUANTITY:
        return cells.is_positive(field.name)
    if field.allowed:
        return cells.is_one_of(field.name, field.allowed)
    return cells.looks_like_email(field.name)


def duplicate_rules(table: Table) -> list[Rule]:
    """Build rules that reject all but the first row per unique key. Requires `flag_duplicate_keys`."""
    return [
        Rule(f"Duplicate {field.name}", F.expr(f"{field.name}_first_line < line_no"))
        for field in table.unique_fields
    ]


def format_rules(table: Table) -> list[Rule]:
    """Build rules that check emails, timestamps, allowed values and numeric signs in raw input."""
    fields_by_name = {field.name: field for field in table.fields}
    return [
        Rule(message, ~_has_valid_format(fields_by_name[column]))
        for column, message in _ERROR_MESSAGES[table.name].items()
    ]


def validation_rules(table: Table) -> list[Rule]:
    """Build the duplicate and format rules, which do not depend on stored data."""
    return [*duplicate_rules(table), *format_rules(table)]


def column_rules(table: Table) -> list[Rule]:
    """Build rules that reject missing values, schema violations and domain violations."""
    schema_rules = [
        Rule(f"Missing or unstorable {field.name}", F.isnotnull(cell_error(field)))
        for field in table.fields
    ]
    domain_rules = [
        Rule(f"Disallowed {name}", condition)
        for name, condition in domain_violation_conditions(table).items()
    ]
    return schema_rules + domain_rules


def stored_key_rules(table: Table) -> list[Rule]:
    """Build rules that reject existing unique keys. Requires `flag_duplicate_keys` with stored rows."""
    return [
        Rule(f"Already stored {field.name}", F.expr(f"{field.name}_stored"))
        for field in table.unique_fields
    ]


def foreign_key_rules(table: Table) -> list[Rule]:
    """Build rules that reject foreign keys with no parent row. Requires `flag_foreign_keys`."""
    return [
        Rule(
            f"Unknown {field.name}",
            F.expr(f"{field.name}_value IS NOT NULL AND NOT {field.name}_known"),
        )
        for field in table.reference_fields
    ]


def validate(
    lines: DataFrame, table: Table, extra_rules: Sequence[Rule] = ()
) -> DataFrame:
    """Validate `lines` and add `validation_errors`, which is null for valid rows."""
    flagged = with_typed_values(flag_duplicate_keys(lines, table), table.fields)
    validated = with_errors(flagged, [*validation_rules(table), *extra_rules])
    return validated.select(*lines.columns, ERRORS_COLUMN)


def split(
    lines: DataFrame, table: Table, extra_rules: Sequence[Rule] = ()
) -> ValidationSplit:
    """Split `lines` into valid rows and invalid rows with errors, keeping all input columns."""
    validated = validate(lines, table, extra_rules)
    return ValidationSplit(
        valid=validated.filter(f"{ERRORS_COLUMN} IS NULL").drop(ERRORS_COLUMN),
        invalid=validated.filter(f"{ERRORS_COLUMN} IS NOT NULL"),
    )
