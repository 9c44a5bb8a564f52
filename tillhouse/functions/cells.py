"""Parse and validate raw string columns.

Every function operates on a string column identified by name. Parsers return null for malformed or
out-of-range input; predicates never return null. Spark's casts are too permissive on their own
(`NaN`, `1d`, `2030-3-5`), so values are validated against a regex before casting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.schema import Field, FieldType

_EXPONENT = r"(?:[eE][+-]?\d+)?"
_MAGNITUDE = rf"(?:(?:\d++\.?\d*|\.\d+){_EXPONENT}|(?i:inf|infinity))"
_NUMBER = rf"^ *[+-]?{_MAGNITUDE} *\z"
_UNSIGNED = rf"^ *\+?{_MAGNITUDE} *\z"
_SIGNED = rf"^ *-{_MAGNITUDE} *\z"
_ZERO = rf"^ *[+-]?(?:0++\.?0*|\.0+){_EXPONENT} *\z"
_PLAIN_ID = r"^\d{1,18}\z"

# ISO 8601: a date, optionally followed by any single-character separator, a time and an offset.
_HOUR = r"(?:[01]\d|2[0-3])"
_TIME_OF_DAY = rf"{_HOUR}(?::[0-5]\d(?::[0-5]\d(?:\.\d{{3}}(?:\d{{3}})?)?)?)?"
_OFFSET = rf"(?:Z|[+-]{_HOUR}:[0-5]\d(?::[0-5]\d(?:\.\d{{6}})?)?)"
_LOCAL_TIMESTAMP = (
    rf"(?s)^(?!0000)\d{{4}}-\d\d-\d\d(?:\z|.{_TIME_OF_DAY}(?={_OFFSET}?\z))"
)


def read_text(cell: str) -> Column:
    """Convert empty strings to null and leave all other values unchanged."""
    return F.expr(f"IF({cell} = '', NULL, {cell})")


def parse_id(cell: str) -> Column:
    """Parse a 64-bit integer ID: `7`, `007` and `7.0` all yield 7, while `7.5` yields null."""
    # An ID has at most 19 significant digits, so this decimal type holds it without rounding.
    as_decimal = f"try_cast({cell} AS decimal(38,19))"
    significant_digits = f"btrim(regexp_replace({cell}, '[eE].*|[^0-9]', ''), '0')"
    return F.expr(f"""CASE
            WHEN {cell} RLIKE r'{_PLAIN_ID}' THEN try_cast({cell} AS bigint)
            WHEN {cell} RLIKE r'{_ZERO}' THEN 0
            WHEN {cell} RLIKE r'{_NUMBER}' AND abs(try_cast({cell} AS double)) >= 1
                AND length({significant_digits}) <= 19 AND {as_decimal} % 1 = 0
                THEN try_cast({as_decimal} AS bigint)
        END""")


def _parse_decimal(cell: str, decimal_type: str) -> Column:
    # Short-circuit tiny values to zero: rounding `1e-999999999` as a decimal would take hours.
    return F.expr(f"""CASE WHEN {cell} RLIKE r'{_NUMBER}' THEN
            try_cast(IF(abs(try_cast({cell} AS double)) < 1e-3, '0', {cell}) AS {decimal_type})
        END""")


def parse_money(cell: str) -> Column:
    """Parse a monetary amount, rounding half away from zero to cents."""
    return _parse_decimal(cell, FieldType.MONEY.value)


def parse_quantity(cell: str) -> Column:
    """Parse a quantity as a 32-bit integer, rounding half away from zero."""
    return _parse_decimal(cell, "decimal(10,0)").try_cast(FieldType.QUANTITY.value)


def parse_timestamp(cell: str) -> Column:
    """Parse an ISO 8601 string as `timestamp_ntz`. Any UTC offset is dropped, not applied."""
    local_time = f"regexp_extract({cell}, r'{_LOCAL_TIMESTAMP}', 0)"
    return F.expr(
        f"try_cast(overlay({local_time} PLACING ' ' FROM 11) AS timestamp_ntz)"
    )


_PARSERS = {
    FieldType.ID: parse_id,
    FieldType.MONEY: parse_money,
    FieldType.QUANTITY: parse_quantity,
    FieldType.TIME: parse_timestamp,
    FieldType.TEXT: read_text,
}


def parse_field(field: Field) -> Column:
    """Parse the column named `field.name` into the field's storage type."""
    return _PARSERS[field.kind](field.name).alias(field.name)


def is_negative(cell: str) -> Column:
    """Check whether the value is a negative number before rounding."""
    return F.expr(
        f"({cell} RLIKE r'{_SIGNED}' AND {cell} NOT RLIKE r'{_ZERO}') IS TRUE"
    )


def is_non_negative(cell: str) -> Column:
    """Check whether the value is a non-negative number before rounding."""
    return F.expr(f"({cell} RLIKE r'{_UNSIGNED}' OR {cell} RLIKE r'{_ZERO}') IS TRUE")


def is_positive(cell: str) -> Column:
    """Check whether the value is a positive number before rounding."""
    return F.expr(
        f"({cell} RLIKE r'{_UNSIGNED}' AND {cell} NOT RLIKE r'{_ZERO}') IS TRUE"
    )


def is_one_of(cell: str, values: Sequence[str]) -> Column:
    """Check whether the value exactly matches one of `values`."""
    return F.col(cell).isin(*values).eqNullSafe(True)


def looks_like_email(cell: str) -> Column:
    """Check whether the value contains both `@` and `.` in any position."""
    return F.expr(f"(contains({cell}, '@') AND contains({cell}, '.')) IS TRUE")
