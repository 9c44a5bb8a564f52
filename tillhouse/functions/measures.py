"""Shared business metric expressions. Ratios accept column names or SQL expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.schema import EVENT_TYPES

# One count column per event type, in funnel order.
STAGE_COUNT_COLUMNS = ("page_views", "add_to_carts", "purchases")


def ratio(numerator: str, denominator: str, precision: int = 20) -> Column:
    """Divide and round half away from zero to two places; return null if the denominator is 0.

    Decimal division already rounds, and rounding a second time can be off by 0.01, so the result
    is computed in hundredths using integer division.
    """
    dividend = f"CAST({numerator} AS decimal(33,2))"
    divisor = f"CAST({denominator} AS decimal(33,2))"
    rounding_offset = f"IF({dividend} < 0, -1, 1) * abs({divisor})"
    hundredths = f"IF({divisor} = 0, NULL, (200 * {dividend} + {rounding_offset}) DIV (2 * {divisor}))"
    return F.expr(f"CAST({hundredths} * 0.01 AS decimal({precision},2))")


def percentage(numerator: str, denominator: str, precision: int = 20) -> Column:
    """Return `numerator` as a percentage of `denominator`, rounded as in `ratio`."""
    return ratio(f"100 * ({numerator})", denominator, precision)


def item_amount() -> Column:
    """Return the line total of an order item."""
    return F.expr("quantity * unit_price")


def stage_counts() -> list[Column]:
    """Return aggregate expressions that count the events in each funnel stage."""
    return [
        F.expr(f"count_if(event_type = '{event_type}') AS {name}")
        for event_type, name in zip(EVENT_TYPES, STAGE_COUNT_COLUMNS)
    ]


def stage_rates() -> dict[str, Column]:
    """Return the funnel conversion rates, computed from the `stage_counts` columns."""
    return {
        "cart_rate": percentage("add_to_carts", "page_views"),
        "purchase_rate": percentage("purchases", "add_to_carts"),
    }


def sum_columns(*columns: str) -> list[Column]:
    """Return aggregate expressions that sum each column and preserve its name."""
    return [F.expr(f"sum({column}) AS {column}") for column in columns]


def coalesce_to_zero(*columns: str) -> dict[str, Column]:
    """Return a `withColumns` mapping that replaces nulls with 0, for use after an outer join."""
    return {column: F.expr(f"coalesce({column}, 0)") for column in columns}
