"""Argument validation that runs before any Spark job starts."""

from __future__ import annotations

import re
from datetime import date


def require_positive(**arguments: int) -> None:
    """Raise `ValueError` if any argument is not a positive integer."""
    for name, value in arguments.items():
        if isinstance(value, bool) or not isinstance(value, int) or value < 1:
            raise ValueError(f"{name} must be a positive integer, got {value!r}")


def parse_day(day: date | str | None) -> date:
    """Parse a date argument. Strings must be in `YYYY-MM-DD` format."""
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", str(day)):
        raise ValueError(f"expected a date as YYYY-MM-DD, got {day!r}")
    return date.fromisoformat(str(day))
