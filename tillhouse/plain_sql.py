"""Reference SQL that defines each query's expected result, without optimizing for scale.

The statements use the DuckDB dialect and live in a `sql` folder next to the code they describe.
Tests compare the Spark results against them. `{{package/name}}` in a statement includes another
file, and `{{package/name text}}` also substitutes `text` for `$1` in that file.
"""

from __future__ import annotations

import re
from importlib.resources import files

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+/\w+)(?: (.+?))?\}\}")


def load_sql(name: str, argument: str | None = None) -> str:
    """Load the SQL statement identified by `package/name` and resolve its includes."""
    package, file_stem = name.split("/")
    sql = (
        (files(f"tillhouse.{package}") / "sql" / f"{file_stem}.sql")
        .read_text("utf-8")
        .strip()
    )
    if argument:
        sql = sql.replace("$1", argument)
    return _INCLUDE_PATTERN.sub(lambda match: load_sql(*match.groups()), sql)
