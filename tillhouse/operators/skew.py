"""Skew-resistant joins that distribute hot keys across the cluster."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One salt per bit of the bitmask that tracks which salts occur in a group. Adaptive query execution
# (AQE) splits a salted partition further if it is still too large.
_NUM_SALTS = 64


def skew_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows`, which may contain hot keys, to a `table` with few rows per key.

    AQE splits a skewed join partition only if both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. This rules out the most common case, a table that
    was just aggregated by the same keys. Adding a hash of the keys as an extra join key forces a
    dedicated shuffle on each side, so skewed partitions can always be split.
    """
    # Equal values only produce the same hash if they have the same type.
    column_types = dict(rows.dtypes)
    typed_keys = ", ".join(f"try_cast({key} AS {column_types[key]})" for key in keys)
    key_hash = F.expr(f"hash({typed_keys}) AS _digest")
    joined = rows.select("*", key_hash).join(
        table.select("*", key_hash), [*keys, "_digest"], how
    )
    return joined.drop("_digest")


def aggregate_with_salts(
    rows: DataFrame, keys: Sequence[str], agg_exprs: Sequence[Column], salt_by: str
) -> DataFrame:
    """Compute `agg_exprs` and a bitmask of the salts in each group, using map-side aggregation.

    The `salt_by` column should vary within a group.
    """
    salt_mask = F.expr(f"bit_or(shiftleft(1L, {_salt_expr(salt_by)})) AS _salts")
    return rows.groupBy(*keys).agg(*agg_exprs, salt_mask)


def join_group_aggregates(
    rows: DataFrame,
    aggregates: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join `aggregate_with_salts` output to `rows`, salting to spread each group across tasks.

    `aggregates` may be filtered or have extra columns. Each of its rows is replicated only for the
    salts present in that group, so replicas never outnumber the input rows. Null keys never match.
    """
    salts_expr = (
        f"filter(sequence(0, {_NUM_SALTS - 1}), salt -> bit_get(_salts, salt) = 1)"
    )
    replicated = aggregates.selectExpr(
        "* EXCEPT (_salts)", f"explode({salts_expr}) AS _salt"
    )
    salted = rows.selectExpr("*", f"{_salt_expr(salt_by)} AS _salt")
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], agg_exprs: Sequence[Column], salt_by: str
) -> DataFrame:
    """Add group aggregates to each row, as a skew-resistant alternative to a window over `keys`."""
    return join_group_aggregates(
        rows, aggregate_with_salts(rows, keys, agg_exprs, salt_by), keys, salt_by
    )


def _salt_expr(column: str) -> str:
    return f"pmod(hash({column}), {_NUM_SALTS})"
