"""Order-dependent operations that avoid sorting a whole table or a hot key in one task.

A window function sends all rows of a key to one task. Here rows are range-partitioned by both the
key and the sort columns, so a hot key can span multiple partitions. Each partition is scanned
independently, and a summary of at most two rows per partition carries state across boundaries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.arguments import require_positive
from tillhouse.sources.scratch import checkpoint


class RunningAggregate(NamedTuple):
    """An aggregate of the SQL expression `value` over preceding rows (following if `backwards`)."""

    function: str
    value: str
    backwards: bool = False


# SQL templates that merge two partial results of each supported aggregate; either may be null.
_COMBINE_TEMPLATES = {
    "sum": "coalesce({0}, 0) + coalesce({1}, 0)",
    "max": "greatest({0}, {1})",
    "min": "least({0}, {1})",
}


def sum_before(value: str) -> RunningAggregate:
    """Define a running sum over the preceding rows, or 0 if there are none."""
    return RunningAggregate("sum", value)


def max_before(value: str) -> RunningAggregate:
    """Define a running maximum over the preceding rows, ignoring nulls."""
    return RunningAggregate("max", value)


def min_after(value: str) -> RunningAggregate:
    """Define a running minimum over the following rows, ignoring nulls."""
    return RunningAggregate("min", value, backwards=True)


def _partition_by_range(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort the rows, adding the partition id `_range` and a `_position`.

    `_position` increases in sort order and is consecutive within a partition. Range boundaries are
    sampled, so the result is checkpointed to keep them stable for downstream use.
    """
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return checkpoint(
        partitioned.selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _position",
        )
    )


def with_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, first: int = 1
) -> DataFrame:
    """Add consecutive row numbers sorted by `order_by`, starting at `first`, with one shuffle."""
    partitioned = _partition_by_range(df, order_by)
    offsets = (
        partitioned.groupBy("_range")
        .agg(F.expr("count(*) AS size"), F.expr("min(_position) AS start"))
        .selectExpr(
            "_range", "sum(size) OVER (ORDER BY _range) - size - start AS _shift"
        )
    )
    # Safe to broadcast: `offsets` has one row per shuffle partition.
    numbered = partitioned.join(F.broadcast(offsets), "_range")
    return numbered.selectExpr(
        *df.columns, f"_position + _shift + {first}L AS {output_col}"
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add running aggregates per `keys` group, sorted by `order_by`, excluding the current row."""
    group_sql = f"struct({', '.join(keys)})" if keys else "0"
    partitioned = _partition_by_range(df, [*keys, *order_by]).selectExpr(
        "*", f"{group_sql} AS _group"
    )

    # Only the first and last group of a partition can cross a partition boundary.
    boundary_rows = partitioned
    if keys:
        first_key_sql, last_key_sql = (
            ", ".join(f"{function}({key}, _position) AS {key}" for key in keys)
            for function in ("min_by", "max_by")
        )
        boundary_keys = F.expr(
            f"explode(array(struct({first_key_sql}), struct({last_key_sql}))) AS _group"
        )
        boundary_groups = partitioned.groupBy("_range").agg(boundary_keys)
        boundary_rows = partitioned.join(
            F.broadcast(boundary_groups), ["_range", "_group"], "left_semi"
        )
    carryover = (
        boundary_rows.groupBy("_range", "_group")
        .agg(
            *(
                F.expr(f"{agg.function}({agg.value}) AS {name}")
                for name, agg in aggregates.items()
            )
        )
        .selectExpr(
            "_range",
            "_group",
            *(
                f"{_window_sql(agg._replace(value=name), '_group', '_range')} AS _carried_{name}"
                for name, agg in aggregates.items()
            ),
        )
    )

    partition_by = ", ".join(["_range", *keys])
    local_aggregates = partitioned.selectExpr(
        "*",
        *(
            f"{_window_sql(agg, partition_by, '_position')} AS _own_{name}"
            for name, agg in aggregates.items()
        ),
    )
    # Everything broadcast in this function has at most two rows per shuffle partition.
    return local_aggregates.join(
        F.broadcast(carryover), ["_range", "_group"], "left"
    ).selectExpr(
        *df.columns,
        *(
            f"{_COMBINE_TEMPLATES[agg.function].format(f'_carried_{name}', f'_own_{name}')} AS {name}"
            for name, agg in aggregates.items()
        ),
    )


def _window_sql(agg: RunningAggregate, partition_by: str, order_by: str) -> str:
    return (
        f"{agg.function}({agg.value}) OVER (PARTITION BY {partition_by} "
        f"ORDER BY {order_by} {'DESC' if agg.backwards else 'ASC'} "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    look_ahead: bool = False,
) -> DataFrame:
    """Join each left row to the latest right row with the same `keys` at or before its `time_col`.

    The match is added as `before`, a struct of `time_col` and the other non-key columns of `right`.
    Ties are broken by the greatest struct. With `look_ahead`, `after` holds the smallest struct
    later than the left row. Null keys never match. The inputs are unioned and sorted rather than
    joined, so the cost scales with the sum of their sizes, not the product.
    """
    value_cols = [column for column in right.columns if column not in (*keys, time_col)]
    right_structs = right.dropna(subset=[*keys, time_col]).select(
        *keys, time_col, F.struct(time_col, *value_cols).alias("_mark")
    )
    combined = left.unionByName(right_structs, allowMissingColumns=True)
    aggregates = {"before": max_before("_mark")} | (
        {"after": min_after("_mark")} if look_ahead else {}
    )
    # The hash lets range partitioning split a large group of rows with the same timestamp.
    order_by = [time_col, F.isnull("_mark"), F.xxhash64(*combined.columns)]
    return (
        with_running_aggregates(combined, keys, order_by, aggregates)
        .filter("_mark IS NULL")
        .drop("_mark")
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1 in `rank_col`.

    Spark also applies the limit map-side, so a skewed group is reduced before the shuffle.
    """
    require_positive(limit=limit)
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(f"{rank_col} <= {limit}")
