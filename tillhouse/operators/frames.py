"""General-purpose DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer treats as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def pushdown_barrier(*columns: Column) -> Column:
    """Wrap expensive named columns so that predicate pushdown does not evaluate them again.

    Spark pushes a filter below a projection by inlining the projection's expressions into it,
    but it never does so with the output of a generator.
    """
    return F.inline(F.array(F.struct(*columns)))


def fill_missing_dates(daily: DataFrame, day: str) -> DataFrame:
    """Add rows for missing dates between the first and the last, with 0 in every other column.

    `daily` must have one row per day, so the unpartitioned window is bounded by the date range
    rather than the data volume.
    """
    measures = [column for column in daily.columns if column != day]
    gap_end = f"coalesce(date_sub(lead({day}) OVER (ORDER BY {day}), 1), {day})"
    return (
        daily.selectExpr("*", f"{gap_end} AS _until")
        .selectExpr(*measures, f"posexplode(sequence({day}, _until)) AS (_gap, {day})")
        .selectExpr(
            day, *(f"IF(_gap = 0, {column}, 0) AS {column}" for column in measures)
        )
    )
