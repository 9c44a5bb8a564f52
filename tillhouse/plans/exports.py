"""Exports for consumers outside Spark. Each export creates a new version of its output folder."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillhouse.analytics.revenue import DAILY_REVENUE_SCHEMA
from tillhouse.functions.json_values import JSON_OPTIONS
from tillhouse.sources.csv_files import read_own_csv, write_csv
from tillhouse.sources.editions import current_edition, new_edition

_DOCUMENT_SCHEMA = "user_id bigint, document string, order_count int, item_count bigint"


@dataclass(frozen=True)
class RevenueExport:
    path: str
    row_count: int
    total_revenue: Decimal


def export_daily_revenue(daily_revenue: DataFrame, folder: str) -> RevenueExport:
    """Write daily revenue (at most one row per day) to a single CSV file, oldest day first."""
    observation = Observation()
    sorted_revenue = (
        daily_revenue.repartition(1)
        .sortWithinPartitions("order_day")
        .observe(
            observation,
            F.expr("count(*) AS row_count"),
            F.expr("coalesce(sum(daily_revenue), 0) AS total_revenue"),
        )
    )
    with new_edition(daily_revenue.sparkSession, folder) as path:
        write_csv(sorted_revenue, path)
    return RevenueExport(path, **observation.get)


def read_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current revenue export, adding each row's position in the file as `row_no`."""
    daily_revenue = read_own_csv(
        spark, current_edition(spark, folder), DAILY_REVENUE_SCHEMA
    )
    # The single file is read by one task, so the generated ids are consecutive.
    return daily_revenue.withColumn(
        "row_no", F.expr("monotonically_increasing_id() + 1")
    )


def export_json(df: DataFrame, folder: str) -> str:
    """Write a DataFrame as JSON Lines and return the output path."""
    with new_edition(df.sparkSession, folder) as path:
        df.write.options(**JSON_OPTIONS).json(path)
    return path


def export_order_documents(documents: DataFrame, folder: str) -> str:
    """Write one JSON line per user, with the order history nested under `document`."""
    json_line = F.expr("""concat(
            '{"user_id":', user_id, ',"order_count":', order_count, ',"item_count":', item_count,
            ',"document":', document, '}'
        )""")
    with new_edition(documents.sparkSession, folder) as path:
        documents.select(json_line).write.text(path)
    return path


def read_order_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current order history export, with `document` as a JSON string."""
    return spark.read.json(
        current_edition(spark, folder), _DOCUMENT_SCHEMA, mode="FAILFAST"
    )
