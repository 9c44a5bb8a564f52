"""Payment feed reports: latest transaction state, feed health and payment-to-order matching."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.arguments import require_positive
from tillhouse.functions.clock import day_of
from tillhouse.operators.feed import (
    parse_records,
    aggregate_file_totals,
    good_record_percentage,
    parse_files,
)
from tillhouse.operators.ordering import as_of_join
from tillhouse.operators.skew import skew_join
from tillhouse.sources.scratch import checkpoint


def latest_transactions(records: DataFrame) -> DataFrame:
    """Deduplicate valid `records` to the latest one per transaction, with an occurrence count.

    Timestamp ties are broken by the highest file name, then the highest record number.
    """
    latest_record_sql = (
        "max(struct(transaction_time, file_name, record_no, customer, amount, status))"
    )
    return (
        records.groupBy("transaction_id")
        .agg(
            F.expr(latest_record_sql).alias("newest"), F.count("*").alias("times_seen")
        )
        .select(
            "transaction_id",
            "newest.customer",
            "newest.amount",
            "newest.status",
            "newest.transaction_time",
            "newest.file_name",
            "times_seen",
        )
    )


def site_health(files: DataFrame) -> DataFrame:
    """Return failed, unfinished and duplicate file counts and valid record rate per site and day.

    A duplicate is a file with records whose content matches an earlier file from any site. Files
    are compared by SHA-256, and duplicates are counted as files with records minus originals,
    which avoids shuffling file contents or large groups of duplicates.
    """
    hashed_files = files.select(
        "file_name",
        "start_time",
        "content",
        F.expr("coalesce(nullif(site_name, ''), 'unknown') AS site_name"),
        day_of("start_time").alias("feed_day"),
        F.expr("end_time IS NOT NULL AS finished"),
        F.expr("unhex(sha2(content, 256)) AS digest"),
    )
    file_totals = checkpoint(aggregate_file_totals(parse_files(hashed_files)))
    original_counts = (
        file_totals.filter("raw_lines > 0")
        .groupBy("digest")
        .agg(
            F.expr(
                "min(struct(start_time, file_name, site_name, feed_day)) AS original"
            )
        )
        .groupBy("original.site_name", "original.feed_day")
        .agg(F.count("*").alias("originals"))
    )
    return (
        file_totals.groupBy("site_name", "feed_day")
        .agg(
            F.expr("count(*) AS file_count"),
            F.expr("count_if(NOT finished) AS unfinished_files"),
            F.expr("count_if(finished AND records_ok = 0) AS error_files"),
            F.expr("count_if(raw_lines > 0) AS copied_files"),
            F.expr("sum(IF(finished, raw_lines, 0)) AS raw_lines"),
            F.expr("sum(IF(finished, records_ok, 0)) AS records_ok"),
        )
        .join(original_counts, ["site_name", "feed_day"], "left")
        .withColumn("copied_files", F.expr("copied_files - coalesce(originals, 0)"))
        .withColumn("valid_transac_perc", good_record_percentage())
        .drop("originals")
    )


def payment_order_match(
    files: DataFrame, orders: DataFrame, users: DataFrame, hours: int = 48
) -> DataFrame:
    """Match each valid payment record to the latest order within a lookback window of `hours`.

    The join keys are customer name and amount. Ties on order time are broken by the higher order
    id. `order_id` is null for unmatched payments.
    """
    require_positive(hours=hours)
    valid_records = parse_records(files).filter("is_good").drop("status", "is_good")
    payments = checkpoint(valid_records.withColumnRenamed("transaction_time", "time"))
    customer_orders = skew_join(orders, users, ["user_id"]).selectExpr(
        "trim(full_name) AS customer",
        "total_amount AS amount",
        "order_date AS time",
        "order_id",
    )
    return as_of_join(
        payments, customer_orders, ["customer", "amount"], "time"
    ).selectExpr(
        "file_name",
        "record_no",
        "transaction_id",
        f"IF(before.time >= time - INTERVAL {hours} HOURS, before.order_id, NULL) AS order_id",
    )
