"""Predefined validation queries for a dataset folder's delivery, posted events and feed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import feed, inspection, payloads, quality, validation
from tillhouse.schema import EVENTS, ORDER_ITEMS, ORDERS, PRODUCTS, USERS, Table
from tillhouse.sources.dataset import Dataset


def _validate_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    validated = validation.validate(Dataset(spark, data_dir).delivered(table), table)
    return validated.select("line_no", table.key, validation.ERRORS_COLUMN)


def validate_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivered user with its validation errors, if any."""
    return _validate_table(spark, data_dir, USERS)


def validate_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivered product with its validation errors, if any."""
    return _validate_table(spark, data_dir, PRODUCTS)


def validate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivered order with its validation errors, if any."""
    return _validate_table(spark, data_dir, ORDERS)


def validate_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivered order item with its validation errors, if any."""
    return _validate_table(spark, data_dir, ORDER_ITEMS)


def validate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivered event with its validation errors, if any."""
    return _validate_table(spark, data_dir, EVENTS)


def delivery_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile delivered columns: missing and distinct counts, longest and most frequent value."""
    return inspection.profile_columns(Dataset(spark, data_dir).delivery())


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered values that do not conform to the target schema."""
    return inspection.find_schema_violations(Dataset(spark, data_dir).delivery())


def check_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered values that violate a range or allowed-values constraint."""
    return inspection.find_domain_violations(Dataset(spark, data_dir).delivery())


def unique_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered keys that are duplicated in the delivery or conflict with stored rows."""
    dataset = Dataset(spark, data_dir)
    return inspection.find_unique_violations(
        dataset.delivery(), dataset.stored_tables()
    )


def fk_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered foreign keys with no stored or delivered user, product or order."""
    dataset = Dataset(spark, data_dir)
    return inspection.find_foreign_key_violations(
        dataset.delivery(), dataset.stored_tables()
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the five data quality checks on both the stored tables and the delivery."""
    dataset = Dataset(spark, data_dir)
    stored = quality.check_stored_tables(dataset.stored_tables()).selectExpr(
        "'stored' AS source", "*"
    )
    delivery = quality.check_delivery(dataset.delivery()).selectExpr(
        "'delivery' AS source", "*"
    )
    return stored.unionByName(delivery)


def orphan_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered items whose order is not in the delivery, as counted by the quality gate."""
    dataset = Dataset(spark, data_dir)
    return quality.find_orphan_lines(
        dataset.delivered(ORDER_ITEMS), dataset.delivered(ORDERS)
    )


def event_batch_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode request bodies into elements, with a rejection reason for bodies that have none."""
    elements = payloads.explode_batches(Dataset(spark, data_dir).event_batches)
    serialized = payloads.with_json_text(elements)
    return serialized.select(
        "batch_id", "element_index", "json_kind", "event", "refusal"
    )


def validate_event_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posted event with all its validation errors."""
    elements = payloads.explode_batches(Dataset(spark, data_dir).event_batches)
    validated = payloads.validate_payloads(elements.filter("element_index >= 0"))
    return validated.select("batch_id", "element_index", "errors")


def feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the feed files into typed payment records."""
    return feed.parse_records(Dataset(spark, data_dir).feed_files)


def _feed_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.aggregate_file_totals(
        feed.parse_files(Dataset(spark, data_dir).feed_files)
    )


def feed_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record counts and total amount for each feed file."""
    return _feed_totals(spark, data_dir).drop("start_time", "end_time")


def feed_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routing outcome for each feed file as a dry run."""
    return feed.with_routing(_feed_totals(spark, data_dir)).select(
        "file_name", "outcome", "status"
    )


def feed_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return elapsed time, valid record percentage and throughput for each finished file."""
    finished = _feed_totals(spark, data_dir).filter("end_time IS NOT NULL")
    return feed.with_metrics(finished).select(
        "file_name",
        "elapsed_time_in_millisecs",
        "elapsed_time_in_secs",
        "valid_transac_perc",
        "tps",
    )


def feed_job_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the nested job record for each feed file from its logged timestamps."""
    return feed.build_job_records(feed.with_job_ids(_feed_totals(spark, data_dir)))
