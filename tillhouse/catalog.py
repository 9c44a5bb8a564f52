"""Registries of reports, inspections and streams, with helpers to bind their tables and options."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from fractions import Fraction
from inspect import Parameter, signature
from typing import Any, get_args

from pyspark.sql import DataFrame

from tillhouse.analytics import (
    activity,
    attribution,
    baskets,
    browsing,
    customers,
    estimates,
    funnels,
    orders,
    payments,
    products,
    retention,
    revenue,
)
from tillhouse.arguments import parse_day
from tillhouse.models import (
    cart_conversion,
    categories,
    churn,
    forecast,
    recommendations,
    segments,
)
from tillhouse.operators import inspection, quality
from tillhouse.plans import event_log, feed
from tillhouse.schema import MONTH_PARTITIONS
from tillhouse.sources.warehouse import Snapshot
from tillhouse.streaming import events as live_events
from tillhouse.streaming import revenue as live_revenue
from tillhouse.streaming import shoppers as live_shoppers

REPORTS = {
    "daily_revenue": revenue.daily_revenue,
    "daily_revenue_range": revenue.daily_revenue_between,
    "revenue_trend": revenue.revenue_trend,
    "order_status_monthly": revenue.order_status_monthly,
    "product_revenue": products.product_revenue,
    "top_products": products.top_products,
    "top_products_recent": products.top_products_recent,
    "top_products_per_category": products.top_products_per_category,
    "top_products_rolling": products.top_products_rolling,
    "product_revenue_share": products.product_revenue_share,
    "category_revenue_rollup": products.category_revenue_rollup,
    "user_orders": orders.user_orders,
    "user_orders_json": orders.order_documents,
    "order_history": orders.order_history,
    "order_total_reconciliation": orders.total_mismatches,
    "customer_value": customers.customer_value,
    "rfm_scores": customers.rfm_scores,
    "cohort_revenue": customers.cohort_revenue,
    "duplicate_accounts": customers.duplicate_accounts,
    "retention": retention.retention,
    "retention_curve": retention.retention_curve,
    "active_users": activity.active_users,
    "user_sessions": activity.user_sessions,
    "late_event_report": activity.late_events,
    "funnel": funnels.funnel,
    "product_funnel": funnels.product_funnel,
    "ordered_funnel": funnels.ordered_funnel,
    "cart_abandonment": funnels.cart_abandonment,
    "purchase_order_match": attribution.purchase_order_match,
    "purchase_attribution": attribution.purchase_attribution,
    "products_bought_together": baskets.bought_together,
    "product_families": baskets.product_families,
    "frequent_baskets": baskets.frequent_baskets,
    "product_page_rank": browsing.product_page_rank,
    "feed_site_daily": payments.site_health,
    "feed_order_match": payments.payment_order_match,
    "feed_latest_transactions": payments.latest_transactions,
    "feed_file_archive": feed.list_archived_files,
    "approx_active_users": estimates.active_user_estimates,
    "approx_order_value_quantiles": estimates.order_value_quantiles,
    "approx_heavy_hitters": estimates.heavy_hitters,
    "approx_category_overlap": estimates.category_overlap,
    "product_recommendations": recommendations.recommend_products,
    "customer_segments": segments.segment_customers,
    "churn_prediction": churn.predict_churn,
    "cart_conversion_prediction": cart_conversion.predict_cart_conversion,
    "revenue_forecast": forecast.forecast_revenue,
    "category_suggestion": categories.suggest_categories,
}

# Each inspection takes a delivery and the stored tables.
INSPECTIONS = {
    "profile": lambda delivery, _: inspection.profile_columns(delivery),
    "types": lambda delivery, _: inspection.find_schema_violations(delivery),
    "ranges": lambda delivery, _: inspection.find_domain_violations(delivery),
    "keys": inspection.find_unique_violations,
    "references": inspection.find_foreign_key_violations,
    "quality": lambda delivery, _: quality.check_delivery(delivery),
}

STREAMS = {
    "daily_revenue": live_revenue.start_daily_revenue_stream,
    "product_revenue": live_revenue.start_product_revenue_stream,
    "hourly_funnel": live_events.start_hourly_funnel_stream,
    "retention": live_events.start_retention_stream,
    "distinct_events": live_events.start_event_dedup_stream,
    "sessions": live_shoppers.start_sessions_stream,
    "open_carts": live_shoppers.start_open_carts_stream,
}


def resolve_report_input(
    stored: Snapshot, options: Mapping[str, str], parameter: str
) -> DataFrame:
    """Read the table for a report parameter, pruning month partitions if a date range is given."""
    if parameter == "files":
        return feed.read_processed_files(stored)
    if parameter == "routed":
        return feed.read_routed_files(stored)
    if parameter in MONTH_PARTITIONS and {"start", "end"} <= options.keys():
        start = parse_day(options["start"])
        end = parse_day(options["end"])
        return stored.read_between(parameter, start, end)
    table_aliases = {"records": feed.RECORDS, "sketches": event_log.USER_SKETCHES}
    return stored.read(table_aliases.get(parameter, parameter))


def call_with_tables(
    function: Callable[..., Any],
    load_table: Callable[[str], DataFrame],
    options: Mapping[str, str],
    **kwargs: Any,
) -> Any:
    """Call a report or stream, resolving each DataFrame parameter by name with `load_table`."""
    parameters = signature(function, eval_str=True).parameters
    table_names = [
        name
        for name, parameter in parameters.items()
        if parameter.annotation is DataFrame
    ]
    option_names = [name for name in parameters if name not in (*table_names, *kwargs)]
    required = {
        name for name in option_names if parameters[name].default is Parameter.empty
    }
    if unknown := set(options) - set(option_names):
        raise ValueError(f"unknown options {sorted(unknown)}; there are {option_names}")
    if missing := required - set(options):
        raise ValueError(f"missing options {sorted(missing)}")
    parsed_options = {
        name: _parse_option(text, parameters[name].annotation)
        for name, text in options.items()
    }
    return function(
        **{name: load_table(name) for name in table_names}, **parsed_options, **kwargs
    )


def _parse_option(text: str, annotation: Any) -> Any:
    for numeric_type in (int, float, Fraction):
        if numeric_type in (annotation, *get_args(annotation)):
            return numeric_type(text)
    return text
