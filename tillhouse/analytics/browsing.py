"""Clickstream analysis of transitions between product pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.funnels import filter_product_events
from tillhouse.operators.graph import page_rank
from tillhouse.operators.ordering import max_before, with_running_aggregates
from tillhouse.operators.sessions import SESSION_GAP


def count_page_transitions(events: DataFrame) -> DataFrame:
    """Count in-session transitions from product `source` to `target` as the edge `weight`."""
    views = filter_product_events(events, "page_view").select(
        "user_id", "event_timestamp", "event_id", "product_id"
    )
    previous_view = max_before("struct(event_timestamp, event_id, product_id)")
    return (
        with_running_aggregates(
            views,
            ["user_id"],
            ["event_timestamp", "event_id"],
            {"previous": previous_view},
        )
        .filter("previous.product_id != product_id")
        .filter(
            F.expr("event_timestamp - previous.event_timestamp") <= F.lit(SESSION_GAP)
        )
        .groupBy(
            F.expr("previous.product_id AS source"), F.expr("product_id AS target")
        )
        .agg(F.count("*").alias("weight"))
    )


def product_page_rank(
    events: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the weighted PageRank of each product in the page transition graph."""
    ranks = page_rank(count_page_transitions(events), iterations, damping)
    return ranks.withColumnRenamed("node", "product_id")
