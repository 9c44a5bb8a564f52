"""Approximate metrics from mergeable sketches, built map-side to avoid shuffling events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.revenue import filter_paid_orders
from tillhouse.arguments import require_positive
from tillhouse.functions.clock import day_of, month_label
from tillhouse.functions.measures import sum_columns
from tillhouse.operators.ordering import with_row_numbers
from tillhouse.operators.skew import skew_join
from tillhouse.sources.scratch import checkpoint_with_metrics

# 2^14 HyperLogLog registers: at most 16 KiB per sketch, with a standard error of 0.8%.
_USER_SKETCH = "hll_sketch_agg(user_id, 14)"

QUANTILE_PERCENTS = (25, 50, 75, 90, 99)

# Enough counters to keep the frequent-items sketch error below 0.05% of the total item count.
_TRACKED_IDS = 10_000

# Pre-merge per-partition sketches into this many groups so no single task merges them all.
_MERGE_GROUPS = 256


def daily_user_sketches(events: DataFrame) -> DataFrame:
    """Return an event count and a bounded-size HLL user sketch per `event_day` and `event_type`."""
    return events.groupBy(
        "event_type", day_of("event_timestamp").alias("event_day")
    ).agg(F.count("*").alias("event_count"), F.expr(_USER_SKETCH).alias("users"))


def active_user_estimates(sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches to event and approximate user counts per type by day, month and `all`."""
    periods = F.array(
        F.col("event_day").cast("string"), month_label("event_day"), F.lit("all")
    )
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("event_type", "period")
        .agg(
            *sum_columns("event_count"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"),
        )
    )


def order_value_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate paid order value percentiles per month and overall, within 0.01% rank error."""
    quantiles = [percent / 100 for percent in QUANTILE_PERCENTS]
    return (
        filter_paid_orders(orders)
        .withColumn(
            "period", F.explode(F.array(month_label("order_date"), F.lit("all")))
        )
        .groupBy("period")
        .agg(
            F.count("*").alias("order_count"),
            F.percentile_approx("total_amount", quantiles, 10_000).alias("amounts"),
        )
        .selectExpr("*", "posexplode(amounts) AS (level, amount)")
        .selectExpr(
            "period",
            f"array{QUANTILE_PERCENTS}[level] AS level_percent",
            "order_count",
            "amount",
        )
    )


def heavy_hitters(events: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return users and products that account for approximately `min_share` or more of events.

    Every id at or above `min_share` is included. Ids at least 0.1 percentage points below it are
    always excluded.
    """
    share_threshold = min_share - 0.0005
    if share_threshold < 2 / _TRACKED_IDS:
        raise ValueError(
            f"min_share is too small for the sketch's accuracy: {min_share!r}"
        )
    merged_sketch = f"approx_top_k_combine(sketch, {_TRACKED_IDS})"
    return (
        events.selectExpr(
            "stack(2, 'user', user_id, 'product', product_id) AS (dimension, id)",
            f"spark_partition_id() % {_MERGE_GROUPS} AS merge_group",
        )
        .filter("id IS NOT NULL")
        .groupBy("dimension", "merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(id, {_TRACKED_IDS}) AS sketch"),
            F.count("*").alias("total_events"),
        )
        .groupBy("dimension")
        .agg(
            F.expr(
                f"approx_top_k_estimate({merged_sketch}, {int(2 / share_threshold)}) AS leaders"
            ),
            *sum_columns("total_events"),
        )
        .selectExpr(
            "dimension", "inline(leaders) AS (id, approx_events)", "total_events"
        )
        .filter(F.col("approx_events") >= F.col("total_events") * share_threshold)
    )


def category_overlap(
    events: DataFrame, products: DataFrame, tile_size: int = 64
) -> DataFrame:
    """Estimate the union and intersection sizes of the user sets for each pair of categories.

    Each category's users are summarised in one sketch, which avoids a user-level self-join. Only
    the output pairs are generated. Categories are paired in tiles of `tile_size`, so each sketch is
    shuffled once per paired tile rather than once per output row.
    """
    require_positive(tile_size=tile_size)
    categories = products.select("product_id", "category").filter(
        "category IS NOT NULL"
    )
    sketches, stats = checkpoint_with_metrics(
        skew_join(events, categories, ["product_id"])
        .groupBy("category")
        .agg(F.expr(_USER_SKETCH)),
        categories=F.count("*"),
    )
    tiles = (
        with_row_numbers(
            sketches.toDF("category", "users"), ["category"], "position", first=0
        )
        .selectExpr("*", "hll_sketch_estimate(users) AS size")
        .groupBy(F.expr(f"position DIV {tile_size} AS tile"))
        .agg(F.expr("collect_list(struct(category, users, size)) AS members"))
    )
    last_tile = max(stats["categories"] - 1, 0) // tile_size
    projections = (
        (
            "members AS earlier",
            "tile AS tile_a",
            f"explode(sequence(tile, {last_tile})) AS tile_b",
        ),
        ("members AS later", "tile AS tile_b", "explode(sequence(0, tile)) AS tile_a"),
    )
    left, right = (
        tiles.selectExpr(*exprs).repartition("tile_a", "tile_b")
        for exprs in projections
    )
    pair_struct = """struct(a.category AS category_a, b.category AS category_b, a.size + b.size AS apart,
        hll_sketch_estimate(hll_union(a.users, b.users)) AS approx_either)"""
    pairs_expr = (
        f"transform(filter(later, b -> a.category < b.category), b -> {pair_struct})"
    )
    return (
        left.join(right, ["tile_a", "tile_b"])
        .selectExpr(f"inline(flatten(transform(earlier, a -> {pairs_expr})))")
        .selectExpr(
            "* EXCEPT (apart)", "greatest(apart - approx_either, 0) AS approx_both"
        )
    )
