"""Test the query plan properties needed to scale to large and skewed data."""

from __future__ import annotations

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import functions as F

from tests.support import CLUSTER_LIKE_CONF, collect_sorted_tuples
from tillhouse import catalog
from tillhouse.analytics import queries as analytics
from tillhouse.analytics.baskets import product_families
from tillhouse.analytics.estimates import category_overlap
from tillhouse.models.recommendations import recommend_products
from tillhouse.operators import queries as operators
from tillhouse.operators.ordering import with_running_aggregates, sum_before
from tillhouse.operators.pruning import prune_to_batch_keys
from tillhouse.operators.sessions import build_session_fragments
from tillhouse.operators.skew import skew_join, with_group_aggregates
from tillhouse.plans.upkeep import compact_table
from tillhouse.session import override_settings
from tillhouse.sources.dataset import Dataset

ROW_COUNT = 300_000


def get_query_plan(df) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_max_partition_share(df) -> float:
    """Return the fraction of rows in the largest output partition."""
    partition_ids = df.withColumn("task", F.spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


def count_shuffled_rows(df) -> int:
    """Execute `df` and return the total number of shuffle records written."""
    df.collect()
    total = 0
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            total += node.longMetric("shuffleRecordsWritten").value()
        if node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        nodes.extend(node.children().apply(n) for n in range(node.children().size()))
    return total


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame with a third of its rows on one key, with AQE thresholds scaled to fit."""
    skew_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    }
    with override_settings(spark, CLUSTER_LIKE_CONF | skew_conf):
        df = spark.range(ROW_COUNT, numPartitions=16)
        yield df.selectExpr("xxhash64(id) AS id", "IF(id % 3 = 0, 0, id DIV 10) AS key")


def test_skew_join_splits_hot_key_unlike_plain_join(skewed):
    totals = skewed.groupBy("key").count()
    assert get_max_partition_share(skewed.join(totals, "key")) > 1 / 3
    assert get_max_partition_share(skew_join(skewed, totals, ["key"])) < 0.1


def test_group_aggregates_are_salted_with_aqe_disabled(spark, skewed):
    with override_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert (
            get_max_partition_share(
                with_group_aggregates(skewed, ["key"], [F.count("*")], "id")
            )
            < 0.1
        )


def test_running_aggregates_split_hot_key_across_partitions(skewed):
    result_df = with_running_aggregates(
        skewed, ["key"], ["id"], {"before": sum_before("1")}
    )
    assert get_max_partition_share(result_df) < 0.15
    assert result_df.agg(F.max("before")).first()[0] >= ROW_COUNT / 3 - 1


def test_high_volume_user_is_preaggregated_before_sessionization(spark):
    events = spark.range(86_400).selectExpr(
        "1L AS user_id",
        "'page_view' AS event_type",
        "TIMESTAMP_NTZ '2024-01-01' + id * INTERVAL 1 SECOND AS event_timestamp",
    )
    assert build_session_fragments(events).count() == 48


def test_pruning_to_small_batch_does_not_shuffle_large_table(spark):
    plan = get_query_plan(
        prune_to_batch_keys(spark.range(10**12), spark.range(3), ["id"])
    )
    assert re.search(r"BroadcastHashJoin LeftSemi.*\n.*Project.*\n.*Range", plan)


def test_building_report_triggers_no_spark_jobs(spark, sample, like_a_cluster):
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    spark.sparkContext.setJobGroup("building", "")
    analytics.top_products_recent(spark, sample)
    analytics.user_orders(spark, sample, user_id=7)
    operators.unique_violations(spark, sample)
    spark.sparkContext.setJobGroup("other", "")
    assert not get_job_ids("building")


def test_date_range_prunes_order_partitions(spark, shop):
    with shop.change() as txn:
        compact_table(txn, "orders")
    date_range = {"start": "2024-03-05", "end": "2024-04-01"}
    orders = catalog.resolve_report_input(shop.snapshot(), date_range, "orders")
    assert re.search(
        r"PartitionFilters: .*order_month#\d+ >= 2024-03-01", get_query_plan(orders)
    )
    assert orders.count() == 2


def test_identical_large_baskets_form_one_family_without_enumerating_pairs(spark):
    products = spark.range(100_000).toDF("product_id")
    items = products.selectExpr("*", "explode(array(0L, 1L)) AS order_id")
    orders = spark.range(2).selectExpr(
        "id AS order_id", "id AS user_id", "'paid' AS status"
    )
    families = product_families(
        products, items, orders.withColumn("order_date", F.lit(None))
    )
    assert families.groupBy("family_id", "family_size").count().collect() == [
        (0, 100_000, 100_000)
    ]


def test_recommendations_shuffle_few_rows_per_candidate(spark, like_a_cluster):
    num_users, history_size, limit = 1000, 20, 10
    events = spark.range(num_users * history_size).selectExpr(
        f"id DIV {history_size} AS user_id",
        "pmod(xxhash64(id), 500) AS product_id",
        "TIMESTAMP_NTZ '2024-01-01' AS event_timestamp",
    )
    recs = recommend_products(events, "2024-02-01", limit, groups=2)
    assert (
        num_users * limit
        <= count_shuffled_rows(recs)
        < 3 * num_users * (history_size + limit)
    )


def test_category_overlap_is_independent_of_tile_size(spark, sample):
    data = Dataset(spark, sample)
    small_tile_df, large_tile_df = (
        category_overlap(data.events, data.products, size) for size in (3, 1000)
    )
    assert (
        collect_sorted_tuples(small_tile_df)
        == collect_sorted_tuples(large_tile_df)
        != []
    )


def test_date_range_uses_predicate_pushdown_and_column_pruning(spark, sample):
    plan = get_query_plan(analytics.daily_revenue_range(spark, sample))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(order_date.*EqualTo\(status", plan
    )
    assert (
        "ReadSchema: struct<order_date:timestamp_ntz,status:string,total_amount:"
        in plan
    )


def test_funnel_scans_one_column_once(spark, sample):
    plan = get_query_plan(analytics.funnel(spark, sample))
    assert re.findall(r"ReadSchema: (.*)", plan) == ["struct<event_type:string>"]


def test_user_orders_applies_limit_and_filter_before_shuffle(spark, sample):
    assert "row_number(), 10, Partial" in get_query_plan(
        analytics.user_orders(spark, sample)
    )
    assert "EqualTo(user_id,7)" in get_query_plan(
        analytics.user_orders(spark, sample, user_id=7)
    )


def test_top_products_avoids_global_sort(spark, sample):
    assert "TakeOrderedAndProject" in get_query_plan(
        analytics.top_products(spark, sample)
    )


@pytest.mark.parametrize(
    "query",
    [
        analytics.top_products_recent,
        analytics.category_revenue_rollup,
        analytics.retention_curve,
        analytics.cart_abandonment,
        analytics.ordered_funnel,
        analytics.duplicate_accounts,
        operators.unique_violations,
        operators.fk_violations,
        operators.quality_report,
        operators.validate_event_payloads,
        operators.feed_metrics,
    ],
)
def test_plan_has_no_forced_broadcast_window_cross_join_or_python_udf(
    spark, sample, like_a_cluster, query
):
    assert not re.search(
        "Broadcast|Window|Cartesian|Python", get_query_plan(query(spark, sample))
    )
