"""Evaluate the models on held-out data and check for data leakage."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_dicts,
    create_df,
    run_sql,
    collect_sorted_tuples,
)
from tillhouse.models import queries
from tillhouse.models.cart_conversion import predict_cart_conversion
from tillhouse.models.categories import suggest_categories
from tillhouse.models.churn import predict_churn
from tillhouse.models.forecast import forecast_revenue
from tillhouse.models.queries import CUTOFF
from tillhouse.models.recommendations import recommend_products
from tillhouse.models.segments import segment_customers
from tillhouse.plain_sql import load_sql
from tillhouse.schema import ORDERS, PRODUCTS
from tillhouse.sources.dataset import Dataset

HISTORY_SQL = """
    SELECT DISTINCT user_id, product_id FROM shop_events
    WHERE product_id IS NOT NULL AND event_timestamp {} '{}'
"""


def table(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def compute_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def get_user_product_pairs(rows) -> set[tuple[int, int]]:
    return {(row["user_id"], row["product_id"]) for row in rows}


@pytest.mark.parametrize(
    "query",
    [
        queries.product_recommendations,
        queries.customer_segments,
        queries.churn_prediction,
        queries.cart_conversion_prediction,
        queries.revenue_forecast,
        queries.category_suggestion,
    ],
)
def test_empty_input_returns_no_rows(spark, empty, query):
    assert query(spark, empty).isEmpty()


def test_recommendations_outperform_popularity_baseline(spark, sample):
    baseline_sql = f"""
        WITH history AS ({HISTORY_SQL.format("<", CUTOFF)})
        SELECT user_id, product_id
        FROM (
            FROM (SELECT DISTINCT user_id FROM history),
                (SELECT product_id, count(*) AS users FROM history GROUP BY ALL)
        ) ANTI JOIN history USING (user_id, product_id)
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY users DESC, product_id) <= 10
    """
    holdout_pairs = get_user_product_pairs(
        run_sql(sample, HISTORY_SQL.format(">=", CUTOFF))
    )
    hits = (
        get_user_product_pairs(
            collect_dicts(queries.product_recommendations(spark, sample))
        )
        & holdout_pairs
    )
    assert len(hits) >= 1.4 * len(
        get_user_product_pairs(run_sql(sample, baseline_sql)) & holdout_pairs
    )


@pytest.mark.parametrize("limit", [2, 10])
def test_recommends_unseen_products_up_to_limit(spark, awkward, like_a_cluster, limit):
    seen_pairs = get_user_product_pairs(
        run_sql(awkward, HISTORY_SQL.format("<", "2024-03-01"))
    )
    recs = table(
        recommend_products(Dataset(spark, awkward).events, "2024-03-01", limit, 1)
    )
    for user in {user for user, _ in seen_pairs}:
        unseen_products = {
            product for _, product in seen_pairs if (user, product) not in seen_pairs
        }
        user_recs = recs[recs.user_id == user].sort_values("list_rank")
        assert list(user_recs.list_rank) == list(
            range(1, min(limit, len(unseen_products)) + 1)
        )
        assert (
            user_recs.product_id.is_unique
            and set(user_recs.product_id) <= unseen_products
        )
        assert user_recs.score.is_monotonic_decreasing


def test_recommendations_handle_long_histories_and_fall_back_to_global_popularity(
    spark,
):
    group_a = {user: range(70 if user == 0 else 66) for user in range(6)}
    group_b = {user: range(100, 140) for user in range(6, 10)}
    rows = [
        (user, n, "2024-01-01")
        for user, history in (group_a | group_b).items()
        for n in history
    ]
    events = create_df(
        spark, "user_id bigint, product_id bigint, event_timestamp timestamp_ntz", rows
    )
    global_counts = Counter(product for _, product, _ in rows)
    expected = []
    for group in (group_a, group_b):
        group_counts = Counter(
            product for history in group.values() for product in history
        )
        for user, history in group.items():
            ranked = sorted(
                set(global_counts) - set(history),
                key=lambda n: (-group_counts[n], -global_counts[n], n),
            )
            expected += [
                (user, rank, n, group_counts[n])
                for rank, n in enumerate(ranked[:10], 1)
            ]
    assert (
        sorted(
            collect_sorted_tuples(recommend_products(events, "2024-02-01", groups=2))
        )
        == expected
    )


def test_segments_form_compact_clusters(spark, sample):
    customers = table(queries.customer_segments(spark, sample))
    features = np.log1p(
        customers[["recency_days", "paid_orders", "total_spent"]].astype(float)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(customers.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert centroids.total_spent.is_monotonic_increasing
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == customers.segment).mean() >= 0.97
    assert (
        squared_distances[customers.index, customers.segment].sum()
        <= 0.36 * (features**2).to_numpy().sum()
    )


@pytest.mark.parametrize(
    "amounts, segments",
    [(["7"], [0]), (["-5"] * 3, [0, 0, 0]), (["90", "1", "90"], [1, 0, 1])],
)
def test_segmentation_with_fewer_distinct_points_than_clusters(
    spark, amounts, segments
):
    rows = [(n, n, "2024-01-01", "paid", amount) for n, amount in enumerate(amounts)]
    customers = segment_customers(create_df(spark, ORDERS.schema, rows))
    assert collect_sorted_tuples(customers, "user_id", "segment") == list(
        enumerate(segments)
    )


def test_churn_model_meets_auc_and_calibration_thresholds(spark, sample):
    predictions = queries.churn_prediction(spark, sample)
    labels_sql = f"""
        SELECT
            user_id,
            NOT bool_or(event_timestamp::date - DATE '{CUTOFF}' BETWEEN 0 AND 29) AS churned
        FROM shop_events JOIN shop_users USING (user_id)
        GROUP BY user_id HAVING min(event_timestamp) < '{CUTOFF}'
    """
    assert_matches_sql(predictions.drop("churn_probability"), sample, labels_sql)
    users = table(predictions)
    assert compute_auc(users.churn_probability, users.churned) >= 0.8
    assert abs(users.churn_probability.mean() - users.churned.mean()) <= 0.1


def test_churn_probability_ignores_data_after_cutoff(spark, awkward):
    data = Dataset(spark, awkward)
    cutoff = "2024-03-10"
    full_df = predict_churn(data.users, data.events, data.orders, cutoff, days=2)
    shifted_signup_expr = (
        f"IF(signup_date < '{cutoff}', signup_date, signup_date + INTERVAL 99 DAYS)"
    )
    truncated_df = predict_churn(
        data.users.withColumn("signup_date", F.expr(shifted_signup_expr)),
        data.events.where(f"event_timestamp < '{cutoff}'"),
        data.orders.where(f"order_date < '{cutoff}'"),
        cutoff,
        days=2,
    )
    assert full_df.select("churn_probability").distinct().count() > 1
    assert_same_rows(
        collect_dicts(full_df.drop("churned")),
        collect_dicts(truncated_df.drop("churned")),
    )


def test_cart_conversion_model_meets_auc_and_calibration_thresholds(spark, sample):
    predictions = queries.cart_conversion_prediction(spark, sample)
    labels_sql = f"""
        SELECT event_id, converted FROM ({load_sql("analytics/cart_outcomes")})
        WHERE event_timestamp >= '{CUTOFF}'
    """
    assert_matches_sql(predictions.drop("purchase_probability"), sample, labels_sql)
    carts = table(predictions)
    assert compute_auc(carts.purchase_probability, carts.converted) >= 0.58
    assert abs(carts.purchase_probability.mean() - carts.converted.mean()) <= 0.1


def test_cart_probability_ignores_later_events(spark, awkward):
    data = Dataset(spark, awkward)
    earlier_events = data.events.where("event_timestamp < '2024-03-10 02:15'")
    truncated_df = predict_cart_conversion(
        earlier_events, data.products, "2024-03-09"
    ).drop("converted")
    full_df = predict_cart_conversion(data.events, data.products, "2024-03-09").drop(
        "converted"
    )
    assert truncated_df.count() > 10 and full_df.dropna().count() == full_df.count()
    assert_same_rows(
        collect_dicts(full_df.join(truncated_df, "event_id", "left_semi")),
        collect_dicts(truncated_df),
    )


def test_duplicate_events_do_not_change_cart_probabilities(spark, awkward):
    data = Dataset(spark, awkward)
    retried_events = data.events.where(
        "event_timestamp < '2024-03-04' AND user_id = 1 AND product_id = 1"
    )
    duplicates = retried_events.withColumn(
        "event_id", F.expr("explode(sequence(10001L, 10200L))")
    )
    expected, actual = (
        collect_dicts(predict_cart_conversion(events, data.products, "2024-03-09"))
        for events in (data.events, data.events.union(duplicates))
    )
    assert duplicates.count() > data.events.count()
    assert_same_rows(actual, expected)


def test_forecast_error_is_within_tolerance_of_mean_baseline(spark, sample):
    forecast = table(queries.revenue_forecast(spark, sample))
    first_day = forecast.order_day.min()
    (baseline,) = run_sql(
        sample,
        f"""SELECT sum(daily_revenue)::double / 28 AS mean
            FROM ({load_sql("analytics/daily_revenue")})
            WHERE DATE '{first_day}' - order_day BETWEEN 1 AND 28""",
    )
    actual = forecast.actual_revenue.astype(float)
    assert len(forecast) == 28
    baseline_mae = (baseline["mean"] - actual).abs().mean()
    assert (forecast.forecast_revenue - actual).abs().mean() <= 1.1 * baseline_mae


def test_forecast_outperforms_mean_baseline_at_high_order_volume(spark):
    rng = np.random.default_rng(0)
    days = pd.date_range("2024-01-01", periods=200)
    counts = rng.poisson(
        np.where(days.weekday < 5, 180, 260) * np.linspace(0.9, 1.1, len(days))
    )
    amounts = rng.lognormal(4, 0.8, counts.sum()).round(2)
    orders = pd.DataFrame({"day": days.repeat(counts).date, "total_amount": amounts})
    paid_orders = spark.createDataFrame(orders).selectExpr(
        "*", "day AS order_date", "'paid' AS status"
    )
    forecast = table(forecast_revenue(paid_orders))
    actual = forecast.actual_revenue.astype(float)
    baseline = orders.groupby("day").total_amount.sum().iloc[-56:-28].mean()
    assert counts[-28:].sum() >= 5000
    assert (forecast.forecast_revenue - actual).abs().mean() <= 0.8 * (
        baseline - actual
    ).abs().mean()


def test_forecast_follows_weekly_seasonality_and_ignores_holdout(spark):
    saturdays = [datetime(2024, 1, 6) + timedelta(weeks=week) for week in range(12)]
    rows = [
        (n, 1, day, "paid", "70" if n < 8 else "999") for n, day in enumerate(saturdays)
    ]
    for day in collect_dicts(forecast_revenue(create_df(spark, ORDERS.schema, rows))):
        is_saturday = day["order_day"].weekday() == 5
        assert day["forecast_revenue"] == pytest.approx(70 if is_saturday else 0)
        assert day["actual_revenue"] == (999 if is_saturday else 0)


def test_forecast_is_robust_to_single_outlier(spark):
    days = [datetime(2024, 1, 1) + timedelta(days=day) for day in range(400)]
    rows = [
        (n, 1, day, "paid", "1000000" if n == 200 else "100")
        for n, day in enumerate(days)
    ]
    for day in collect_dicts(forecast_revenue(create_df(spark, ORDERS.schema, rows))):
        assert day["forecast_revenue"] == pytest.approx(100, rel=0.03)


def test_forecast_without_history_is_zero(spark):
    orders = create_df(spark, ORDERS.schema, [(1, 1, "2024-01-31", "cancelled", "5")])
    assert (
        collect_sorted_tuples(
            forecast_revenue(orders), "forecast_revenue", "actual_revenue"
        )
        == [(0, 0)] * 28
    )


def test_category_suggestions_meet_accuracy_threshold(spark, sample):
    products = table(queries.category_suggestion(spark, sample))
    labelled = products.dropna(subset="known_category")
    assert set(products.suggested_category) <= set(labelled.known_category)
    assert products.confidence.between(0, 1).all()
    assert (labelled.suggested_category == labelled.known_category).mean() >= 0.6


def test_category_suggestion_has_no_label_leakage(spark):
    def get_suggestion(category, others):
        rows = [(1, " RED Whisk ", category, "5"), *others]
        return collect_sorted_tuples(
            suggest_categories(create_df(spark, PRODUCTS.schema, rows))
        )[0][2:]

    others = [(2, "Blue whisk", "Kitchen ", "5"), (3, "Red spade", "Garden", "90")]
    assert (
        get_suggestion("Garden", others)
        == get_suggestion("Kitchen", others)
        == get_suggestion(None, others)
    )
    assert get_suggestion("Garden", others)[0] == "kitchen"
    assert get_suggestion("Garden", []) == (None, 0)
