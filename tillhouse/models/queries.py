"""Model entry points for a dataset directory. Data from `CUTOFF` on is held out of training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import (
    cart_conversion,
    categories,
    churn,
    forecast,
    recommendations,
    segments,
)
from tillhouse.sources.dataset import Dataset

CUTOFF = "2025-01-01"


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Recommend ten unseen products to each user."""
    return recommendations.recommend_products(Dataset(spark, data_dir).events, cutoff)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments."""
    return segments.segment_customers(Dataset(spark, data_dir).orders)


def churn_prediction(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Predict each user's 30-day churn probability."""
    data = Dataset(spark, data_dir)
    return churn.predict_churn(data.users, data.events, data.orders, cutoff)


def cart_conversion_prediction(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Predict the probability that each cart addition converts within 24 hours."""
    data = Dataset(spark, data_dir)
    return cart_conversion.predict_cart_conversion(data.events, data.products, cutoff)


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily revenue for the last four weeks."""
    return forecast.forecast_revenue(Dataset(spark, data_dir).orders)


def category_suggestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a category for each product."""
    return categories.suggest_categories(Dataset(spark, data_dir).products)
