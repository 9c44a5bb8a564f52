"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.customers import compute_rfm_metrics
from tillhouse.arguments import require_positive
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import checkpoint_with_metrics

_RFM_FEATURES = {
    measure: f"log1p(greatest({measure}, 0))"
    for measure in ("recency_days", "paid_orders", "total_spent")
}


def segment_customers(
    orders: DataFrame, segments: int = 5, starts: int = 3
) -> DataFrame:
    """Assign each customer a k-means `segment`, numbered from lowest to highest spending.

    The RFM metrics are log-transformed and standardised. K-means can converge to a poor local
    optimum, so it is run with `starts` different seeds and the lowest-cost model is kept.
    """
    require_positive(segments=segments, starts=starts)
    rfm, stats = checkpoint_with_metrics(
        compute_rfm_metrics(orders),
        buyers=F.count("*"),
        **{
            f"mean_{name}": F.expr(f"avg({expr})")
            for name, expr in _RFM_FEATURES.items()
        },
        **{
            f"scale_{name}": F.expr(f"stddev_pop({expr})")
            for name, expr in _RFM_FEATURES.items()
        },
    )
    if segments == 1 or stats["buyers"] == 0:
        return rfm.withColumn("segment", F.lit(0))
    standardised = [
        (F.expr(expr) - stats[f"mean_{name}"]) / (stats[f"scale_{name}"] or 1.0)
        for name, expr in _RFM_FEATURES.items()
    ]
    features_df = rfm.withColumn("features", array_to_vector(F.array(standardised)))
    # The block solver fails when there are fewer distinct points than segments.
    fit_tasks = (
        partial(
            KMeans(k=segments, seed=seed, maxIter=100, tol=1e-2, solver="row").fit,
            features_df,
        )
        for seed in range(starts)
    )
    model = min(
        run_concurrently(orders.sparkSession, fit_tasks),
        key=lambda m: m.summary.trainingCost,
    )
    cluster_spend = [
        (centre[-1], cluster) for cluster, centre in enumerate(model.clusterCenters())
    ]
    segment_ids = F.lit(
        [sorted(cluster_spend).index(cluster) for cluster in cluster_spend]
    )
    return model.transform(features_df).select(
        *rfm.columns, F.get(segment_ids, "prediction").alias("segment")
    )
