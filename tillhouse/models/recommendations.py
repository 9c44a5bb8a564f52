"""Product recommendations based on popularity within clusters of similar users."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from math import isqrt

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.arguments import parse_day, require_positive
from tillhouse.functions.clock import timestamp_literal
from tillhouse.operators.ordering import (
    with_running_aggregates,
    sum_before,
    top_n_per_group,
)
from tillhouse.operators.partners import build_adjacency_lists, sum_neighbor_vectors
from tillhouse.operators.skew import skew_join
from tillhouse.session import override_settings
from tillhouse.sources.scratch import checkpoint, written

_EMBEDDING_DIM = 32
# One column per dimension, because Spark has no codegen for higher-order array functions.
_EMBEDDING_COLUMNS = [f"taste_{d}" for d in range(_EMBEDDING_DIM)]
# Generated code for this many columns must be split for the JVM to JIT-compile it. Dictionary
# encoding is disabled because the values rarely repeat.
_WIDE_ROW_CONF = {
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "parquet.enable.dictionary": "false",
}
_SMOOTHING_STEPS = 3
# Embeddings are summed as fixed-point integers so that results do not depend on row order.
_FIXED_POINT_SCALE = 1e6
# The group of all users, whose ranking backfills recommendation lists that are too short.
_GLOBAL_GROUP = -1
# Rankings are split into pages of this size, and each user is joined only to the pages they need.
_RANKING_PAGE_SIZE = 32


def recommend_products(
    events: DataFrame, cutoff: date | str, limit: int = 10, groups: int | None = None
) -> DataFrame:
    """Recommend the top `limit` products that each user had not interacted with before `cutoff`.

    Users are clustered by their full history into `groups` clusters, by default half the square
    root of the user count. A product's `score` is the number of users in the group who interacted
    with it. A user who has seen n products needs only the group's top n + `limit`, so results are
    exact while cost scales with the interaction count rather than users times products. Only
    k-means costs more: users times `groups`.
    """
    require_positive(limit=limit, groups=1 if groups is None else groups)
    pairs = (
        events.filter(F.col("event_timestamp") < timestamp_literal(parse_day(cutoff)))
        .filter("product_id IS NOT NULL")
        .select("user_id", "product_id")
        .distinct()
    )
    history = written(pairs)
    counts = [F.expr("count(*) AS count"), F.expr("count(user_id) AS users")]
    products = written(history.groupBy("product_id").agg(*counts))
    with override_settings(events.sparkSession, _WIDE_ROW_CONF):
        clustered = _cluster_users(
            _compute_user_embeddings(history, products), groups
        ).filter("user_id IS NOT NULL")
    users = clustered.selectExpr("user_id", "group", f"count + {limit} AS reach")
    candidates = _generate_candidates(
        users, _rank_products_by_group(history, products, users)
    )
    unseen = candidates.join(history, ["user_id", "product_id"], "left_anti")
    sort_order = [F.desc("score"), F.desc("popularity"), "product_id"]
    recommendations = top_n_per_group(
        unseen, ["user_id"], sort_order, limit, "list_rank"
    )
    return recommendations.select("user_id", "list_rank", "product_id", "score")


def _rank_products_by_group(
    history: DataFrame, products: DataFrame, users: DataFrame
) -> DataFrame:
    """Rank each group's products by `count`, keeping ranks (`place`) below its maximum `reach`."""
    counts = (
        skew_join(history, users, ["user_id"]).groupBy("group", "product_id").count()
    )
    global_counts = products.selectExpr(
        f"{_GLOBAL_GROUP} AS group", "product_id", "users AS count"
    )
    rankings = with_running_aggregates(
        counts.unionByName(global_counts.filter("count > 0")),
        ["group"],
        [F.desc("count"), "product_id"],
        {"place": sum_before("1")},
    )
    memberships = users.withColumn(
        "group", F.expr(f"explode(array(group, {_GLOBAL_GROUP}))")
    )
    rank_limits = memberships.groupBy("group").agg(F.expr("max(reach) AS reach"))
    return written(
        skew_join(rankings, rank_limits, ["group"])
        .filter("place < reach")
        .drop("reach")
    )


def _generate_candidates(users: DataFrame, rankings: DataFrame) -> DataFrame:
    """Return distinct products ranked within each user's `reach`, with `score` and `popularity`."""
    global_ranking = rankings.filter(f"group = {_GLOBAL_GROUP}")
    global_stats = global_ranking.selectExpr(
        "product_id", "place AS overall_place", "count AS overall_count"
    )
    group_rankings = skew_join(
        rankings.filter(f"group != {_GLOBAL_GROUP}"),
        global_stats,
        ["product_id"],
        "left",
    )
    group_candidates = _join_top_ranked(users, group_rankings, ["group"]).selectExpr(
        "user_id",
        "product_id",
        "double(count) AS score",
        "IF(overall_place < reach, overall_count, count) AS popularity",
    )
    ranking_sizes = rankings.groupBy("group").agg(F.expr("count(*) AS length"))
    fallback_users = skew_join(users, ranking_sizes, ["group"]).filter("length < reach")
    global_candidates = _join_top_ranked(
        fallback_users, global_ranking.drop("group"), []
    )
    fallback_candidates = skew_join(
        global_candidates, rankings, ["group", "product_id"], "left_anti"
    )
    return group_candidates.unionByName(
        fallback_candidates.selectExpr(
            "user_id", "product_id", "0D AS score", "count AS popularity"
        )
    )


def _join_top_ranked(
    users: DataFrame, rankings: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each user to the top `reach` entries of the ranking with matching `keys`."""
    pages = rankings.groupBy(
        *keys, F.expr(f"place DIV {_RANKING_PAGE_SIZE} AS page")
    ).agg(F.collect_list(F.struct(*rankings.drop(*keys).columns)).alias("entries"))
    user_pages = users.selectExpr(
        "*", f"explode(sequence(0L, (reach - 1) DIV {_RANKING_PAGE_SIZE})) AS page"
    )
    joined = skew_join(user_pages, pages, [*keys, "page"])
    return joined.selectExpr(*users.columns, "inline(entries)").filter("place < reach")


def _cluster_users(users: DataFrame, groups: int | None) -> DataFrame:
    """Return each user's product `count` and k-means cluster (`group`)."""
    num_users = users.count()
    groups = min(groups or isqrt(num_users) // 2, num_users)
    if groups < 2:
        return users.selectExpr("user_id", "count", "0 AS group")
    # K-means initialisation samples per partition, so partitioning must be deterministic.
    num_partitions = int(users.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_users = users.repartition(num_partitions, "user_id").sortWithinPartitions(
        "user_id"
    )
    features = array_to_vector(F.array(*_EMBEDDING_COLUMNS)).alias("features")
    features_df = checkpoint(sorted_users.select("user_id", "count", features))
    model = KMeans(
        k=groups, seed=0, maxIter=10, solver="row", predictionCol="group"
    ).fit(features_df)
    return written(model.transform(features_df).drop("features"))


def _compute_user_embeddings(history: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each user's product `count` and embedding.

    Products are initialised with random vectors. Alternately averaging them over users and products
    gives similar embeddings to users with similar histories (Chen et al., "FastRP", 2019).
    """
    initial_exprs = (
        f"bit_get(xxhash64(product_id), {d}) - 0.5D AS {x}"
        for d, x in enumerate(_EMBEDDING_COLUMNS)
    )
    users_by_product = build_adjacency_lists(history, products, "product_id", "user_id")
    users = _propagate_embeddings(
        users_by_product,
        products.selectExpr("*", *initial_exprs),
        "product_id",
        "user_id",
    )
    products_by_user = build_adjacency_lists(history, users, "user_id", "product_id")
    for _ in range(_SMOOTHING_STEPS):
        products = _propagate_embeddings(
            products_by_user, users, "user_id", "product_id"
        )
        users = _propagate_embeddings(
            users_by_product, products, "product_id", "user_id"
        )
    return users


def _propagate_embeddings(
    adjacency: DataFrame, embeddings: DataFrame, source: str, target: str
) -> DataFrame:
    """Return each `target` node's degree (`count`) and normalised, mean-centred neighbour sum.

    High-degree neighbours are less informative, so embeddings are weighted by 1 / sqrt(degree).
    """
    weighted_exprs = (
        f"int({_FIXED_POINT_SCALE} * {x} / sqrt(count)) AS {x}"
        for x in _EMBEDDING_COLUMNS
    )
    summed = sum_neighbor_vectors(
        adjacency, embeddings.selectExpr(source, *weighted_exprs), source, target
    )
    norm_expr = f"sqrt(1D + {' + '.join(f'pow({x}, 2)' for x in _EMBEDDING_COLUMNS)})"
    totals = written(summed.withColumn("norm", F.expr(norm_expr)))
    mean_exprs = (
        f"avg(bigint({_FIXED_POINT_SCALE} * ({x} / norm))) / {_FIXED_POINT_SCALE} AS {x}"
        for x in _EMBEDDING_COLUMNS
    )
    mean = totals.selectExpr(*mean_exprs).first()
    centred_exprs = (
        f"{x} / norm - double('{mean[x] or 0}') AS {x}" for x in _EMBEDDING_COLUMNS
    )
    return totals.selectExpr(target, "count", *centred_exprs)
