"""Market basket analysis. A basket is the set of distinct products in one paid order."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import chain, islice
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.products import get_paid_items
from tillhouse.arguments import require_positive
from tillhouse.operators.frames import union_all
from tillhouse.operators.graph import connected_components
from tillhouse.operators.pairs import find_frequent_pairs
from tillhouse.operators.skew import skew_join, with_group_aggregates
from tillhouse.sources.scratch import checkpoint


def _build_baskets(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    return checkpoint(
        get_paid_items(order_items, orders).select("order_id", "product_id").distinct()
    )


def _count_baskets(baskets: DataFrame) -> DataFrame:
    return baskets.select(F.count_distinct("order_id"))


def bought_together(
    orders: DataFrame, order_items: DataFrame, min_baskets: int = 2
) -> DataFrame:
    """Return co-purchased product pairs with their `lift` (observed / expected co-occurrence)."""
    baskets = _build_baskets(orders, order_items)
    unscaled_lift = F.expr("pair_orders / (CAST(orders_a AS double) * orders_b)")
    lift = unscaled_lift * _count_baskets(baskets).scalar()
    return find_frequent_pairs(baskets, min_baskets).withColumn("lift", lift)


def product_families(
    products: DataFrame,
    order_items: DataFrame,
    orders: DataFrame,
    min_baskets: int = 2,
    min_percent: int = 5,
) -> DataFrame:
    """Assign each product to a family: its connected component in the co-purchase graph.

    Two products have an edge if they share at least `min_baskets` baskets and their Jaccard
    similarity is at least `min_percent` percent. The family id is its lowest product id. Products
    in exactly the same baskets are collapsed to one representative before pairing, so two very
    large identical orders generate no pairs.
    """
    baskets = skew_join(
        _build_baskets(orders, order_items), products, ["product_id"], "left_semi"
    )
    duplicate_edges = checkpoint(
        _link_products_with_identical_baskets(baskets, min_baskets).filter(
            F.lit(min_percent <= 100)
        )
    )
    duplicate_products = duplicate_edges.selectExpr("source AS product_id")
    deduped_baskets = skew_join(
        baskets, duplicate_products, ["product_id"], "left_anti"
    )
    edges = (
        find_frequent_pairs(deduped_baskets, min_baskets)
        .filter(
            f"100 * pair_orders >= {int(min_percent)} * (orders_a + orders_b - pair_orders)"
        )
        .selectExpr("product_a AS source", "product_b AS target")
        .union(duplicate_edges)
    )
    labelled = products.join(
        connected_components(edges), F.expr("product_id = node"), "left"
    )
    members = labelled.selectExpr(
        "product_id", "coalesce(component, product_id) AS component"
    )
    aggregates = [
        F.min("product_id").alias("family_id"),
        F.count("*").alias("family_size"),
    ]
    return with_group_aggregates(members, ["component"], aggregates, "product_id").drop(
        "component"
    )


def _link_products_with_identical_baskets(
    baskets: DataFrame, min_baskets: int
) -> DataFrame:
    """Return edges from each product to the lowest product id with an identical set of baskets.

    Only products in at least `min_baskets` baskets are considered. Candidates are matched by
    checksum, then verified basket by basket to rule out hash collisions.
    """
    checksums = (
        baskets.groupBy("product_id")
        .agg(
            F.expr("count(*) AS orders"),
            F.expr("bit_xor(xxhash64(order_id)) AS checksum"),
        )
        .filter(f"orders >= {min_baskets}")
    )
    aggregates = [F.min("product_id").alias("target")]
    candidates = (
        with_group_aggregates(
            checksums, ["orders", "checksum"], aggregates, "product_id"
        )
        .filter("product_id != target")
        .drop("checksum")
    )
    target_baskets = baskets.withColumnRenamed("product_id", "target")
    return (
        skew_join(baskets, candidates, ["product_id"])
        .transform(skew_join, target_baskets, ["order_id", "target"])
        .groupBy("product_id", "target", "orders")
        .count()
        .filter("count = orders")
        .selectExpr("product_id AS source", "target")
    )


def frequent_baskets(
    orders: DataFrame,
    order_items: DataFrame,
    max_size: int = 4,
    min_baskets: int = 3,
    min_share: Fraction = Fraction("0.0002"),
) -> DataFrame:
    """Return frequent itemsets of up to `max_size` products.

    An itemset must appear in at least `min_baskets` baskets and `min_share` of all baskets.
    """
    require_positive(max_size=max_size)
    if min_share <= 0:
        raise ValueError(f"min_share must be above 0, got {min_share!r}")
    baskets = _build_baskets(orders, order_items)
    min_support = max(min_baskets, ceil(min_share * _count_baskets(baskets).first()[0]))
    pairs = checkpoint(find_frequent_pairs(baskets, min_support))
    itemsets_by_size = chain(
        [
            _count_frequent_itemsets(
                baskets.selectExpr("array(product_id) AS members"), min_support
            ),
            pairs.selectExpr(
                "array(product_a, product_b) AS members", "pair_orders AS count"
            ),
        ],
        _grow_frequent_itemsets(baskets, pairs, min_support),
    )
    return union_all(islice(itemsets_by_size, max_size)).selectExpr(
        "sort_array(members) AS product_ids",
        "size(members) AS set_size",
        "count AS basket_count",
    )


def _count_frequent_itemsets(occurrences: DataFrame, min_support: int) -> DataFrame:
    return occurrences.groupBy("members").count().filter(f"count >= {min_support}")


def _grow_frequent_itemsets(
    baskets: DataFrame, pairs: DataFrame, min_support: int
) -> Iterator[DataFrame]:
    """Yield one DataFrame of frequent itemsets per size, starting at three products.

    Itemsets are extended in ascending order of product frequency. Within a basket, a candidate
    product must form a frequent pair with every member, and infrequent itemsets are pruned at each
    level. This avoids enumerating every subset of a basket.
    """
    # Both collected lists contain only frequent products, so their length is bounded by
    # (mean basket size / minimum share) regardless of catalogue or order size.
    adjacency = pairs.groupBy(
        F.expr("IF(orders_a <= orders_b, product_a, product_b) AS added")
    ).agg(
        F.expr(
            "collect_list(IF(orders_a <= orders_b, product_b, product_a)) AS partners"
        )
    )
    paired_products = pairs.selectExpr(
        "explode(array(product_a, product_b)) AS product_id"
    ).distinct()
    candidates = (
        skew_join(baskets, paired_products, ["product_id"], "left_semi")
        .groupBy("order_id")
        .agg(F.collect_list("product_id").alias("offered"))
        .filter("size(offered) >= 3")
    )

    def extend_itemsets(occurrences: DataFrame) -> DataFrame:
        return (
            skew_join(occurrences, adjacency, ["added"])
            .selectExpr("members", "array_intersect(partners, offered) AS offered")
            .selectExpr("*", "explode(offered) AS added")
            .withColumn("members", F.expr("array_append(members, added)"))
        )

    singletons = candidates.selectExpr("offered", "explode(offered) AS added")
    occurrences = extend_itemsets(singletons.withColumn("members", F.array("added")))
    while True:
        occurrences = extend_itemsets(occurrences)
        frequent_itemsets = checkpoint(
            _count_frequent_itemsets(occurrences, min_support)
        )
        yield frequent_itemsets
        occurrences = skew_join(
            occurrences, frequent_itemsets, ["members"], "left_semi"
        )
