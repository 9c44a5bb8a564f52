"""Exact product co-occurrence counts that avoid enumerating all pairs in very large baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.skew import skew_join, with_group_aggregates
from tillhouse.sources.scratch import checkpoint, written

# Up to this basket size, enumerating all pairs shuffles no more data than prefix filtering would.
SMALL_BASKET_SIZE = 16

# Larger baskets are self-joined in tiles of about this many products per side.
TILE_SIZE = 256


def find_frequent_pairs(
    baskets: DataFrame, min_baskets: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return the product pairs that co-occur in at least `min_baskets` baskets (must be 2 or more).

    `baskets` must have distinct (`order_id`, `product_id`) rows. The result has `product_a` <
    `product_b`, their co-occurrence count as `pair_orders`, and their individual basket counts as
    `orders_a` and `orders_b`.

    Small baskets are shuffled once and expanded into pairs locally. Large baskets use prefix
    filtering (Chaudhuri, Ganti and Kaushik, 2006): each product is excluded from the largest one
    that contains it. This undercounts a pair by at most one, so candidates are generated from the
    remaining baskets, and one lookup per candidate adds the excluded basket back. A very large
    one-off order generates no candidates but still counts towards every pair found.
    """
    if min_baskets < 2:
        raise ValueError(f"min_baskets must be 2 or more, got {min_baskets!r}")
    baskets = baskets.dropna(subset=["order_id", "product_id"])
    frequent_products = written(
        baskets.groupBy("product_id")
        .agg(F.expr("count(*) AS orders"))
        .filter(f"orders >= {min_baskets}")
    )
    # Only a higher threshold prunes enough products to justify the join.
    if min_baskets > 2:
        baskets = checkpoint(baskets.join(frequent_products, "product_id", "left_semi"))
    large_orders = written(
        baskets.groupBy("order_id")
        .count()
        .filter(f"count > {SMALL_BASKET_SIZE}")
        .select("order_id")
    )
    small_baskets = skew_join(baskets, large_orders, ["order_id"], "left_anti")
    large_baskets = skew_join(baskets, large_orders, ["order_id"], "left_semi")
    sized_baskets = checkpoint(
        with_group_aggregates(
            large_baskets, ["order_id"], [F.expr("count(*) AS size")], "product_id"
        )
    )
    largest_by_product = written(
        sized_baskets.groupBy("product_id").agg(
            F.expr("max(struct(size, order_id)) AS largest")
        )
    )
    candidates = (
        _small_basket_pairs(small_baskets)
        .union(_large_basket_pairs(sized_baskets, largest_by_product, tile_size))
        .groupBy("product_a", "product_b")
        .count()
        .filter(f"count + 1 >= {min_baskets}")
    )

    # Of the two excluded baskets, only the smaller can contain both products.
    both_excluded = "largest_a IS NOT NULL AND largest_b IS NOT NULL"
    lookups = (
        _join_product_column(candidates, largest_by_product, "largest")
        .filter(f"count >= {min_baskets} OR {both_excluded}")
        .selectExpr(
            *candidates.columns,
            f"IF({both_excluded}, least(largest_a, largest_b).order_id, NULL) AS order_id",
            "IF(largest_a < largest_b, product_b, product_a) AS product_id",
        )
    )
    basket_items = sized_baskets.selectExpr("order_id", "product_id", "1 AS sat_out")
    return (
        lookups.join(basket_items, ["order_id", "product_id"], "left")
        .selectExpr(
            "product_a", "product_b", "count + coalesce(sat_out, 0) AS pair_orders"
        )
        .filter(f"pair_orders >= {min_baskets}")
        .transform(_join_product_column, frequent_products, "orders")
    )


def _small_basket_pairs(baskets: DataFrame) -> DataFrame:
    return (
        baskets.groupBy("order_id")
        .agg(F.collect_list("product_id").alias("products"))
        .selectExpr("products", "explode(products) AS product_a")
        .selectExpr("product_a", "explode(products) AS product_b")
        .filter("product_a < product_b")
    )


def _large_basket_pairs(
    sized_baskets: DataFrame, largest_by_product: DataFrame, tile_size: int
) -> DataFrame:
    """Generate the pairs in each basket after excluding every product from its largest basket."""
    basket_items = checkpoint(
        skew_join(sized_baskets, largest_by_product, ["product_id"])
        .filter("order_id != largest.order_id")
        .selectExpr(
            "order_id", "product_id", f"CAST(ceil(size / {tile_size}) AS int) AS tiles"
        )
    )
    return (
        _replicate_across_tiles(basket_items, "a", "b")
        .join(
            _replicate_across_tiles(basket_items, "b", "a"),
            ["order_id", "tile_a", "tile_b"],
        )
        .filter("product_a < product_b")
        .select("product_a", "product_b")
    )


def _join_product_column(
    pairs: DataFrame, products: DataFrame, column: str
) -> DataFrame:
    """Add a column of `products` as `<column>_a` and `<column>_b`, null for unmatched products."""
    joined = pairs
    for side in "ab":
        lookup = products.selectExpr(
            f"product_id AS product_{side}", f"{column} AS {column}_{side}"
        )
        joined = joined.join(lookup, f"product_{side}", "left")
    return joined.select(*pairs.columns, f"{column}_a", f"{column}_b")


def _replicate_across_tiles(
    basket_items: DataFrame, side: str, other_side: str
) -> DataFrame:
    """Hash each product to a tile on `side` and replicate it to every tile on `other_side`."""
    return basket_items.selectExpr(
        "order_id",
        f"product_id AS product_{side}",
        f"pmod(hash(product_id), tiles) AS tile_{side}",
        f"explode(sequence(0, tiles - 1)) AS tile_{other_side}",
    ).repartition("order_id", "tile_a", "tile_b")
