"""Suggest product categories from name tokens and price."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.ordering import top_n_per_group
from tillhouse.operators.skew import skew_join
from tillhouse.sources.scratch import checkpoint

# Accented characters and their ASCII replacements.
_ACCENTED_CHARS = "àáâãäåçèéêëìíîïñòóôõöøùúûüýÿ"
_UNACCENTED_CHARS = "aaaaaaceeeeiiiinoooooouuuuyy"


def suggest_categories(products: DataFrame) -> DataFrame:
    """Return each product's `known_category`, `suggested_category` and `confidence`.

    Each feature (a name token or price band) votes for the most common category among other
    products with that feature, weighted by its precision. Counts exclude the product's own label
    (leave-one-out), so a suggestion can differ from the known category.
    """
    labelled = products.withColumn(
        "known_category", F.expr("nullif(lower(trim(category)), '')")
    )
    name = f"translate(lower(product_name), '{_ACCENTED_CHARS}', '{_UNACCENTED_CHARS}')"
    # All products share the empty feature, a prior that votes for the most common category overall.
    extra_features = "array('', concat('price band ', floor(log2(1 + abs(price)))))"
    features = labelled.selectExpr(
        "product_id",
        "known_category",
        rf"explode(array_union(regexp_extract_all({name}, r'\p{{L}}+', 0), {extra_features})) AS clue",
    )
    leave_one_out_exprs = [f"""struct(
            IF({candidate}.category <=> known_category, 1, 0) - coalesce({candidate}.count, 0) AS lack,
            {candidate}.category AS category
        )""" for candidate in ("leader", "runner_up")]
    votes = (
        skew_join(features, _get_top_categories(features), ["clue"], "left")
        .withColumn("choice", F.expr(f"least({', '.join(leave_one_out_exprs)})"))
        .withColumn("others", F.expr("products - IF(known_category IS NULL, 0, 1)"))
        .selectExpr(
            "product_id",
            "known_category",
            "IF(choice.lack < 0, choice.category, NULL) AS suggested_category",
            "coalesce(-choice.lack / (others + 1), 0) AS reliability",
        )
    )
    # Sum the weights as decimals so that the result does not depend on row order.
    return (
        votes.groupBy("product_id", "known_category", "suggested_category")
        .agg(
            F.expr("sum(CAST(pow(reliability, 4) AS decimal(18,17))) AS weight"),
            F.max("reliability").alias("confidence"),
        )
        .groupBy("product_id", "known_category")
        .agg(F.expr("max(struct(weight, confidence, suggested_category)) AS best"))
        .select(
            "product_id", "known_category", "best.suggested_category", "best.confidence"
        )
    )


def _get_top_categories(features: DataFrame) -> DataFrame:
    """Return the labelled product count and the two most common categories for each feature.

    Two are enough: leaving one product out can only promote the second category to first.
    """
    counts = checkpoint(
        features.dropna()
        .groupBy("clue", F.col("known_category").alias("category"))
        .count()
    )
    top_categories = (
        top_n_per_group(counts, ["clue"], [F.desc("count"), "category"], 2, "place")
        .groupBy("clue")
        .agg(
            F.expr("max(IF(place = 1, struct(category, count), NULL)) AS leader"),
            F.expr("max(IF(place = 2, struct(category, count), NULL)) AS runner_up"),
        )
    )
    return top_categories.join(
        counts.groupBy("clue").agg(F.sum("count").alias("products")), "clue"
    )
