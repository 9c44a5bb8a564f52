"""Mix sources to target weights using entropy balancing (Hainmueller, 2012).

Among all sampling rates that meet each source's target word count, entropy balancing picks those
closest, in relative entropy, to sampling every document once. The rates have the form
`min(max_copies, exp(tilt * size))`, with one dual variable `tilt` per source, solved by Newton's
method. Downsampling therefore drops long documents first to keep as many distinct ones as possible,
and upsampling duplicates as few as possible. The rates are then rounded to integer copy counts.

Per-source and per-document data stay in DataFrames; only totals are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.arguments import require_positive
from tillhouse.llm.documents import row_key, join_documents, word_count
from tillhouse.operators.ordering import (
    with_row_numbers,
    with_running_aggregates,
    sum_before,
)
from tillhouse.operators.skew import skew_join
from tillhouse.sources.scratch import written, materialize_with_metrics

MAX_COPIES = 3

# Rounding uses the exact target, so it also compensates for residual error in the rates.
_TOLERANCE = 1e-4
_MAX_ITERATIONS = 100
# Number of documents on each side of the cutoff that may be reselected to get closer to the target.
_CUTOFF_MARGIN = 32


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight`, cycling `pattern` in code point order with nulls last."""
    ranked = with_row_numbers(
        docs.select("source").distinct(), [F.asc_nulls_last("source")], "rank", 0
    )
    weights = F.lit([float(weight) for weight in pattern])
    return ranked.select(
        "source", weights[F.col("rank") % len(pattern)].alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of copies of each row of `docs`, given a `weight` for every `source`.

    A budget of `budget_share` of all words is allocated to sources by weight. Each target is capped
    at `max_copies` times the source size, and the excess is redistributed. The result has `key`,
    `doc_id`, `source`, `size` in words, `source_size`, `target`, the sampling `rate`, and `copies`
    (the rate rounded up or down). Copy counts are deterministic for a given input and `seed`.

    A null source is treated as a regular source. Null texts, texts without words and sources
    without a positive weight get zero copies. Duplicate rows and rows without an id are sampled
    individually. Other columns are ignored, and empty input gives an empty result.
    """
    require_positive(max_copies=max_copies)
    doc_sizes = written(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            row_key(),
            _stratum_key(),
            word_count().alias("size"),
        )
    )
    size_histogram = written(
        doc_sizes.groupBy("stratum", "size").agg(F.sum("size").alias("words"))
    )
    sources = _with_targets(size_histogram, weights, budget_share, max_copies)
    tilts = _solve_dual(
        size_histogram.filter("size > 0"), sources.filter("target > 0"), max_copies
    )
    sources = sources.select("stratum", "source_size", "target").join(
        tilts, "stratum", "left"
    )
    rate = F.when(
        F.expr("size > 0 AND target > 0"), _sampling_rate(max_copies)
    ).otherwise(0.0)
    doc_rates = written(
        skew_join(doc_sizes, sources, ["stratum"]).withColumn("rate", rate)
    )
    rounded_up = _select_rows_to_round_up(doc_rates, seed).selectExpr("row", "1 AS up")
    return doc_rates.join(rounded_up, "row", "left").selectExpr(
        "key",
        "key.doc_id",
        "stratum.source",
        "size",
        "source_size",
        "target",
        "rate",
        "int(floor(rate)) + coalesce(up, 0) AS copies",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return each row of `docs`, unchanged, as many times as the `plan_mix` plan specifies."""
    sampled = join_documents(plan.filter("copies > 0").select("key", "copies"), docs)
    return sampled.selectExpr("document", "explode(sequence(1, copies))").select(
        "document.*"
    )


def _stratum_key() -> Column:
    """Wrap `source` in a struct to make a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("stratum")


def _sampling_rate(max_copies: int) -> Column:
    return F.least(F.exp(F.col("tilt") * F.col("size")), F.lit(float(max_copies)))


def _with_targets(
    size_histogram: DataFrame, weights: DataFrame, budget_share: float, max_copies: int
) -> DataFrame:
    """Compute each source's size statistics and allocate its `target` by water-filling."""
    sources, metrics = materialize_with_metrics(
        size_histogram.groupBy("stratum")
        .agg(
            F.expr("sum(words) AS source_size"),
            F.expr("min(nullif(size, 0)) AS shortest"),
            F.expr("max(size) AS longest"),
            F.expr("try_divide(sum(double(words) * size), sum(words)) AS typical"),
        )
        .join(
            weights.groupBy(_stratum_key()).agg(F.max("weight").alias("weight")),
            "stratum",
            "left",
        )
        .withColumn("weight", F.expr("greatest(double(weight), 0D)")),
        words=F.expr("coalesce(sum(source_size), 0)"),
    )
    max_target = max_copies * F.col("source_size")
    words_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = F.col("weight") * words_per_weight >= max_target
        num_capped, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, max_target).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(F.col("weight") * words_per_weight, max_target)
            )
        words_per_weight = max(
            words_per_weight,
            (budget_share * metrics["words"] - capped_words) / uncapped_weight,
        )
        prev_num_capped = num_capped


def _solve_dual(
    size_histogram: DataFrame, sources: DataFrame, max_copies: int
) -> DataFrame:
    """Solve for the `tilt` at which each source's expected word count meets its target.

    The dual's gradient is `mass - target` and its diagonal Hessian is `curvature`, both summed over
    the size histogram. Newton steps use the logarithm of the mass, which is nearly linear. A step
    that would leave the interval bracketing the optimum falls back to bisection.
    """
    log_ratio_sql = "ln(target / source_size)"
    duals = sources.selectExpr(
        "stratum",
        "target",
        f"{log_ratio_sql} / IF(target >= {max_copies} * source_size, shortest, typical) AS tilt",
        f"least({log_ratio_sql} / shortest, {log_ratio_sql} / longest) AS low",
        f"greatest({log_ratio_sql} / shortest, {log_ratio_sql} / longest) AS high",
    )
    state_columns = duals.columns
    rate = _sampling_rate(max_copies)
    for _ in range(_MAX_ITERATIONS):
        updated_duals = (
            skew_join(size_histogram, duals, ["stratum"])
            .withColumn("rate", rate)
            .groupBy(state_columns)
            .agg(
                F.expr("sum(rate * words) AS mass"),
                F.expr(
                    f"sum(IF(rate < {max_copies}, rate * words * size, 0)) AS curvature"
                ),
            )
            .selectExpr(
                "stratum",
                "target",
                "tilt",
                f"abs(mass - target) <= {_TOLERANCE} * target AS solved",
                "IF(mass < target, tilt, low) AS low",
                "IF(mass < target, high, tilt) AS high",
                "tilt - try_divide(ln(mass / target) * mass, curvature) AS step",
            )
            .withColumn(
                "tilt",
                F.expr(
                    "IF(solved, tilt, IF(low < step AND step < high, step, (low + high) / 2))"
                ),
            )
        )
        duals, metrics = materialize_with_metrics(
            updated_duals, unsolved=F.expr("count_if(NOT solved)")
        )
        if not metrics["unsolved"]:
            return duals.select("stratum", "tilt")
    raise ArithmeticError(f"{metrics['unsolved']} sources did not reach their target")


def _select_rows_to_round_up(doc_rates: DataFrame, seed: int) -> DataFrame:
    """Return the `row` of each document whose sampling rate is rounded up.

    Pareto sampling (Rosén, 1997) ranks each source's documents by fractional rate and a random
    draw. The cutoff is set where the cumulative size reaches the remaining word deficit (`owed`),
    so rounding errors do not accumulate as they would with independent draws.
    """
    deficits = doc_rates.groupBy("stratum").agg(
        F.expr("max(target) - sum(floor(rate) * size) AS owed")
    )
    uniform_draw_sql = (
        f"(pmod(xxhash64(key.doc_id, size, {seed}), {2**40}) + 0.5D) / {2**40}"
    )
    candidates = (
        doc_rates.selectExpr(
            "*", f"{uniform_draw_sql} AS lot", "rate - floor(rate) AS chance"
        )
        .filter("chance > 0")
        .selectExpr(
            "row",
            "key",
            "stratum",
            "size",
            "lot / (1 - lot) * (1 / chance - 1) AS turn",
        )
    )
    aggregates = {"ahead": sum_before("size"), "place": sum_before("1")}
    ranked = with_running_aggregates(
        candidates, ["stratum"], ["turn", "key", "row"], aggregates
    )
    cutoffs = written(
        skew_join(ranked, deficits, ["stratum"])
        .groupBy("stratum", "owed")
        .agg(F.expr("count_if(ahead + size <= owed) AS cut"))
    )
    with_cutoffs = skew_join(ranked, cutoffs, ["stratum"])
    boundary_rows = _select_rows_near_cutoff(
        with_cutoffs.filter(f"abs(place - cut) <= {_CUTOFF_MARGIN}")
    )
    return (
        with_cutoffs.filter(f"place < cut - {_CUTOFF_MARGIN}")
        .select("row")
        .union(boundary_rows)
    )


def _select_rows_near_cutoff(candidates: DataFrame) -> DataFrame:
    """Return the `row` of each document selected near its source's cutoff.

    Selects by first fit in rank order, then applies the single swap that best meets the target.
    """
    first_fit_sql = """aggregate(waiting, struct(gap, slice(waiting, 1, 0) AS taken), (fill, next) ->
        IF(next.size > fill.gap, fill,
           struct(fill.gap - next.size AS gap, array_append(fill.taken, next) AS taken)))"""
    sentinel_sql = "struct(-1L AS ahead, 0L AS size, -1L AS row)"
    best_swap_sql = f"""array_min(transform(array_append(fill.taken, {sentinel_sql}), leaving ->
        array_min(transform(array_append(array_except(waiting, fill.taken), {sentinel_sql}), joining ->
            struct(abs(fill.gap + leaving.size - joining.size) AS miss, leaving, joining)))))"""
    selected_sql = (
        "array_append(array_remove(fill.taken, exchange.leaving), exchange.joining)"
    )
    return (
        candidates.groupBy("stratum")
        .agg(
            F.expr("max(owed) - min(ahead) AS gap"),
            F.expr("sort_array(collect_list(struct(ahead, size, row))) AS waiting"),
        )
        .selectExpr("*", f"explode(array({first_fit_sql})) AS fill")
        .selectExpr("*", f"explode(array({best_swap_sql})) AS exchange")
        .selectExpr(f"explode(array_remove({selected_sql}, {sentinel_sql}).row) AS row")
    )
