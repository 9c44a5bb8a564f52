"""Document quality rules and host-level filtering by failure rate.

When a host serves mostly low-quality pages, even those that pass the rules are rejected. Each
host's failure rate is shrunk towards the corpus mean using a beta prior fitted to all hosts, so a
small host is not rejected for a few bad pages.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.documents import WORD_PATTERN, let, text_or_empty
from tillhouse.operators.skew import skew_join
from tillhouse.sources.scratch import written

_SYMBOL_PATTERN = "[#*$%&|<>]"
# Bounds on the prior's effective sample size, in documents.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1000.0


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. The first three reject a document; the next two only affect its host."""

    min_words: int = 20
    window_words: int = 8
    max_repeated_percent: int = 30
    max_symbols_per_word: float = 0.1
    max_duplicate_line_share: float = 0.3
    # A host is rejected if its failure rate exceeds both this threshold and the corpus mean by
    # `confidence` standard deviations.
    max_host_failure_rate: float = 0.5
    confidence: float = 1.645


def evaluate_quality_by_host(
    docs: DataFrame, host: Column, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's `compute_text_signals` counts, `base_failed`, host status and `kept`.

    `base_failed` flags text that is too short or too repetitive. A document is kept unless it is
    flagged or its host is rejected. Text is read once and never shuffled.

    Null text is treated as empty and fails. Documents with a null `host` are evaluated individually
    and excluded from the prior. Duplicate rows and rows without an id are each counted and
    returned. Other columns are ignored, and empty input gives an empty result.
    """
    base_failed = (F.col("n_words") < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeated_percent * F.col("n_words")
    )
    failed = (
        base_failed
        | (F.col("n_symbols") > rules.max_symbols_per_word * F.col("n_words"))
        | (F.col("n_dup_lines") > rules.max_duplicate_line_share * F.col("n_lines"))
    )
    signals = F.inline(
        F.array(compute_text_signals(text_or_empty(), rules.window_words))
    )
    doc_signals = written(docs.select("doc_id", signals, host.alias("host")))
    classified_hosts = classify_hosts(
        doc_signals.select("host", failed.alias("failed")), rules
    )
    rejected = F.coalesce("rejected", F.lit(False))
    return skew_join(doc_signals, classified_hosts, ["host"], "left").select(
        *doc_signals.columns,
        base_failed.alias("base_failed"),
        F.col("failure_rate").alias("host_failure_rate"),
        rejected.alias("host_rejected"),
        (~base_failed & ~rejected).alias("kept"),
    )


def classify_hosts(
    outcomes: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute each host's smoothed `failure_rate` and `rejected` flag from `host` and `failed`."""
    host_stats = written(
        outcomes.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(F.count("*").alias("documents"), F.count_if("failed").alias("failures"))
    )
    prior_mean, prior_strength = _estimate_beta_prior(host_stats)
    posterior_strength = F.col("documents") + prior_strength
    rate = (F.col("failures") + prior_mean * prior_strength) / posterior_strength
    lower_bound = rate - rules.confidence * F.sqrt(
        rate * (1 - rate) / (posterior_strength + 1)
    )
    return host_stats.withColumns(
        {
            "failure_rate": rate,
            "rejected": lower_bound > max(rules.max_host_failure_rate, prior_mean),
        }
    )


def _estimate_beta_prior(host_stats: DataFrame) -> tuple[float, float]:
    """Estimate the beta prior's mean and strength (in documents) by the method of moments.

    Greater overdispersion in the host failure rates gives a weaker prior.
    """
    num_hosts, num_docs, num_failures, weighted_squared_rates, squared_sizes = (
        host_stats.selectExpr(
            "count(*)",
            "sum(documents)",
            "sum(failures)",
            "sum(pow(failures, 2) / documents)",
            "sum(pow(documents, 2))",
        ).first()
    )
    if not num_hosts:
        return 0.0, _STRONGEST_PRIOR
    mean = num_failures / num_docs
    variance = mean * (1 - mean)
    overdispersion = (
        weighted_squared_rates - num_docs * mean**2 - variance * (num_hosts - 1)
    )
    max_overdispersion = variance * (
        num_docs - squared_sizes / num_docs - (num_hosts - 1)
    )
    if overdispersion <= 0 or max_overdispersion <= 0:
        return mean, _STRONGEST_PRIOR
    return mean, min(
        max(max_overdispersion / overdispersion - 1, _WEAKEST_PRIOR), _STRONGEST_PRIOR
    )


def compute_text_signals(text: Column, window_words: int) -> Column:
    """Return a struct of quality signals computed over the full text.

    The fields count words (`n_words`), code points in words (`word_chars`), symbols (`n_symbols`),
    lines containing a word (`n_lines`), duplicates of earlier such lines (`n_dup_lines`), and words
    covered by a repeated n-gram of `window_words` words (`n_repeat_words`).
    """

    def build_signals(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words, window_words),
        }
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    lines_with_words = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        all_words,
        lambda words: let(lines_with_words, lambda lines: build_signals(words, lines)),
    )


def _count_repeated_words(words: Column, width: int) -> Column:
    """Count words in repeated n-grams. A linear-time hash check skips the sort for most texts."""
    num_ngrams = F.size(words) - width + 1
    starts = F.sequence(F.lit(1), num_ngrams)
    hashes = F.transform(starts, lambda start: F.xxhash64(F.slice(words, start, width)))
    ngrams = F.transform(
        starts,
        lambda start: F.struct(
            F.concat_ws(" ", F.slice(words, start, width)).alias("words"),
            start.alias("start"),
        ),
    )
    repeat_starts = let(F.sort_array(ngrams), _find_repeat_starts)
    return (
        F.when(num_ngrams < 2, 0)
        .when(F.size(F.array_distinct(hashes)) == num_ngrams, 0)
        .otherwise(_count_covered_positions(repeat_starts, width))
    )


def _find_repeat_starts(ordered: Column) -> Column:
    def is_duplicate(ngram: Column, index: Column) -> Column:
        previous, following = (
            F.get(ordered, index + offset)["words"] for offset in (-1, 1)
        )
        return (ngram["words"] == previous) | (ngram["words"] == following)

    return F.sort_array(F.filter(ordered, is_duplicate)["start"])


def _count_covered_positions(starts: Column, width: int) -> Column:
    """Count the positions covered by windows of `width` at `starts`, which must be ascending."""

    def make_state(total: Column, last_start: Column) -> Column:
        return F.struct(total.alias("total"), last_start.alias("last"))

    def add_window(acc: Column, start: Column) -> Column:
        return make_state(
            acc["total"] + F.least(start - acc["last"], F.lit(width)), start
        )

    return F.aggregate(starts, make_state(F.lit(0), F.lit(-width)), add_window)["total"]
