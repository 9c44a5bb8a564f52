"""Detect PII by bootstrapping from known formats.

Email and IP addresses, card and phone numbers, and assigned credentials are the positive seeds.
Their surrounding words form patterns, and each pattern is linked to every distinct candidate token
it matches in the corpus. A pattern that mostly matches PII is trusted, and the unknown tokens it
matches are labelled as identifiers. These support further patterns in the next iteration (Agichtein
and Gravano, "Snowball", 2000). Dates, versions and similar tokens are negative seeds.

A token's spelling is also a pattern (Collins and Singer, 1999). Once context patterns have found
most identifiers of a format, the rest are detected even without informative context.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tillhouse.arguments import require_positive
from tillhouse.llm.documents import apply_text_udf, row_key, join_documents
from tillhouse.llm.mentions import (
    CREDENTIAL,
    HARMLESS,
    KNOWN_KINDS,
    MENTION_TYPE,
    UNKNOWN,
    find_mentions,
)
from tillhouse.operators.frames import empty_dataframe
from tillhouse.operators.skew import skew_join
from tillhouse.sources.scratch import written, materialize_with_metrics

SEED_KINDS = (*KNOWN_KINDS, CREDENTIAL)
DISCOVERED_KIND = "identifier"


@dataclass(frozen=True)
class BootstrapConfig:
    """Bootstrapping settings. Pattern confidence is PII instances / (all instances + 1).

    Unknown instances count against a pattern with `unknown_weight`, harmless ones with weight 1.
    """

    min_confidence: float = 0.7
    unknown_weight: float = 0.5
    iterations: int = 3


class PiiFindings(NamedTuple):
    """`documents` has `key`, `doc_id` and `spans`; `patterns` has `pattern` and `confidence`."""

    documents: DataFrame
    patterns: DataFrame


def detect_pii(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> PiiFindings:
    """Return the PII spans for each row of `docs`, along with the trusted patterns.

    A span has a `kind`, and a `start` and exclusive `end` in code points. Spans are sorted by
    start, then in `SEED_KINDS` order; spans of different known kinds may overlap. Every occurrence
    of a discovered identifier is marked with the kind "identifier".

    Null or empty text has no spans. Duplicate rows and rows without an id are each returned, but
    add no evidence. Other columns are ignored, and empty input gives an empty result.
    """
    doc_mentions = written(
        docs.select(
            row_key(), apply_text_udf(lambda: find_mentions, f"array<{MENTION_TYPE}>")
        )
        .toDF("key", "mentions")
        .withColumn("row", F.monotonically_increasing_id())
    )
    mentions = doc_mentions.selectExpr("row", "inline(mentions)")
    patterns, discovered = _bootstrap_patterns(mentions, config)
    candidates = mentions.filter(F.col("kind") == UNKNOWN).withColumn(
        "kind", F.lit(DISCOVERED_KIND)
    )
    kind_order = F.array_position(F.lit([*SEED_KINDS, DISCOVERED_KIND]), F.col("kind"))
    sortable_span = F.struct(
        "start", kind_order, F.struct("kind", "start", "end").alias("span")
    )
    spans = (
        mentions.filter(F.col("kind").isin(*SEED_KINDS))
        .unionByName(skew_join(candidates, discovered, ["instance"], "left_semi"))
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(sortable_span))["span"].alias("spans"))
    )
    documents = doc_mentions.join(spans, "row", "left").selectExpr(
        "key", "key.doc_id", "coalesce(spans, array()) AS spans"
    )
    return PiiFindings(documents, patterns)


def redact(docs: DataFrame, findings: PiiFindings) -> DataFrame:
    """Replace each detected span in `docs` with a placeholder for its kind, such as `<email>`."""
    annotated = join_documents(findings.documents.select("key", "spans"), docs)
    redacted_text = F.udf(_redact_text, "string", useArrow=True)(
        "document.text", "spans"
    )
    return annotated.select(
        F.col("document").withField("text", redacted_text).alias("row")
    ).select("row.*")


def _redact_text(text: str | None, spans: list[Row]) -> str | None:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]]) if parts else text


def _bootstrap_patterns(
    mentions: DataFrame, config: BootstrapConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the trusted patterns and the unknown instances they match."""
    require_positive(iterations=config.iterations)
    edges = written(
        mentions.selectExpr(
            "explode(patterns) AS pattern", "instance", "kind"
        ).distinct()
    )
    # Drop single-instance patterns: they have too little support and cannot discover new instances.
    pattern_counts = written(
        edges.groupBy("pattern")
        .agg(
            F.count_if(F.col("kind").isin(*SEED_KINDS)).alias("seeds"),
            F.count_if(F.col("kind") == HARMLESS).alias("harmless"),
            F.count_if(F.col("kind") == UNKNOWN).alias("unknown"),
        )
        .filter("seeds + unknown > 1")
    )
    unknown_edges = edges.filter(F.col("kind") == UNKNOWN).drop("kind")
    learned = F.coalesce("learned", F.lit(0.0))
    positives = F.col("seeds") + learned
    negatives = F.col("harmless") + config.unknown_weight * (F.col("unknown") - learned)

    discovered = empty_dataframe(
        mentions.sparkSession, "instance binary, confidence double, via string"
    )
    prev_count = 0
    for _ in range(config.iterations):
        # To avoid self-reinforcement, an instance cannot support the pattern it was scored by.
        support = (
            skew_join(unknown_edges, discovered, ["instance"])
            .filter("pattern != via")
            .groupBy("pattern")
            .agg(F.expr("double(sum(CAST(confidence AS decimal(18, 9)))) AS learned"))
        )
        trusted_patterns = (
            pattern_counts.join(support, "pattern", "left")
            .select(
                "pattern", (positives / (positives + negatives + 1)).alias("confidence")
            )
            .filter(F.col("confidence") >= config.min_confidence)
        )
        discovered, metrics = materialize_with_metrics(
            skew_join(unknown_edges, trusted_patterns, ["pattern"])
            .groupBy("instance")
            .agg(F.expr("max(struct(confidence, pattern AS via)) AS best"))
            .select("instance", "best.*"),
            instances=F.count("*"),
        )
        if metrics["instances"] == prev_count:
            break
        prev_count = metrics["instances"]
    return trusted_patterns, discovered
