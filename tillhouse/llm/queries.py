"""Queries that run the corpus operators on Parquet tables with production settings.

The data directory contains `documents` (doc_id, text, lang, source), `labels` (doc_id, quality,
toxic) and `pages` (page_id, url).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.exact_dedup import DedupStream
from tillhouse.llm.host_quality import evaluate_quality_by_host
from tillhouse.llm.mentions import KNOWN_KINDS
from tillhouse.llm.mixing import assign_cyclic_weights, plan_mix
from tillhouse.llm.packing import pack
from tillhouse.llm.pii import detect_pii
from tillhouse.llm.quality_classifier import (
    MIN_SCORE,
    QualityModel,
    train_quality_model,
)
from tillhouse.llm.sharding import assign_shards
from tillhouse.llm.simhash import find_near_duplicate_groups
from tillhouse.llm.tokens import tokenize_into_chunks, get_tokenizer_path
from tillhouse.llm.toxicity import (
    DEFAULT_THRESHOLD,
    score_toxicity,
    train_toxicity_model,
)
from tillhouse.llm.url_filter import apply_url_rules
from tillhouse.sources.scratch import new_scratch_path

SOURCE_WEIGHTS = (5, 2, 1)
SEQUENCE_LENGTH = 2048
VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 0
SHARDS = 40
# Crawl policy: each rule allows or blocks a path prefix on a host and its subdomains.
URL_RULES = """
    VALUES ('allow', 'com', '/'),
           ('block', 'example.com', '/en/'),
           ('allow', 'www.example.com', '/en/'),
           ('block', 'net', '/es/'),
           ('block', 'net', '/fr/')
    AS rules (verdict, host, path)
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Flag the 20% holdout split, whose labels are excluded from training."""
    return F.expr("crc32(string(doc_id)) % 5 <=> 0").alias("held_out")


def read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    labels = read_table(spark, data_dir, "labels").filter(~held_out())
    return labels.select("doc_id", F.col(label_col).alias("label"))


def build_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    docs = read_table(spark, data_dir, "documents")
    return train_quality_model(docs, read_training_labels(spark, data_dir, "quality"))


def build_source_mix(docs: DataFrame) -> DataFrame:
    return plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def build_training_chunks(docs: DataFrame) -> DataFrame:
    """Tokenize `docs` into chunks and add `ids_crc32`, a checksum of each chunk's token ids."""
    tokenizer_path = get_tokenizer_path(VOCABULARY)
    chunks = tokenize_into_chunks(
        docs, tokenizer_path, SEQUENCE_LENGTH, END_OF_DOCUMENT, by_word=True
    )
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document toxicity. `predicted` uses a 0.5 threshold, `flagged` a per-language one."""
    docs = read_table(spark, data_dir, "documents")
    model = train_toxicity_model(docs, read_training_labels(spark, data_dir, "toxic"))
    return score_toxicity(docs, model).select(
        *_prediction_columns(DEFAULT_THRESHOLD), "lang", "threshold", "flagged"
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it meets `MIN_SCORE`."""
    score = build_quality_model(spark, data_dir).score().alias("score")
    scored = read_table(spark, data_dir, "documents").select("doc_id", score)
    return scored.select(*_prediction_columns(MIN_SCORE))


def _prediction_columns(threshold: float) -> list[Column | str]:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return ["doc_id", held_out(), "score", predicted]


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document for a mix the same size as the corpus."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return build_source_mix(docs).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "rate",
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chunk's position in a training sequence, with a checksum instead of token ids."""
    chunks = build_training_chunks(read_table(spark, data_dir, "documents"))
    return pack(chunks.drop("ids"), SEQUENCE_LENGTH)


def sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot. `grown_shard` is null as shards are byte-balanced."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return assign_shards(docs, SHARDS).selectExpr(
        "doc_id",
        "size",
        "checksum AS text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "tokens",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those in `KNOWN_KINDS`."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(span_strings, ",")

    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return detect_pii(docs).documents.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in KNOWN_KINDS
        ),
        F.sha2(serialize_spans(filter_spans(*KNOWN_KINDS)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_near_duplicate_groups(docs).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the crawl policy to each page. Pages that match no rule are allowed."""
    return apply_url_rules(read_table(spark, data_dir, "pages"), spark.sql(URL_RULES))


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained among its duplicates after whitespace normalization."""
    stream = DedupStream(
        spark, f"{data_dir}/documents.parquet", new_scratch_path(spark, "exact-dedup")
    )
    return (
        stream.catch_up()
        .verdicts()
        .selectExpr("doc_id", "keep_id", "group_size", "kept", "digest AS text_sha256")
    )


def host_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and filter decision, using `source` as the host."""
    return evaluate_quality_by_host(
        read_table(spark, data_dir, "documents"), F.col("source")
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "host",
        "host_failure_rate",
    )
