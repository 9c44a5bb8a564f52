"""From raw documents to packed training sequences: filter, deduplicate, mix and pack.

Every stage takes `(spark, docs, sf_dir)` and processes the previous stage's full output. `sf_dir`
is the directory containing the `documents` and `labels` tables. All stages except the last return
unmodified rows of `docs`, including any extra columns, and every stage accepts empty input.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm import queries
from tillhouse.llm.exact_dedup import drop_exact_duplicates
from tillhouse.llm.mixing import apply_mix
from tillhouse.llm.packing import assemble_sequences, pack
from tillhouse.llm.quality_classifier import drop_low_quality
from tillhouse.llm.simhash import drop_near_duplicates
from tillhouse.session import build_session, release_native_memory
from tillhouse.sources.scratch import new_scratch_path, scratch_scope

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _with_native_memory_release(stage: Stage) -> Stage:
    """Release unused native memory before a stage runs and before its result is evaluated."""

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        release_native_memory(spark)
        result = stage(spark, docs, sf_dir)
        release_native_memory(spark)
        return result

    return wrapper


@_with_native_memory_release
def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality rows using a classifier trained on the labelled documents in `sf_dir`.

    Each row is scored on its text alone. Null text is treated as an empty string.
    """
    return drop_low_quality(docs, queries.build_quality_model(spark, sf_dir))


@_with_native_memory_release
def deduplicate_exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Keep the longest text, breaking ties by lowest ID.

    Null, empty and blank texts count as duplicates of each other, as do identical rows.
    """
    return drop_exact_duplicates(docs)


@_with_native_memory_release
def deduplicate_simhash(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest ID (nulls last) in each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs)


@_with_native_memory_release
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, to its target share of the word count.

    Copies keep their `doc_id`. Documents with no words are dropped.
    """
    return apply_mix(docs, queries.build_source_mix(docs))


@_with_native_memory_release
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per token chunk, with its `ids` and its position in a packed sequence.

    Every copy of a document is packed. Null text yields only the end-of-document token.
    """
    return pack(queries.build_training_chunks(docs), queries.SEQUENCE_LENGTH)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", deduplicate_exact),
    ("simhash_near_dedup", deduplicate_simhash),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materialising each stage's output as Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_scratch_path(spark, name)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def main() -> None:
    parser = ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "folder", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences")
    args = parser.parse_args()
    packed_df = run(build_session("corpus-pipeline"), args.folder)
    assemble_sequences(packed_df).write.parquet(args.output)


if __name__ == "__main__":
    main()
