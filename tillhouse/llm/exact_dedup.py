"""Exact deduplication of a growing folder of documents, using stateful streaming.

Texts are equal if they are identical after removing ASCII whitespace. For every digest seen,
RocksDB stores the ID and locator (file and row index) of its first document, with no expiry. A
later document with the same digest is a duplicate candidate, and is confirmed only by comparing its
bytes with those at the locator. This keeps the state small and prevents hash collisions from
merging distinct documents.

Most documents have a unique digest and need no comparison. A Bloom filter of each batch's candidate
digests drops their content during the scan, so they are shuffled only as digests.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.bloom_cascade import BloomFilter
from tillhouse.llm.documents import WHITE_SPACE, text_or_empty
from tillhouse.operators.frames import pushdown_barrier
from tillhouse.operators.skew import skew_join
from tillhouse.session import override_settings
from tillhouse.sources.folders import HadoopPath
from tillhouse.sources.scratch import new_scratch_path, scratch_scope, written

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_CONF = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Otherwise each partition's state store keeps its threads and memory after the stream ends.
    f"{_STATE_STORE_PREFIX}.unloadOnCommit": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.allowFAllocate": "false",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}
# Gives a false positive rate of about 1%; the content of those rows is shuffled unnecessarily.
_BLOOM_BITS_PER_HIT = 10
# Strip the URI scheme, which streaming and batch reads format differently for the same file.
_FILE_PATH_EXPR = "regexp_replace(_metadata.file_path, '^[^/]*/+', '/')"
_DOCUMENT_SCHEMA = "doc_id bigint, text string"
_LOCATOR_TYPE = "struct<file string, row bigint>"
_OCCURRENCE_SCHEMA = (
    f"doc_id bigint, length int, locator {_LOCATOR_TYPE}, digest string, "
    f"first_id bigint, first_locator {_LOCATOR_TYPE}, other_content binary, batch bigint"
)


def sha256(content: Column) -> Column:
    return F.sha2(content, 256)


@dataclass(frozen=True)
class DedupStream:
    """Deduplicates the Parquet files in `inbox`, storing state and results under `root`.

    Input files must not be moved or modified, since locators point into them. Null text is treated
    as empty, and all whitespace-only texts are equal. Rows are identified by locator, so exactly
    one of a set of identical rows is kept, with or without an ID. Other columns are ignored, and an
    empty `inbox` yields no rows.

    `most_sieve_bits` caps the Bloom filter size. A batch whose candidates exceed that capacity
    shuffles more text but produces the same result.
    """

    spark: SparkSession
    inbox: str
    root: str
    files_per_batch: int = 100_000
    digest: Callable[[Column], Column] = sha256
    most_sieve_bits: int = 1 << 24

    def catch_up(self) -> DedupStream:
        """Process the files that have arrived since the last call; safe to retry after a crash."""
        HadoopPath(self.spark, self._ledger).make_folder()
        # A file stream needs a directory or a glob; using a glob lets `inbox` be a single file.
        parent_dir, _, basename = self.inbox.rstrip("/").rpartition("/")
        stream_df = (
            self.spark.readStream.schema(_DOCUMENT_SCHEMA)
            .option("maxFilesPerTrigger", self.files_per_batch)
            .option("maxFileAge", "36500d")
            .parquet(f"{parent_dir}/{{{basename}}}")
        )
        # With map-side aggregation, a hot digest reaches the state store once per task. Grouping
        # by file identifies the input files of each micro-batch.
        arrival_order = F.struct(
            F.current_timestamp().alias("seen"), "doc_id", "locator"
        )
        state_df = (
            self._located(stream_df)
            .select("digest", "locator.file", arrival_order.alias("arrival"))
            .groupingSets([["digest"], ["file"]], "digest", "file")
            .agg(F.min("arrival").alias("first"), F.count("*").alias("sightings"))
        )
        with override_settings(self.spark, _ROCKSDB_STATE_CONF):
            query = (
                state_df.writeStream.outputMode("update")
                .option("checkpointLocation", f"{self.root}/state")
                .foreachBatch(self._record)
                .trigger(availableNow=True)
                .start()
            )
        query.awaitTermination()
        return self

    def sightings(self) -> DataFrame:
        """Return every row processed so far, with the `first_id` and `first_locator` of its digest.

        `other_content` is null if the row's content matches that first row, and otherwise holds
        the row's own content.
        """
        return self.spark.read.schema(_OCCURRENCE_SCHEMA).parquet(self._ledger)

    def verdicts(self) -> DataFrame:
        """Return the deduplication result for every row processed so far.

        The columns are `doc_id`, `keep_id`, `group_size`, `kept`, `digest` and `locator`. Each
        duplicate group keeps its longest raw text, breaking ties by smallest ID, nulls last.
        """
        occurrences_df = self.sightings().selectExpr(
            "*",
            "struct(first_locator, other_content) AS class",
            "struct(-length, doc_id IS NULL, doc_id, locator) AS precedence",
        )
        groups_df = occurrences_df.groupBy("class").agg(
            F.min("precedence").alias("keeper"), F.count("*").alias("group_size")
        )
        return skew_join(occurrences_df, groups_df, ["class"]).selectExpr(
            "doc_id",
            "keeper.doc_id AS keep_id",
            "group_size",
            "locator = keeper.locator AS kept",
            "digest",
            "locator",
        )

    @property
    def _ledger(self) -> str:
        return f"{self.root}/sightings"

    def _record(self, updates_df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch to the occurrence log, unless it has already been written."""
        with scratch_scope(self.spark):
            # The streaming session cannot split skewed joins, so continue in the caller's session.
            path = new_scratch_path(self.spark, "state-updates")
            updates_df.write.parquet(path)
            partition_path = HadoopPath(self.spark, f"{self._ledger}/batch={batch_id}")
            if not partition_path.exists():
                verified_df = self._check_hits(
                    self.spark.read.schema(updates_df.schema).parquet(path)
                )
                partition_path.publish_folder(verified_df.write.parquet)

    def _check_hits(self, updates_df: DataFrame) -> DataFrame:
        """Return a batch's rows, comparing each candidate's bytes with its digest's first row."""
        digests_df = updates_df.filter("file IS NULL").selectExpr(
            "digest",
            "first.doc_id AS first_id",
            "first.locator AS first_locator",
            "sightings",
        )
        new_files_df = written(updates_df.filter("file IS NOT NULL").select("file"))
        candidates_df = digests_df.filter("sightings > 1")
        docs_df = self._read(
            new_files_df.union(candidates_df.select("first_locator.file"))
        )
        matched_df = written(
            skew_join(
                self._sieved(docs_df, candidates_df), digests_df, ["digest"]
            ).withColumn("content", F.when(F.col("sightings") > 1, F.col("content")))
        )
        originals_df = matched_df.filter(
            "sightings > 1 AND locator = first_locator"
        ).selectExpr("digest", "content AS original")
        new_docs_df = skew_join(
            matched_df.selectExpr("*", "locator.file"),
            new_files_df,
            ["file"],
            "left_semi",
        )
        return skew_join(new_docs_df, originals_df, ["digest"], "left").selectExpr(
            "doc_id",
            "length",
            "locator",
            "digest",
            "first_id",
            "first_locator",
            "IF(content != original, content, NULL) AS other_content",
        )

    def _sieved(self, docs_df: DataFrame, candidates_df: DataFrame) -> DataFrame:
        """Set `content` to null where a Bloom filter of `candidates_df` rules out the digest."""
        num_bits = min(
            _BLOOM_BITS_PER_HIT * candidates_df.count(), self.most_sieve_bits
        )
        bloom_filter = BloomFilter.of(
            candidates_df.selectExpr("digest AS key"), num_bits, seed=0
        )
        might_match = bloom_filter.might_contain(F.col("digest"))
        return docs_df.withColumn("content", F.when(might_match, F.col("content")))

    def _read(self, files_df: DataFrame) -> DataFrame:
        """Read the files listed in `files_df`. Spark prunes the others without opening them."""
        file_hashes = files_df.agg(
            F.expr("array_join(collect_set(string(xxhash64(file))), ',')")
        ).first()[0]
        source_df = self.spark.read.schema(_DOCUMENT_SCHEMA).parquet(self.inbox)
        return self._located(
            source_df.filter(
                f"xxhash64({_FILE_PATH_EXPR}) IN ({file_hashes or 'NULL'})"
            )
        )

    def _located(self, source_df: DataFrame) -> DataFrame:
        content = reduce(F.replace, map(F.lit, WHITE_SPACE), text_or_empty())
        return source_df.select(
            "doc_id",
            F.length(text_or_empty()).alias("length"),
            _build_locator_column(),
            pushdown_barrier(content.cast("binary").alias("content")),
        ).select("*", pushdown_barrier(self.digest(F.col("content")).alias("digest")))


def drop_exact_duplicates(docs_df: DataFrame) -> DataFrame:
    """Return one row per distinct text in `docs_df`, preserving all columns; see `DedupStream`.

    Locators need stable files to point to, so the DataFrame is first staged as Parquet.
    """
    spark = docs_df.sparkSession
    root = new_scratch_path(spark, "exact-dedup")
    staging_path = f"{root}/inbox"
    input_df = docs_df.selectExpr(
        "bigint(doc_id) AS doc_id",
        "string(text) AS text",
        "struct(* EXCEPT (text)) AS others",
    )
    input_df.write.parquet(staging_path, compression="zstd")
    canonical_df = (
        DedupStream(spark, staging_path, root).catch_up().verdicts().filter("kept")
    )
    staged_df = (
        spark.read.schema(input_df.schema)
        .parquet(staging_path)
        .select("*", _build_locator_column())
    )
    deduplicated_df = staged_df.join(canonical_df, "locator", "left_semi")
    return deduplicated_df.select(
        *(
            name if name == "text" else F.col("others")[name].alias(name)
            for name in docs_df.columns
        )
    )


def _build_locator_column() -> Column:
    return F.expr(
        f"struct({_FILE_PATH_EXPR} AS file, _metadata.row_index AS row) AS locator"
    )
