"""Neighbor vector sums over a large bipartite graph, for jobs that compute them repeatedly.

A join and aggregation would shuffle a wide row for most edges on every pass. Instead, edges are
grouped into short adjacency lists once, and partial sums are shuffled as packed matrices.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.skew import skew_join
from tillhouse.sources.scratch import written

# Approximate number of edges per adjacency list row, per aggregation batch and per target block.
_NEIGHBORS_PER_ROW = 128
_BATCH_PAIRS = 1_000_000
_BLOCK_PAIRS = 50_000


def build_adjacency_lists(
    edges: DataFrame, degrees: DataFrame, source: str, target: str
) -> DataFrame:
    """Collect each `source`'s neighbors as `partners`, split across rows by its edge `count`."""
    num_blocks = edges.count() // _BLOCK_PAIRS + 1
    chunk_sql = f"pmod(hash({target}), ceil(count / {_NEIGHBORS_PER_ROW})) AS piece"
    neighbor_sql = (
        f"struct({target} AS id, pmod(xxhash64({target}), {num_blocks}) AS block)"
    )
    return written(
        skew_join(edges, degrees.select(source, "count"), [source])
        .groupBy(source, F.expr(chunk_sql))
        .agg(F.expr(f"collect_list({neighbor_sql}) AS partners"))
        .drop("piece")
    )


def sum_neighbor_vectors(
    adjacency_lists: DataFrame, vectors: DataFrame, source: str, target: str
) -> DataFrame:
    """Return each `target`'s `count` of adjacent sources and the sum of their `vectors`.

    `adjacency_lists` comes from `build_adjacency_lists`. All columns of `vectors` except `source`
    must be ints. Their sums are exact bigints.
    """
    sum_cols = ["count", *vectors.drop(source).columns]
    id_type = (
        adjacency_lists.schema["partners"]
        .dataType.elementType["id"]
        .dataType.simpleString()
    )

    def compute_partial_sums(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        values = (
            batch["vector"].flatten().to_numpy().reshape(-1, len(sum_cols)).T.copy()
        )
        ids, blocks = batch["partners"].flatten().flatten()
        codes = ids.dictionary_encode(null_encoding="encode").indices.to_numpy()
        sort_indices = np.argsort(blocks.to_numpy() * len(codes) + codes)
        is_segment_start = np.diff(codes[sort_indices], prepend=-1) != 0
        # Split high-degree targets into several partial sums to avoid int32 overflow.
        is_segment_start[
            :: np.iinfo(np.int32).max // max(values.max(), -int(values.min())) or 1
        ] = True
        segment_starts = np.flatnonzero(is_segment_start)
        source_indices = (
            batch["partners"].value_parent_indices().to_numpy()[sort_indices]
        )
        sums = np.empty((len(sum_cols), len(segment_starts)), np.int32)
        for dim_values, dim_sums in zip(values, sums):
            np.add.reduceat(
                dim_values[source_indices], segment_starts, dtype=np.int32, out=dim_sums
            )
        ids = ids.take(sort_indices[segment_starts])
        blocks = blocks.to_numpy()[sort_indices[segment_starts]]
        for block, offset, size in zip(
            *np.unique(blocks, return_index=True, return_counts=True)
        ):
            target_ids = pa.ListArray.from_arrays([0, size], ids.slice(offset, size))
            packed_sums = sums[:, offset : offset + size].tobytes()
            yield pa.record_batch(
                {"block": [block], "ids": target_ids, "sums": [packed_sums]}
            )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, num_edges = [], 0
        for batch in batches:
            buffer.append(batch)
            num_edges += len(batch["partners"].flatten())
            if num_edges >= _BATCH_PAIRS:
                yield from compute_partial_sums(pa.concat_batches(buffer))
                buffer, num_edges = [], 0
        if num_edges:
            yield from compute_partial_sums(pa.concat_batches(buffer))

    def merge_partial_sums(partials: pa.Table) -> pa.Table:
        ids = (
            partials["ids"]
            .combine_chunks()
            .flatten()
            .dictionary_encode(null_encoding="encode")
        )
        flat_sums = (
            np.frombuffer(part.as_buffer(), np.int32) for part in partials["sums"]
        )
        values = np.hstack([part.reshape(len(sum_cols), -1) for part in flat_sums])
        codes = ids.indices.to_numpy().astype(np.intp)
        sums = np.zeros((len(sum_cols), len(ids.dictionary)), np.int64)
        for dim_values, dim_sums in zip(values, sums):
            np.add.at(dim_sums, codes, dim_values.astype(np.int64))
        return pa.table([ids.dictionary, *sums], names=[target, *sum_cols])

    source_vectors = vectors.select(
        source, F.array(F.lit(1), *sum_cols[1:]).alias("vector")
    )
    sums_schema = ", ".join(f"{name} bigint" for name in sum_cols)
    return (
        skew_join(adjacency_lists, source_vectors, [source])
        .mapInArrow(
            aggregate_partition, f"block bigint, ids array<{id_type}>, sums binary"
        )
        .groupBy("block")
        .applyInArrow(merge_partial_sums, f"{target} {id_type}, {sums_schema}")
    )
