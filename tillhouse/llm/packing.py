"""Pack token chunks into training sequences and check each packing for optimality.

Chunks are hashed into partitions of bounded size, and each is packed by best-fit decreasing. A
lower bound from dual-feasible functions (Fekete and Schepers, 2001) certifies the partitions that
already use the minimum number of sequences. Underfilled sequences from the other partitions are
reshuffled and repacked, and the new packing is kept unless it uses more sequences.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.arguments import require_positive
from tillhouse.operators.frames import union_all
from tillhouse.sources.scratch import written, materialize_with_metrics

PIECES_PER_PARTITION = 16_384
SHUFFLE_ROUNDS = 3

_NUM_STEP_FUNCTIONS = 20
_PLACEMENT_SCHEMA = (
    "row bigint, length bigint, sequence_id bigint, offset bigint, certified boolean"
)


def pack(
    chunks: DataFrame,
    capacity: int,
    pieces_per_partition: int = PIECES_PER_PARTITION,
    exchanges: int = SHUFFLE_ROUNDS,
) -> DataFrame:
    """Assign each chunk a `sequence_id` and contiguous `offset` based on its `length`.

    `certified` is true if the sequence is full or its partition met the lower bound. Packing uses
    only the lengths; the other columns are materialized once and joined back.

    Duplicate rows are separate chunks, and ties in length are broken by stored order. A chunk whose
    length is null or outside 1 to `capacity` gets nulls. The three new columns overwrite any with
    the same name, and empty input gives an empty result.
    """
    require_positive(capacity=capacity, pieces_per_partition=pieces_per_partition)
    added_columns = ["sequence_id", "offset", "certified"]
    row_id = F.monotonically_increasing_id().alias("row")
    indexed = written(
        chunks.drop(*added_columns).select(row_id, F.struct("*").alias("piece")), "zstd"
    )
    # Start with one sequence per chunk, so the first round can use the same repacking logic.
    pending = indexed.filter(f"piece.length BETWEEN 1 AND {capacity}").selectExpr(
        "row", "bigint(piece.length) AS length", "row AS sequence_id", "0L AS offset"
    )
    num_pending, certified_dfs = indexed.count(), []
    for round_index in range(1 + exchanges):
        num_partitions = num_pending // pieces_per_partition + 1
        partition_id = F.expr(
            f"pmod(xxhash64(sequence_id, {round_index}), {num_partitions})"
        )
        packed, metrics = materialize_with_metrics(
            pending.withColumn("hand", partition_id)
            .groupBy("hand")
            .applyInArrow(
                lambda partition: _repack(partition, capacity), _PLACEMENT_SCHEMA
            ),
            unsettled=F.expr("count_if(NOT certified)"),
        )
        certified_dfs.append(packed.filter("certified"))
        pending = packed.filter("NOT certified")
        num_pending = metrics["unsettled"]
        if not num_pending or num_partitions == 1:
            break
    return indexed.join(union_all([*certified_dfs, pending]), "row", "left").select(
        "piece.*", *added_columns
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Build each sequence's `ids`, `length` and `segments` from packed `tokenize_into_chunks` rows.

    Segments record where each document's chunk starts, for building attention masks.
    """
    chunks_sql = "sort_array(collect_list(struct(struct(offset, doc_id, piece) AS segment, ids)))"
    return (
        packed.groupBy("sequence_id")
        .agg(F.expr(f"{chunks_sql} AS pieces"), F.sum("length").alias("length"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (so_far, more) -> so_far || more) AS ids",
            "length",
            "pieces.segment AS segments",
        )
    )


def _repack(partition: pa.Table, capacity: int) -> pa.Table:
    """Repack a partition of whole sequences. A sequence's id is the row id of its first chunk."""
    partition = partition.sort_by("row")
    row_ids, lengths, sequence_ids, offsets = (
        partition[name].to_numpy()
        for name in ("row", "length", "sequence_id", "offset")
    )
    bin_ids, new_offsets = best_fit_decreasing(lengths, capacity)
    if np.count_nonzero(new_offsets == 0) <= np.count_nonzero(offsets == 0):
        sequence_ids = row_ids[bin_ids]
        offsets = new_offsets
    unique_ids, inverse = np.unique(sequence_ids, return_inverse=True)
    is_full = np.bincount(inverse, lengths)[inverse] == capacity
    certified = is_full | (
        len(unique_ids) == compute_bin_lower_bound(lengths, capacity)
    )
    return pa.table(
        [row_ids, lengths, sequence_ids, offsets, certified],
        ["row", "length", "sequence_id", "offset", "certified"],
    )


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin id (the index of the bin's first item) and offset in that bin."""
    bin_ids, offsets = np.empty((2, len(lengths)), np.int64)
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    # Bit `n` is set while some bin has a remaining capacity of exactly `n`.
    free_space_mask = 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        bin_id, free_space = item, capacity
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        bin_ids[item], offsets[item] = bin_id, capacity - free_space
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << free_space - length
    return bin_ids, offsets


def compute_bin_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack `lengths`.

    A dual-feasible function rescales lengths so that items that fit in one bin still do, making the
    rescaled total a valid bound. This tries the identity and step functions with up to 20 steps.
    Each is combined with every margin, dropping items shorter than the margin and rounding up to
    `capacity` those within the margin of it.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    margins = np.arange(1, (capacity + 1) // 2 + 1)
    num_rounded_up = len(lengths) - np.cumsum(counts)[capacity - margins]
    functions = [sizes]
    for num_steps in range(1, _NUM_STEP_FUNCTIONS + 1):
        step, remainder = np.divmod((num_steps + 1) * sizes, capacity)
        functions.append(np.where(remainder == 0, num_steps * sizes, step * capacity))
    best_bound = 0
    for rescaled in functions:
        prefix_sums = np.cumsum(counts * rescaled)
        totals = (
            prefix_sums[capacity - margins]
            - prefix_sums[margins - 1]
            + num_rounded_up * rescaled[capacity]
        )
        best_bound = max(best_bound, -(-totals.max() // rescaled[capacity]))
    return int(best_bound)
