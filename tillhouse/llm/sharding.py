"""Corpus sharding that balances bytes, tokens and rows using vector bin packing.

Identical texts form a group, whose demand vector holds its bytes, tokens and rows as fractions of
one shard's capacity. In descending order of size, each group is assigned to the shard whose
residual capacity has the highest dot product with its demand (Panigrahy et al., 2011).

For parallelism, groups are processed in tiers of similar size. Each tier is hash-partitioned into
lanes, and each lane packs its groups into an equal share of the capacity left by earlier tiers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.arguments import require_positive
from tillhouse.llm.documents import row_key, text_or_empty, join_documents, word_count
from tillhouse.operators.frames import empty_dataframe, union_all
from tillhouse.operators.ordering import (
    RunningAggregate,
    with_running_aggregates,
    sum_before,
)
from tillhouse.operators.skew import skew_join
from tillhouse.sources.scratch import written, materialize_with_metrics

# Per-row storage overhead in bytes: an id and a length.
ROW_OVERHEAD = 16
GROUPS_PER_SHARD_AND_LANE = 256

# Weight of each dimension in the dot product. Bytes take priority when dimensions conflict.
_DIMENSION_WEIGHTS = {"size": 32.0, "tokens": 1.0, "rows": 1.0}
_TIER_RATIO = 32.0
_FIT_PASSES = 3
_PLACEMENT_SCHEMA = (
    "digest binary, part bigint, size bigint, tokens bigint, rows bigint, shard int"
)


def assign_shards(
    docs: DataFrame,
    shards: int,
    token_count: Column | None = None,
    groups_per_shard_and_lane: int = GROUPS_PER_SHARD_AND_LANE,
) -> DataFrame:
    """Assign each row to a shard and a slot within that shard.

    Returns `key`, `doc_id`, `size`, `tokens`, `checksum` (CRC-32 of the text), `shard` and `slot`.
    `size` is the text's UTF-8 byte length plus `ROW_OVERHEAD`, and `tokens` is the word count
    unless `token_count` is given. Slots are contiguous from 0 in each shard. Identical texts get
    adjacent slots in the same shard, unless they exceed a shard's capacity in any dimension, in
    which case they are split round-robin into `shards` parts. The result is deterministic.

    Null text is treated as empty. Duplicate rows and rows with a null id each get their own slot.
    Other columns are ignored. With fewer groups than shards, some shards stay empty.
    """
    require_positive(shards=shards, groups_per_shard_and_lane=groups_per_shard_and_lane)
    row_stats, totals = materialize_with_metrics(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            row_key(),
            F.unhex(F.sha2(text_or_empty(), 256)).alias("digest"),
            F.crc32(text_or_empty()).alias("checksum"),
            (F.octet_length(text_or_empty()).cast("bigint") + ROW_OVERHEAD).alias(
                "size"
            ),
            F.coalesce(
                word_count() if token_count is None else token_count, F.lit(0)
            ).alias("tokens"),
            F.lit(1).alias("rows"),
        ),
        **{name: F.sum(name) for name in _DIMENSION_WEIGHTS},
    )
    capacity = {name: (total or 1) / shards for name, total in totals.items()}
    rows = _split_groups(row_stats, capacity, shards)
    groups = written(
        rows.groupBy("digest", "part")
        .agg(*(F.sum(name).alias(name) for name in _DIMENSION_WEIGHTS))
        .withColumn(
            "tier",
            F.greatest(
                F.floor(-F.log(_TIER_RATIO, _dominant_share(capacity))), F.lit(0)
            ),
        )
    )
    assignments = _assign_shards_by_tier(
        groups, capacity, shards, groups_per_shard_and_lane * shards
    )
    slots = with_running_aggregates(
        assignments, ["shard"], ["digest", "part"], {"first_slot": sum_before("rows")}
    )
    return skew_join(
        rows, slots.drop(*_DIMENSION_WEIGHTS), ["digest", "part"]
    ).selectExpr(
        "key",
        "key.doc_id",
        "size",
        "tokens",
        "checksum",
        "shard",
        "first_slot + rank AS slot",
    )


def write_shards(docs: DataFrame, assignments: DataFrame, path: str) -> None:
    """Write each `document` with its `slot` to `path/shard=N`. `path` must not exist yet.

    Each file holds a sorted range of slots, so a large shard is written by multiple tasks.
    """
    sharded_docs = join_documents(
        assignments.select("key", "shard", "slot"), docs
    ).drop("key")
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(path)


def _dominant_share(capacity: dict[str, float]) -> Column:
    """Return the largest fraction of shard capacity that a row uses in any dimension."""
    return F.greatest(*(F.col(name) / capacity[name] for name in _DIMENSION_WEIGHTS))


def _split_groups(
    rows: DataFrame, capacity: dict[str, float], shards: int
) -> DataFrame:
    """Split oversized groups, adding each row's `part` and its `rank` within that part."""
    running_counts = {
        "earlier": sum_before("1"),
        "later": RunningAggregate("sum", "1", backwards=True),
    }
    num_parts = F.when(
        _dominant_share(capacity) * F.expr("earlier + 1 + later") > 1, shards
    ).otherwise(1)
    return (
        with_running_aggregates(rows, ["digest"], ["key", "row"], running_counts)
        .withColumn("parts", num_parts)
        .selectExpr(
            *rows.columns, "earlier % parts AS part", "earlier DIV parts AS rank"
        )
    )


def _assign_shards_by_tier(
    groups: DataFrame, capacity: dict[str, float], shards: int, lane_size: int
) -> DataFrame:
    """Assign each group a `shard`. The driver collects only tier counts and per-shard loads."""
    capacity_vector = np.array([capacity[name] for name in _DIMENSION_WEIGHTS])
    residual = np.ones((shards, len(_DIMENSION_WEIGHTS)))
    assignments = [empty_dataframe(groups.sparkSession, _PLACEMENT_SCHEMA)]
    for tier, num_groups in sorted(groups.groupBy("tier").count().collect()):
        for shard, *load in (
            assignments[-1].groupBy("shard").sum(*_DIMENSION_WEIGHTS).collect()
        ):
            residual[shard] -= load / capacity_vector
        num_lanes = num_groups // lane_size + 1
        assignments.append(
            _assign_shards_by_lane(
                groups.filter(f"tier = {tier}"), num_lanes, capacity_vector, residual
            )
        )
    return union_all(assignments)


def _assign_shards_by_lane(
    groups: DataFrame, num_lanes: int, capacity_vector: np.ndarray, residual: np.ndarray
) -> DataFrame:
    return written(
        groups.withColumn(
            "lane", F.pmod(F.xxhash64("digest", "part"), F.lit(num_lanes))
        )
        .groupBy("lane")
        .applyInArrow(
            lambda lane: _assign_lane_shards(
                lane, capacity_vector, residual / num_lanes
            ),
            _PLACEMENT_SCHEMA,
        )
    )


def _assign_lane_shards(
    groups: pa.Table, capacity_vector: np.ndarray, residual: np.ndarray
) -> pa.Table:
    groups = groups.sort_by([("digest", "ascending"), ("part", "ascending")])
    demands = (
        np.column_stack([groups[name].to_numpy() for name in _DIMENSION_WEIGHTS])
        / capacity_vector
    )
    # Rotate the tie-breaking order per lane so that leftover groups do not skew the same shards.
    offset = groups["lane"][0].as_py()
    shard_ids = (
        _multi_pass_fit(demands, np.roll(residual, -offset, axis=0)) + offset
    ) % len(residual)
    return groups.select(["digest", "part", *_DIMENSION_WEIGHTS]).append_column(
        "shard", pa.array(shard_ids, pa.int32())
    )


def _multi_pass_fit(demands: np.ndarray, residual: np.ndarray) -> np.ndarray:
    """Run several greedy passes and return the most balanced assignment.

    Each pass adjusts its target by the capacity that the previous pass left unused, because a
    single pass only partly corrects an imbalance in a low-weight dimension.
    """
    target, candidates, imbalances = residual, [], []
    for _ in range(_FIT_PASSES):
        candidates.append(dot_product_fit(demands, target))
        unused = residual.copy()
        np.subtract.at(unused, candidates[-1], demands)
        imbalances.append(unused.var(axis=0) @ list(_DIMENSION_WEIGHTS.values()))
        target = target + unused - unused.mean(axis=0)
    return candidates[np.argmin(imbalances)]


def dot_product_fit(demands: np.ndarray, residual: np.ndarray) -> np.ndarray:
    """Assign each row of `demands` to a bin, largest first, given the bins' `residual` capacity."""
    weighted = demands * list(_DIMENSION_WEIGHTS.values())
    residual = residual.copy()
    bins = np.empty(len(demands), np.int64)
    for item in np.argsort(-weighted.sum(axis=1), kind="stable"):
        bins[item] = best_bin = (residual @ weighted[item]).argmax()
        residual[best_bin] -= demands[item]
    return bins
