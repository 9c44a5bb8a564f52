"""Connected components of 64-bit fingerprints within a Hamming distance, via pigeonhole blocking.

When split into `b` blocks, two fingerprints that differ in at most `d` bits match on at least
`b - d` blocks. Each combination of that many blocks is used as a join key, so every close pair
shares a bucket (Manku, Jain and Das Sarma, 2007). The result is exact for any bucket size:

- Small buckets are self-joined.
- Large buckets are split into tiles, each of which emits a spanning forest instead of all pairs.
- Across tiles, only fingerprints outside the bucket's largest component are compared with the
  rest. A bucket of near-duplicates has few of these.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.arguments import require_positive
from tillhouse.operators.graph import connected_components
from tillhouse.operators.ordering import with_running_aggregates, sum_before
from tillhouse.operators.skew import skew_join
from tillhouse.sources.scratch import written

TILE_SIZE = 1024
_SMALL_BUCKET_SIZE = 16
# Beyond this, the number of join keys outweighs the benefit of more selective buckets.
_MAX_BLOCKS_PER_KEY = 5


def compute_block_masks(max_distance: int, num_fingerprints: int) -> list[int]:
    """Return a bit mask per join key, using the fewest keys that keep random collisions rare."""
    if not 0 <= max_distance <= 16:
        raise ValueError(f"max_distance must be from 0 to 16, got {max_distance!r}")
    for blocks_per_key in range(1, _MAX_BLOCKS_PER_KEY + 1):
        num_blocks = max_distance + blocks_per_key
        if 64 * blocks_per_key // num_blocks > num_fingerprints.bit_length():
            break
    blocks = [
        (1 << 64 * (i + 1) // num_blocks) - (1 << 64 * i // num_blocks)
        for i in range(num_blocks)
    ]
    masks = np.array(
        [sum(subset) for subset in combinations(blocks, blocks_per_key)], np.uint64
    )
    return masks.view(np.int64).tolist()


def find_hamming_components(
    fingerprints: DataFrame, max_distance: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return `fingerprint` and `component` for distinct input fingerprints with a close match."""
    require_positive(tile_size=tile_size)
    join_keys_sql = ", ".join(
        f"struct({mask_index} AS choice, fingerprint & {mask}L AS bits)"
        for mask_index, mask in enumerate(
            compute_block_masks(max_distance, fingerprints.count())
        )
    )
    bucketed = fingerprints.selectExpr(
        "fingerprint", f"inline(array({join_keys_sql}))"
    ).selectExpr(
        # Hash collisions are safe: colliding buckets are just searched together.
        "fingerprint",
        "xxhash64(choice, bits) AS bucket",
    )
    bucket_sizes = (
        bucketed.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    )
    members = written(skew_join(bucketed, bucket_sizes, ["bucket"]))

    small_buckets, large_buckets = (
        members.filter(f"size {op} {_SMALL_BUCKET_SIZE}") for op in ("<=", ">")
    )
    edges = _find_close_pairs(small_buckets, max_distance)
    max_bucket_size = large_buckets.agg(F.max("size")).first()[0] or 0
    if max_bucket_size:
        edges = edges.union(
            _build_spanning_forests(
                _build_diagonal_tiles(large_buckets, tile_size), max_distance
            )
        )
    components = connected_components(edges).toDF("fingerprint", "component")
    if max_bucket_size <= tile_size:
        return components

    tiles = _build_unresolved_tiles(
        large_buckets.filter(f"size > {tile_size}"), components, tile_size
    )
    cross_tile_edges = written(_build_spanning_forests(tiles, max_distance))
    if cross_tile_edges.isEmpty():
        return components
    return connected_components(cross_tile_edges.union(components)).toDF(
        "fingerprint", "component"
    )


def _find_close_pairs(members: DataFrame, max_distance: int) -> DataFrame:
    sources, targets = (
        members.selectExpr("bucket", f"fingerprint AS {alias}")
        for alias in ("source", "target")
    )
    return (
        sources.join(targets, "bucket")
        .filter(f"source < target AND bit_count(source ^ target) <= {max_distance}")
        .select("source", "target")
    )


def _build_diagonal_tiles(members: DataFrame, tile_size: int) -> DataFrame:
    """Split each bucket into tiles for self-comparison, sorting to group shared high bits."""
    return (
        with_running_aggregates(
            members, ["bucket"], ["fingerprint"], {"rank": sum_before("1")}
        )
        .groupBy("bucket", F.expr(f"rank DIV {tile_size}"))
        .agg(F.collect_list("fingerprint").alias("probes"))
        .selectExpr("probes", "probes AS members")
    )


def _build_unresolved_tiles(
    members: DataFrame, components: DataFrame, tile_size: int
) -> DataFrame:
    """Build tiles comparing each bucket with its fingerprints outside the largest component."""
    labelled = written(
        members.join(components, "fingerprint", "left").withColumn(
            "component", F.coalesce("component", "fingerprint")
        )
    )
    largest_components = (
        labelled.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(F.expr("max(struct(count, component)) AS core"))
    )
    unresolved = (
        skew_join(labelled, largest_components, ["bucket"])
        .filter("core.count < size")
        .selectExpr(
            "*",
            f"1 + (size - core.count) DIV {tile_size} AS probes_tiles",
            f"1 + size DIV {tile_size} AS members_tiles",
        )
    )
    return _replicate_tile_side(
        unresolved.filter("component != core.component"), "probes", "members"
    ).join(
        _replicate_tile_side(unresolved, "members", "probes"),
        ["bucket", "probes_tile", "members_tile"],
    )


def _replicate_tile_side(df: DataFrame, side: str, other_side: str) -> DataFrame:
    """Group fingerprints into arrays named `side`, replicated for each tile of `other_side`."""
    tile = F.expr(f"pmod(xxhash64(fingerprint), {side}_tiles) AS {side}_tile")
    return (
        df.groupBy("bucket", f"{other_side}_tiles", tile)
        .agg(F.collect_list("fingerprint").alias(side))
        .selectExpr(
            "*", f"explode(sequence(0, {other_side}_tiles - 1)) AS {other_side}_tile"
        )
        .repartition("bucket", "probes_tile", "members_tile")
    )


def _build_spanning_forests(tiles: DataFrame, max_distance: int) -> DataFrame:
    """Return spanning forest edges for each tile's close pairs, at most one per fingerprint."""

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clusters = [
                cluster
                for probes, members in zip(*batch.columns)
                for cluster in _find_clusters(
                    probes.values.to_numpy(), members.values.to_numpy(), max_distance
                )
            ]
            if clusters:
                sources = np.repeat(
                    [cluster[0] for cluster in clusters],
                    [len(cluster) - 1 for cluster in clusters],
                )
                targets = np.concatenate([cluster[1:] for cluster in clusters])
                yield pa.record_batch({"source": sources, "target": targets})

    return tiles.select("probes", "members").mapInArrow(
        generate_edges, "source bigint, target bigint"
    )


def _find_clusters(
    probes: np.ndarray, members: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield the connected components of close probe-member pairs using breadth-first search."""
    distances = np.bitwise_count((probes[:, None] ^ members).view(np.uint64))
    adjacency = (distances > 0) & (distances <= max_distance)
    unvisited_probes = adjacency.any(axis=1)
    unvisited_members = adjacency.any(axis=0)
    while unvisited_probes.any():
        frontier = np.flatnonzero(unvisited_probes)[:1]
        cluster = []
        while len(frontier):
            unvisited_probes[frontier] = False
            reached = np.flatnonzero(
                adjacency[frontier].any(axis=0) & unvisited_members
            )
            unvisited_members[reached] = False
            cluster += [probes[frontier], members[reached]]
            frontier = np.flatnonzero(
                adjacency[:, reached].any(axis=1) & unvisited_probes
            )
        yield np.unique(np.concatenate(cluster))
