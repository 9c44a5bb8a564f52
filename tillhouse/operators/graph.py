"""Iterative graph algorithms on edge DataFrames with `source` and `target` columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import sum_columns
from tillhouse.operators.skew import skew_join
from tillhouse.sources.scratch import checkpoint, checkpoint_with_metrics, written

# Split outgoing edges into chunks of about this size, so a high-degree node spans many tasks.
EDGES_PER_CHUNK = 10_000
_EDGES_PER_TASK = 200_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node` and `component` for every node with at least one neighbor.

    A component is labeled with one of its node ids. Each iteration merges every node into the
    neighbor with the lowest hash, so the graph shrinks by a constant factor in expectation, even on
    a chain (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    mappings: list[DataFrame] = []
    remaining_edges = written(_to_undirected(edges))
    while not mappings or not remaining_edges.isEmpty():
        node_sql, neighbor_sql = (
            f"struct(xxhash64({endpoint}, {len(mappings)}) AS lot, {endpoint} AS id)"
            for endpoint in ("node", "neighbour")
        )
        mapping = checkpoint(
            remaining_edges.selectExpr(
                "stack(2, source, target, target, source) AS (node, neighbour)"
            )
            .groupBy("node")
            .agg(F.expr(f"min(least({node_sql}, {neighbor_sql})).id AS component"))
        )
        for endpoint in ("source", "target"):
            relabeled = skew_join(
                remaining_edges, mapping.withColumnRenamed("node", endpoint), [endpoint]
            )
            remaining_edges = relabeled.drop(endpoint).withColumnRenamed(
                "component", endpoint
            )
        remaining_edges = written(_to_undirected(remaining_edges))
        mappings.append(mapping)

    # Resolve the mappings in reverse order, because the latest ones are the smallest.
    components = mappings.pop()
    for mapping in reversed(mappings):
        resolved = skew_join(
            mapping, components.toDF("component", "final"), ["component"], "left"
        )
        components = resolved.selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return checkpoint(components)


def _to_undirected(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("source != target")
        .selectExpr(
            "least(source, target) AS source", "greatest(source, target) AS target"
        )
        .distinct()
    )


def page_rank(
    edges: DataFrame, iterations: int, damping: float, chunk_size: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Compute weighted PageRank over edges that have a `weight` column.

    Returns `node`, `score`, `in_weight` and `out_weight`. Scores start uniform and always sum to 1:
    any score not propagated along an edge, whether due to damping or a dangling node, is
    redistributed evenly over all nodes. Edges are partitioned once, so each iteration shuffles only
    the scores.
    """
    edges, edge_metrics = checkpoint_with_metrics(edges, edges=F.count("*"))
    endpoints = edges.selectExpr(
        "stack(2, source, 0L, weight, target, weight, 0L) AS (node, in_weight, out_weight)"
    )
    num_chunks = F.expr(f"1 + count_if(out_weight > 0) DIV {chunk_size} AS pieces")
    nodes, node_metrics = checkpoint_with_metrics(
        endpoints.groupBy("node").agg(
            *sum_columns("in_weight", "out_weight"), num_chunks
        ),
        nodes=F.count("*"),
    )
    max_partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = min(2 + edge_metrics["edges"] // _EDGES_PER_TASK, max_partitions)
    # Cache only to preserve partitioning. After executor loss, it is rebuilt from the checkpoint.
    transitions = (
        checkpoint(_build_transitions(edges, nodes, damping))
        .repartition(num_partitions, "node", "piece")
        .persist()
    )

    # A node's score is the shared `base_score` plus what it `received` over incoming edges.
    base_score = uniform_score = 1 / max(node_metrics["nodes"], 1)
    inflow = nodes.selectExpr("node", "pieces", "0D AS received")
    try:
        for _ in range(iterations):
            replicated_inflow = inflow.selectExpr(
                "*", "explode(sequence(0, pieces - 1)) AS piece"
            )
            contributions = (
                transitions.join(
                    replicated_inflow.hint("shuffle_hash"), ["node", "piece"], "left"
                )
                .groupBy("target", "target_pieces")
                .agg(F.expr(f"sum(share * ({base_score!r}D + coalesce(received, 0)))"))
            )
            inflow, inflow_metrics = checkpoint_with_metrics(
                contributions.toDF(*inflow.columns),
                total=F.expr("coalesce(sum(received), 0)"),
            )
            base_score = (1 - inflow_metrics["total"]) * uniform_score
    finally:
        transitions.unpersist()
    return nodes.join(inflow, "node", "left").selectExpr(
        "node",
        f"{base_score!r}D + coalesce(received, 0) AS score",
        "in_weight",
        "out_weight",
    )


def _build_transitions(edges: DataFrame, nodes: DataFrame, damping: float) -> DataFrame:
    """Return each edge with its chunk (`piece`) and damped transition probability (`share`)."""
    targets = nodes.selectExpr("node AS target", "pieces AS target_pieces")
    return (
        skew_join(edges.withColumnRenamed("source", "node"), nodes, ["node"])
        .transform(skew_join, targets, ["target"])
        .selectExpr(
            "node",
            "pmod(xxhash64(target), pieces) AS piece",
            "target",
            "target_pieces",
            f"{damping!r}D * weight / out_weight AS share",
        )
    )
