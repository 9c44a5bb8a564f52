"""Check that sums over adjacency lists match a plain join, regardless of partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillhouse.operators import partners


def test_neighbor_sums_are_exact_for_hot_and_null_keys(
    spark, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(partners, "_BATCH_PAIRS", 2500)
    monkeypatch.setattr(partners, "_BLOCK_PAIRS", 3000)
    pairs = spark.range(20_000).selectExpr(
        "IF(id % 3 = 0, 0, nullif(id % 4000, 7)) AS source",
        "IF(id % 3 = 1, -1, nullif(id DIV 5, 9) + shiftleft(1L, 60)) AS target",
    )
    counts = pairs.groupBy("source").count()
    vectors = counts.selectExpr(
        "source", "int(2000000 - source) AS x", "int(-500 * source) AS y"
    )
    adjacency_lists = partners.build_adjacency_lists(pairs, counts, "source", "target")
    sums = partners.sum_neighbor_vectors(
        adjacency_lists, vectors, "source", "target"
    ).collect()
    grouped = pairs.join(vectors, "source").groupBy("target")
    expected = grouped.agg(F.count("*"), F.sum("x"), F.sum("y")).collect()
    assert len(sums) == len(expected) and set(sums) == set(expected)
    assert max(row.x for row in sums) > 2**32 and min(row.y for row in sums) < -(2**32)
    assert adjacency_lists.agg(F.max(F.size("partners"))).first()[0] < 256
