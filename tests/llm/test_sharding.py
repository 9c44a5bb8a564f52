import random
import zlib
from collections import defaultdict

import numpy as np

from tests.llm.corpus import EDGE_CASE_ROWS, documents, read_rows
from tests.support import collect_dicts, collect_sorted_tuples
from tillhouse.llm import queries
from tillhouse.llm.sharding import assign_shards, write_shards


def measure_shard_skew(rows, num_shards):
    """Return the maximum relative deviation from the shard mean for bytes, tokens and rows.

    Also assert that each shard's slots are contiguous from zero.
    """
    shard_totals = np.zeros((num_shards, 3))
    slots_by_shard = defaultdict(list)
    for row in rows:
        shard_totals[row["shard"]] += (row["size"], row["tokens"], 1)
        slots_by_shard[row["shard"]].append(row["slot"])
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return np.abs(shard_totals / shard_totals.mean(axis=0) - 1).max(axis=0)


def test_sharding_balances_sample_and_colocates_duplicate_texts(spark, sample):
    texts = {
        row["doc_id"]: row["text"].encode() for row in read_rows(sample, "documents")
    }
    rows = collect_dicts(queries.sharding(spark, sample))
    assert sorted(
        (row["doc_id"], row["size"], row["text_crc32"]) for row in rows
    ) == sorted(
        (doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in texts.items()
    )
    assert len({(texts[row["doc_id"]], row["shard"]) for row in rows}) == len(
        set(texts.values())
    )
    assert (measure_shard_skew(rows, 40) < [0.05, 0.1, 0.3]).all()


def test_shards_balance_bytes_tokens_and_rows_despite_hot_key(spark, like_a_cluster):
    rng = random.Random(7)
    texts = [
        f"{n} " + rng.choice(["a ", "longer-word "]) * rng.randint(1, 60)
        for n in range(6000)
    ]
    texts += ["hot text"] * 3000 + [f"warm {n % 5}" for n in range(500)]
    docs_df = documents(spark, list(enumerate(texts)))
    assignments_df = assign_shards(docs_df, 8, groups_per_shard_and_lane=64)
    rows = collect_dicts(assignments_df)
    assert len(rows) == len(texts) and (measure_shard_skew(rows, 8) < 0.03).all()
    reassigned_df = assign_shards(
        docs_df.repartition(5), 8, groups_per_shard_and_lane=64
    )
    assert collect_sorted_tuples(
        assignments_df, "doc_id", "shard", "slot"
    ) == collect_sorted_tuples(reassigned_df, "doc_id", "shard", "slot")


def test_edge_case_rows_round_trip_through_shards(spark, tmp_path):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    assignments_df = assign_shards(docs_df, 2)
    measure_shard_skew(collect_dicts(assignments_df), 2)
    write_shards(docs_df, assignments_df, str(tmp_path / "shards"))
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted_tuples(
        stored_df.select("document.*")
    ) == collect_sorted_tuples(docs_df)
    assert collect_sorted_tuples(
        stored_df, "document.doc_id", "shard", "slot"
    ) == collect_sorted_tuples(assignments_df, "doc_id", "shard", "slot")


def test_assign_shards_handles_empty_input(spark):
    assert assign_shards(documents(spark, []), 40).count() == 0
