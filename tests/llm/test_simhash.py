import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    documents,
    read_rows,
    split_words,
    write_table,
)
from tests.support import create_df, collect_sorted_tuples
from tillhouse.llm import queries
from tillhouse.llm.hamming import compute_block_masks, find_hamming_components
from tillhouse.llm.simhash import drop_near_duplicates


def compute_expected_simhash(text):
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def compute_expected_components(fingerprints, max_distance=4):
    components = []
    for fp in set(fingerprints):
        adjacent = [
            component
            for component in components
            if any((fp ^ member).bit_count() <= max_distance for member in component)
        ]
        components = [
            component for component in components if component not in adjacent
        ] + [frozenset({fp}.union(*adjacent))]
    return components


@pytest.mark.parametrize(
    "rows", [None, EDGE_CASE_ROWS, []], ids=["sample", "odd", "none"]
)
def test_near_duplicate_groups_match_brute_force(spark, sample, tmp_path, rows):
    folder = (
        sample
        if rows is None
        else write_table(tmp_path, "documents", DOCUMENT_SCHEMA, rows)
    )
    doc_fingerprints = [
        (row["doc_id"], compute_expected_simhash(row["text"]))
        for row in read_rows(folder, "documents")
    ]
    expected = Counter()
    for component in compute_expected_components(fp for _, fp in doc_fingerprints):
        members = [(doc_id, fp) for doc_id, fp in doc_fingerprints if fp in component]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        expected.update((doc_id, f"{fp:016x}", min_doc_id) for doc_id, fp in members)
    assert (
        Counter(collect_sorted_tuples(queries.simhash_near_dedup(spark, folder)))
        == expected
    )


def test_oversized_buckets_preserve_connected_components(spark):
    rng = random.Random(3)
    # Vary only a few bits so that buckets exceed the tile size while the graph stays sparse.
    fingerprints = {rng.getrandbits(24) for _ in range(700)}
    base_fingerprint = 0xABCDEF << 36
    fingerprints |= {
        base_fingerprint ^ sum(1 << bit for bit in rng.sample(range(63), 3))
        for _ in range(200)
    }
    fingerprints_df = create_df(
        spark, "fingerprint bigint", [(fp,) for fp in fingerprints]
    )
    components = defaultdict(set)
    for fp, component_id in collect_sorted_tuples(
        find_hamming_components(fingerprints_df, 4, tile_size=50)
    ):
        components[component_id].add(fp)
    assert set(map(frozenset, components.values())) == {
        c for c in compute_expected_components(fingerprints) if len(c) > 1
    }


@given(st.sets(st.integers(0, 63), max_size=4), st.integers(0, 2**40))
def test_up_to_four_bit_flips_leave_a_blocking_key_unchanged(bits, num_fingerprints):
    flip_mask = sum(1 << bit for bit in bits)
    assert any(
        mask & flip_mask == 0 for mask in compute_block_masks(4, num_fingerprints)
    )


def test_deduplication_keeps_one_complete_row_per_group(spark, like_a_cluster):
    edited_row = (
        9,
        EDGE_CASE_ROWS[-1][1].replace("ka", "KA") + " One more sentence.",
        "en",
        "a",
    )
    docs_df = documents(spark, [*EDGE_CASE_ROWS, EDGE_CASE_ROWS[3], edited_row])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_sorted_tuples(deduplicated_df, "doc_id") == [
        (None,),
        (-8,),
        (1,),
        (4,),
        (5,),
        (6,),
        (9,),
    ]
    assert set(collect_sorted_tuples(deduplicated_df)) <= set(
        collect_sorted_tuples(docs_df)
    )
