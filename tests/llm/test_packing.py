import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, permutations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, read_rows
from tests.support import collect_dicts, create_df, collect_sorted_tuples
from tillhouse.llm import queries
from tillhouse.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    compute_bin_lower_bound,
    pack,
)
from tillhouse.llm.tokens import (
    CachedWordEncoder,
    tokenize_into_chunks,
    get_tokenizer_path,
)

PIECE_COLUMNS = ("doc_id", "piece", "start", "length", "ids_crc32")


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(str(get_tokenizer_path(queries.VOCABULARY)))


@pytest.fixture(scope="module")
def forgetful_encoder(tokenizer):
    return CachedWordEncoder(tokenizer.to_str(), memo_bytes=2000)


def compute_expected_pieces(tokenizer, rows):
    expected = Counter()
    for doc_id, text, *_ in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(token_ids), 2048)):
            chunk = token_ids[start : start + 2048]
            expected[doc_id, chunk_index, start, len(chunk), zlib.crc32(chunk)] += 1
    return expected


def validate_and_count_sequences(rows, capacity):
    """Assert that every sequence is contiguous and within capacity, then return the count."""
    sequences = defaultdict(list)
    for row in rows:
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for chunks in sequences.values():
        offsets, lengths = zip(*sorted(chunks))
        *expected_offsets, total_length = accumulate(lengths, initial=0)
        assert list(offsets) == expected_offsets and total_length <= capacity
    return len(sequences)


def test_packs_all_sample_tokens_with_minimal_padding(spark, sample, tokenizer):
    rows = collect_dicts(queries.best_fit_packing(spark, sample))
    docs = [(row["doc_id"], row["text"]) for row in read_rows(sample, "documents")]
    assert Counter(
        tuple(row[name] for name in PIECE_COLUMNS) for row in rows
    ) == compute_expected_pieces(tokenizer, docs)
    assert (
        validate_and_count_sequences(rows, 2048)
        <= 1.005 * sum(row["length"] for row in rows) / 2048 + 1
    )


def test_edge_case_rows_round_trip_through_packing(spark, tokenizer, like_a_cluster):
    packed_df = pack(
        queries.build_training_chunks(documents(spark, EDGE_CASE_ROWS)), 2048
    )
    assert Counter(
        collect_sorted_tuples(packed_df, *PIECE_COLUMNS)
    ) == compute_expected_pieces(tokenizer, EDGE_CASE_ROWS)
    sequences = dict(
        collect_sorted_tuples(assemble_sequences(packed_df), "sequence_id", "ids")
    )
    rows = collect_dicts(packed_df)
    assert len(sequences) == validate_and_count_sequences(rows, 2048)
    assert all(
        sequences[r["sequence_id"]][4 * r["offset"] :].startswith(r["ids"])
        for r in rows
    )


def test_handles_empty_input(spark):
    assert pack(queries.build_training_chunks(documents(spark, [])), 2048).count() == 0


def test_exchange_rounds_reduce_sequence_count(spark):
    rng = random.Random(5)
    chunk_rows = [(rng.randint(20, 60), "clash") for _ in range(3000)] + [
        (None,),
        (0,),
        (101,),
    ]
    chunks_df = create_df(spark, "length int, offset string", chunk_rows)
    sequence_counts = []
    for exchanges in (0, 3):
        rows = collect_dicts(
            pack(chunks_df, 100, pieces_per_partition=60, exchanges=exchanges)
        )
        packed_rows = [row for row in rows if row["sequence_id"] is not None]
        assert (len(rows), len(packed_rows)) == (3003, 3000)
        sequence_counts.append(validate_and_count_sequences(packed_rows, 100))
    assert sequence_counts[1] < sequence_counts[0]


@settings(deadline=None)
@given(st.integers(1, 30), st.lists(st.integers(0, 29), min_size=1, max_size=6))
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(capacity, raw_lengths):
    lengths = np.array(raw_lengths) % capacity + 1

    def count_next_fit_bins(ordered_lengths):
        num_bins = remaining = 0
        for length in ordered_lengths:
            num_bins, remaining = (
                (num_bins, remaining - length)
                if length <= remaining
                else (num_bins + 1, capacity - length)
            )
        return num_bins

    optimum = min(map(count_next_fit_bins, permutations(lengths.tolist())))
    bin_ids, _ = best_fit_decreasing(lengths, capacity)
    assert (
        lengths.sum() / capacity
        <= compute_bin_lower_bound(lengths, capacity)
        <= optimum
    )
    assert optimum <= len(set(bin_ids))


def test_lower_bound_is_tighter_than_total_length_bound():
    assert compute_bin_lower_bound(np.array([34] * 30), 100) == 15
    assert compute_bin_lower_bound(np.array([70] * 10 + [31] * 9), 100) == 13


@settings(deadline=None)
@given(st.lists(st.text() | st.text("aB's ~1.\n\u00a0\u0301Σ"), min_size=1, max_size=5))
def test_cached_word_encoding_matches_full_text_encoding(
    tokenizer, forgetful_encoder, texts
):
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert forgetful_encoder.encode(pa.array(texts)).to_pylist() == expected


def test_whitespace_preserving_tokenizer_falls_back_to_full_text_encoding(spark):
    tokenizer_path = get_tokenizer_path("byte_bpe_50k.json")
    text = generate_text(20, 6) + "\n\n end"
    with pytest.raises(ValueError, match="white space"):
        CachedWordEncoder(tokenizer_path.read_text("utf-8"))
    chunks = collect_sorted_tuples(
        tokenize_into_chunks(documents(spark, [(1, text)]), tokenizer_path, 16, 7),
        "piece",
        "ids",
    )
    *token_ids, eos_token_id = np.frombuffer(
        b"".join(chunk_bytes for _, chunk_bytes in chunks), "<u4"
    ).tolist()
    assert (
        Tokenizer.from_file(str(tokenizer_path)).decode(token_ids),
        eos_token_id,
    ) == (text, 7)
