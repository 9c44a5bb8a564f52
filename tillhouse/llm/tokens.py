"""Tokenization of documents into chunks of token ids that fit a training sequence."""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillhouse.arguments import require_positive
from tillhouse.llm.documents import with_memory_release, text_or_empty

_CHUNK_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_TEXT_BYTES_PER_BATCH = 8 << 20
_MAX_CACHE_BYTES = 64 << 20
_WORDS_PER_CALL = 256
_SEPARATOR = "~"


def get_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of tokenizer file `name` in `directory` (default: `$TOKENIZER_DIR`)."""
    return Path(directory or os.environ["TOKENIZER_DIR"]) / name


def tokenize_into_chunks(
    docs: DataFrame,
    tokenizer_path: str | Path,
    max_length: int,
    eos_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each text, append `eos_id`, and split it into chunks if it exceeds `max_length`.

    Returns `doc_id`, `piece` (zero-based chunk index), `start`, `length` and `ids` (little-endian
    uint32). `tokenizer_path` is a `tokenizers` library file, which only the driver needs to read.
    `by_word` is several times faster, but requires a tokenizer that discards whitespace and never
    merges across it.

    A null or empty text yields one chunk containing only `eos_id`. Duplicate rows and rows with a
    null id each get their own chunks. Other columns are ignored.
    """
    require_positive(max_length=max_length)
    definition = Path(tokenizer_path).read_text("utf-8")
    encoder_class = CachedWordEncoder if by_word else TextEncoder
    # Python workers reuse broadcast values across tasks, which preserves the encoder's cache.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    @with_memory_release
    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in broadcast_state.value:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            broadcast_state.value["encoder"] = encoder_class(
                broadcast_state.value["definition"]
            )
        for batch in chain.from_iterable(map(_split_batch, batches)):
            ids = broadcast_state.value["encoder"].encode(batch["text"])
            yield _chunk_token_ids(batch["doc_id"], ids, max_length, eos_id)

    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    return texts.mapInArrow(tokenize_batches, _CHUNK_SCHEMA)


class TextEncoder:
    """Encodes each text by passing it to the tokenizer unchanged."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(
            [self._ids(text) for text in _decode_texts(texts)], _TOKEN_IDS_TYPE
        )

    def _ids(self, text: str) -> np.ndarray:
        [encoding] = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, np.uint32)


class CachedWordEncoder(TextEncoder):
    """Caches token ids per word and calls the tokenizer only on cache misses."""

    def __init__(self, definition: str, memo_bytes: int = _MAX_CACHE_BYTES):
        super().__init__(definition)
        self._memo_bytes = memo_bytes
        self._memo = pa.record_batch(
            {"word": pa.array([], pa.string()), "ids": pa.array([], _TOKEN_IDS_TYPE)}
        )
        self._separator = self._ids(_SEPARATOR)
        probe_ids = self._ids(f" {_SEPARATOR} \n\t{_SEPARATOR} {_SEPARATOR}")
        if len(probe_ids) != 3 or (probe_ids != self._separator).any():
            raise ValueError(
                "this tokenizer encodes white space, so it cannot work word by word"
            )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.flatten().dictionary_encode()
        cache_indices = self._learn(words.dictionary)
        ids = self._memo["ids"].take(cache_indices).take(words.indices)
        # Evict the newer half of the cache, since the earliest words tend to be the most frequent.
        while self._memo.nbytes > self._memo_bytes:
            self._memo = self._memo.slice(0, len(self._memo) // 2)
        return pa.ListArray.from_arrays(
            ids.offsets.take(word_lists.offsets), ids.values
        )

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Add missing words to the cache and return the cache index of each distinct word."""
        matches = pc.index_in(self._memo["word"], words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._memo) + np.arange(len(new_words))
        new_ids = [
            self._word_ids(_decode_texts(new_words.slice(start, _WORDS_PER_CALL)))
            for start in range(0, len(new_words), _WORDS_PER_CALL)
        ]
        self._memo = pa.record_batch(
            {
                "word": pa.concat_arrays([self._memo["word"], new_words]),
                "ids": pa.concat_arrays([self._memo["ids"], *new_ids]),
            }
        )
        return cache_indices

    def _word_ids(self, words: list[str]) -> pa.ListArray:
        """Tokenize `words` in a single call to reduce per-call overhead.

        Falls back to one call per word if any word's tokens include the separator id.
        """
        ids = self._ids(f" {_SEPARATOR} ".join([*words, ""]))
        separator_positions = np.flatnonzero(ids == self._separator)
        if len(separator_positions) != len(words):
            return pa.array([self._ids(word) for word in words], _TOKEN_IDS_TYPE)
        offsets = np.append(
            0, separator_positions - np.arange(len(separator_positions))
        ).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.delete(ids, separator_positions))


def _decode_texts(texts: pa.Array) -> list[str]:
    return [
        text.decode(errors="replace")
        for text in texts.cast(pa.binary()).to_numpy(False)
    ]


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split `batch` into row slices of a few megabytes of text each, to bound encoder memory."""
    slice_ids = (
        np.cumsum(pc.binary_length(batch["text"]).to_numpy()) // _TEXT_BYTES_PER_BATCH
    )
    _, starts, lengths = np.unique(slice_ids, return_index=True, return_counts=True)
    return map(batch.slice, starts, lengths)


def _chunk_token_ids(
    doc_ids: pa.Array, ids: pa.ListArray, max_length: int, eos_id: int
) -> pa.RecordBatch:
    offsets = ids.offsets.to_numpy().astype(np.int64)
    flat_ids = np.insert(ids.values.to_numpy(), offsets[1:], eos_id).astype(
        "<u4", copy=False
    )
    doc_lengths = np.diff(offsets) + 1
    chunk_counts = -(-doc_lengths // max_length)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
    chunk_indices = (
        np.arange(len(doc_indices))
        - (np.cumsum(chunk_counts) - chunk_counts)[doc_indices]
    )
    chunk_lengths = np.minimum(
        doc_lengths[doc_indices] - chunk_indices * max_length, max_length
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": chunk_indices.astype(np.int32),
            "start": chunk_indices * max_length,
            "length": chunk_lengths,
            "ids": [
                chunk.tobytes()
                for chunk in np.split(flat_ids, np.cumsum(chunk_lengths)[:-1])
            ],
        }
    )
