"""Near-duplicate detection using 64-bit SimHash fingerprints (Charikar, 2002)."""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillhouse.arguments import require_positive
from tillhouse.llm.documents import apply_text_udf, row_key, join_documents
from tillhouse.llm.hamming import find_hamming_components
from tillhouse.operators.skew import skew_join
from tillhouse.sources.scratch import written

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15


def simhash_fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the SimHash of the full text as a signed bigint.

    A bit is 1 if it is set in the XXH64 of more than half of the word shingles, counting
    duplicates. Only ASCII letters are lowercased. A text with fewer than `shingle_words` words
    forms a single shingle, and a text with no words has fingerprint 0.
    """
    require_positive(shingle_words=shingle_words)
    return apply_text_udf(lambda: partial(_simhash, width=shingle_words), "bigint")


def _simhash(text: bytes, width: int) -> int:
    words = text.lower().split()
    shifted = [islice(words, start, None) for start in range(min(width, len(words)))]
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group near-duplicates, returning `doc_id`, `fingerprint`, `component_id` and `keeper`.

    Documents are connected if their fingerprints are within Hamming distance `max_distance`.
    `component_id` is the smallest id in the connected component, and `keeper` is that row's
    `row_key`. Fingerprints are deduplicated first, so exact duplicates add no search cost.

    Null texts and texts with no words have fingerprint 0 and are matched normally. Duplicate rows
    are preserved, null ids sort last, other columns are ignored, and empty input returns no rows.
    """
    fingerprints = written(
        docs.select(row_key(), simhash_fingerprint(shingle_words).alias("fingerprint"))
    )
    distinct_fingerprints = written(
        fingerprints.groupBy("fingerprint").agg(
            F.expr("min(struct(key.doc_id IS NULL, key)) AS first")
        )
    )
    components = distinct_fingerprints.join(
        find_hamming_components(distinct_fingerprints, max_distance), "fingerprint"
    )
    representatives = components.groupBy("component").agg(
        F.min("first").alias("leader")
    )
    representative_lookup = skew_join(
        components, representatives, ["component"]
    ).select("fingerprint", "leader")
    canonical_keys = distinct_fingerprints.join(
        representative_lookup, "fingerprint", "left"
    ).selectExpr("fingerprint", "coalesce(leader, first).key AS keeper")
    return skew_join(fingerprints, canonical_keys, ["fingerprint"]).selectExpr(
        "key.doc_id", "fingerprint", "keeper.doc_id AS component_id", "keeper"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from `find_near_duplicate_groups`."""
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    return join_documents(groups.selectExpr("keeper AS key").distinct(), docs).select(
        "document.*"
    )
