"""Exact set membership as a column expression, using a Bloom filter cascade.

The first level holds the member keys, the second holds the false positives of the first, the third
holds the members that pass the second, and so on until a level has no false positives
(Larisch et al., "CRLite", 2017). The cascade takes a few bits per member and is exact for every key
in the universe it was built from.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.sources.scratch import written

# Every key probes the first level, so size it for a low false positive rate (about 1 in 30,000).
FIRST_LEVEL_BITS = 32
_LATER_LEVEL_BITS = 10
_NUM_HASHES = 6
# Cap each level at 32 MiB. Exceeding its capacity only raises the false positive rate.
_MAX_WORDS = 1 << 22


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter stored as 64-bit words. Different seeds give independent false positives."""

    seed: int
    words: tuple[int, ...]

    @classmethod
    def of(cls, keys_df: DataFrame, num_bits: int, seed: int) -> BloomFilter:
        """Build a filter of about `num_bits` bits from the `key` column."""
        num_words = min(num_bits // 64 + 1, _MAX_WORDS)
        positions = F.explode(
            F.array(*_compute_bit_positions(F.col("key"), num_words, seed))
        ).alias("position")
        words_by_index = dict(
            keys_df.select(positions)
            .groupBy(F.expr("position DIV 64"))
            .agg(F.expr("bit_or(shiftleft(1L, position % 64))"))
            .collect()
        )
        return cls(
            seed, tuple(words_by_index.get(index, 0) for index in range(num_words))
        )

    def might_contain(self, key: Column) -> Column:
        # Spark constant-folds this into a single array literal.
        words = F.split(F.lit(",".join(map(str, self.words))), ",").cast(
            "array<bigint>"
        )
        probes = (
            F.bit_get(F.get(words, F.shiftright(position, 6)), position % 64) == 1
            for position in _compute_bit_positions(key, len(self.words), self.seed)
        )
        return reduce(operator.and_, probes)


def _compute_bit_positions(key: Column, num_words: int, seed: int) -> list[Column]:
    return [
        F.pmod(
            F.xxhash64(F.lit(seed * _NUM_HASHES + i), key), F.lit(64 * num_words)
        ).cast("int")
        for i in range(_NUM_HASHES)
    ]


@dataclass(frozen=True)
class BloomCascade:
    """A sequence of Bloom filters that alternately hold member keys and false positives."""

    levels: tuple[BloomFilter, ...]

    @classmethod
    def of(
        cls,
        members_df: DataFrame,
        universe_df: DataFrame,
        first_level_bits: int = FIRST_LEVEL_BITS,
    ) -> BloomCascade:
        """Build a cascade that separates the keys in `members_df` from the rest of `universe_df`.

        Both inputs need a non-null `key` column. The universe may contain duplicates. It is scanned
        once, and only the distinct keys that pass the first level are shuffled. That level uses
        `first_level_bits` bits per member.
        """
        key = F.col("key")
        levels = [
            BloomFilter.of(members_df, first_level_bits * members_df.count(), seed=0)
        ]
        candidates_df = written(
            universe_df.filter(levels[0].might_contain(key))
            .selectExpr("key", "false AS listed")
            .union(members_df.selectExpr("key", "true AS listed"))
            .groupBy("key")
            .agg(F.max("listed").alias("listed"))
        )
        while True:
            false_positives_df = candidates_df.filter(
                F.col("listed") == (len(levels) % 2 == 0)
            )
            num_false_positives = false_positives_df.count()
            if not num_false_positives:
                return cls(tuple(levels))
            levels.append(
                BloomFilter.of(
                    false_positives_df,
                    _LATER_LEVEL_BITS * num_false_positives,
                    len(levels),
                )
            )
            candidates_df = candidates_df.filter(levels[-1].might_contain(key))

    def contains(self, key: Column) -> Column:
        """Test membership of a key from the universe. Each level overrides the previous one."""
        is_member = F.lit(False)
        for level in reversed(self.levels):
            is_member = level.might_contain(key) & ~is_member
        return is_member
