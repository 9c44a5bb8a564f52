"""Semi-join pruning to avoid shuffling a large stored table when a batch matches few rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillhouse.operators.skew import skew_join


def prune_to_batch_keys(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str], grouped: bool = False
) -> DataFrame:
    """Return the rows of `stored` whose `keys` occur in `batch`.

    Set `grouped` to skip deduplication when `batch` is already unique on `keys`.

    Spark cannot broadcast the preserved side of an outer or anti join, however small it is. It can
    broadcast the batch in this semi join, so only matching stored rows reach the downstream join.
    """
    batch_keys = batch.select(*keys)
    return skew_join(
        stored, batch_keys if grouped else batch_keys.distinct(), keys, "left_semi"
    )
