"""Shared text, word count, row key and UDF helpers for corpus operators.

A corpus is a DataFrame with a bigint `doc_id` and a string `text`. Operators compute decisions on
their own narrow projections, so other column names cannot collide, and text is shuffled only to
apply those decisions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import wraps
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def word_count() -> Column:
    """Count the words in `text`, delimited by ASCII whitespace."""
    return F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("bigint")


def row_key() -> Column:
    """Build a non-null `key` column that is equal for duplicate rows, even if `doc_id` is null."""
    content_hash = F.xxhash64("text", F.expr("to_json(struct(* EXCEPT (text)))"))
    return F.struct("doc_id", content_hash.alias("content")).alias("key")


def join_documents(decisions_df: DataFrame, docs_df: DataFrame) -> DataFrame:
    """Join each decision to its row in `docs_df` on `key`, adding the row as a `document` struct.

    Documents are deduplicated before the shuffle, so each decision yields exactly one row.
    """
    keyed_df = docs_df.select(row_key(), F.struct("*").alias("document"))
    return keyed_df.dropDuplicates(["key"]).join(decisions_df, "key")


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` reads it per array element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def with_memory_release(
    task: Callable[[Iterator], Iterator],
) -> Callable[[Iterator], Iterator]:
    """Wrap a batch iterator function to release unused memory before and after it runs.

    Spark reuses Python workers, whose allocators retain freed memory. Each worker would otherwise
    stay at its peak memory usage through all later stages, even those that run no Python.
    """

    @wraps(task)
    def wrapper(batches: Iterator) -> Iterator:
        _release_unused()
        try:
            yield from task(batches)
        finally:
            _release_unused()

    return wrapper


def _release_unused() -> None:
    pa.default_memory_pool().release_unused()
    # The system pool is the C library's heap, which numpy and the tokenizer also use.
    pa.system_memory_pool().release_unused()


def apply_text_udf(
    func_factory: Callable[[], Callable[[bytes], Any]], return_type: str
) -> Column:
    """Apply a Python function to the UTF-8 bytes of each document's full text, in Arrow batches.

    `func_factory` runs once per task and returns that function, whose results have the SQL type
    `return_type`. Only `text` leaves the JVM, and values become Python objects one at a time.
    """
    sql_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(sql_type)

    @with_memory_release
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for texts in batches:
            yield pa.array([func(text.as_py()) for text in texts], arrow_type)

    return F.arrow_udf(process_batches, sql_type)(text_or_empty().cast("binary"))
