"""Small synthetic text corpora for tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path
from typing import Any

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_arrow_table, create_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key row size score rate copies target document locator digest fingerprint content length "
    "piece shard slot host spans label tokens others threshold _metadata _digest a.b"
).split()


def generate_text(num_words: int, seed: int) -> str:
    """Generate sentences of synthetic words, a few of them frequent and most rare."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne ru sa ti vo ze bé dü".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    sentences = (
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, num_words, 9)
    )
    return " ".join(sentences)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


EDGE_CASE_ROWS = [
    (1, None, "en", "a"),
    (2, "", None, "a"),
    (3, " \t\n\x0b\x0c\r", "en", None),
    (4, "One", "de", "b"),
    (
        5,
        "ÉCOLE\u00a0ΟΔΟΣ 😀 e\u0301 it's <|endoftext|> ~ a~b 12\x00\u2028end",
        "fr",
        "é",
    ),
    (6, generate_text(40, 1), "en", "b"),
    (6, generate_text(40, 1), "en", "b"),
    (6, generate_text(30, 2), "en", "c"),
    (7, generate_text(40, 1), "en", None),
    (-8, generate_text(40, 1).replace(" ", "\n", 3), None, "B"),
    (None, generate_text(40, 1) + "  ", "en", "b"),
    (None, generate_text(25, 3), "es", "c"),
    (None, None, None, None),
    (2**62, generate_text(70_000, 4), "en", "a"),
]


def documents(spark: SparkSession, rows: Iterable[Sequence[Any]]) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that collide with internal names."""
    extra_columns = [F.lit(name).alias(name) for name in CONFLICTING_COLUMNS]
    return (
        create_df(spark, DOCUMENT_SCHEMA, rows)
        .repartition(3)
        .select("*", *extra_columns)
    )


def write_table(
    data_dir: Path, name: str, schema: str, rows: Iterable[Sequence[Any]]
) -> str:
    data_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(schema, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def read_rows(data_dir: str, name: str) -> list[dict[str, Any]]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def query_table(data_dir: str, table: str, sql: str) -> list[dict[str, Any]]:
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        result = connection.execute(sql)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row)) for row in result.fetchall()]
