"""Native (off-heap) memory that pipeline stages retain in the driver JVM. All texts are synthetic."""

import mmap

import pytest

import corpus_pipeline
from tests.llm.corpus import DOCUMENT_SCHEMA, generate_text, write_table
from tests.support import create_df, collect_sorted_tuples
from tillhouse import session

ROWS = [(1, generate_text(30, 1), "en", "a"), (2, generate_text(30, 2), "en", "a")]
# Larger blocks would be mmapped individually and returned to the OS as soon as they are freed.
BLOCK_BYTES = 100_000


@pytest.fixture
def corpus(tmp_path):
    write_table(tmp_path, "labels", "doc_id bigint, quality int", [(1, 1), (2, 1)])
    return write_table(tmp_path, "documents", DOCUMENT_SCHEMA, ROWS)


@pytest.fixture
def freed_blocks(spark):
    """Yield the addresses of freed JVM native memory blocks, interleaved with allocated ones."""
    platform = spark._jvm.org.apache.spark.unsafe.Platform
    addresses = [platform.allocateMemory(BLOCK_BYTES) for _ in range(1000)]
    for address in addresses:
        platform.setMemory(address, 1, BLOCK_BYTES)
    retained = addresses[::-20]
    freed = set(addresses) - set(retained)
    for address in freed:
        platform.freeMemory(address)
    yield freed
    for address in retained:
        platform.freeMemory(address)


def get_resident_fraction(spark, addresses):
    resident_count = 0
    with open(
        f"/proc/{spark.sparkContext._gateway.proc.pid}/pagemap", "rb", buffering=0
    ) as pagemap:
        for address in addresses:
            pagemap.seek((address + BLOCK_BYTES // 2) // mmap.PAGESIZE * 8)
            resident_count += int.from_bytes(pagemap.read(8), "little") >> 63
    return resident_count / len(addresses)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_releases_freed_native_memory(spark, corpus, freed_blocks, name):
    assert get_resident_fraction(spark, freed_blocks) > 0.9
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, create_df(spark, DOCUMENT_SCHEMA, ROWS), corpus
    )
    assert get_resident_fraction(spark, freed_blocks) < 0.5
    assert sorted(row.doc_id for row in result_df.collect()) == [1, 2]


def test_stage_runs_when_native_heap_trim_is_unsupported(spark, corpus, monkeypatch):
    monkeypatch.setattr(session, "_TRIM_COMMAND", "noSuchCommand")
    docs_df = create_df(spark, DOCUMENT_SCHEMA, ROWS)
    assert collect_sorted_tuples(
        corpus_pipeline.deduplicate_simhash(spark, docs_df, corpus)
    ) == collect_sorted_tuples(docs_df)
