import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    documents,
    query_table,
    write_table,
)
from tests.support import assert_same_rows, collect_dicts, collect_sorted_tuples
from tillhouse.llm import queries
from tillhouse.llm.exact_dedup import DedupStream, drop_exact_duplicates
from tillhouse.plain_sql import load_sql
from tillhouse.sources.folders import HadoopPath

DEDUP_RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


@pytest.mark.parametrize(
    "rows", [None, EDGE_CASE_ROWS, []], ids=["sample", "odd", "none"]
)
def test_dedup_results_match_reference_sql(
    spark, sample, tmp_path, like_a_cluster, rows
):
    data_dir = (
        sample
        if rows is None
        else write_table(tmp_path / "a b", "documents", DOCUMENT_SCHEMA, rows)
    )
    expected = query_table(data_dir, "documents", load_sql("llm/exact_duplicates"))
    assert_same_rows(collect_dicts(queries.exact_dedup(spark, data_dir)), expected)


def test_stream_recovers_state_after_crash_and_handles_hash_collisions(
    spark, tmp_path, monkeypatch
):
    input_dir = tmp_path / "inbox"
    stream = DedupStream(
        spark,
        str(input_dir),
        str(tmp_path / "state"),
        digest=lambda text: F.hex(F.length(text)),
    )
    write_table(
        input_dir, "first", DOCUMENT_SCHEMA, [(5, "ab"), (6, "cd"), (7, "long")]
    )
    assert stream.catch_up().verdicts().filter("kept").count() == 3

    original_publish = HadoopPath.publish_folder

    def failing_publish(path, write):
        original_publish(path, write)
        raise InterruptedError("simulated crash")

    write_table(
        input_dir, "second", DOCUMENT_SCHEMA, [(1, "ab"), (8, "c d"), (9, "ef")]
    )
    with monkeypatch.context() as patcher, pytest.raises(
        Exception, match="simulated crash"
    ):
        patcher.setattr(HadoopPath, "publish_folder", failing_publish)
        stream.catch_up()

    assert collect_sorted_tuples(
        stream.catch_up().verdicts(), *DEDUP_RESULT_COLUMNS
    ) == [
        (1, 1, 2, True),
        (5, 1, 2, False),
        (6, 8, 2, False),
        (7, 7, 1, True),
        (8, 8, 2, True),
        (9, 9, 1, True),
    ]
    assert (
        collect_sorted_tuples(stream.sightings().filter("batch = 1"), "first_id")
        == [(5,)] * 3
    )


@pytest.mark.parametrize("bits", [1, 1 << 24], ids=["full sieve", "roomy sieve"])
def test_verifies_every_digest_match_regardless_of_prefilter_size(
    spark, tmp_path, bits
):
    # Texts with the same prefix share a digest. The first 300 prefixes each have a duplicate and a collision.
    texts = [f"{n:04}{suffix}" for n in range(300) for suffix in ("a", " a", "b")]
    texts += [f"{n:04}" for n in range(300, 600)]
    stream = DedupStream(
        spark,
        write_table(tmp_path / "inbox", "documents", DOCUMENT_SCHEMA, enumerate(texts)),
        str(tmp_path / "state"),
        digest=lambda text: F.hex(F.substring(text, 1, 4)),
        most_sieve_bits=bits,
    )
    assert collect_sorted_tuples(stream.catch_up().verdicts(), "doc_id", "keep_id") == [
        (doc_id, doc_id + (text[4:] == "a")) for doc_id, text in enumerate(texts)
    ]


def test_removes_duplicates_and_preserves_columns(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_sorted_tuples(deduplicated_df, "doc_id") == [
        (None,),
        (None,),
        (3,),
        (4,),
        (5,),
        (6,),
        (2**62,),
    ]
    assert set(collect_sorted_tuples(deduplicated_df)) <= set(
        collect_sorted_tuples(docs)
    )
