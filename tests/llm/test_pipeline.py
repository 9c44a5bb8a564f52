from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_ROWS, documents, read_rows, split_words
from tests.support import collect_dicts, collect_sorted_tuples
from tillhouse.sources.scratch import written


def test_pipeline_removes_low_quality_and_duplicate_documents(spark, sample):
    texts_by_id = {row["doc_id"]: row["text"] for row in read_rows(sample, "documents")}
    low_quality_ids = {
        row["doc_id"] for row in read_rows(sample, "labels") if row["quality"] == 0
    }
    chunks = collect_dicts(corpus_pipeline.run(spark, sample))
    copy_counts = Counter(row["doc_id"] for row in chunks if row["piece"] == 0)
    assert len(copy_counts) > len(texts_by_id) / 2 and set(copy_counts.values()) == {
        1,
        2,
        3,
    }
    assert len(low_quality_ids & set(copy_counts)) < len(low_quality_ids) / 20
    assert len(
        {"".join(split_words(texts_by_id[doc_id])) for doc_id in copy_counts}
    ) == len(copy_counts)
    assert all(len(row["ids"]) == 4 * row["length"] for row in chunks)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "none"])
def test_stages_preserve_schema_and_row_values(spark, sample, rows):
    docs = documents(spark, rows)
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        output_df = written(stage(spark, docs, sample))
        assert output_df.dtypes == docs.dtypes and set(
            collect_sorted_tuples(output_df)
        ) <= set(collect_sorted_tuples(docs))
        docs = output_df
    assert docs.isEmpty() == (not rows)
    assert collect_sorted_tuples(
        pack_stage(spark, docs, sample).filter("piece = 0"), "doc_id"
    ) == collect_sorted_tuples(docs, "doc_id")
