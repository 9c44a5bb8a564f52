import math
import random
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, documents, read_rows, split_words
from tests.support import collect_dicts, create_df, collect_sorted_tuples
from tillhouse.llm import queries
from tillhouse.llm.mixing import apply_mix, plan_mix


def compute_expected_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = {}
    while weights:
        size_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_targets = {
            s: 3 * sizes[s]
            for s in weights
            if weights[s] * size_per_weight > 3 * sizes[s]
        }
        targets |= capped_targets or {
            source: weight * size_per_weight for source, weight in weights.items()
        }
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
    return targets


def assert_balanced(rows, slack):
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row["source"]].append(row)
    sizes = {
        source: sum(row["size"] for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in compute_expected_targets(sizes).items():
        source_rows = rows_by_source[source]
        assert all(row["source_size"] == sizes[source] for row in source_rows)
        assert all(row["target"] == pytest.approx(target) for row in source_rows)
        assert sum(row["rate"] * row["size"] for row in source_rows) == pytest.approx(
            target, rel=2e-4
        )
        assert all(
            abs(row["copies"] - row["rate"]) < 1 and row["copies"] <= 3
            for row in source_rows
        )
        tilt_params = [
            math.log(r["rate"]) / r["size"]
            for r in source_rows
            if 1e-200 < r["rate"] < 2.999
        ]
        assert tilt_params == pytest.approx(tilt_params[:1] * len(tilt_params))
        abs_error = abs(
            sum(row["copies"] * row["size"] for row in source_rows) - target
        )
        assert abs_error <= min(
            max(row["size"] for row in source_rows) / 2, slack * target
        )


def test_mix_meets_source_targets_on_sample_data(spark, sample):
    docs_by_id = {row["doc_id"]: row for row in read_rows(sample, "documents")}
    rows = [
        row | docs_by_id[row["doc_id"]]
        for row in collect_dicts(queries.source_mixing(spark, sample))
    ]
    assert len(rows) == len(docs_by_id)
    assert all(
        row["taken"] == row["copies"] * len(split_words(row["text"])) for row in rows
    )
    assert_balanced(rows, slack=0.03)


def test_resamples_edge_case_rows_according_to_plan(spark, like_a_cluster):
    docs = documents(spark, [*EDGE_CASE_ROWS, (20, "", "en", "only empty")])
    plan = queries.build_source_mix(docs)
    rows = collect_dicts(plan)
    assert len(rows) == len(EDGE_CASE_ROWS) + 1
    assert_balanced(rows, slack=1)
    mixed_df = apply_mix(docs, plan)
    assert mixed_df.dtypes == docs.dtypes
    assert Counter(collect_sorted_tuples(mixed_df, "doc_id", "source")) == Counter(
        (row["doc_id"], row["source"]) for row in rows for _ in range(row["copies"])
    )


def test_mix_of_skewed_sources_is_independent_of_partitioning(spark):
    rng = random.Random(4)
    sources = rng.choices("abcdefg", [1, 60, 3, 8, 20, 2, 6], k=1500)
    rows = [
        (doc_id, "w " * int(rng.lognormvariate(3, 1)), "en", s)
        for doc_id, s in enumerate(sources)
    ]
    docs = documents(spark, rows + [(-1, "same row", "en", "b")] * 700)
    plan = queries.build_source_mix(docs)
    assert_balanced(collect_dicts(plan), slack=0.01)
    repartitioned_plan = queries.build_source_mix(docs.repartition(5))
    assert collect_sorted_tuples(plan, "doc_id", "copies") == collect_sorted_tuples(
        repartitioned_plan, "doc_id", "copies"
    )


def test_excludes_sources_without_a_weight(spark):
    docs = documents(spark, [(1, "a b", "en", "x"), (2, "c d", "en", "y")])
    plan = plan_mix(
        docs, create_df(spark, "source string, weight int", [("x", 1), ("z", 9)])
    )
    assert collect_sorted_tuples(plan, "doc_id", "copies") == [(1, 2), (2, 0)]


def test_handles_empty_input(spark):
    assert queries.build_source_mix(documents(spark, [])).count() == 0
