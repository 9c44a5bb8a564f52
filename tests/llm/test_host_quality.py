import random
from collections import Counter

from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_rows,
    split_words,
)
from tests.support import collect_dicts, collect_sorted_tuples
from tillhouse.llm import queries
from tillhouse.llm.host_quality import evaluate_quality_by_host

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "kept",
)


def compute_expected_signals(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(8)
    }
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) >= 20 and 100 * len(repeated_positions) <= 30 * len(words),
    )


def test_signals_match_brute_force_on_sample_data(spark, sample):
    expected = [
        compute_expected_signals(row["doc_id"], row["text"])
        for row in read_rows(sample, "documents")
    ]
    assert Counter(
        collect_sorted_tuples(queries.host_quality_rules(spark, sample), *BASE_COLUMNS)
    ) == Counter(expected)


def test_signals_match_brute_force_on_edge_cases(spark, like_a_cluster):
    rng = random.Random(2)
    rows = EDGE_CASE_ROWS + [
        (
            100 + n,
            "".join(rng.choices(["a ", "a ", "b ", "#\n", " \n"], k=n)),
            "en",
            None,
        )
        for n in range(120)
    ]
    rows += [(300 + n, "x " * n, "en", None) for n in (7, 8, 9)]
    result_df = evaluate_quality_by_host(documents(spark, rows), F.col("source"))
    assert Counter(collect_sorted_tuples(result_df, *BASE_COLUMNS)) == Counter(
        compute_expected_signals(*row[:2]) for row in rows
    )


def test_rejects_entire_host_only_with_sufficient_evidence(spark):
    counts_by_host = {"junk": (36, 4), "unlucky": (2, 1), None: (20, 1)}
    counts_by_host |= {f"ok{n}": (n, 25) for n in range(8)}
    rows = [
        (None, text, "en", host)
        for host, (num_failing, num_passing) in counts_by_host.items()
        for text in ["short"] * num_failing + [generate_text(30, 1)] * num_passing
    ]
    results = collect_dicts(
        evaluate_quality_by_host(documents(spark, rows), F.col("source"))
    )
    assert Counter(row["host"] for row in results if row["kept"]) == {
        host: num_passing
        for host, (_, num_passing) in counts_by_host.items()
        if host != "junk"
    }
    failure_rates = {row["host"]: row["host_failure_rate"] for row in results}
    assert (
        0 < failure_rates["ok0"] < failure_rates["unlucky"] < 0.6
        and 0.8 < failure_rates["junk"] < 0.9
    )


def test_handles_empty_input(spark):
    assert evaluate_quality_by_host(documents(spark, []), F.col("source")).count() == 0
