import random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import query_table, write_table
from tests.support import (
    assert_same_rows,
    collect_dicts,
    create_df,
    collect_sorted_tuples,
)
from tillhouse.llm import queries
from tillhouse.llm.bloom_cascade import BloomCascade
from tillhouse.llm.url_filter import apply_url_rules
from tillhouse.plain_sql import load_sql

PAGE_SCHEMA = "page_id bigint, url string, host string, best string"
RULE_SCHEMA = "verdict string, host string, path string"
# Synthetic URLs.
EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "://",
    "https://example.com",
    "https://example.com?x=/en/",
    "HTTP://WWW.Example.COM/en/a#b",
    "http://a.www.example.com/en/",
    "http://awww.example.com/en/",
    "http://notexample.com/en/",
    "http://example.com/EN/",
    "http://example.com:80/en/",
    "http://É.net/es/x?u=http://a.com/",
    "http://net/fr/",
    "http://a.net/fr",
    "http://" + "a." * 5000 + "net/es/" + "x" * 50_000,
]


@pytest.mark.parametrize("pages", ["sample", "odd", "none"])
def test_verdicts_match_reference_sql(spark, sample, tmp_path, pages):
    rows = [
        (page_id, url, "clash", "clash") for page_id, url in enumerate(EDGE_CASE_URLS)
    ]
    rows = [] if pages == "none" else [*rows, rows[6], (None, "x://b.com/")]
    folder = (
        sample
        if pages == "sample"
        else write_table(tmp_path, "pages", PAGE_SCHEMA, rows)
    )
    expected = query_table(folder, "pages", load_sql("llm/url_verdicts"))
    assert_same_rows(collect_dicts(queries.url_filter(spark, folder)), expected)


def test_bloom_cascade_corrects_false_positives_from_undersized_first_level(spark):
    universe_df = spark.range(20_000).selectExpr("string(id % 10000) AS key")
    members_df = spark.range(0, 12_000, 20).selectExpr("string(id) AS key")
    cascade = BloomCascade.of(members_df, universe_df, first_level_bits=3)
    assert len(cascade.levels) > 2
    is_misclassified = cascade.contains(F.col("key")) != F.expr("int(key) % 20 = 0")
    assert universe_df.filter(is_misclassified).count() == 0


def test_large_rule_set_is_applied_in_multiple_passes_without_join(spark):
    rng = random.Random(1)

    def generate_host_and_path():
        host = ".".join(rng.choices("abc", k=rng.randint(1, 3)))
        return host, "/" + "".join(rng.choices("xy", k=rng.randint(0, 3)))

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path()) for _ in range(30)
    ]
    url_parts = [generate_host_and_path() for _ in range(300)]
    expected = []
    for page_id, (host, path) in enumerate(url_parts):
        matching_rules = [
            (len(h + p), len(h), verdict, h + p)
            for verdict, h, p in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        expected.append(
            (page_id, *max(matching_rules, default=(0, 0, "block", None))[2:])
        )

    pages_df = create_df(
        spark,
        PAGE_SCHEMA,
        [(page_id, f"x://{h}{p}") for page_id, (h, p) in enumerate(url_parts)],
    )
    invalid_rules = [("maybe", "a", "/"), (None, "a", "/"), ("allow", None, "/")]
    verdicts_df = apply_url_rules(
        pages_df,
        create_df(spark, RULE_SCHEMA, rules + invalid_rules),
        "block",
        rules_per_cascade=20,
    )
    assert collect_sorted_tuples(verdicts_df, "page_id", "verdict", "rule") == expected
    assert "Join" not in verdicts_df._jdf.queryExecution().executedPlan().toString()


def test_empty_rule_set_uses_default_verdict(spark):
    verdicts_df = apply_url_rules(
        create_df(spark, PAGE_SCHEMA, [(1, "x://a/")]),
        create_df(spark, RULE_SCHEMA, []),
    )
    assert collect_sorted_tuples(verdicts_df) == [(1, "a", "/", None, "allow")]
