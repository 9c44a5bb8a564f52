"""Tests for validating delivered rows and event payloads. Invalid inputs are synthetic."""

from __future__ import annotations

import json
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import (
    collect_dicts,
    create_df,
    run_sql,
    collect_sorted_tuples,
    write_dataset,
)
from tillhouse.operators import payloads, quality, queries
from tillhouse.operators.validation import ERRORS_COLUMN, Rule, split
from tillhouse.schema import EVENT_BATCH_SCHEMA, PRODUCTS, USERS
from tillhouse.sources.dataset import Dataset

JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
}


def test_duplicate_key_check_includes_invalid_rows(spark):
    rows = [
        (1, "1", "no-address", "Ann", "2024-01-01"),
        (2, "1.0", "ann@x.example", "Ann", "2024-01-01"),
        (3, "01", "no-address", "Ann", "yesterday"),
        (4, None, ".@", None, "2024-01-01"),
        (5, None, "bob@x.example", "Bob", "2024-01-01"),
    ]
    valid_df, invalid_df = split(create_df(spark, USERS.line_schema, rows), USERS)
    assert collect_sorted_tuples(valid_df) == rows[3:]
    assert collect_sorted_tuples(invalid_df.drop(ERRORS_COLUMN)) == rows[:3]
    assert [
        errors
        for _, errors in collect_sorted_tuples(invalid_df, "line_no", ERRORS_COLUMN)
    ] == [
        "Invalid email format",
        "Duplicate user_id",
        "Duplicate user_id; Duplicate email; Invalid email format; Invalid signup_date timestamp",
    ]


def test_split_applies_custom_rules(spark):
    rows = [(1, "1", "Pan", None, "-1"), (2, "2", "Pot", "A", "0")]
    df = create_df(spark, PRODUCTS.line_schema, rows)
    valid_df, invalid_df = split(
        df, PRODUCTS, [Rule("No category", F.isnull("category"))]
    )
    assert collect_sorted_tuples(valid_df, "line_no") == [(2,)]
    assert collect_sorted_tuples(invalid_df, ERRORS_COLUMN) == [
        ("Invalid price (must be non-negative); No category",)
    ]


def test_quality_error_lists_all_failed_checks(spark, sample, empty, awkward):
    quality.enforce_checks(
        quality.check_stored_tables(Dataset(spark, sample).stored_tables())
    )
    with pytest.raises(
        quality.QualityError, match="products_populated.*users_populated"
    ):
        quality.enforce_checks(
            quality.check_stored_tables(Dataset(spark, empty).stored_tables())
        )
    with pytest.raises(
        quality.QualityError, match="invalid_event.*negative_amounts.*orphan_order"
    ):
        quality.enforce_checks(
            quality.check_delivery(Dataset(spark, awkward).delivery())
        )


def assert_matches_python_parsing(spark, dataset_dir):
    expected = {}
    for request in run_sql(
        dataset_dir, "SELECT DISTINCT batch_id, body FROM event_batches"
    ):
        try:
            body = json.loads(request["body"] or "", parse_constant=int)
        except ValueError:
            body = None
        if isinstance(body, list) and body:
            for index, element in enumerate(body):
                json_type = JSON_TYPE_NAMES.get(type(element), "number")
                expected[request["batch_id"], index] = (json_type, element, None)
        else:
            error = payloads.EMPTY_ARRAY if body == [] else payloads.NOT_AN_ARRAY
            expected[request["batch_id"], -1] = (None, None, error)
    rows = collect_sorted_tuples(queries.event_batch_explode(spark, dataset_dir))
    for batch_id, index, json_type, event, error in rows:
        assert (json_type, event and json.loads(event), error) == expected[
            batch_id, index
        ]
        assert (event is None) == (index == -1)
    assert len(rows) == len(expected)


def test_batch_explode_matches_python_json_parser(spark, dataset):
    assert_matches_python_parsing(spark, dataset)


def test_fuzzed_bodies_are_rejected_only_if_malformed(spark, tmp_path):
    rng = Random(5)
    seed_bodies = [
        '[{"a": [1, "x\\n"], "a": {}}, -2.5e1, null]',
        '{"e": [[1], [2]]}',
        "[[], [true]]",
    ]
    mutations = ["", "", *'[]{},:"\\ \n0.-', "'a'", "NaN", "/**/"]
    batches = []
    for batch_id in range(4000):
        body = rng.choice(seed_bodies)
        for _ in range(rng.randint(1, 2)):
            offset = rng.randint(0, len(body))
            body = (
                body[:offset]
                + rng.choice(mutations)
                + body[offset + rng.randint(0, 2) :]
            )
        batches.append((batch_id, "2024-01-01", body))
    assert_matches_python_parsing(spark, write_dataset(tmp_path, event_batches=batches))


def test_duplicate_json_key_uses_last_value(spark):
    body = """[{"user_id": "x", "event_type": "purchase", "event_timestamp": "2024-01-01",
        "user_id": 4, "extra": {"a": 1, "a": 2}}, {"user_id": null}]"""
    batches = create_df(spark, EVENT_BATCH_SCHEMA, [(1, "2024-01-01", body)])
    first, second = collect_dicts(
        payloads.validate_payloads(payloads.explode_batches(batches))
    )
    assert (first["user_id"], first["errors"]) == (4, [])
    assert second["errors"] == [
        "Missing required field: event_type",
        "Missing required field: event_timestamp",
        "user_id must be an integer",
    ]
