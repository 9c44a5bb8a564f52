"""Tests for parsing strings into typed values, checked against Python's exact decimals and dates."""

from __future__ import annotations

from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import collect_dicts, create_df, collect_sorted_tuples
from tillhouse.functions import cells
from tillhouse.functions.clock import hour_of
from tillhouse.functions.measures import percentage

NUMERIC_STRINGS = st.from_regex(
    r" ?[+-]?([0-9]{1,21}\.?[059]{0,25}|\.[0-9]{1,5})([eE][+-]?[0-9]{1,2})? ?",
    fullmatch=True,
)


def read(spark, parser, texts):
    df = create_df(spark, "cell string", [(text,) for text in texts])
    return [
        row["value"] for row in collect_dicts(df.select(parser("cell").alias("value")))
    ]


def round_within_range(text, quantum, min_value, max_value):
    with localcontext() as ctx:
        ctx.prec = 200
        value = Decimal(text).quantize(Decimal(quantum), ROUND_HALF_UP)
    return value if min_value <= value <= max_value else None


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(texts=st.lists(NUMERIC_STRINGS, min_size=40, max_size=40))
def test_numeric_parsing_matches_exact_arithmetic(spark, texts):
    exact_values = [Fraction(Decimal(text)) for text in texts]
    max_amount = Decimal("99999999.99")
    assert read(spark, cells.parse_id, texts) == [
        value if value.denominator == 1 and -(2**63) <= value < 2**63 else None
        for value in exact_values
    ]
    assert read(spark, cells.parse_money, texts) == [
        round_within_range(t, "0.01", -max_amount, max_amount) for t in texts
    ]
    assert read(spark, cells.parse_quantity, texts) == [
        round_within_range(text, "1", -(2**31), 2**31 - 1) for text in texts
    ]
    assert read(spark, cells.is_negative, texts) == [
        value < 0 for value in exact_values
    ]
    assert read(spark, cells.is_non_negative, texts) == [
        value >= 0 for value in exact_values
    ]
    assert read(spark, cells.is_positive, texts) == [
        value > 0 for value in exact_values
    ]


def test_parse_id_handles_boundary_values(spark):
    expected = {
        "007": 7,
        "0.7e1": 7,
        "7." + "0" * 50: 7,
        "0" * 50 + "7": 7,
        "0e99": 0,
        "-9223372036854775808": -(2**63),
        "9223372036854775807.0": 2**63 - 1,
        "9223372036854775808": None,
        "7." + "0" * 50 + "1": None,
        "0." + "9" * 30: None,
        "1e-30": None,
        "inf": None,
    }
    assert read(spark, cells.parse_id, expected) == list(expected.values())


def test_extreme_exponents_parse_without_hanging(spark):
    texts = ["1e-999999999", "-1e-999999999", "1e999999999", "1e99999999999999999999"]
    assert read(spark, cells.parse_money, texts) == [0, 0, None, None]
    assert read(spark, cells.parse_id, texts) == [None] * 4
    assert read(spark, cells.is_positive, texts) == [True, False, True, True]


def test_non_numeric_strings_are_rejected(spark):
    texts = [
        None,
        "",
        " ",
        "NaN",
        "$5",
        "1,50",
        "1d",
        "1f",
        "0x1",
        "\t1",
        "1\n",
        "٣",
        ".",
        "1e",
    ]
    for parser in (cells.parse_id, cells.parse_money, cells.parse_quantity):
        assert read(spark, parser, texts) == [None] * len(texts)
    for predicate in (cells.is_negative, cells.is_non_negative, cells.is_positive):
        assert read(spark, predicate, texts) == [False] * len(texts)


def test_parse_timestamp_preserves_wall_clock_time(spark):
    expected = {
        "2030-03-05": datetime(2030, 3, 5),
        "2030-03-05T01": datetime(2030, 3, 5, 1),
        "2030-03-05T01:02Z": datetime(2030, 3, 5, 1, 2),
        "2030-03-05_01:02:03.500": datetime(2030, 3, 5, 1, 2, 3, 500_000),
        "2030-03-05 01:02:03.000007+05:30": datetime(2030, 3, 5, 1, 2, 3, 7),
        "2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30),
        "0001-01-01": datetime.min,
    }
    assert read(spark, cells.parse_timestamp, expected) == list(expected.values())


def test_invalid_timestamps_parse_to_null(spark):
    texts = [
        *(
            None,
            "",
            "2030",
            "2030-3-5",
            "20300305",
            "2030-02-30",
            "0000-01-01",
            " 2030-03-05",
        ),
        *(
            "2030-03-05T24:00:00",
            "2030-03-05T01:02:60",
            "2030-03-05T01:02:03.5",
            "2030-03-05Z",
        ),
        *("2030-03-05T01:02:03 ", "2030-03-05T01:02:03\n", "2030-03-05T01:02+24:00"),
        *("0000-01-01T01:02:03", "2030-03-05T01:02:3Z", "2030-03-05T1:2:3.45"),
    ]
    assert read(spark, cells.parse_timestamp, texts) == [None] * len(texts)


def test_hour_truncation_preserves_hour_in_dst_gap(spark):
    timestamps_df = create_df(spark, "time timestamp_ntz", [("2024-03-10T02:30:00",)])
    assert collect_sorted_tuples(timestamps_df.select(hour_of("time"))) == [
        (datetime(2024, 3, 10, 2),)
    ]


def test_percentage_avoids_double_rounding(spark):
    just_below_half = (5 * 10**13 - 1, 10**18)
    operands_df = create_df(
        spark, "a bigint, b bigint", [(23, 4000), (-23, 4000), just_below_half, (1, 0)]
    )
    rows = collect_dicts(
        operands_df.select(F.concat(percentage("a", "b")).alias("share"))
    )
    assert [row["share"] for row in rows] == ["0.58", "-0.58", "0.00", None]
