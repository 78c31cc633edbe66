"""Test column expressions on synthetic edge-case values."""

import itertools
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import col, struct

from creditroll.functions import aggregates, lists, numbers, times
from creditroll.functions.categories import category_names
from tests.catalogs import EDGE_CASE_NUMBERS, EDGE_CASE_YEARS, parse_int
from tests.helpers import settings

INFINITY = float("inf")


def evaluate(spark, expression, schema, values):
    df = spark.createDataFrame(
        [value if isinstance(value, tuple) else (value,) for value in values], schema
    )
    return [row[0] for row in df.select(expression).collect()]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_to_int_matches_exact_decimal_arithmetic(spark, ansi):
    short_strings = [
        "".join(chars)
        for size in range(6)
        for chars in itertools.product("19.e- ", repeat=size)
    ]
    edge_cases = [
        "1999.99999999999999999999",
        "2147483647.9",
        "-2147483648.9",
        "-2147483649",
        "1999\n",
        "١٩٩٩",
        "1e-400",
    ]
    texts = short_strings + edge_cases + EDGE_CASE_NUMBERS + EDGE_CASE_YEARS
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        parsed = evaluate(spark, numbers.to_int("x"), "x string", texts)
    assert dict(zip(texts, parsed)) == {text: parse_int(text) for text in texts}


def test_to_double_parses_only_decimal_numbers(spark):
    parsed = evaluate(
        spark,
        numbers.to_double("x"),
        "x string",
        [" 7.5 ", "1e2", "7d", "Inf", "NaN", None],
    )
    assert parsed == [7.5, 100.0, None, None, None, None]


def test_decades_start_at_multiples_of_ten(spark):
    labels = evaluate(
        spark, numbers.decade_label("x"), "x int", [1999, 2000, -1, -(2**31), None]
    )
    assert labels == ["1990", "2000", "-10", "-2147483650", "NA"]


def test_percent_rounds_half_to_even(spark):
    percentages = evaluate(
        spark,
        numbers.percent("a", "b", digits=2),
        "a long, b long",
        [(1, 32), (3, 32), (1, 3), (0, 0)],
    )
    assert percentages == [3.12, 9.38, 33.33, None]


def test_infinities_become_null(spark):
    result = evaluate(
        spark,
        numbers.infinite_to_null(col("x")),
        "x double",
        [INFINITY, -INFINITY, 1.5, None],
    )
    assert result == [None, None, 1.5, None]


def test_format_thousands_preserves_precision(spark):
    formatted = evaluate(
        spark, numbers.format_thousands("x"), "x long", [0, 999, 1000, 2**53 + 1]
    )
    assert formatted == ["0", "999", "1,000", "9,007,199,254,740,993"]


def test_tokens_are_preserved_verbatim(spark):
    fields = ["a, a,,a,\\N,", "\\N", "", None]
    all_tokens = ["a", " a", "", "a", "\\N", ""]
    assert evaluate(spark, lists.tokens("x"), "x string", fields) == [
        all_tokens,
        ["\\N"],
        [""],
        None,
    ]
    assert evaluate(spark, lists.title_tokens("x"), "x string", fields) == [
        all_tokens,
        None,
        [""],
        None,
    ]
    assert evaluate(spark, lists.title_count("x"), "x string", fields) == [
        4,
        None,
        1,
        None,
    ]
    assert evaluate(spark, lists.valid_tokens("x"), "x string", fields) == [
        ["a", " a"],
        [],
        [],
        None,
    ]


def test_delimiter_is_not_treated_as_regex(spark):
    assert evaluate(spark, lists.tokens("x", " || "), "x string", ["Q1 || Q2|Q3"]) == [
        ["Q1", "Q2|Q3"]
    ]


def test_aggregates_handle_nulls(spark):
    values = [
        ("mixed", "Q9", 1),
        ("mixed", "Q10", 2),
        ("mixed", "Q9", None),
        ("mixed", None, 4),
        ("null", None, None),
    ]
    grouped = spark.createDataFrame(values, "key string, id string, n int").groupBy(
        "key"
    )
    result = grouped.agg(
        aggregates.concat_distinct("id"),
        aggregates.count_distinct_with_null("id"),
        aggregates.count_distinct_if(col("n") > 1, col("id")),
        aggregates.sum_or_zero("n"),
    )
    assert sorted(result.collect()) == [
        ("mixed", "Q10 || Q9", 3, 1, 7),
        ("null", None, 1, 0, 0),
    ]


def test_title_maps_to_zero_one_or_two_categories(spark):
    titles = [
        ("tvMovie", 0),
        ("video", 1),
        ("podcast", 1),
        ("MOVIE", 2016),
        (None, None),
    ]
    categories = evaluate(spark, category_names(), "iType string, isAdult int", titles)
    assert categories == [["TV"], ["Videos", "isAdult"], ["isAdult"], [], []]


def test_time_arithmetic_ignores_session_time_zone(spark):
    before_dst_start = datetime(2025, 3, 9, 1, tzinfo=timezone.utc)
    end_of_1969 = datetime(1969, 12, 31, 23, 59, 59, tzinfo=timezone.utc)
    intervals = [
        (start, start + timedelta(hours=24))
        for start in (before_dst_start, end_of_1969)
    ]
    date_and_elapsed = struct(times.utc_date("a"), times.elapsed("a", "b"))
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        result = evaluate(
            spark, date_and_elapsed, "a timestamp, b timestamp", intervals
        )
    assert result == [
        (date(2025, 3, 9), timedelta(hours=24)),
        (date(1969, 12, 31), timedelta(hours=24)),
    ]
