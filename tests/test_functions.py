"""Tests for scalar functions against expected values and Python reference implementations."""

import math
import re
from fractions import Fraction
from itertools import product

import numpy as np
import pandas as pd
import pytest

from stintworks.functions import feed_values, ratios, stored_text


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def evaluate(request, spark, configure):
    configure({"spark.sql.ansi.enabled": request.param})

    def run(build_expr, values, data_type="string") -> list:
        df = spark.createDataFrame(
            list(enumerate(values)), f"position int, value {data_type}"
        )
        return [
            row[1]
            for row in sorted(df.selectExpr("position", build_expr("value")).collect())
        ]

    return run


def test_parse_integer_rounds_half_away_from_zero_and_returns_null_on_overflow(
    evaluate,
):
    cases = {
        **{
            "15": 15,
            "15.0": 15,
            "15.5": 16,
            "16.5": 17,
            "-0.5": -1,
            "1e2": 100,
            " 7 ": 7,
            "+5": 5,
        },
        **{"2147483647": 2**31 - 1, "-2147483648": -(2**31), "1e-999999999": 0},
        **{"0.49999999999999994": 0, "16.499999999999996": 16, "-2.5": -3, "-2.4": -2},
        **dict.fromkeys(
            ["R", "", "nan", "2147483648", "1e999", "7\n", "\t7", "1d", None]
        ),
    }
    assert evaluate(stored_text.parse_integer, cases) == list(cases.values())


def test_number_parsing_matches_grammar_for_all_short_strings(evaluate):
    grammar = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *")
    texts = [
        "".join(chars)
        for size in range(5)
        for chars in product("01.e+- \tdx", repeat=size)
    ]
    texts += [
        "0x1p3",
        "0x1p",
        "NaN",
        "+NaN",
        "-Infinity",
        "inf",
        "3.4e38",
        "3.5e38",
        "9" * 40,
    ]

    def reference_parse(text: str) -> float | None:
        if grammar.fullmatch(text) and abs(float(text)) <= float(
            np.finfo(np.float32).max
        ):
            return float(np.float32(text))
        return None

    assert evaluate(stored_text.number, texts) == [
        reference_parse(text) for text in texts
    ]


def test_parse_boolean_matches_whole_tokens_case_insensitively(evaluate):
    cases = {
        **dict.fromkeys(["1", "t", "True", "Y", "yes"], True),
        **dict.fromkeys(["0", "F", "false", "n", "NO"], False),
        **dict.fromkeys(["1.0", "2", "on", "", " 1", None]),
    }
    assert evaluate(stored_text.parse_boolean, cases) == list(cases.values())


def test_parse_clock_seconds_truncates_to_microseconds(evaluate):
    cases = {
        "0 days 00:01:36.221000": 96.221,
        "0 days 00:01:36": 96,
        "1 days 00:00:01.5": 86401.5,
        "0 days 00:00:28.123456789": 28.123456,
        "0 day 25:0:000": 90000,
        **dict.fromkeys(
            ["-1 days +23:59:59.5", "P0DT0H1M36.221S", "NaT", "", "00:01:36", None]
        ),
    }
    assert evaluate(stored_text.parse_clock_seconds, cases) == list(cases.values())


def test_parse_iso_seconds_accepts_only_non_negative_durations(evaluate):
    cases = {
        "P0DT0H1M36.25S": 96.25,
        "P1DT2H0M0S": 93600,
        "P-1DT23H59M59.5S": None,
        "PT5S": None,
    }
    assert evaluate(stored_text.parse_iso_seconds, cases) == list(cases.values())


def test_duration_formatting_matches_pandas(evaluate):
    edge_cases = [
        0,
        1,
        10,
        100,
        1000,
        10_000,
        96_221,
        86_399_999,
        86_400_000,
        123_456_789_000,
    ]
    millis = [*edge_cases, *(-value for value in edge_cases)]
    durations = [pd.Timedelta(milliseconds=value) for value in millis]
    clock_strings = evaluate(
        feed_values.format_clock_duration, [*millis, None], "bigint"
    )
    assert clock_strings == [*map(str, durations), None]
    assert evaluate(feed_values.format_iso_duration, millis, "bigint") == [
        d.isoformat() for d in durations
    ]


def test_truncate_to_int_drops_fraction_and_returns_null_on_overflow(evaluate):
    values = [
        15.9,
        -1.9,
        2147483647.9,
        -2147483648.9,
        2147483648.0,
        math.nan,
        -math.inf,
        None,
    ]
    expected = [15, -1, 2**31 - 1, -(2**31), None, None, None, None]
    assert evaluate(feed_values.truncate_to_int, values, "double") == expected


def test_parse_car_number_requires_one_to_nine_ascii_digits(evaluate):
    cases = {
        "07": 7,
        "9" * 9: 10**9 - 1,
        **dict.fromkeys(["", "TBC", " 7", "7\n", "٧", "1" * 10]),
    }
    assert evaluate(feed_values.parse_car_number, cases) == list(cases.values())


@pytest.mark.parametrize("denominator", [7, 2000, 4000, 2001])
def test_ratios_round_half_to_even(evaluate, denominator):
    def build_ratio_expr(value: str) -> str:
        return ratios.rounded_ratio(
            ratios.to_decimal(value), ratios.to_decimal(str(denominator))
        )

    expected = [float(round(Fraction(count, denominator), 3)) for count in range(60)]
    assert evaluate(build_ratio_expr, range(60), "bigint") == expected


def test_ratios_are_exact_when_products_exceed_64_bits(evaluate):
    total = 10**13

    def build_squared_ratio_expr(value: str) -> str:
        numerator = ratios.to_decimal(value)
        denominator = ratios.to_decimal(str(total))
        return ratios.rounded_ratio(
            f"{numerator} * {numerator}", f"{denominator} * {denominator}"
        )

    assert evaluate(
        build_squared_ratio_expr, [total // 20, total // 20 + 1], "bigint"
    ) == [0.002, 0.003]
    meets_threshold = evaluate(
        lambda value: ratios.ratio_at_least(value, str(total), 0.07),
        [7 * 10**11 - 1, 7 * 10**11],
        "bigint",
    )
    assert meets_threshold == [False, True]
