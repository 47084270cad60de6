"""Tests for column expressions against hand-computed values. The malformed strings are synthetic."""

import math
from datetime import date

import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from dayshare.functions import gamma, metric, numeric, text
from dayshare.sources.tables import create_small_dataframe
from tests.building import BAD_DATES

EULER_GAMMA = 0.5772156649015329


def evaluate(
    spark, expression: Column, values: list, data_type: str = "double"
) -> list:
    df = create_small_dataframe(
        spark, [{"x": value} for value in values], f"x {data_type}"
    )
    return [row[0] for row in df.select(expression).collect()]


def test_log_scale_is_null_at_or_below_minus_one(spark):
    actual = evaluate(
        spark, numeric.to_log_scale(F.col("x")), [math.e - 1, 0.0, -1.0, -2.0, None]
    )
    assert actual == [pytest.approx(1), 0, None, None, None]


def test_safe_share_is_zero_for_zero_or_null_denominator(spark):
    assert evaluate(
        spark, numeric.safe_share(F.lit(1.0), F.col("x")), [4.0, -2.0, 0.0, None]
    ) == [0.25, -0.5, 0, 0]


def test_array_quantiles_are_interpolated(spark):
    arrays = [[0.0, 0.0, 1.0, 2.0, 5.0], [3.0], [], None]
    actual = evaluate(
        spark, numeric.sorted_quantile(F.col("x"), 0.4), arrays, "array<double>"
    )
    assert actual == [pytest.approx(0.6), 3, None, None]


def test_bin_position_tolerates_floating_point_error_at_bin_edges(spark):
    position = numeric.bin_position(F.col("x"), F.lit(0.0), F.lit(0.1), 1e-12)
    assert evaluate(spark, position, [0.3, 0.1 + 0.2, 0.25]) == [3, 3, 2.5]


def test_number_lists_are_parsed_strictly(spark):
    expected = {
        "[1.5, -2e-3]": [1.5, -0.002],
        "( +.5,2. )": [0.5, 2.0],
        "[nan, inf, 1e999, 1d, 0x1p3, 1 2,]": [None] * 7,
        "[1, 2)": None,
        "[1, 2": None,
        "[": None,
        "": None,
        None: None,
    }
    assert evaluate(
        spark, text.parse_number_list(F.col("x")), list(expected), "string"
    ) == list(expected.values())


def test_number_lists_round_trip(spark):
    values = [0.1 + 0.2, -1e-300, 1.7976931348623157e308, 5e-324]
    formatted = text.format_number_list(F.lit(1.0), F.col("x"))
    assert evaluate(spark, text.parse_number_list(formatted)[1], values) == values


def test_parse_iso_day_accepts_only_valid_iso_dates(spark):
    actual = evaluate(
        spark,
        text.parse_iso_day(F.col("x")),
        ["2020-02-29", "2021-02-29", *BAD_DATES],
        "string",
    )
    assert actual == [date(2020, 2, 29)] + [None] * (1 + len(BAD_DATES))


def test_log_minus_digamma_matches_known_values(spark):
    digamma = {
        0.5: -EULER_GAMMA - 2 * math.log(2),
        1.0: -EULER_GAMMA,
        50.0: math.fsum(1 / n for n in range(1, 50)) - EULER_GAMMA,
    }
    expected = [math.log(shape) - value for shape, value in digamma.items()]
    assert evaluate(
        spark, gamma.log_minus_digamma(F.col("x")), list(digamma)
    ) == pytest.approx(expected, rel=1e-12)


def test_monthly_sums_must_equal_one_within_tolerance(spark):
    actual = evaluate(
        spark, metric.sums_to_one(F.col("x")), [1.0001, 0.9999, 1.00011, 0.0, None]
    )
    assert actual == [True, True, False, False, False]
