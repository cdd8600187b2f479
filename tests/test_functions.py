"""Tests for column functions against known values and pure Python reference calculations."""

import math
from datetime import date, timedelta
from fractions import Fraction

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from demandtide.functions import dates, seasons, text
from demandtide.functions.draws import RandomSampler
from demandtide.functions.numeric import rounded_quotient
from demandtide.runtime import create_small_df
from tests.support import frame


def evaluate(spark, column_fn, values, data_type):
    df = create_small_df(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


@pytest.mark.parametrize("numbering", dates.WEEKDAY_NUMBERINGS)
def test_weekday_numberings(spark, numbering):
    week = [date(2024, 1, day) for day in range(1, 8)]
    weekday_numbers = evaluate(
        spark, lambda date_col: dates.weekday(date_col, numbering), week, "date"
    )
    assert tuple(weekday_numbers) == dates.WEEKDAY_NUMBERINGS[numbering]


def test_seasonal_scales(spark):
    month_scales = [1.0, 1.06, 1.12, 1.18, 1.24, 1.3, 1.3, 1.24, 1.18, 1.12, 1.06, 1.0]
    assert evaluate(spark, seasons.month_scale, range(1, 13), "int") == pytest.approx(
        month_scales
    )
    weekday_scales = [1.3, 1.065451, 1.007522, 1.169835, 1.430165, 1.592478, 1.534549]
    assert evaluate(spark, seasons.weekday_scale, range(7), "int") == pytest.approx(
        weekday_scales
    )


def test_date_format_round_trips_from_1950_to_2049(spark):
    days = [date(1950, 1, 1) + timedelta(offset) for offset in range(36525)]
    formatted = evaluate(spark, text.format_day, days, "date")
    assert (
        formatted == [f"{day:%d-%b-%y}".upper() for day in days]
        and formatted[-1] == "31-DEC-49"
    )
    assert evaluate(spark, text.parse_day, formatted, "string") == days


def test_numbers_are_formatted_without_exponent_or_trailing_zeros(spark):
    expected = {
        700.0: "700",
        41.5: "41.5",
        0.25: "0.25",
        -0.1: "-0.1",
        0.0: "0",
        1e12: "1000000000000",
        None: None,
    }
    assert evaluate(spark, text.format_hundredths, expected, "double") == list(
        expected.values()
    )


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.integers(-(2**63), 2**63 - 1), st.integers(1, 10**9)),
        min_size=1,
        max_size=30,
    )
)
@example([(201, 200), (-201, 200), (-1, 1000), (1, 8), (-1, 8), (2**63 - 1, 1)])
def test_rounded_quotient_is_exact_and_rounds_half_away_from_zero(spark, pairs):
    result_df = create_small_df(spark, pairs, "total long, n long").select(
        rounded_quotient("total", "n")
    )
    hundredths = [
        math.floor(Fraction(abs(total) * 100, n) + Fraction(1, 2)) for total, n in pairs
    ]
    expected = [
        (-magnitude if total < 0 else magnitude) / 100
        for magnitude, (total, _) in zip(hundredths, pairs)
    ]
    assert [repr(row[0]) for row in result_df.collect()] == list(map(repr, expected))


def test_random_samples_follow_expected_distributions_and_are_uncorrelated(spark):
    sampler = RandomSampler(1, "id")
    samples = frame(
        spark.range(100_000).select(
            sampler.uniform("a").alias("uniform"),
            RandomSampler(2, "id").uniform("a").alias("other_seed"),
            sampler.normal("b").alias("normal"),
            sampler.integer("c", -2, 3).alias("integer"),
        )
    )
    assert (samples.uniform.mean(), samples.uniform.var()) == pytest.approx(
        (1 / 2, 1 / 12), abs=0.005
    )
    assert (
        samples.normal.mean(),
        samples.normal.std(),
        samples.normal.kurt(),
    ) == pytest.approx((0, 1, 0), abs=0.05)
    frequencies = samples.integer.value_counts(normalize=True).to_dict()
    assert frequencies == pytest.approx(dict.fromkeys(range(-2, 4), 1 / 6), abs=0.005)
    assert (samples.corr().abs() > 0.015).sum().sum() == len(samples.columns)
