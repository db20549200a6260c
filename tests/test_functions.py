"""Tests for exact arithmetic, date, name normalization and scoring functions."""

import math
from datetime import date, datetime, timezone
from fractions import Fraction

import pytest

from draftlens.functions import arithmetic, dates, names, scoring
from tests.support import table, collect_sorted_tuples


def test_ratios_are_rounded_exactly(spark):
    pairs = [(n, d) for n in [*range(-30, 31), 2**61 + 1] for d in range(-6, 7)]
    df = table(spark, "n long, d long", [{"n": n, "d": d} for n, d in pairs])
    rounded = [arithmetic.round_ratio("n", "d", mode) for mode in ("even", "up")]
    for n, d, half_even, half_up in df.select("n", "d", *rounded).collect():
        if d == 0:
            assert (half_even, half_up) == (None, None)
        else:
            ratio = Fraction(n, d)
            assert half_even == round(ratio)
            assert half_up == math.floor(abs(ratio) + Fraction(1, 2)) * (
                1 if ratio > 0 else -1
            )


def test_sums_propagate_nulls_or_treat_them_as_zero(spark):
    rows = [{"k": 1, "v": 2}, {"k": 1, "v": 3}, {"k": 2, "v": 2}, {"k": 2}, {"k": 3}]
    groups = table(spark, "k int, v int", rows).groupBy("k")
    sums = groups.agg(arithmetic.sum_or_null("v"), arithmetic.sum_nulls_as_zero("v"))
    assert collect_sorted_tuples(sums) == [(1, 5, 5), (2, None, 2), (3, None, 0)]


def test_overflow_safe_sum_is_exact_beyond_64_bits(spark):
    values = [2**63 - 1] * 5 + [-(2**63), -7, 123_456_789_012_345, None]
    df = table(spark, "v long", [{"v": value} for value in values])
    assert df.agg(arithmetic.overflow_safe_sum("v")).first()[0] == sum(
        filter(None, values)
    )


def test_date_spine_is_end_exclusive_and_empty_for_reversed_ranges(spark):
    end_dates = [date(2020, 3, 1), date(2020, 2, 28), date(2020, 2, 1), None]
    df = table(
        spark, "a date, b date", [{"b": end} for end in end_dates], a=date(2020, 2, 28)
    )
    days = df.select(dates.date_spine("a", "b").alias("day"))
    assert collect_sorted_tuples(
        days.select(dates.snapshot_file_name("day"), dates.form_date("day"))
    ) == [
        ("ADP_2020-02-28.csv", "02/28/2020"),
        ("ADP_2020-02-29.csv", "02/29/2020"),
    ]


def test_leap_year_end_and_next_year_start_map_to_same_value(spark):
    df = table(spark, "d date", [{"d": date(2020, 12, 31)}, {"d": date(2021, 1, 1)}])
    first, second = collect_sorted_tuples(
        df.select(dates.trend_day("d"), dates.decimal_year("d"))
    )
    assert first == second == (2021 * 365 + 1, pytest.approx(2021 + 1 / 365))


def test_date_and_hour_are_computed_in_utc(spark):
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=timezone.utc)
    df = table(spark, "t timestamp", [{"t": before_epoch}])
    assert collect_sorted_tuples(
        df.select(dates.utc_date("t"), dates.utc_hour("t"))
    ) == [(before_epoch.date(), -3600)]


def test_normalize_name_lowercases_only_ascii_letters(spark):
    df = table(spark, "name string", [{"name": "É.J. O'Lark "}])
    assert df.select(names.normalize_name("name")).first()[0] == "Éjo'lark"


def test_rejects_scoring_rates_with_more_than_two_decimals(spark):
    with pytest.raises(ValueError, match="hundredth"):
        scoring.fantasy_points({"pass_yards": 0.025})
