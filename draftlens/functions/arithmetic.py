"""Exact sums and rounding.

Ranks are assigned after rounding, so floating-point error in a sum could change a player's rank.
ADPs and points are therefore summed as integer hundredths and divided once at the end.
Arguments are column names or SQL expressions.
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_hundredths(value: str) -> Column:
    """Convert a number with at most two decimal places to integer hundredths."""
    return F.expr(f"bigint(rint(double({value}) * 100))")


def sum_or_null(value: str, where: str = "true") -> Column:
    """Sum ``value`` over rows matching ``where``, returning null if any matching value is null."""
    return F.expr(
        f"if(bool_or(({where}) AND ({value}) IS NULL), NULL, {_conditional_sum_sql(value, where)})"
    )


def sum_nulls_as_zero(value: str, where: str = "true") -> Column:
    """Sum ``value`` over rows matching ``where``, treating nulls as 0."""
    return F.expr(f"coalesce({_conditional_sum_sql(value, where)}, 0)")


def overflow_safe_sum(value: str) -> Column:
    """Return the exact sum of 64-bit integers as ``decimal(38, 0)``.

    Each value is split into three 21-bit chunks that are summed separately. This cannot overflow
    below four trillion rows and is many times faster than summing decimals row by row.
    """
    base = 1 << 21
    chunks = (
        f"({value}) >> 42",
        f"(({value}) >> 21) & {base - 1}",
        f"({value}) & {base - 1}",
    )
    high, middle, low = (f"CAST(sum({chunk}) AS decimal(19, 0))" for chunk in chunks)
    return F.expr(
        f"CAST(({high} * {base} + {middle}) * {base} + {low} AS decimal(38, 0))"
    )


def round_ratio(
    numerator: str, denominator: str, ties: Literal["even", "up"] = "even"
) -> Column:
    """Round a ratio of integers to the nearest integer, or return null if the denominator is 0.

    Uses half-even rounding by default, or half-up (away from zero) with ``ties="up"``.
    """
    abs_num = f"abs({numerator})"
    abs_denom = f"abs({denominator})"
    quotient = f"({abs_num} div {abs_denom})"
    tie_breaker = {"even": f"{quotient} % 2", "up": "1"}[ties]
    magnitude = (
        f"{quotient} + int(2 * ({abs_num} % {abs_denom}) + {tie_breaker} > {abs_denom})"
    )
    sign = f"if((({numerator}) < 0) = (({denominator}) < 0), 1, -1)"
    return F.expr(f"CASE WHEN ({denominator}) != 0 THEN {sign} * ({magnitude}) END")


def mean_to_one_decimal(total_hundredths: str, count: str = "1") -> Column:
    """Return ``total_hundredths / (100 * count)``, rounded half-even to one decimal place."""
    return round_ratio(total_hundredths, f"10 * ({count})") / 10


def _conditional_sum_sql(value: str, where: str) -> str:
    return f"sum(CASE WHEN {where} THEN {value} END)"
