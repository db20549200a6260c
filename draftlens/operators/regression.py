"""Linear regression and correlation tests per group, for integer data such as ranks and days.

All statistics derive from six exact sums. These can be merged before the shuffle and across
streaming batches, do not depend on row order, and distinguish perfect from near-perfect fits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from draftlens.functions.arithmetic import overflow_safe_sum

Z_CRITICAL_95 = 1.959964

# A correlation this close to 1 or -1 has no meaningful test statistic.
PERFECT_CORRELATION_TOLERANCE = 1e-12

_PRODUCTS = ("xx", "xy", "yy")


def moment_sums(x: str, y: str) -> list[Column]:
    """Return the aggregates ``n``, ``sum_x``, ``sum_y``, ``sum_xx``, ``sum_xy`` and ``sum_yy``.

    Rows where either column is null are ignored.
    """
    terms = {
        "x": f"if({y} IS NULL, NULL, bigint({x}))",
        "y": f"if({x} IS NULL, NULL, bigint({y}))",
    }
    return [
        F.expr(f"count({x}, {y}) AS n"),
        *(F.expr(f"sum({term}) AS sum_{a}") for a, term in terms.items()),
        *(
            overflow_safe_sum(f"{terms[a]} * {terms[b]}").alias(f"sum_{a}{b}")
            for a, b in _PRODUCTS
        ),
    ]


def value_sums(y: str) -> list[Column]:
    """Return the aggregates ``n``, ``sum_y`` and ``sum_yy``, the sufficient statistics of ``y``."""
    return [
        F.expr(f"count({y}) AS n"),
        F.expr(f"sum({y}) AS sum_y"),
        overflow_safe_sum(f"bigint({y}) * {y}").alias("sum_yy"),
    ]


def paired_moment_sums(x: str) -> list[Column]:
    """Return :func:`moment_sums` for each ``x`` paired with every value in its :func:`value_sums`.

    The pairs are never materialized. Rows with null sums contribute no pairs.
    """
    x_decimal = f"CAST({x} AS decimal(10, 0))"
    terms = {
        "x": f"{x_decimal} * n",
        "y": "CAST(sum_y AS decimal(19, 0))",
        "xx": f"{x_decimal} * {x_decimal} * n",
        "xy": f"{x_decimal} * sum_y",
        "yy": "sum_yy",
    }
    sums = (F.expr(f"sum({term}) AS sum_{name}") for name, term in terms.items())
    return [F.expr("coalesce(sum(n), 0) AS n"), *sums]


def add_centered_sums(moments: DataFrame) -> DataFrame:
    """Add the centered sums of squares and products, scaled by ``n``, to :func:`moment_sums`.

    Adds ``sxx``, ``sxy``, ``syy`` and ``unexplained`` (``sxx * syy - sxy * sxy``, which is 0 for
    collinear points). All are computed exactly unless that needs more than 38 digits.
    """
    exact_sums, centered_sums = {}, {}
    for a, b in _PRODUCTS:
        exact_sums[f"_s{a}{b}"] = _exact_difference(
            "n", f"sum_{a}{b}", f"sum_{a}", f"sum_{b}"
        )
        approx_sum = f"n * double(sum_{a}{b}) - double(sum_{a}) * sum_{b}"
        centered_sums[f"s{a}{b}"] = F.expr(f"coalesce(double(_s{a}{b}), {approx_sum})")
    unexplained = F.coalesce(
        _exact_difference("_sxx", "_syy", "_sxy", "_sxy").cast("double"),
        F.expr("abs(sxx * syy - sxy * sxy)"),
    )
    result = moments.withColumns(exact_sums).withColumns(centered_sums)
    return result.withColumn("unexplained", unexplained).drop(*exact_sums)


def compute_centered_sums(
    df: DataFrame, keys: Sequence[str], x: str, y: str
) -> DataFrame:
    """Return one row per group with the :func:`moment_sums` and :func:`add_centered_sums` columns."""
    return add_centered_sums(df.groupBy(*keys).agg(*moment_sums(x, y)))


def slope(x_per_unit: int = 1) -> Column:
    """Return the OLS slope from centered sums, scaled by ``x_per_unit``; null if x is constant."""
    return F.expr(f"try_divide({x_per_unit} * sxy, sxx)")


def correlation() -> Column:
    """Return Pearson's r from centered sums; null if ``n < 3`` or either variable is constant."""
    return F.expr(
        "CASE WHEN n > 2 AND sxx > 0 AND syy > 0"
        " THEN greatest(-1D, least(1D, sxy / sqrt(sxx * syy))) END"
    )


def fit_ols_by_group(
    df: DataFrame, keys: Sequence[str], x: str, y: str, x_per_unit: int = 1
) -> DataFrame:
    """Fit an ordinary least squares regression of ``y`` on ``x`` for each group.

    Returns ``n`` and the slope's ``estimate``, ``std_error``, ``statistic`` and ``p_value``. Two
    points give only a slope. Three or more collinear points give a standard error of 0 and no test.
    """
    return fit_ols_from_sums(
        df.groupBy(*keys).agg(*moment_sums(x, y)), keys, x_per_unit
    )


def fit_ols_from_sums(
    moments: DataFrame, keys: Sequence[str], x_per_unit: int = 1
) -> DataFrame:
    """Compute the result of :func:`fit_ols_by_group` from precomputed :func:`moment_sums`."""
    std_error = f"CASE WHEN n > 2 AND sxx > 0 THEN {x_per_unit} * sqrt(unexplained / (n - 2)) / sxx END"
    fits = add_centered_sums(moments).select(
        *keys,
        "n",
        slope(x_per_unit).alias("estimate"),
        F.expr(f"{std_error} AS std_error"),
        _t_statistic().alias("statistic"),
    )
    return fits.withColumn("p_value", two_sided_p_value("statistic", "n - 2"))


def run_correlation_tests(
    df: DataFrame, keys: Sequence[str], x: str, y: str
) -> DataFrame:
    """Return ``n``, the Pearson ``estimate``, its t-test and its 95% Fisher interval per group."""
    return run_correlation_tests_from_sums(compute_centered_sums(df, keys, x, y), keys)


def run_correlation_tests_from_sums(
    centered_sums: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute the result of :func:`run_correlation_tests` from precomputed centered sums."""
    is_testable = F.expr(f"1 - abs(estimate) > {PERFECT_CORRELATION_TOLERANCE}")
    tests = centered_sums.withColumn("estimate", correlation()).select(
        *keys, "n", "estimate", F.when(is_testable, _t_statistic()).alias("statistic")
    )
    margin = f"CASE WHEN statistic IS NOT NULL AND n > 3 THEN {Z_CRITICAL_95} / sqrt(n - 3) END"
    return tests.withColumns(
        {
            "p_value": two_sided_p_value("statistic", "n - 2"),
            "conf_low": F.expr(f"tanh(atanh(estimate) - {margin})"),
            "conf_high": F.expr(f"tanh(atanh(estimate) + {margin})"),
        }
    )


def two_sided_p_value(statistic: str, degrees_of_freedom: str) -> Column:
    """Return the two-sided t-test p-value, using the incomplete beta function bundled with Spark."""
    t = f"double({statistic})"
    dof = f"double({degrees_of_freedom})"
    beta_method = "'org.apache.commons.math3.special.Beta', 'regularizedBeta'"
    p_value = f"reflect({beta_method}, {dof} / ({dof} + {t} * {t}), {dof} / 2, 0.5D)"
    return F.expr(f"CASE WHEN {t} IS NOT NULL AND {dof} > 0 THEN double({p_value}) END")


def _t_statistic() -> Column:
    return F.expr(
        "CASE WHEN n > 2 AND unexplained > 0 THEN sxy * sqrt((n - 2) / unexplained) END"
    )


def _exact_difference(a: str, b: str, c: str, d: str) -> Column:
    """Compute ``a * b - c * d`` as ``decimal(38, 0)``, returning null on overflow."""
    a, b, c, d = (f"CAST({term} AS decimal(38, 0))" for term in (a, b, c, d))
    return F.expr(f"try_subtract(try_multiply({a}, {b}), try_multiply({c}, {d}))")
