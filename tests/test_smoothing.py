"""Tests for per-group models and smoothed curves against reference implementations."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pytest import approx

from draftlens.operators.grouped import group_apply
from draftlens.operators.smoothing import fit_loess_by_group, fit_spline_by_group
from draftlens.queries import accuracy, trends
from tests.support import run_sql_definition, table, collect_sorted_tuples


def local_weights(x, x0):
    """Return each point's weight in the local quadratic fit at `x0`, or NaNs if underdetermined."""
    distance = np.abs(x - x0)
    bandwidth = np.sort(distance)[int(0.75 * len(x)) - 1]
    scaled = np.where(distance < bandwidth, (x - x0) / (bandwidth or 1), 1)
    tricube = (1 - np.abs(scaled) ** 3) ** 3
    if len(set(x[tricube > 1e-6])) < 3:
        return np.full(len(x), np.nan)
    sqrt_weights = np.sqrt(tricube)
    return (
        np.linalg.pinv(np.vander(scaled, 3) * sqrt_weights[:, None])[-1] * sqrt_weights
    )


def assert_matches_loess(
    curves: pd.DataFrame, points: pd.DataFrame, keys, x_col, y_col
):
    """Assert that groups with 2+ distinct x match the reference LOESS and others have no curve."""
    curves_by_key = dict(
        iter(curves.fillna({keys[-1]: ""}).sort_values("grid_index").groupby(keys))
    )
    for key, group in (
        points.fillna({keys[-1]: ""}).dropna(subset=[y_col]).groupby(keys)
    ):
        if group[x_col].nunique() > 1:
            curve, grid = curves_by_key.pop(key), np.linspace(
                group[x_col].min(), group[x_col].max(), 80
            )
            expected_fit = [
                local_weights(group[x_col].to_numpy(), x0) @ group[y_col].to_numpy()
                for x0 in grid
            ]
            assert list(curve.grid_index) == list(range(80))
            assert list(curve.x) == approx(grid, abs=1e-9)
            assert list(curve.fit) == approx(expected_fit, abs=1e-6, nan_ok=True)
    assert not curves_by_key


def make_points_df(spark, x, y, group="a"):
    rows = [{"x": float(xi), "y": float(yi)} for xi, yi in zip(x, y)]
    return table(spark, "g string, x double, y double", rows, g=group)


def test_groups_stay_complete_and_sorted_across_arrow_batches(spark, setting):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    df = spark.range(200).selectExpr("nullif(int(sqrt(id)), 9) AS g", "-id AS v")

    def get_first_and_last(group):
        return pd.DataFrame({"end": group["v"][[0, -1]] if len(group["v"]) > 1 else []})

    result = collect_sorted_tuples(
        group_apply(df, ["g"], get_first_and_last, "end long")
    )
    expected = {(g, -v) for g in range(1, 15) for v in (g * g, min(g * g + 2 * g, 199))}
    assert len(result) == len(expected)
    assert set(result) == {(None if g == 9 else g, v) for g, v in expected}


def test_loess_reproduces_a_quadratic(spark):
    x = np.arange(1, 21)
    curve = fit_loess_by_group(
        make_points_df(spark, x, x**2), ["g"], "x", "y", band=True
    ).toPandas()
    assert len(curve) == 80
    for column in ("fit", "lower", "upper"):
        assert list(curve[column]) == approx(list(curve.x**2))


def test_loess_returns_no_curve_or_null_fit_for_too_few_points(spark):
    df = make_points_df(spark, [1, 1], [2, 3], "one x").union(
        make_points_df(spark, [1, 2, 3], [1, 5, 2], "three")
    )
    curves = fit_loess_by_group(df, ["g"], "x", "y", band=True)
    assert (
        collect_sorted_tuples(curves, "g", "fit", "lower", "upper")
        == [("three", None, None, None)] * 80
    )


def test_loess_confidence_band_matches_full_hat_matrix(spark):
    rng = np.random.default_rng(4)
    x = rng.integers(0, 40, 126).astype(float)
    y = np.sin(x / 9) + rng.normal(0, 0.2, len(x))
    curve = fit_loess_by_group(
        make_points_df(spark, x, y), ["g"], "x", "y", band=True
    ).toPandas()

    residual_matrix = np.eye(len(x)) - np.array([local_weights(x, x0) for x0 in x])
    residual_std = np.sqrt(
        ((residual_matrix @ y) ** 2).sum() / (residual_matrix**2).sum()
    )
    std_errors = residual_std * np.array(
        [np.linalg.norm(local_weights(x, x0)) for x0 in curve.x]
    )
    t_critical_120_dof = 1.9799
    assert list(curve.upper - curve.fit) == approx(
        t_critical_120_dof * std_errors, rel=1e-3
    )
    assert list(curve.fit - curve.lower) == approx(
        t_critical_120_dof * std_errors, rel=1e-3
    )


@pytest.mark.parametrize("truth", [lambda x: np.sin(x / 15), lambda x: 0.3 + x / 500])
def test_spline_confidence_bands_have_95_percent_coverage(spark, truth):
    rng = np.random.default_rng(6)
    x = rng.integers(0, 120, 300_000)
    samples = {
        "g": np.arange(len(x)) % 100,
        "x": x,
        "y": truth(x) + rng.normal(0, 0.3, len(x)),
    }
    curves = fit_spline_by_group(
        spark.createDataFrame(pa.table(samples)), ["g"], "x", "y"
    ).toPandas()
    assert truth(curves.x).between(curves.lower, curves.upper).mean() == approx(
        0.95, abs=0.03
    )
    assert ((curves.fit - truth(curves.x)) ** 2).mean() ** 0.5 < 0.02
    assert (curves.upper - curves.lower).max() < 0.15


@pytest.mark.parametrize("x", [[0, 4], [0, 0, 4], [0, 1, 4], range(30)])
def test_spline_reproduces_a_line_through_few_points(spark, x):
    curve = fit_spline_by_group(
        make_points_df(spark, x, [2 * xi + 1 for xi in x]), ["g"], "x", "y"
    ).toPandas()
    assert list(curve.fit) == approx(list(2 * curve.x + 1))


def test_top_mover_curves_match_reference_loess(spark, data_dir):
    curves = trends.top_mover_curves(spark, data_dir).toPandas()
    movers = run_sql_definition("top_movers", data_dir).to_pandas()
    assert curves.fit.notna().any()
    assert_matches_loess(curves, movers, ["market_id", "player"], "year", "rk")


@pytest.fixture
def charted(data_dir):
    points = run_sql_definition("rank_accuracy", data_dir).to_pandas()
    points["day"] = points.scrape_date.to_numpy("datetime64[D]").astype(float)
    return points[points.estimate.round(9).between(0, 1)]


def test_accuracy_curves_match_reference_loess_per_market(spark, data_dir, charted):
    curves = accuracy.accuracy_curve(spark, data_dir).toPandas()
    keys = ["market_id", "position"]
    assert_matches_loess(curves, charted, keys, "day", "estimate")
    with_counts = curves.join(charted.groupby(keys).size().rename("n"), on=keys)
    assert list(with_counts.lower.notna()) == list(
        with_counts.fit.notna() & (with_counts.n >= 10)
    )


def test_pooled_spline_has_zero_mean_residuals_across_markets(spark, data_dir, charted):
    curves = (
        accuracy.pooled_accuracy_spline(spark, data_dir)
        .orderBy("grid_index")
        .toPandas()
    )
    assert ((curves.lower < curves.fit) & (curves.fit < curves.upper)).all()
    for position, points in charted.groupby("position"):
        curve = curves[curves.position == position]
        residuals = points.estimate - np.interp(points.day, curve.x, curve.fit)
        assert residuals.mean() == approx(0, abs=1e-3)
        assert residuals.std() <= points.estimate.std()
