"""Per-group LOESS and spline smoothing, evaluated on a grid for plotting.

Spark first aggregates each group to one row per distinct x. With dates on the x axis, a task
therefore sees at most one row per calendar day, regardless of the group's size.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftlens.operators.grouped import group_apply
from draftlens.operators.regression import Z_CRITICAL_95

# Grid points per curve, and the fraction of a group's points used in each local fit.
GRID_POINTS = 80
SPAN = 0.75
# A local quadratic fit needs three distinct x values with weights above this threshold.
MIN_WEIGHT = 1e-6
# Smaller groups have too few degrees of freedom for a confidence band.
MIN_BAND_POINTS = 10
SPLINE_KNOTS = 10

_CURVE_FIELDS = {"grid_index": "int", "x": "double", "fit": "double"}
_BAND_FIELDS = {"lower": "double", "upper": "double"}


@dataclass(frozen=True)
class _AggregatedPoints:
    """A group's sorted distinct x values, with the count and mean of y at each.

    ``scatter`` is the sum of squared deviations of y from those means.
    """

    x: np.ndarray
    counts: np.ndarray
    means: np.ndarray
    scatter: float

    def squared_error(self, fitted: np.ndarray) -> float:
        return self.scatter + self.counts @ (self.means - fitted) ** 2


def fit_loess_by_group(
    df: DataFrame,
    keys: Sequence[str],
    x_col: str,
    y_col: str,
    *,
    band: bool = False,
    span: float = SPAN,
    grid_points: int = GRID_POINTS,
) -> DataFrame:
    """Fit a quadratic LOESS curve per group, with tricube weights (Cleveland and Devlin, 1988).

    Each group with at least two distinct x values yields ``grid_points`` rows of ``grid_index``,
    ``x`` and ``fit``, which is null where the local fit is underdetermined. ``band`` adds the
    pointwise 95% confidence bounds ``lower`` and ``upper``.
    """

    def smoother(points: _AggregatedPoints, grid: np.ndarray):
        kernel = _loess_kernel(points, grid, span)
        margin = _loess_margin(points, kernel, span) if band else np.nan
        return kernel @ points.means, margin

    return _smooth_groups(df, keys, x_col, y_col, smoother, grid_points, band)


def fit_spline_by_group(
    df: DataFrame,
    keys: Sequence[str],
    x_col: str,
    y_col: str,
    *,
    knots: int = SPLINE_KNOTS,
    grid_points: int = GRID_POINTS,
) -> DataFrame:
    """Fit a penalized cubic regression spline per group, with a 95% Bayesian credible band.

    The smoothing parameter is selected by restricted maximum likelihood (Wood, Generalized
    Additive Models, 2017). The output schema matches :func:`fit_loess_by_group` with ``band=True``.
    """

    def smoother(points: _AggregatedPoints, grid: np.ndarray):
        return _fit_penalized_spline(points, grid, knots)

    return _smooth_groups(df, keys, x_col, y_col, smoother, grid_points, band=True)


def _smooth_groups(
    df: DataFrame,
    keys: Sequence[str],
    x_col: str,
    y_col: str,
    smoother: Callable[[_AggregatedPoints, np.ndarray], tuple],
    grid_points: int,
    band: bool,
) -> DataFrame:
    """Aggregate each group by x, then evaluate ``smoother``'s fit and error margin on a grid."""
    output_fields = {**_CURVE_FIELDS, **(_BAND_FIELDS if band else {})}

    def fit_curve(group: dict[str, np.ndarray]):
        if len(group["x"]) < 2:
            return dict.fromkeys(output_fields, ())
        points = _AggregatedPoints(
            group["x"], group["points"], group["mean"], group["scatter"].sum()
        )
        grid = np.linspace(points.x[0], points.x[-1], grid_points)
        fit, margin = smoother(points, grid)
        bounds = {"lower": fit - margin, "upper": fit + margin}
        return {"grid_index": np.arange(grid_points), "x": grid, "fit": fit, **bounds}

    aggregated = (
        df.selectExpr(*keys, f"double({x_col}) AS x", f"double({y_col}) AS y")
        .dropna(subset=["x", "y"])
        .groupBy(*keys, "x")
        .agg(
            F.expr("count(*) AS points"),
            F.expr("avg(y) AS mean"),
            F.expr("var_pop(y) * count(*) AS scatter"),
        )
    )
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in output_fields.items()
    )
    return group_apply(aggregated, keys, fit_curve, schema)


def _loess_kernel(
    points: _AggregatedPoints, x_eval: np.ndarray, span: float
) -> np.ndarray:
    """Build the matrix mapping the means to the fit at ``x_eval``. Underdetermined rows are NaN."""
    offset = points.x - x_eval[:, None]
    distance = np.abs(offset)
    nearest_first = np.argsort(distance, axis=1)
    covers_span = np.cumsum(points.counts[nearest_first], axis=1) >= int(
        span * points.counts.sum()
    )
    row_idx = np.arange(len(x_eval))
    bandwidth = distance[row_idx, nearest_first[row_idx, covers_span.argmax(axis=1)]][
        :, None
    ]
    scaled = np.divide(
        offset, bandwidth, out=np.ones_like(offset), where=distance < bandwidth
    )
    tricube = (1 - np.abs(scaled) ** 3) ** 3

    kernel = np.full(offset.shape, np.nan)
    solvable = (tricube > MIN_WEIGHT).sum(axis=1) >= 3
    if solvable.any():
        u = scaled[solvable]
        sqrt_w = np.sqrt(tricube[solvable] * points.counts)
        # With the intercept as the last column, the last row of the QR system gives the fit.
        q, r = np.linalg.qr(np.stack([sqrt_w * u * u, sqrt_w * u, sqrt_w], axis=-1))
        kernel[solvable] = q[..., 2] * sqrt_w / r[:, 2, 2:]
    return kernel


def _loess_margin(
    points: _AggregatedPoints, kernel: np.ndarray, span: float
) -> np.ndarray | float:
    n_obs = points.counts.sum()
    identity = np.eye(len(points.x))
    if n_obs < MIN_BAND_POINTS:
        return np.nan
    hat = _loess_kernel(points, points.x, span)
    # A point too isolated for a local fit cannot inform the noise estimate, so fit it exactly.
    hat = np.where(np.isnan(hat), identity, hat)
    sqrt_counts = np.sqrt(points.counts)
    residual_matrix = identity - hat * sqrt_counts[:, None] / sqrt_counts
    residual_gram = residual_matrix.T @ residual_matrix
    pure_error_dof = n_obs - len(points.x)
    residual_dof = max(np.trace(residual_gram) + pure_error_dof, 1.0)
    t_dof = max(
        residual_dof**2 / max((residual_gram**2).sum() + pure_error_dof, 1.0), 1.0
    )
    variance = points.squared_error(hat @ points.means) / residual_dof
    return _t_critical_95(t_dof) * np.sqrt(
        variance * (kernel**2 / points.counts).sum(axis=1)
    )


def _t_critical_95(dof: float) -> float:
    """Approximate the two-sided 95% Student's t critical value (Abramowitz and Stegun 26.7.5)."""
    z = Z_CRITICAL_95
    terms = (
        (z**3 + z) / 4,
        (5 * z**5 + 16 * z**3 + 3 * z) / 96,
        (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384,
        (79 * z**9 + 776 * z**7 + 1482 * z**5 - 1920 * z**3 - 945 * z) / 92160,
    )
    return z + sum(term / dof**power for power, term in enumerate(terms, start=1))


def _fit_penalized_spline(points: _AggregatedPoints, grid: np.ndarray, knot_count: int):
    x, x_eval = (
        (values - points.x[0]) / np.ptp(points.x) for values in (points.x, grid)
    )
    knots = np.quantile(x, np.linspace(0, 1, min(knot_count, len(x))))
    curvature, penalty = _natural_spline_matrices(knots)
    design = _spline_basis(x, knots, curvature)
    gram = design.T @ (design * points.counts[:, None])
    rhs = design.T @ (points.counts * points.means)
    # The linear component is unpenalized and uses two degrees of freedom.
    residual_dof = points.counts.sum() - 2

    def solve(lam: float):
        lhs = gram + lam * penalty
        coefs = np.linalg.solve(lhs, rhs)
        penalized_rss = (
            points.squared_error(design @ coefs) + lam * coefs @ penalty @ coefs
        )
        penalized_rss = max(penalized_rss, np.finfo(float).tiny)
        complexity = np.linalg.slogdet(lhs)[1] - (len(knots) - 2) * np.log(lam)
        return (
            residual_dof * np.log(penalized_rss) + complexity,
            lhs,
            coefs,
            penalized_rss,
        )

    lambdas = np.trace(gram) / max(np.trace(penalty), 1.0) * np.logspace(-6, 8, 281)
    _, lhs, coefs, penalized_rss = min(
        map(solve, lambdas), key=lambda candidate: candidate[0]
    )
    basis = _spline_basis(x_eval, knots, curvature)
    variance = penalized_rss / residual_dof if residual_dof else np.nan
    leverage = (basis * np.linalg.solve(lhs, basis.T).T).sum(axis=1)
    return basis @ coefs, Z_CRITICAL_95 * np.sqrt(variance * leverage)


def _natural_spline_matrices(knots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the matrix mapping knot values to second derivatives, and the roughness penalty."""
    widths = np.diff(knots)
    slope_changes = np.diff(
        np.diff(np.eye(len(knots)), axis=0) / widths[:, None], axis=0
    )
    off_diagonal = np.diag(widths / 6, 1)[1:-1, 1:-1]
    tridiagonal = (
        np.diag((widths[:-1] + widths[1:]) / 3) + off_diagonal + off_diagonal.T
    )
    interior_curvature = np.linalg.solve(tridiagonal, slope_changes)
    return (
        np.pad(interior_curvature, ((1, 1), (0, 0))),
        slope_changes.T @ interior_curvature,
    )


def _spline_basis(
    x: np.ndarray, knots: np.ndarray, curvature: np.ndarray
) -> np.ndarray:
    """Build the basis matrix mapping the spline's values at the knots to its value at each x."""
    left = np.clip(np.searchsorted(knots, x) - 1, 0, len(knots) - 2)
    width = np.diff(knots)[left, None]
    w_right = (x - knots[left])[:, None] / width
    w_left = 1 - w_right
    identity = np.eye(len(knots))
    cubic = (w_left**3 - w_left) * curvature[left] + (
        w_right**3 - w_right
    ) * curvature[left + 1]
    return w_left * identity[left] + w_right * identity[left + 1] + cubic * width**2 / 6
