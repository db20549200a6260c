"""Robust linear (Huber) regression per group.

The Huber loss is quadratic for small residuals and linear for large ones. Each iteration aggregates
a group's points in Spark into cells, one per x and narrow residual bin, then fits the cell means by
iteratively reweighted least squares (IRLS). The loss is convex, so the dual value of that fit is a
lower bound on the minimum loss of the original points. A group converges once its loss is within
tolerance of that bound, which usually takes one iteration regardless of group size.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftlens.operators.grouped import group_apply
from draftlens.operators.joins import null_safe_join, union_by_name
from draftlens.operators.ranking import SkewAwareGroups
from draftlens.workspace import stored

# Convergence tolerance (relative plus absolute) on the gap to the minimum loss.
TOLERANCE = 2e-4

# Initial width of a residual bin, relative to the residual's magnitude. Halving it each iteration
# eventually brings the binning error below the tolerance, which guarantees termination.
_INITIAL_BAND_WIDTH = 1 / 64
_MIN_DISTANCE = 1e-6

_FIT_FIELDS = {
    "n": "bigint",
    "intercept": "double",
    "slope": "double",
    "loss": "double",
    "origin": "double",
}


def group_huber(
    df: DataFrame, keys: Sequence[str], x: str, y: str, threshold: float, min_x: int = 2
) -> DataFrame:
    """Fit a Huber regression to each group with at least ``min_x`` distinct x values.

    Returns ``n``, ``intercept``, ``slope`` and ``loss`` per group. The intercept is the fitted
    value at the group's smallest x. Neither input column may be null, and x should have low
    cardinality (for example, days).
    """
    points = df.selectExpr(*keys, f"double({x}) AS x", f"double({y}) AS y")
    groups = SkewAwareGroups(points, keys, fan_out=2)
    model = partial(_fit_cells, threshold=threshold, min_x=min_x)
    schema = ", ".join(f"{name} {data_type}" for name, data_type in _FIT_FIELDS.items())
    param_cols = ["origin", "intercept", "slope"]
    active_points = points.withColumns(dict.fromkeys(param_cols, F.lit(0.0)))
    bin_width, converged = _INITIAL_BAND_WIDTH, []
    while True:
        cells = _cells(
            groups.colocate(active_points), [*keys, *param_cols], threshold, bin_width
        )
        fits = stored(group_apply(cells, keys, model, schema, groups.tasks))
        converged.append(fits.filter("loss IS NOT NULL").drop("origin"))
        unconverged = fits.filter("loss IS NULL").select(*keys, *param_cols)
        if unconverged.isEmpty():
            return union_by_name(converged)
        active_points = null_safe_join(points, stored(unconverged), keys)
        bin_width = bin_width / 2


def _cells(
    points: DataFrame, keys: Sequence[str], threshold: float, bin_width: float
) -> DataFrame:
    clipped = f"least(abs(error), {threshold}D)"
    residual_bin = F.expr(
        f"rint(asinh(error / {_MIN_DISTANCE}D) / {bin_width}D) AS band"
    )
    return (
        points.withColumn("error", F.expr("y - intercept - slope * (x - origin)"))
        .groupBy(*keys, "x", residual_bin)
        .agg(
            F.expr("count(*) AS points"),
            F.expr("avg(y) AS mean"),
            F.expr("var_pop(y) AS variance"),
            F.expr("min(y) AS low"),
            F.expr("max(y) AS high"),
            F.expr(f"sum({clipped} * (abs(error) - {clipped} / 2)) AS loss"),
        )
    )


def _fit_cells(cells: dict[str, np.ndarray], threshold: float, min_x: int):
    """Return a converged fit with its loss, or the next iteration's estimate with a NaN loss."""
    if len(np.unique(cells["x"])) < min_x:
        return dict.fromkeys(_FIT_FIELDS, ())
    origin, counts = cells["x"].min(), cells["points"]
    x = cells["x"] - origin
    intercept, slope, loss, lower_bound = _fit_irls_line(
        x, cells["mean"], counts, threshold
    )

    # The new fit's exact loss is known unless a cell's residuals straddle the threshold.
    low_region, high_region = (
        np.clip((cells[endpoint] - intercept - slope * x) / threshold, -1, 1).astype(
            int
        )
        for endpoint in ("low", "high")
    )
    loss += (
        counts @ (cells["variance"] * (low_region == 0)) / 2
        if (low_region == high_region).all()
        else np.nan
    )
    current_fit = cells["intercept"][0], cells["slope"][0], cells["loss"].sum()
    for fit in ((intercept, slope, loss), current_fit):
        if fit[-1] - lower_bound <= TOLERANCE * (fit[-1] + 1):
            break
    else:
        fit = intercept, slope, np.nan
    return {
        name: [value] for name, value in zip(_FIT_FIELDS, (counts.sum(), *fit, origin))
    }


def _fit_irls_line(
    x: np.ndarray, y: np.ndarray, counts: np.ndarray, threshold: float
) -> tuple[float, float, float, float]:
    """Return the IRLS intercept, slope and loss, and a near-tight lower bound on any fit's loss."""
    huber_weights = np.ones_like(x)
    while True:
        weights = counts * huber_weights
        mean_x = weights @ x / weights.sum()
        mean_y = weights @ y / weights.sum()
        weighted_dx = weights * (x - mean_x)
        slope = weighted_dx @ (y - mean_y) / (weighted_dx @ (x - mean_x))
        intercept = mean_y - slope * mean_x
        residuals = y - intercept - slope * x
        clipped = np.minimum(np.abs(residuals), threshold)
        loss = counts @ (clipped * (np.abs(residuals) - clipped / 2))
        dual_vars = huber_weights * residuals
        dual_vars *= threshold / max(np.abs(dual_vars).max(), threshold)
        lower_bound = counts @ (dual_vars * (residuals - dual_vars / 2))
        if loss - lower_bound <= TOLERANCE / 2 * (loss + 1):
            return intercept, slope, loss, lower_bound
        huber_weights = threshold / np.maximum(np.abs(residuals), threshold)
