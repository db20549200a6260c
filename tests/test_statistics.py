"""Tests for OLS, correlation, Huber regression, clustering and linear solvers."""

import numpy as np
import pyarrow as pa
from pytest import approx

from draftlens.operators.clusters import group_clusters
from draftlens.operators.huber import group_huber
from draftlens.operators.linear import solve_conjugate_gradient
from draftlens.operators.regression import run_correlation_tests, fit_ols_by_group
from draftlens.operators.ridge import Ridge
from draftlens.queries import trends
from tests.support import connect_duckdb, table, collect_sorted_tuples

GROUPS = {
    "noisy": [(1, 2), (2, 1), (3, 4), (4, 3), (5, 5), (6, None)],
    "three": [(1, 1), (2, 3), (3, 2)],
    "two": [(1, 1), (3, 5)],
    "line": [(10**9 + x, 2 * 10**9 - 3 * x) for x in range(50)],
    "one x": [(4, 1), (4, 2), (4, 3)],
    "one y": [(1, 7), (2, 7), (3, 7)],
    None: [(1, None)],
}


def make_points_df(spark, groups):
    rows = [{"g": g, "x": x, "y": y} for g, pairs in groups.items() for x, y in pairs]
    return table(spark, "g string, x int, y int", rows)


def collect_by_group(df):
    return {group: tuple(values) for group, *values in df.collect()}


def test_ols_handles_regular_and_degenerate_groups(spark):
    fits = collect_by_group(
        fit_ols_by_group(make_points_df(spark, GROUPS), ["g"], "x", "y")
    )
    assert fits["noisy"] == approx((5, 0.8, 0.346410, 2.309401, 0.104088), abs=1e-6)
    assert fits["two"] == (2, 2.0, None, None, None)
    assert fits["line"] == (50, -3.0, 0.0, None, None)
    assert fits["one x"] == (3, None, None, None, None)
    assert fits["one y"] == (3, 0.0, 0.0, None, None)
    assert fits[None] == (0, None, None, None, None)


def test_correlation_handles_regular_and_degenerate_groups(spark):
    results = collect_by_group(
        run_correlation_tests(make_points_df(spark, GROUPS), ["g"], "x", "y")
    )
    assert results["noisy"] == approx(
        (5, 0.8, 2.309401, 0.104088, -0.279640, 0.986196), abs=1e-6
    )
    assert results["three"] == approx((3, 0.5, 3**-0.5, 2 / 3, None, None))
    assert results["line"] == (50, -1.0, None, None, None, None)
    for group in ("two", "one x", "one y", None):
        assert results[group][1:] == (None,) * 5


def test_correlation_handles_sums_too_large_for_exact_arithmetic(spark):
    x, y = np.random.default_rng(0).integers(-(2**31), 2**31, (2, 300))
    df = make_points_df(spark, {"wide": zip(x.tolist(), y.tolist())})
    r = np.corrcoef(x, y)[0, 1]
    result = run_correlation_tests(df, ["g"], "x", "y").first()
    assert (result.estimate, result.statistic) == approx(
        (r, r * (298 / (1 - r * r)) ** 0.5)
    )


def huber_loss(residuals):
    abs_residuals = np.abs(residuals)
    return np.where(
        abs_residuals <= 10, abs_residuals**2 / 2, 10 * (abs_residuals - 5)
    ).sum(axis=-1)


def test_huber_loss_is_no_worse_than_grid_search(spark, any_group_size):
    x = np.array([*range(3, 23), 5, 5])
    y_with_outlier = 40 + 2 * x + np.where(x == 22, 200, 0)
    y_noisy = 90 - x + np.random.default_rng(3).integers(-25, 25, len(x))
    y_by_group = {"wild": y_with_outlier, "noisy": y_noisy, None: np.full(len(x), 7)}
    groups = {name: zip(x.tolist(), y.tolist()) for name, y in y_by_group.items()}
    df = make_points_df(spark, {**groups, "short": [(1, 1), (2, 2)] * 4})
    fits = collect_by_group(group_huber(df, ["g"], "x", "y", threshold=10, min_x=5))

    assert set(fits) == set(y_by_group)
    intercepts, slopes = np.meshgrid(np.arange(0, 120, 0.1), np.arange(-3, 3, 0.01))
    for name, (n, intercept, slope, loss) in fits.items():
        grid_losses = huber_loss(
            y_by_group[name] - intercepts[..., None] - slopes[..., None] * (x - 3)
        )
        assert n == len(x)
        assert loss == approx(
            huber_loss(y_by_group[name] - intercept - slope * (x - 3)), abs=1e-6
        )
        assert loss <= grid_losses.min() * 1.001 + 0.001
    assert fits["wild"][2] == approx(2, abs=0.2)


def test_huber_fits_large_group_of_distinct_points_in_few_spark_jobs(spark):
    rng = np.random.default_rng(4)
    x = rng.integers(0, 100, 300_000)
    y = 1e6 + 3 * x + 8 * rng.standard_cauchy(len(x))
    df = spark.createDataFrame(pa.table({"g": np.zeros(len(x), int), "x": x, "y": y}))
    tracker = spark.sparkContext.statusTracker()
    job_ids_before = set(tracker.getJobIdsForGroup())
    fit = group_huber(df, ["g"], "x", "y", threshold=10).first()
    assert len(set(tracker.getJobIdsForGroup()) - job_ids_before) < 40
    assert fit.loss == approx(huber_loss(y - fit.intercept - fit.slope * x))
    assert fit.loss <= 1.001 * huber_loss(y - 1e6 - 3 * x)


def test_robust_rank_slopes_are_locally_optimal(spark, data_dir):
    histories = connect_duckdb(data_dir).sql(
        """SELECT (market_id, player), list(scrape_date - DATE '2020-01-01'), list(rk)
           FROM adp_snapshots WHERE player IS NOT NULL AND rk IS NOT NULL
           GROUP BY ALL HAVING count(DISTINCT scrape_date) >= 5"""
    )
    fits = {
        row[:2]: row for row in trends.robust_rank_slopes(spark, data_dir).collect()
    }
    perturbations = (
        np.random.default_rng(8).normal(size=(2, 300, 1))
        * np.logspace(-2, 1, 300)[:, None]
    )
    for key, days, ranks in histories.fetchall():
        fit = fits.pop(key)
        years = (np.array(days) - min(days)) / 365
        residuals = np.array(ranks) - fit.intercept - fit.slope * years
        perturbed_losses = huber_loss(
            residuals
            + perturbations[0]
            + perturbations[1] * (years - years.mean()) / years.std()
        )
        assert (fit.n, fit.loss) == (
            len(ranks),
            approx(huber_loss(residuals), abs=1e-6),
        )
        assert fit.loss <= perturbed_losses.min() * 1.001 + 0.001
    assert not fits


def test_clusters_are_converged_complete_and_ordered(spark):
    rng = np.random.default_rng(5)
    groups = [np.round(rng.pareto(1, rng.integers(1, 40)) * 3, 1) for _ in range(300)]
    rows = [{"g": g, "v": float(v)} for g, values in enumerate(groups) for v in values]
    result_pdf = group_clusters(
        table(spark, "g int, v double", rows), ["g"], "v", 5
    ).toPandas()
    assert result_pdf.g.nunique() == len(groups)
    for g, group_pdf in result_pdf.groupby("g"):
        values = groups[g]
        labels = group_pdf.set_index("v").cluster[values].to_numpy()
        centers = group_pdf.groupby("cluster").center.first()
        assert list(centers.index) == list(range(1, min(5, len(set(values))) + 1))
        assert centers.is_monotonic_increasing
        assert list(centers) == approx(
            [values[labels == k].mean() for k in centers.index]
        )
        distances = np.abs(values[:, None] - centers.to_numpy())
        assert distances[range(len(values)), labels - 1] == approx(
            distances.min(axis=1)
        )


def test_conjugate_gradient_matches_direct_solution(spark):
    factor = np.random.default_rng(2).normal(size=(5, 5))
    matrix = factor @ factor.T + np.eye(5)
    targets = np.arange(5.0)
    entries = [
        {"equation": i, "unknown": j, "weight": w}
        for (i, j), w in np.ndenumerate(matrix)
    ]
    target_rows = [{"unknown": i, "target": target} for i, target in enumerate(targets)]
    solution_df = solve_conjugate_gradient(
        table(spark, "equation int, unknown int, weight double", entries),
        table(spark, "unknown int, target double", target_rows),
        max_residual=1e-8,
    )
    assert [value for _, value in collect_sorted_tuples(solution_df)] == approx(
        np.linalg.solve(matrix, targets)
    )


def test_ridge_recovers_line_with_constant_and_duplicate_features(spark):
    df = spark.range(500).selectExpr("id AS x", "3 * id - 20 AS y")
    model = Ridge("y", ["x", "x", "5"], penalty=1e-6)
    for y, predicted in df.select("y", model.fit(df.where("x < 400"))).collect():
        assert predicted == approx(y, abs=1e-3)
    assert collect_sorted_tuples(
        df.select(model.fit(df.where("x < 0"))).distinct()
    ) == [(0.0,)]


def test_cross_fit_does_not_leak_labels_within_unit(spark):
    def predict_out_of_fold(label_expr):
        df = spark.range(300).selectExpr(
            "id AS x", "id % 20 AS unit", f"{label_expr} AS y"
        )
        scored_df = df.withColumn("guess", Ridge("y", ["x"]).cross_fit(df, "unit"))
        return scored_df.orderBy("x").toPandas()

    baseline_pdf = predict_out_of_fold("id")
    perturbed_pdf = predict_out_of_fold("if(id % 20 = 3, 1e6, id)")
    unit_mask = baseline_pdf.unit == 3
    assert list(perturbed_pdf.guess[unit_mask]) == approx(
        list(baseline_pdf.guess[unit_mask])
    )
    assert list(perturbed_pdf.guess[~unit_mask]) != approx(
        list(baseline_pdf.guess[~unit_mask])
    )
