"""Solver for large sparse linear systems stored as DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftlens.workspace import materialize, stored


def solve_conjugate_gradient(
    matrix: DataFrame, targets: DataFrame, max_residual: float
) -> DataFrame:
    """Solve a symmetric positive definite system for the ``value`` of each ``unknown``.

    ``matrix`` has one (``equation``, ``unknown``, ``weight``) row per non-zero entry, and
    ``targets`` has one (``unknown``, ``target``) row per equation. Iteration stops when no
    absolute residual exceeds ``max_residual``.

    Uses a Jacobi (diagonal) preconditioner. Each iteration runs one join and one aggregation, and
    collects only five scalars to the driver.
    """
    entries = stored(matrix.withColumn("own", F.expr("equation = unknown")))
    diagonal = entries.filter("own").selectExpr("unknown", "double(weight) AS diagonal")
    state = targets.join(diagonal, "unknown").selectExpr(
        "unknown",
        "diagonal",
        "0D AS value",
        "target AS residual",
        "target / diagonal AS direction",
    )
    state_aggs = [
        F.expr(f"max(if(own, {name}, NULL)) AS {name}") for name in state.columns[1:]
    ]
    while True:
        state = materialize(
            entries.join(state, "unknown")
            .groupBy(F.expr("equation AS unknown"))
            .agg(*state_aggs, F.expr("sum(weight * direction) AS effect"))
        )
        largest_residual, residual_norm_sq, curvature, cross_term, matvec_norm_sq = (
            state.selectExpr(
                "max(abs(residual))",
                "sum(residual * residual / diagonal)",
                "sum(direction * effect)",
                "sum(residual * effect / diagonal)",
                "sum(effect * effect / diagonal)",
            ).first()
        )
        if largest_residual is None or largest_residual <= max_residual:
            return state.select("unknown", "value")
        if not curvature > 0:
            raise ValueError("The matrix is not positive definite.")
        alpha = residual_norm_sq / curvature
        beta = (
            residual_norm_sq - 2 * alpha * cross_term + alpha * alpha * matvec_norm_sq
        ) / residual_norm_sq
        next_residual = f"(residual - {alpha!r}D * effect)"
        state = state.selectExpr(
            "unknown",
            "diagonal",
            f"value + {alpha!r}D * direction AS value",
            f"{next_residual} AS residual",
            f"{next_residual} / diagonal + {beta!r}D * direction AS direction",
        )
