"""Isotonic regression per group."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from draftlens.operators.grouped import group_apply


def fit_isotonic_by_group(
    df: DataFrame, keys: Sequence[str], x: str, y: str, weight_col: str
) -> DataFrame:
    """Add ``fit``, the non-increasing weighted least-squares fit of ``y`` on ``x`` per group.

    ``df`` must be aggregated to one row per group and x, and ``weight_col`` must be positive.
    """
    points = df.select(*keys, x, y, weight_col)

    def fit_group(group: dict[str, np.ndarray]):
        return {**group, "fit": _pool_adjacent_violators(group[y], group[weight_col])}

    return group_apply(
        points, keys, fit_group, f"{points.drop(*keys).schema.toDDL()}, fit double"
    )


def _pool_adjacent_violators(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    pools: list[tuple[float, float, int]] = []
    for mean, weight in zip(values.tolist(), weights.tolist()):
        size = 1
        while pools and pools[-1][0] < mean:
            prev_mean, prev_weight, prev_size = pools.pop()
            weight = weight + prev_weight
            size = size + prev_size
            mean += (prev_mean - mean) * prev_weight / weight
        pools.append((mean, weight, size))
    means, _, sizes = zip(*pools)
    return np.repeat(means, sizes)
