"""One-dimensional k-means per group."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftlens.operators.grouped import group_apply


def group_clusters(
    df: DataFrame, keys: Sequence[str], value_col: str, clusters: int
) -> DataFrame:
    """Return each group's distinct values with their 1-based ``cluster`` and its ``center``.

    Each group has ``clusters`` non-empty clusters, or one per distinct value if that is fewer, and
    every value is assigned to its nearest center. Each group's histogram is loaded into one task,
    so ``value_col`` must have bounded cardinality (for example, a rounded number).
    """
    histogram = df.groupBy(*keys, F.col(value_col).alias("value")).agg(
        F.expr("count(*) AS rows")
    )
    model = partial(_cluster_histogram, clusters=clusters)
    result = group_apply(
        histogram, keys, model, "value double, cluster int, center double"
    )
    return result.withColumnRenamed("value", value_col)


def _cluster_histogram(group: dict[str, np.ndarray], clusters: int):
    """Run Lloyd's algorithm, representing each cluster by its start index in the sorted values."""
    values, counts = group["value"], group["rows"]
    num_clusters = min(clusters, len(values))
    starts = np.arange(num_clusters) * len(values) // num_clusters
    seen = set()
    while True:
        seen.add(tuple(starts))
        centers = np.add.reduceat(values * counts, starts) / np.add.reduceat(
            counts, starts
        )
        new_starts = np.union1d(
            [0], np.searchsorted(values, (centers[:-1] + centers[1:]) / 2)
        )
        while len(new_starts) < num_clusters:
            new_starts = _split_at_widest_gap(values, new_starts)
        if tuple(new_starts) in seen:
            labels = np.searchsorted(starts, np.arange(len(values)), side="right")
            return {"value": values, "cluster": labels, "center": centers[labels - 1]}
        starts = new_starts


def _split_at_widest_gap(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Replace an empty cluster by adding a boundary at the widest within-cluster gap."""
    gaps = np.diff(values, prepend=values[0])
    gaps[starts] = 0
    return np.union1d(starts, [gaps.argmax()])
