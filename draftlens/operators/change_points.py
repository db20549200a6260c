"""Single change point detection for mean shifts across many short series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def group_change_points(
    points: DataFrame,
    keys: Sequence[str],
    x: str,
    y: str,
    min_points: int = 3,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Split each integer series ``y`` into the two segments that minimize total squared error.

    Each segment needs at least ``min_points`` points; series too short for that are omitted. The
    earliest split within ``tolerance`` of the optimum is chosen. Returns ``n``, the first ``x`` of
    the second segment, the means ``before`` and ``after``, and the fraction of variance
    ``explained``, which is null for a constant series.

    Each series must have one row per ``x`` and fit in a single task, as a daily series does.
    Cumulative sums score all candidate splits in one pass.
    """
    series_window = Window.partitionBy(*keys)
    ordered_window = series_window.orderBy(x)
    y_decimal = F.col(y).cast("decimal(12,0)")
    splits = points.select(
        *keys,
        x,
        (F.row_number().over(ordered_window) - 1).alias("k"),
        F.sum(y_decimal)
        .over(ordered_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("head"),
        F.count("*").over(series_window).alias("n"),
        F.sum(y_decimal).over(series_window).alias("total"),
        F.var_pop(y).over(series_window).alias("variance"),
    ).filter(f"k >= {min_points} AND n - k >= {min_points}")
    # Derive the gain from one exact difference to avoid catastrophic cancellation on large values.
    gain = F.expr("pow(n * head - k * total, 2) / n / k / (n - k)")
    scored = splits.withColumn("gain", gain).withColumn(
        "most", F.max("gain").over(series_window)
    )
    best_splits = scored.filter(F.col("gain") >= F.col("most") - tolerance)
    return (
        best_splits.withColumn("nth", F.row_number().over(ordered_window))
        .filter("nth = 1")
        .selectExpr(
            *keys,
            "n",
            x,
            "double(head) / k AS before",
            "double(total - head) / (n - k) AS after",
            "try_divide(gain, n * variance) AS explained",
        )
    )
