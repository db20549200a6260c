"""Null-safe, skew-aware and as-of joins."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from draftlens.operators.effort import repartition_by_keys
from draftlens.workspace import stored


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on ``keys``, treating nulls as equal. Supports inner, left, semi and anti joins."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join to a lookup aggregated by the same ``keys``, letting Spark split hot keys.

    Spark splits a skewed join only if both sides come straight from a shuffle. A plain join would
    reuse the aggregate's partitioning and send all rows of a hot key to one task. The null-safe
    join gets its own shuffle, and is still broadcast if the lookup is small. Null keys never match.
    """
    return null_safe_join(df, lookup.dropna(subset=list(keys)), keys, how)


def filter_by_keys(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose ``keys`` occur in ``other``. Handles hot keys on either side."""
    return lookup_join(df, other.select(*keys).distinct(), keys, "left_semi")


def blocked_self_join(
    df: DataFrame, keys: Sequence[str], block_size: int = 1000
) -> DataFrame:
    """Self-join on ``keys`` to produce row pairs, suffixing other columns with ``_a`` and ``_b``.

    Spark detects skew from a join's input size, not its output size. Large groups are therefore
    split into blocks of about ``block_size`` rows, and each pair of blocks gets its own join key.
    """
    block_counts = df.groupBy(*keys).agg(
        F.expr(f"ceil(count(*) / {block_size}) AS _blocks")
    )
    with_counts = lookup_join(df, block_counts, keys, "inner")
    value_cols = df.drop(*keys).columns
    join_keys = [*keys, "_block_a", "_block_b"]

    def build_side(suffix: str, other_suffix: str) -> DataFrame:
        replicated = with_counts.selectExpr(
            *keys,
            *(f"{name} AS {name}_{suffix}" for name in value_cols),
            f"pmod(xxhash64({', '.join(value_cols)}), _blocks) AS _block_{suffix}",
            f"explode(sequence(0, _blocks - 1)) AS _block_{other_suffix}",
        )
        return repartition_by_keys(replicated, join_keys)

    return (
        build_side("a", "b")
        .join(build_side("b", "a"), join_keys)
        .drop("_block_a", "_block_b")
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def asof_join(
    events: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    date_col: str,
    value_col: str,
) -> DataFrame:
    """Add ``value_col`` from the latest matching ``history`` row strictly before each event.

    ``history`` must have one row per key and date. Event dates are deduplicated before the union
    with it, so each window partition is bounded by the date range, regardless of how many events
    the key has.
    """
    event_dates = (
        events.select(*keys, date_col).distinct().withColumn("_asked", F.lit(True))
    )
    # Events sort before history rows with the same date, which excludes same-day values.
    window = Window.partitionBy(*keys).orderBy(date_col, F.asc_nulls_last("_asked"))
    asof_values = (
        union_by_name([event_dates, history.select(*keys, date_col, value_col)])
        .withColumn(value_col, F.last(value_col, ignorenulls=True).over(window))
        .filter(f"_asked AND {value_col} IS NOT NULL")
        .drop("_asked")
    )
    return events.join(stored(asof_values), [*keys, date_col], "left")
