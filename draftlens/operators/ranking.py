"""Skew-aware row numbers and running totals within groups.

A window function sorts each group in one task. These operators count the groups first and use a
plain window only for small ones. Large groups are range-partitioned into evenly sized slices. Each
slice is processed independently, then combined with the totals of the preceding slices.

``order_by`` is a list of column names, as taken by :func:`draftlens.functions.ordering.sort_order`.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from typing import Literal

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from draftlens.functions.ordering import sort_order
from draftlens.operators.joins import null_safe_join, union_by_name
from draftlens.workspace import materialize, stored

# Maximum number of rows from one group that a single task may process.
MAX_GROUP_ROWS_KEY = "spark.draftlens.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 100_000
# Target number of rows per task, across all of its groups.
TASK_ROWS_KEY = "spark.draftlens.taskRows"
DEFAULT_TASK_ROWS = 250_000

_SLICE_COL = "_slice"
_CARRY_EXPRS = {"sum": "{0} + coalesce(_carry, 0)", "max": "greatest({0}, _carry)"}


class SkewAwareGroups:
    """Grouped operations that count rows once to detect groups too large for one task.

    The counts apply to ``df`` and to any derived DataFrame whose groups are not much larger, so
    pass something that is cheap to re-read, such as a scan or a materialized result. Without keys,
    the whole table is one group, which is always treated as large.

    The counts also determine the number of ``tasks`` (None if one is enough). Spark sizes tasks by
    compressed shuffle bytes, but the data takes far more memory once it is sorted or hashed.
    ``fan_out`` is the number of rows that processing produces per input row.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], fan_out: int = 1):
        self.keys = list(keys)
        self.all_small = False
        self._large = None
        self.tasks = None
        if not keys:
            return
        spark = df.sparkSession
        group_sizes = df.groupBy(*keys).count()
        limit = int(spark.conf.get(MAX_GROUP_ROWS_KEY, str(DEFAULT_MAX_GROUP_ROWS)))
        num_rows, max_size = (
            n or 0 for n in group_sizes.agg(F.sum("count"), F.max("count")).first()
        )
        self.all_small = max_size <= limit
        if not self.all_small:
            self._large = stored(group_sizes.filter(f"count > {limit}"))
        num_tasks = (
            num_rows
            * fan_out
            / int(spark.conf.get(TASK_ROWS_KEY, str(DEFAULT_TASK_ROWS)))
        )
        if num_tasks > 1:
            cores = spark.sparkContext.defaultParallelism
            self.tasks = cores * math.ceil(num_tasks / cores)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into the rows of small groups and the rows of large groups."""
        if self.all_small:
            return df, df.filter("false")
        if not self.keys:
            return df.filter("false"), df
        return (
            null_safe_join(df, self._large, self.keys, "left_anti"),
            null_safe_join(df, self._large, self.keys, "left_semi"),
        )

    def colocate(self, df: DataFrame) -> DataFrame:
        """Repartition by the group keys if all groups are small.

        Subsequent per-group operations then share one shuffle. If any group is large, ``df`` is
        returned unchanged, so each operation can partially aggregate before its own shuffle.
        """
        return self._deal(df, self.keys) if self.all_small else df

    def reduce(
        self, df: DataFrame, aggregate: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Run per-group aggregations. Small groups share one shuffle even if others are large."""
        small_df, large_df = self.split(df)
        reduced = aggregate(self._deal(small_df, self.keys))
        return reduced if self.all_small else reduced.unionByName(aggregate(large_df))

    def join(self, df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Inner-join on the group keys plus ``keys``, keeping each group's rows colocated.

        ``lookup`` must have one row per group and key. A plain join would partition by all the
        join keys and spread each group across partitions.
        """
        join_keys = [*self.keys, *keys]
        if not self.all_small:
            return null_safe_join(df, lookup, join_keys)
        packed_lookup = lookup.select(
            *join_keys, F.struct(*lookup.drop(*join_keys).columns).alias("_values")
        )
        matched_values = F.first("_values", ignorenulls=True).over(
            Window.partitionBy(*join_keys)
        )
        return (
            self.colocate(union_by_name([df, packed_lookup]))
            .withColumn("_found", matched_values)
            .filter("_values IS NULL AND _found IS NOT NULL")
            .select(*df.columns, "_found.*")
        )

    def number(
        self, df: DataFrame, order_by: Sequence[str], output_col: str
    ) -> DataFrame:
        """Add a 1-based row number within each group."""
        return self.number_within(df, order_by, {output_col: []})

    def number_within(
        self,
        df: DataFrame,
        order_by: Sequence[str],
        subgroups: Mapping[str, Sequence[str]],
        data_type: str = "int",
    ) -> DataFrame:
        """Add row number columns that share a sort order, each with its own extra partition keys.

        ``{"rank": [], "position_rank": ["position"]}`` numbers the rows within each group and
        within each of its positions.
        """
        result, sliced = self._slice(df, order_by)
        for name, extra_keys in subgroups.items():
            window = self._window([*self.keys, *extra_keys], order_by)
            result = result.withColumn(name, F.row_number().over(window))
        for name, extra_keys in subgroups.items():
            result = _merge_prior_slices(
                result, sliced, [*self.keys, *extra_keys], "sum", "1", name
            )
        return result.withColumns(
            {name: F.col(name).cast(data_type) for name in subgroups}
        ).drop(_SLICE_COL)

    def running(
        self,
        df: DataFrame,
        order_by: Sequence[str],
        **aggs: tuple[Literal["sum", "max"], str],
    ) -> DataFrame:
        """Add running sums or maxima within each group, up to and including the current row.

        ``total=("sum", "picks")`` adds the column ``total``. Summed values must not be null.
        """
        result, sliced = self._slice(df, order_by)
        window = self._window(self.keys, order_by)
        result = result.withColumns(
            {
                name: F.expr(f"{agg_func}({expr})").over(window)
                for name, (agg_func, expr) in aggs.items()
            }
        )
        for name, (agg_func, expr) in aggs.items():
            result = _merge_prior_slices(
                result, sliced, self.keys, agg_func, expr, name
            )
        return result.drop(_SLICE_COL)

    def _deal(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        return (
            df.repartition(self.tasks, *keys) if self.tasks else df.repartition(*keys)
        )

    def _window(self, keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
        return _cumulative_window(
            keys if self.all_small else [*keys, _SLICE_COL], order_by
        )

    def _slice(
        self, df: DataFrame, order_by: Sequence[str]
    ) -> tuple[DataFrame, DataFrame | None]:
        """Return all rows and the large groups' rows, with slice IDs if any group is large."""
        if self.all_small:
            # Spark skips this shuffle if the rows are already colocated.
            return self.colocate(df) if self.tasks else df, None
        small_df, large_df = self.split(df)
        sort_cols = [*self.keys, *sort_order(order_by)]
        # Break ties by position within the partition, so identical rows can span slices.
        # Sorting on every column first keeps that position deterministic across task retries.
        indexed = large_df.sortWithinPartitions(*sort_cols, *df.columns).withColumn(
            _SLICE_COL, F.monotonically_increasing_id()
        )
        partitioned = indexed.repartitionByRange(*sort_cols, _SLICE_COL)
        # Range boundaries are sampled. Checkpoint to keep them stable across readers and retries.
        sliced = materialize(partitioned.withColumn(_SLICE_COL, F.spark_partition_id()))
        combined = small_df.withColumn(_SLICE_COL, F.lit(0)).unionByName(sliced)
        return (
            self._deal(combined, [*self.keys, _SLICE_COL]) if self.tasks else combined
        ), sliced


def add_row_numbers(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Materialize ``df``, count its groups and add a 1-based row number within each group."""
    materialized = materialize(df)
    return SkewAwareGroups(materialized, keys).number(
        materialized, order_by, output_col
    )


def colocate(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count a scan's groups and apply :meth:`SkewAwareGroups.colocate` to it."""
    return SkewAwareGroups(df, keys).colocate(df)


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    limit: int,
    output_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1.

    Spark applies a small limit in every task before the shuffle, so no group needs slicing.
    """
    if limit <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = df.withColumn(
            output_col, F.row_number().over(_cumulative_window(keys, order_by))
        )
    else:
        ranked = add_row_numbers(df, keys, order_by, output_col)
    return ranked.filter(f"{output_col} <= {limit}")


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row according to ``order_by``."""
    return top_n_per_group(df, keys, order_by, 1, "_place").drop("_place")


def _cumulative_window(keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    window = Window.partitionBy(*keys).orderBy(*sort_order(order_by))
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _merge_prior_slices(
    df: DataFrame,
    sliced: DataFrame | None,
    keys: Sequence[str],
    agg_func: str,
    expr: str,
    output_col: str,
) -> DataFrame:
    """Merge the sum or maximum over each group's preceding slices into ``output_col``."""
    if sliced is None:
        return df
    slice_totals = sliced.groupBy(*keys, _SLICE_COL).agg(
        F.expr(f"{agg_func}({expr}) AS _carry")
    )
    # Each window partition has one row per slice, so it is bounded by the shuffle partition count.
    prior_window = (
        Window.partitionBy(*keys)
        .orderBy(_SLICE_COL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_totals = slice_totals.withColumn(
        "_carry", F.expr(f"{agg_func}(_carry)").over(prior_window)
    )
    joined = null_safe_join(df, stored(prior_totals), [*keys, _SLICE_COL], "left")
    return joined.withColumn(
        output_col, F.expr(_CARRY_EXPRS[agg_func].format(output_col))
    ).drop("_carry")
