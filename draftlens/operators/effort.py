"""Helpers to parallelize expensive per-row work and avoid recomputing it.

Spark sizes tasks by bytes, which underestimates the cost of parsing, model fitting and writing
many small files.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Matches an EXPLAIN COST source, e.g. "Relation [id#0L] parquet, Statistics(sizeInBytes=1.5 MiB)".
_SOURCE_SIZE = re.compile(
    r"^\W*\w*(?:Relation|RDD|Range).*sizeInBytes=([^,)]+)", re.MULTILINE
)


def repartition_if_needed(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by ``keys`` across all cores if the scan has too few tasks to use them all."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores, *keys) if _has_fewer_tasks(df, cores) else df


def estimate_source_bytes(df: DataFrame) -> float:
    """Estimate the total input size of ``df`` from ``EXPLAIN COST``, without reading any data."""
    # Pass a derived DataFrame, because Spark uncaches one that is passed to it as a view.
    (plan,) = df.sparkSession.sql(
        "EXPLAIN COST TABLE {rows}", rows=df.selectExpr("1 AS n")
    ).first()
    return sum(map(_parse_byte_size, _SOURCE_SIZE.findall(plan)))


def _has_fewer_tasks(df: DataFrame, num_tasks: int) -> bool:
    """Return whether scanning ``df`` is expected to use fewer than ``num_tasks`` tasks.

    The size is checked first to avoid listing the files of a large table.
    """
    task_bytes = _parse_byte_size(
        df.sparkSession.conf.get("spark.sql.files.maxPartitionBytes")
    )
    return (
        estimate_source_bytes(df) < num_tasks * task_bytes
        and len(df.inputFiles()) < num_tasks
    )


def _parse_byte_size(size: str) -> float:
    """Parse a config or query plan size, such as ``4096``, ``128m`` or ``1.5 GiB``, into bytes."""
    number, unit = re.match(
        r"\s*([\d.e+]+?) ?([kmgtpe]?)i?b?\s*$", size.lower()
    ).groups()
    return float(number) * 1024 ** " kmgtpe".index(unit)


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Repartition by ``keys`` with an explicit count so AQE does not coalesce small partitions."""
    num_partitions = num_partitions or int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return df.repartition(num_partitions, *keys)


def with_column_once(df: DataFrame, output_col: str, expr: Column) -> DataFrame:
    """Add an expensive column so that downstream filters do not recompute it.

    Predicate pushdown through a plain projection inlines the column's expression at every
    reference. Wrapping the expression in a generator blocks the pushdown.
    """
    return df.withColumn(output_col, F.explode(F.array(expr)))
