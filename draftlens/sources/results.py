"""Versioned result tables that reruns overwrite atomically, without deleting any files.

Each write goes to a new version folder under the table path and becomes visible only once it is
recorded in ``_commits``. A failed run therefore leaves the previous version intact, and concurrent
readers never encounter missing files. Each path supports a single writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from draftlens.sources import filesystem


class CommitLog:
    """Tracks the committed version folders under a path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def names(self) -> list[str]:
        """Return the committed folder names, oldest first."""
        return sorted(filesystem.list_names(self.spark, f"{self.path}/_commits"))

    def folders(self) -> list[str]:
        """Return the committed folder paths, oldest first."""
        return [f"{self.path}/{name}" for name in self.names()]

    @contextmanager
    def commit(self) -> Iterator[str]:
        """Yield a new version folder and commit it if the block exits without an error."""
        version = (
            max((int(name.split("-")[0]) for name in self.names()), default=-1) + 1
        )
        # The random suffix prevents a retry from colliding with a failed attempt's folder.
        name = f"{version:09d}-{uuid.uuid4().hex[:8]}"
        yield f"{self.path}/{name}"
        filesystem.touch(self.spark, f"{self.path}/_commits/{name}")


def replace_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``df`` and return the written table."""
    with CommitLog(df.sparkSession, path).commit() as folder:
        (
            create_partitioned_writer(df, *partition_by) if partition_by else df.write
        ).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder).select(*df.columns)


def read_result(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read the latest :func:`replace_table` output. Empty partitioned tables require ``schema``."""
    folders = CommitLog(spark, path).folders()
    if not folders:
        raise FileNotFoundError(f"No finished result under {path}.")
    return spark.read.load(folders[-1], "parquet", schema)


def scan_folders(
    spark: SparkSession, folders: list[str], schema: StructType | str
) -> DataFrame:
    """Read zero or more Parquet folders as a single DataFrame."""
    if not folders:
        # The filter tells the optimizer the table is empty, so it can eliminate joins and unions.
        return spark.createDataFrame([], schema).filter("false")
    return spark.read.schema(schema).parquet(*folders)


def create_partitioned_writer(df: DataFrame, *partition_cols: str) -> DataFrameWriter:
    """Create a writer that emits one file per small partition and splits large ones over tasks."""
    return df.hint("rebalance", *partition_cols).write.partitionBy(*partition_cols)
