"""Batch and streaming readers for input tables, and season-partitioned storage for plays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from draftlens.sources import filesystem
from draftlens.sources.partitions import read_partitions, replace_partitions
from draftlens.sources.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a folder, with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def create_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int | None
) -> DataStreamReader:
    """Create a file stream reader that picks up new files regardless of their age."""
    # By default, Spark ignores files more than a week older than the latest file it has seen.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream that picks up every file added to it."""
    reader = create_stream_reader(spark, TABLE_SCHEMAS[name], files_per_batch)
    path = f"{data_dir}/{name}.parquet"
    # Streaming a single file requires a glob, but partition discovery only works without one.
    is_single_file = filesystem.is_file(spark, path)
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}" if is_single_file else path)


def write_seasons(
    plays_df: DataFrame, path: str, covered: Sequence[int] | None = ()
) -> None:
    """Write plays partitioned by season, overwriting the seasons present in ``plays_df``.

    Seasons in ``covered`` (all seasons if ``None``) are overwritten even if they now have no plays.
    """
    replace_partitions(plays_df, path, "season", covered=covered)


def read_seasons(
    spark: SparkSession, path: str, seasons: Sequence[int] | None
) -> DataFrame:
    """Read plays for the given seasons (all if ``None``), pruning the other partitions."""
    plays_df = read_partitions(spark, path, TABLE_SCHEMAS["play_by_play"])
    return (
        plays_df if seasons is None else plays_df.filter(F.col("season").isin(*seasons))
    )
