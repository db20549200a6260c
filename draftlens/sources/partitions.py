"""Incrementally updated tables, stored as plain folders partitioned by ``batch_id``.

``<path>/batch_id=7/`` contains the output of batch 7. There is no extra metadata, so any reader of
partitioned files can use the table. Each batch is written to a hidden staging folder and then
renamed, so commits are atomic and existing files are never modified. Like a streaming checkpoint,
this requires a file system with atomic renames and a single writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from draftlens.operators.joins import null_safe_join, filter_by_keys
from draftlens.sources import filesystem
from draftlens.sources.results import create_partitioned_writer, scan_folders
from draftlens.workspace import stored

_BATCH_PREFIX = "batch_id="


def list_batch_ids(spark: SparkSession, path: str) -> list[int]:
    """Return the IDs of the committed batches in ascending order."""
    names = filesystem.list_names(spark, path)
    if unexpected := [
        name for name in names if not name.startswith((_BATCH_PREFIX, "_"))
    ]:
        raise ValueError(
            f"{path} holds {unexpected[0]}, which is no batch. Use a folder of its own."
        )
    return sorted(
        int(name.removeprefix(_BATCH_PREFIX))
        for name in names
        if name.startswith(_BATCH_PREFIX)
    )


def has_batches(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` has a committed batch. Accepts any folder, file or missing path."""
    return any(
        name.startswith(_BATCH_PREFIX) for name in filesystem.list_names(spark, path)
    )


@contextmanager
def new_batch(spark: SparkSession, path: str, batch_id: int) -> Iterator[str]:
    """Yield a staging folder and commit it as the batch if the block exits without an error."""
    staging_path = f"{path}/_unfinished-{uuid.uuid4().hex}"
    yield staging_path
    filesystem.rename(spark, staging_path, f"{path}/{_BATCH_PREFIX}{batch_id}")


def replace_partitions(
    df: DataFrame,
    path: str,
    partition_col: str,
    file_format: str = "parquet",
    covered: Iterable | None = (),
    **options,
) -> None:
    """Overwrite the ``partition_col`` partitions present in ``df``, leaving the others unchanged.

    Partition values (numbers or dates) in ``covered`` are overwritten even if ``df`` has no rows
    for them, and ``None`` overwrites all partitions. The write does not shuffle, so rebalance first
    when partitioning by a high-cardinality column.
    """
    spark = df.sparkSession
    if covered is None:
        partition_names = set(
            _get_latest_partition_folders(_list_batch_partitions(spark, path))
        )
    else:
        partition_names = {f"{partition_col}={value}" for value in covered}
    with new_batch(
        spark, path, max(list_batch_ids(spark, path), default=-1) + 1
    ) as staging_path:
        df.write.partitionBy(partition_col).save(staging_path, file_format, **options)
        # An empty partition supersedes its earlier versions, just as a non-empty one does.
        for name in partition_names.difference(
            filesystem.list_names(spark, staging_path)
        ):
            filesystem.touch(spark, f"{staging_path}/{name}/_empty")


def read_partitions(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
    **options,
) -> DataFrame:
    """Read the latest version of each partition written by :func:`replace_partitions`.

    Uses a single scan regardless of the number of batches, and supports partition pruning. Files
    in superseded partitions are never listed.
    """
    folders = sorted(
        _get_latest_partition_folders(_list_batch_partitions(spark, path)).values()
    )
    if not folders:
        return scan_folders(spark, [], schema)
    read_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    df = spark.read.load(folders, file_format, read_schema, basePath=path, **options)
    return df.select(read_schema.names)


def list_superseded_folders(spark: SparkSession, path: str) -> list[str]:
    """List the folders that :func:`read_partitions` no longer reads, oldest first.

    Retention jobs should use this list rather than file age, since a partition stays current until
    it is overwritten, and should wait for in-flight reads to finish. A batch with no current
    partitions is listed as a single folder. The latest batch is never listed, because the next
    batch ID is derived from it.
    """
    partitions_by_batch = _list_batch_partitions(spark, path)
    current = set(_get_latest_partition_folders(partitions_by_batch).values())
    superseded = []
    for batch_path, names in list(partitions_by_batch.items())[:-1]:
        stale = [
            f"{batch_path}/{name}"
            for name in names
            if f"{batch_path}/{name}" not in current
        ]
        superseded += [batch_path] if len(stale) == len(names) else stale
    return superseded


class AppendOnlyTable:
    """An append-only Parquet table whose contents are the union of all its batches.

    If ``period_expr`` is given (a low-cardinality SQL expression, such as the month of a date),
    each batch is also partitioned by it, so lookups scan only the periods they need.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        period_expr: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self._period = f"coalesce(bigint({period_expr}), -1)" if period_expr else None
        self._stored_schema = f"{schema}, period bigint" if period_expr else schema

    def last_batch_id(self) -> int:
        """Return the ID of the latest committed batch, or -1 if there is none."""
        return max(list_batch_ids(self.spark, self.path), default=-1)

    def write(self, df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Write a batch (the next one by default) unless it exists, and return its stored rows."""
        target_batch_id = self.last_batch_id() + 1 if batch_id is None else batch_id
        batch_path = f"{self.path}/{_BATCH_PREFIX}{target_batch_id}"
        if not filesystem.exists(self.spark, batch_path):
            with new_batch(self.spark, self.path, target_batch_id) as staging_path:
                self._save(df.to(self.schema), staging_path)
        return scan_folders(self.spark, [batch_path], self._stored_schema).drop(
            "period"
        )

    def batches(
        self, before: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read all batches, or those with an ID below ``before``, including ``batch_id``.

        If ``near`` is given, the scan is pruned to the periods present in that DataFrame.
        """
        batch_ids = [
            n
            for n in list_batch_ids(self.spark, self.path)
            if before is None or n < before
        ]
        schema = f"{self._stored_schema}, batch_id bigint"
        df = scan_folders(self.spark, [self.path] if batch_ids else [], schema)
        if batch_ids and self._period and near is not None:
            df = df.filter(
                F.col("period").isin(
                    _collect_partition_values(near, F.expr(self._period))
                )
            )
        return df.filter(F.col("batch_id") <= max(batch_ids, default=-1)).drop("period")

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to batch ``before``."""
        return self.batches(before).drop("batch_id")

    def _save(self, df: DataFrame, folder: str) -> None:
        if self._period:
            create_partitioned_writer(
                df.withColumn("period", F.expr(self._period)), "period"
            ).parquet(folder)
        else:
            df.write.parquet(folder)


class UpsertTable(AppendOnlyTable):
    """A merge-on-read table in which each batch replaces all earlier rows with the same keys.

    Write cost is proportional to batch size. Reads scan the key columns of all batches, but full
    rows only in batches that still have current rows. ``period_expr`` must depend only on ``keys``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        period_expr: str | None = None,
    ):
        super().__init__(spark, path, schema, period_expr)
        self.keys = list(keys)

    def read(self, before: int | None = None) -> DataFrame:
        """Read each key's rows from the latest batch that contains the key."""
        return self._newest(self.batches(before))

    def related(self, batch_df: DataFrame, before: int) -> DataFrame:
        """Look up the latest earlier rows for the keys in ``batch_df``. Keys must not be null."""
        return self._newest(
            filter_by_keys(self.batches(before, near=batch_df), batch_df, self.keys)
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        if self.last_batch_id() > 0:
            # Exclude batch 0, often a bulk load, from the aggregation to avoid shuffling it.
            updates_by_key = df.filter("batch_id > 0").groupBy(*self.keys)
            latest_ids_df = stored(
                updates_by_key.agg(F.max("batch_id").alias("newest_batch"))
            )
            pruned_df = df.filter(
                F.col("batch_id").isin(
                    0, *_collect_partition_values(latest_ids_df, F.col("newest_batch"))
                )
            )
            df = null_safe_join(pruned_df, latest_ids_df, self.keys, "left")
            df = df.filter("batch_id = coalesce(newest_batch, 0)")
        return df.select(self.schema.names)


class EventHistory(AppendOnlyTable):
    """An append-only table that supports looking up earlier rows by key without a full scan.

    Each batch is partitioned by ``period_expr``, a low-cardinality SQL expression over ``keys``,
    such as an hour truncated to its day. A lookup for a late row scans only that row's period.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        period_expr: str,
    ):
        super().__init__(spark, path, schema, period_expr)
        self.keys = list(keys)

    def related(self, batch_df: DataFrame, before: int) -> DataFrame:
        """Look up the rows from earlier batches whose keys match a row in ``batch_df``."""
        history_df = self.batches(before, near=batch_df).drop("batch_id")
        return (
            filter_by_keys(history_df, batch_df, self.keys)
            if before > 0
            else history_df
        )


def _collect_partition_values(df: DataFrame, partition_col: Column) -> list[int]:
    """Collect a partition column's distinct values to use as literals for partition pruning."""
    return [value for (value,) in df.select(partition_col).distinct().collect()]


def _list_batch_partitions(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """Map each batch path to its partition names, ordered from oldest batch to newest."""
    batches = [f"{_BATCH_PREFIX}{batch_id}" for batch_id in list_batch_ids(spark, path)]
    partitions_by_batch = filesystem.list_subfolders(
        spark, path, f"{_BATCH_PREFIX}*", "*=*"
    )
    return {
        f"{path}/{batch}": sorted(partitions_by_batch.get(batch, []))
        for batch in batches
    }


def _get_latest_partition_folders(
    partitions_by_batch: Mapping[str, Sequence[str]],
) -> dict[str, str]:
    """Map each partition name to the folder containing its latest version."""
    return {
        name: f"{batch}/{name}"
        for batch, names in partitions_by_batch.items()
        for name in names
    }
