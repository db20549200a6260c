"""Materialization of intermediate results to shared storage, so they survive executor loss."""

from __future__ import annotations

import atexit
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from functools import wraps

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from draftlens.sources import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# An Arrow batch of 10,000 text values takes tens of MB, and executors hold several copies off-heap.
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = "6m"

_stages_to_remove: ContextVar[dict[DataFrame, str]] = ContextVar("stages_to_remove")
# Results staged outside a temporary_stages block remain readable until the process exits.
_session_stages: dict[DataFrame, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        root = tempfile.mkdtemp(prefix="draftlens-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def unique_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the shared checkpoint directory."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` and truncate its lineage, for reuse by several downstream steps."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def stored(
    df: DataFrame, replacing: Iterable[DataFrame] = (), **options: str
) -> DataFrame:
    """Stage ``df`` as Parquet and read it back, for use in a join with a larger table.

    This gives the planner accurate size statistics. Spark broadcasts the result if it is within
    ``spark.sql.autoBroadcastJoinThreshold`` and shuffles otherwise, so no join hint is needed.

    The files are deleted when the enclosing :func:`temporary_stages` block exits, or at process
    exit if there is none. ``replacing`` lists results that are no longer needed: those staged in
    the same block are deleted right after the write. ``options`` are passed to the Parquet writer.
    """
    stage_paths = _stages_to_remove.get(_session_stages)
    staged_df = _store(df, stage_paths, **options)
    _delete_stages(
        df.sparkSession,
        [stage_paths.pop(stage) for stage in replacing if stage in stage_paths],
    )
    return staged_df


def _store(df: DataFrame, made: dict[DataFrame, str], **options: str) -> DataFrame:
    spark = df.sparkSession
    path = unique_scratch_path(spark, "stage")
    batch_bytes = spark.conf.get(_ARROW_BATCH_SETTING, _ARROW_BATCH_BYTES)
    with releasing_shuffles(spark), _temporary_conf(
        spark, _ARROW_BATCH_SETTING, batch_bytes
    ):
        df.write.options(**options).parquet(path)
    staged_df = spark.read.schema(df.schema).parquet(path)
    made[staged_df] = path
    return staged_df


def _delete_stages(spark: SparkSession, stages: Iterable[str]) -> None:
    for folder in stages:
        fs, path = filesystem.get_fs_and_path(spark, folder)
        fs.delete(path, True)


@atexit.register
def _delete_session_stages() -> None:
    # If the process was interrupted, the JVM has already shut down.
    with suppress(Py4JError, ConnectionError):
        for staged_df, folder in _session_stages.items():
            _delete_stages(staged_df.sparkSession, [folder])


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up the shuffle files of each write in the block as soon as that write completes.

    Otherwise they stay on executor disks until a later garbage collection.
    """
    with _temporary_conf(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
        yield


@contextmanager
def _temporary_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """On exit, delete the staging folders that :func:`stored` created within the block.

    This prevents long-running jobs from filling shared storage. DataFrames built in the block must
    be written out before it exits, or passed to the yielded function, which stages them in the
    enclosing scope so they remain readable.
    """
    parent_stage_paths = _stages_to_remove.get(_session_stages)
    stage_paths = {}
    token = _stages_to_remove.set(stage_paths)
    try:
        yield lambda df, **options: _store(df, parent_stage_paths, **options)
    finally:
        _stages_to_remove.reset(token)
        _delete_stages(spark, stage_paths.values())


def tidy_job(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Wrap a job in :func:`temporary_stages`. It must return a DataFrame read from its output."""

    @wraps(job)
    def wrapper(*args, **options) -> DataFrame:
        input_dfs = (x for x in (*args, *options.values()) if isinstance(x, DataFrame))
        with temporary_stages(next(input_dfs).sparkSession):
            return job(*args, **options)

    return wrapper
