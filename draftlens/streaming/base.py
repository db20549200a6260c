"""Shared support for streaming jobs: checkpointing, idempotent writes and deduplication.

Late data is always accepted, so there are no watermarks. State that is about the size of a job's
result is kept in Spark's state store. State that grows with the number of events, such as the
deduplication history, is kept in Parquet tables instead so that it uses no executor memory.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from draftlens.operators.joins import filter_by_keys
from draftlens.sources.partitions import EventHistory, UpsertTable
from draftlens.workspace import temporary_stages


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoint and tables in one output folder.

    On restart, Spark replays the uncommitted micro-batch with the same ID. Jobs read their tables
    as of the previous batch and write under the current ID, which gives exactly-once semantics.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply streaming transformations before micro-batches are passed to :meth:`process`."""
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main table."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start from the checkpoint. Trigger every ``interval``, or use ``availableNow`` if unset."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self._process_and_tidy)
            .option("checkpointLocation", f"{self.output}/progress")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all input that has arrived since the last run and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def _process_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        with temporary_stages(self.spark):
            self.process(batch_df, batch_id)


class AggregateJob(StreamJob):
    """Upserts the output of the streaming aggregation defined by :meth:`prepare` into a table."""

    def __init__(
        self, spark: SparkSession, output: str, schema: str, keys: Sequence[str]
    ):
        super().__init__(spark, output)
        self.table = UpsertTable(spark, f"{output}/current", schema, keys)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= self.table.last_batch_id():
            # Spark only commits aggregation state once the batch is fully consumed, even on replay.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.table.write(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


def record_new_events(
    history: EventHistory,
    events_df: DataFrame,
    batch_id: int,
    group_keys: Sequence[str],
) -> DataFrame:
    """Append new events to the history and return all events in the affected groups.

    Events are deduplicated on all columns, none of which may be null. ``group_keys`` must include
    the history's keys.
    """
    existing_df = history.related(events_df, before=batch_id)
    new_df = history.write(
        events_df.distinct().join(existing_df, events_df.columns, "left_anti"), batch_id
    )
    return new_df.unionByName(filter_by_keys(existing_df, new_df, group_keys))
