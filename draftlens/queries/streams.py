"""Queries that run a streaming job until it has processed its entire source table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from draftlens.sources.tables import read_table, read_table_stream
from draftlens.streaming.boards import DraftTrend, LatestListings, RankSlopes
from draftlens.streaming.drafts import DraftActivity, RunningAdp
from draftlens.streaming.games import LivePoints
from draftlens.streaming.ingest import PageIngest, SnapshotIngest
from draftlens.workspace import unique_scratch_path


def stream_snapshot_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest streamed snapshot files and return the valid rows from each file's first delivery."""
    job = SnapshotIngest(spark, unique_scratch_path(spark, "snapshot-ingest"))
    return job.catch_up(read_table_stream(spark, data_dir, "snapshot_files"))


def stream_page_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest streamed page captures and return the final status of each market-day."""
    job = PageIngest(spark, unique_scratch_path(spark, "page-ingest"))
    return job.catch_up(read_table_stream(spark, data_dir, "captured_pages"))


def stream_running_adp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each market's season-to-date 12-team board from a stream of picks."""
    job = RunningAdp(spark, unique_scratch_path(spark, "running-adp"))
    return job.catch_up(read_table_stream(spark, data_dir, "draft_picks"))


def stream_draft_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count picks and active drafts per market and hour from a stream of picks."""
    job = DraftActivity(spark, unique_scratch_path(spark, "draft-activity"))
    return job.catch_up(read_table_stream(spark, data_dir, "draft_picks"))


def stream_draft_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trend report from a stream of board rows."""
    rookies = read_table(spark, data_dir, "rookies")
    job = DraftTrend(spark, unique_scratch_path(spark, "draft-trend"), rookies)
    return job.catch_up(read_table_stream(spark, data_dir, "adp_snapshots"))


def stream_latest_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's latest listing from a stream of board rows."""
    job = LatestListings(spark, unique_scratch_path(spark, "latest-listings"))
    return job.catch_up(read_table_stream(spark, data_dir, "adp_snapshots"))


def stream_rank_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's rank slope from a stream of board rows."""
    job = RankSlopes(spark, unique_scratch_path(spark, "rank-slopes"))
    return job.catch_up(read_table_stream(spark, data_dir, "adp_snapshots"))


def stream_live_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fantasy points per player and game from a stream of plays."""
    job = LivePoints(
        spark,
        unique_scratch_path(spark, "live-points"),
        read_table(spark, data_dir, "roster"),
    )
    return job.catch_up(read_table_stream(spark, data_dir, "play_by_play"))
