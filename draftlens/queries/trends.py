"""Queries for ADP trends and player rank history by market."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from draftlens.jobs.trends import refresh_markets, store_team_history, trend_report
from draftlens.operators.grouped import GroupModel
from draftlens.plans import history, trends
from draftlens.sources.tables import read_table
from draftlens.workspace import unique_scratch_path


def draft_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's current top 250 with rank changes since its first eight days."""
    snapshots = read_table(spark, data_dir, "adp_snapshots")
    return trends.draft_trend(snapshots, read_table(spark, data_dir, "rookies"))


def draft_trend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all trend tables from the delivered CSV files and return the trend report."""
    files = read_table(spark, data_dir, "snapshot_files")
    return trend_report(
        files,
        read_table(spark, data_dir, "rookies"),
        unique_scratch_path(spark, "trends"),
    )


def daily_market_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing dates from captured pages and return the refreshed trend report."""
    return refresh_markets(
        read_table(spark, data_dir, "captured_pages"),
        read_table(spark, data_dir, "snapshot_files"),
        read_table(spark, data_dir, "rookies"),
        unique_scratch_path(spark, "refresh"),
    )


def opening_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank players by pick-weighted ADP over each market's first eight days."""
    return trends.compute_opening_ranking(read_table(spark, data_dir, "adp_snapshots"))


def recent_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank players over each market's latest eight days and flag those nearly always drafted."""
    return trends.add_near_max_flag(
        trends.recent_ranking(read_table(spark, data_dir, "adp_snapshots"))
    )


def daily_draft_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count drafts per market and day."""
    return trends.count_daily_drafts(read_table(spark, data_dir, "adp_snapshots"))


def player_rank_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each player's slope in ranks per year, with its standard error and t-test."""
    return trends.rank_slopes(read_table(spark, data_dir, "adp_snapshots"))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of each market's 20 fastest fallers among regularly drafted players."""
    return trends.top_movers(read_table(spark, data_dir, "adp_snapshots"))


def top_risers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of each market's 20 fastest risers among regularly drafted players."""
    return trends.top_movers(read_table(spark, data_dir, "adp_snapshots"), rising=True)


def top_mover_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a smoothed rank curve for each top mover."""
    return trends.fit_mover_curves(top_movers(spark, data_dir))


def player_history_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect board rows into one sorted array per market and player."""
    return history.build_nested_history(read_table(spark, data_dir, "adp_snapshots"))


def player_trend_residuals(
    spark: SparkSession,
    data_dir: str,
    model: GroupModel | None = None,
    schema: str = "scrape_date date, fitted double",
) -> DataFrame:
    """Compute daily fitted ranks and residuals using a linear fit or a custom per-player model.

    See :func:`draftlens.plans.history.apply_history_model` for the model's inputs and outputs.
    """
    snapshots = read_table(spark, data_dir, "adp_snapshots")
    if model is None:
        return history.compute_trend_residuals(snapshots)
    return history.compute_model_residuals(snapshots, model, schema)


def robust_rank_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an outlier-robust rank slope for each player."""
    return history.fit_robust_slopes(read_table(spark, data_dir, "adp_snapshots"))


def rolling_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling eight-day ranking as of each board date."""
    return history.compute_rolling_ranking(read_table(spark, data_dir, "adp_snapshots"))


def daily_rank_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's rank change since the previous listing and best rank to date."""
    return history.compute_daily_rank_changes(
        read_table(spark, data_dir, "adp_snapshots")
    )


def player_team_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the date ranges over which each player's team and position are unchanged."""
    snapshots = read_table(spark, data_dir, "adp_snapshots")
    return store_team_history(snapshots, unique_scratch_path(spark, "spells"))


def rank_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the change point that best splits each player's rank history into two levels."""
    return history.detect_change_points(read_table(spark, data_dir, "adp_snapshots"))
