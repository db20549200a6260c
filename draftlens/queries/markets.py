"""Queries for board-level summaries and cross-market comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from draftlens.plans import markets, trends
from draftlens.sources.tables import read_table


def snapshot_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each stored board for duplicate, incomplete, invalid and out-of-order rows."""
    return markets.audit_board_quality(read_table(spark, data_dir, "adp_snapshots"))


def pooled_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank players across all markets and dates, overall and within position."""
    return markets.compute_pooled_ranking(read_table(spark, data_dir, "adp_snapshots"))


def cross_market_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's daily spread across markets and the market that drafts them latest."""
    return markets.compute_cross_market_spread(
        read_table(spark, data_dir, "adp_snapshots")
    )


def market_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure pairwise agreement between markets' latest boards on their common players."""
    return markets.compute_market_agreement(
        read_table(spark, data_dir, "adp_snapshots")
    )


def rookie_draft_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rookie share of each board's picks, by position and overall."""
    snapshots = read_table(spark, data_dir, "adp_snapshots")
    return markets.compute_rookie_share(
        snapshots, read_table(spark, data_dir, "rookies")
    )


def draft_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster players by recent ADP into up to five tiers per market and position."""
    return markets.draft_tiers(
        trends.recent_ranking(read_table(spark, data_dir, "adp_snapshots"))
    )
