"""Queries for draft board accuracy against season results, and for player name matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from draftlens.jobs.seasons import accuracy_from_files, accuracy_report, store_crosswalk
from draftlens.plans import accuracy, mock_drafts, players, seasons, trends
from draftlens.plans.box_scores import DEFAULT_SCOPE, build_player_games
from draftlens.sources.schemas import BOARD_KEYS
from draftlens.sources.tables import read_table
from draftlens.workspace import unique_scratch_path


def rank_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write season results and return each board's prediction accuracy by position."""
    return accuracy_report(
        read_table(spark, data_dir, "adp_snapshots"),
        read_table(spark, data_dir, "name_aliases"),
        read_table(spark, data_dir, "play_by_play"),
        read_table(spark, data_dir, "roster"),
        unique_scratch_path(spark, "accuracy"),
    )


def rank_accuracy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write accuracy curves built from raw CSV files and plays, and return accuracy per board."""
    table_names = ("snapshot_files", "name_aliases", "play_by_play", "roster")
    tables = (read_table(spark, data_dir, name) for name in table_names)
    return accuracy_from_files(*tables, unique_scratch_path(spark, "accuracy"))


def accuracy_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth accuracy over time per market and position, with a 95% confidence band."""
    return accuracy.fit_accuracy_curves(
        accuracy.rank_accuracy(*_load_accuracy_inputs(spark, data_dir))
    )


def pooled_accuracy_spline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a penalized accuracy spline per position across markets, with a 95% confidence band."""
    return accuracy.fit_pooled_accuracy_spline(
        accuracy.rank_accuracy(*_load_accuracy_inputs(spark, data_dir))
    )


def daily_draft_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return board rows with normalized names, ranked overall and within position."""
    ranks = accuracy.add_daily_ranks(read_table(spark, data_dir, "adp_snapshots"))
    return players.apply_aliases(
        ranks, read_table(spark, data_dir, "name_aliases")
    ).select(
        *BOARD_KEYS,
        "overall_rank",
        "position_rank",
        "rk",
        "player",
        "clean_name",
        "position",
    )


def positional_accuracy_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the correlation of positional draft rank with finish rank, per board and position."""
    return accuracy.run_positional_correlation_tests(
        *_load_accuracy_inputs(spark, data_dir)
    )


def rank_order_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Spearman correlation of draft order with finish rank, per board and position."""
    return accuracy.rank_order_accuracy(*_load_accuracy_inputs(spark, data_dir))


def draft_value_vs_finish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare latest draft rank to finish by position to find each market's steals and busts."""
    snapshots, aliases, results = _load_accuracy_inputs(spark, data_dir)
    return accuracy.compare_draft_rank_to_finish(
        trends.recent_ranking(snapshots), aliases, results
    )


def pick_value_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a non-increasing curve of season points by pick number for each market."""
    _, aliases, results = _load_accuracy_inputs(spark, data_dir)
    return accuracy.compute_pick_values(
        read_table(spark, data_dir, "draft_picks"), aliases, results
    )


def trend_vs_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize season points by trend direction and rookie status."""
    snapshots, aliases, results = _load_accuracy_inputs(spark, data_dir)
    trend = trends.draft_trend(snapshots, read_table(spark, data_dir, "rookies"))
    return accuracy.summarize_outcomes_by_trend(trend, aliases, results)


def board_mock_draft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a 12-team draft from each daily board and return each squad's season points."""
    snapshots, aliases, results = _load_accuracy_inputs(spark, data_dir)
    return mock_drafts.score_mock_drafts(
        mock_drafts.simulate_mock_drafts(snapshots), aliases, results
    )


def draft_name_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a crosswalk from drafted names to roster IDs, and list unmatched names for review."""
    plays, (season,) = (
        read_table(spark, data_dir, "play_by_play"),
        DEFAULT_SCOPE.seasons,
    )
    output_dir = unique_scratch_path(spark, "crosswalk")
    return store_crosswalk(
        *_read_name_tables(spark, data_dir), plays, season, output_dir
    )


def unmatched_draft_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find drafted names with no match or multiple matches in the season results."""
    roster = read_table(spark, data_dir, "roster")
    return players.find_unmatched_names(*_load_accuracy_inputs(spark, data_dir), roster)


def name_alias_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest roster names within edit distance 1 of each drafted name missing from the roster."""
    return players.suggest_aliases(*_read_name_tables(spark, data_dir))


def player_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group name variants that may refer to the same player."""
    return players.build_identity_groups(*_read_name_tables(spark, data_dir))


def _read_name_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    table_names = ("adp_snapshots", "name_aliases", "roster")
    return [read_table(spark, data_dir, name) for name in table_names]


def _load_accuracy_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the ADP snapshots, name aliases and season results."""
    snapshots, aliases, roster = _read_name_tables(spark, data_dir)
    player_games = build_player_games(
        DEFAULT_SCOPE.counted(read_table(spark, data_dir, "play_by_play"))
    )
    return snapshots, aliases, seasons.season_results(player_games, roster)
