"""Queries over the draft pick log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from draftlens.jobs.drafts import (
    count_distinct_drafted,
    reconcile,
    screen_drafts,
    store_daily_boards,
)
from draftlens.plans import drafts, estimates, ratings, squads
from draftlens.plans.box_scores import DEFAULT_SCOPE, build_player_games
from draftlens.sources.tables import read_table
from draftlens.workspace import unique_scratch_path


def range_adp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an ADP board for each requested market, date range and league size."""
    requests = read_table(spark, data_dir, "range_requests")
    return drafts.build_range_boards(requests, _read_picks(spark, data_dir))


def daily_adp_from_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each market's daily 12-team board."""
    return store_daily_boards(
        _read_picks(spark, data_dir), unique_scratch_path(spark, "boards")
    )


def board_log_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write mismatches between published boards and the pick log, and return each row's status."""
    snapshots = read_table(spark, data_dir, "adp_snapshots")
    return reconcile(
        snapshots,
        _read_picks(spark, data_dir),
        unique_scratch_path(spark, "reconciled"),
    ).select(
        "market_id",
        "scrape_date",
        "player",
        "status",
        "board_adp",
        "log_adp",
        "adp_gap",
        "board_picks",
        "log_picks",
    )


def draft_log_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid drafts and return validation results for every draft."""
    return screen_drafts(
        _read_picks(spark, data_dir), unique_scratch_path(spark, "screening")
    )


def player_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's availability rate at the start of each round in 12-team drafts."""
    return drafts.compute_availability(_read_picks(spark, data_dir))


def position_share_by_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each position's share of picks by market, league size and round."""
    return drafts.compute_position_shares(_read_picks(spark, data_dir))


def draft_reaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far ahead of the last published ADP each drafter picked."""
    snapshots = read_table(spark, data_dir, "adp_snapshots")
    return squads.compute_draft_reaches(_read_picks(spark, data_dir), snapshots)


def drafted_together_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 player pairs most often drafted to the same squad in each market."""
    return squads.find_co_drafted_pairs(_read_picks(spark, data_dir))


def drafted_team_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the squads in each draft by season points from their optimal weekly lineups."""
    return squads.compute_standings(
        _read_picks(spark, data_dir),
        read_table(spark, data_dir, "name_aliases"),
        build_player_games(
            DEFAULT_SCOPE.counted(read_table(spark, data_dir, "play_by_play"))
        ),
        read_table(spark, data_dir, "roster"),
    )


def player_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the win rate of squads that drafted each player to the rate expected by chance."""
    return squads.compute_win_rates(
        _read_picks(spark, data_dir), drafted_team_standings(spark, data_dir)
    )


def draft_choice_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each player's strength from pick order with a Plackett-Luce model."""
    return ratings.fit_plackett_luce(_read_picks(spark, data_dir))


def approx_pick_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of each player's pick number in 12-team drafts."""
    return estimates.estimate_pick_quantiles(
        drafts.filter_by_league_size(_read_picks(spark, data_dir))
    )


def approx_distinct_drafted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct drafts and players per day, month and overall from saved daily sketches."""
    return count_distinct_drafted(
        _read_picks(spark, data_dir), unique_scratch_path(spark, "summaries")
    )


def frequent_first_round_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find players who account for at least 0.2% of all first-round picks."""
    return estimates.find_frequent_first_rounders(_read_picks(spark, data_dir))


def sampled_adp_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate 12-team ADP per market from a 10% sample of drafts, with a 95% margin of error."""
    return estimates.estimate_adp_from_sample(
        drafts.filter_by_league_size(_read_picks(spark, data_dir))
    )


def _read_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "draft_picks")
