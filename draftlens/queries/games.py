"""Queries for box scores, season results and per-play features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from draftlens.jobs.seasons import store_box_scores, store_season_results
from draftlens.plans import box_scores, features, seasons
from draftlens.plans.box_scores import (
    ALL_SEASONS,
    DEFAULT_SCOPE,
    TEAM_GAME_KEYS,
    build_player_games,
)
from draftlens.sources.tables import read_table
from draftlens.workspace import unique_scratch_path


def game_box_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return player-game box scores with fantasy points, roster data and team totals."""
    plays = read_table(spark, data_dir, "play_by_play")
    return store_box_scores(
        plays, _read_roster(spark, data_dir), unique_scratch_path(spark, "box-scores")
    )


def passing_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate attempts, yards, touchdowns, interceptions and sacks per passer and game."""
    return box_scores.build_passing_box_score(_read_in_scope_plays(spark, data_dir))


def sack_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sacks per passer and game, including passers with no pass attempts."""
    return box_scores.aggregate_sacks(_read_in_scope_plays(spark, data_dir))


def rushing_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate carries, yards, touchdowns and fumbles per rusher and game, ranked within team."""
    return box_scores.build_rushing_box_score(_read_in_scope_plays(spark, data_dir))


def receiving_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate targets, receptions, yards, touchdowns and fumbles per receiver and game."""
    return box_scores.build_receiving_box_score(_read_in_scope_plays(spark, data_dir))


def team_game_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate carries, targets and air yards per team and game."""
    return box_scores.aggregate_team_totals(_read_in_scope_plays(spark, data_dir)).drop(
        "season"
    )


def team_game_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive numbers to each team's games in the season."""
    plays = DEFAULT_SCOPE.loaded(read_table(spark, data_dir, "play_by_play"))
    return box_scores.assign_game_numbers(plays.select(*TEAM_GAME_KEYS).distinct())


def season_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each player's season points and positional finish rank."""
    player_games = build_player_games(_read_in_scope_plays(spark, data_dir))
    return store_season_results(
        player_games,
        _read_roster(spark, data_dir),
        unique_scratch_path(spark, "results"),
    )


def bonus_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fantasy points per player and game, including yardage milestone bonuses."""
    return box_scores.compute_bonus_points(
        build_player_games(_read_in_scope_plays(spark, data_dir))
    )


def custom_scoring_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute season points and finish ranks for every format in the scoring rules."""
    player_games = build_player_games(_read_in_scope_plays(spark, data_dir))
    rules = read_table(spark, data_dir, "scoring_rules")
    return seasons.apply_custom_scoring(
        player_games, _read_roster(spark, data_dir), rules
    )


def weekly_finish_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's cumulative points and positional rank by week."""
    player_games = build_player_games(_read_in_scope_plays(spark, data_dir))
    return seasons.compute_weekly_standings(player_games, _read_roster(spark, data_dir))


def season_over_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each player's finish in every season to the prior season."""
    player_games = build_player_games(
        ALL_SEASONS.counted(read_table(spark, data_dir, "play_by_play"))
    )
    return seasons.compare_to_prior_season(player_games, _read_roster(spark, data_dir))


def usage_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's share of team carries, targets and air yards."""
    plays = _read_in_scope_plays(spark, data_dir)
    return seasons.compute_usage_shares(
        build_player_games(plays), box_scores.aggregate_team_totals(plays)
    )


def teammate_point_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of per-game fantasy points for each pair of teammates."""
    player_games = build_player_games(_read_in_scope_plays(spark, data_dir))
    return seasons.compute_teammate_correlation(
        player_games, _read_roster(spark, data_dir)
    )


def pass_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fantasy points and situational features for each pass."""
    return features.build_pass_features(_read_all_plays(spark, data_dir)).select(
        *features.PASS_COLUMNS
    )


def rush_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fantasy points and situational features for each rush."""
    rushes = features.build_rush_features(
        _read_all_plays(spark, data_dir), _read_roster(spark, data_dir)
    )
    return rushes.select(*features.RUSH_COLUMNS)


def target_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fantasy points and situational features for each target."""
    targets = features.build_target_features(
        _read_all_plays(spark, data_dir), _read_roster(spark, data_dir)
    )
    return targets.select(*features.TARGET_COLUMNS)


def _read_in_scope_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return DEFAULT_SCOPE.counted(read_table(spark, data_dir, "play_by_play"))


def _read_all_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return ALL_SEASONS.loaded(read_table(spark, data_dir, "play_by_play"))


def _read_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "roster")
