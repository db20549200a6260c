"""Queries for ratings and model predictions. Each model also writes and logs its holdout error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from draftlens.jobs.forecasts import publish_forecast
from draftlens.plans import forecasts, ratings, seasons
from draftlens.plans.box_scores import ALL_SEASONS, DEFAULT_SCOPE, build_player_games
from draftlens.sources.tables import read_table
from draftlens.workspace import unique_scratch_path


def opponent_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit opponent-adjusted offensive and defensive ratings per team and season."""
    return ratings.fit_team_ratings(
        ALL_SEASONS.counted(read_table(spark, data_dir, "play_by_play"))
    )


def expected_pass_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict expected fantasy points for each pass from its situational features."""
    return _publish_play_forecast(
        forecasts.predict_pass_points(_read_plays(spark, data_dir))
    )


def expected_rush_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict expected fantasy points for each rush from its situational features."""
    roster = read_table(spark, data_dir, "roster")
    return _publish_play_forecast(
        forecasts.predict_rush_points(_read_plays(spark, data_dir), roster)
    )


def expected_target_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict expected fantasy points for each target from its situational features."""
    roster = read_table(spark, data_dir, "roster")
    return _publish_play_forecast(
        forecasts.predict_target_points(_read_plays(spark, data_dir), roster)
    )


def points_over_expected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual to expected points from rushes and targets, per player and season."""
    predictions = forecasts.points_over_expected(_read_plays(spark, data_dir))
    return publish_forecast(
        predictions, "fp", "expected_fp", unique_scratch_path(spark, "surplus")
    )


def season_points_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each drafted player's season points from market ADP data."""
    player_games = build_player_games(
        DEFAULT_SCOPE.counted(read_table(spark, data_dir, "play_by_play"))
    )
    predictions = forecasts.season_points_forecast(
        read_table(spark, data_dir, "adp_snapshots"),
        read_table(spark, data_dir, "name_aliases"),
        read_table(spark, data_dir, "rookies"),
        seasons.season_results(player_games, read_table(spark, data_dir, "roster")),
    )
    return publish_forecast(
        predictions, "fp", "predicted_fp", unique_scratch_path(spark, "season-forecast")
    )


def next_board_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each player's ADP on a market's latest board from earlier boards."""
    predictions = forecasts.next_board_forecast(
        read_table(spark, data_dir, "adp_snapshots")
    )
    return publish_forecast(
        predictions,
        "adp",
        "predicted_adp",
        unique_scratch_path(spark, "board-forecast"),
    )


def _read_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return ALL_SEASONS.loaded(read_table(spark, data_dir, "play_by_play"))


def _publish_play_forecast(predictions: DataFrame) -> DataFrame:
    output_dir = unique_scratch_path(predictions.sparkSession, "expected-points")
    return publish_forecast(
        predictions, "fp", "expected_fp", output_dir, held_out="is_test"
    )
