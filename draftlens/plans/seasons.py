"""Season totals and finish ranks, aggregated from one row per player and game."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from draftlens.functions.arithmetic import to_hundredths, mean_to_one_decimal
from draftlens.functions.scoring import MILESTONES
from draftlens.operators.joins import lookup_join, blocked_self_join
from draftlens.operators.ranking import add_row_numbers
from draftlens.operators.regression import correlation
from draftlens.plans.box_scores import (
    DEFAULT_SCOPE,
    MEASURES,
    TEAM_GAME_KEYS,
    UNKNOWN_KEY,
)
from draftlens.plans.players import enrich_with_roster
from draftlens.workspace import stored


def aggregate_season_points(
    games: DataFrame, keys: Sequence[str], score_col: str = "full_ppr"
) -> DataFrame:
    """Return each group's ``games`` and ``fp``, the exact sum of ``score_col`` rounded to one decimal."""
    grouped = games.withColumn("points", to_hundredths(score_col)).groupBy(*keys)
    return grouped.agg(
        F.expr("count(*) AS games"), mean_to_one_decimal("sum(points)").alias("fp")
    )


def add_finish_rank(totals: DataFrame, partition_cols: Sequence[str] = ()) -> DataFrame:
    """Add ``rank`` by descending ``fp`` within each position, breaking ties by player id."""
    return add_row_numbers(
        totals, [*partition_cols, "position"], ["-fp", "player_id"], "rank"
    )


def season_results(
    games: DataFrame, roster: DataFrame, score_col: str = "full_ppr"
) -> DataFrame:
    """Compute each player's total points over all given games and rank within the roster position."""
    totals = aggregate_season_points(games, ["player_id"], score_col).drop("games")
    return add_finish_rank(enrich_with_roster(totals, roster))


def compare_to_prior_season(games: DataFrame, roster: DataFrame) -> DataFrame:
    """Return each player's season results with the points and rank from exactly one season earlier."""
    player_season_keys = ["season", "player_id"]
    totals = enrich_with_roster(
        aggregate_season_points(games, player_season_keys), roster
    )
    ranked = add_finish_rank(
        totals.select(*player_season_keys, "position", "games", "fp"), ["season"]
    )
    prior_season_window = (
        Window.partitionBy("player_id").orderBy("season").rangeBetween(-1, -1)
    )
    return ranked.withColumns(
        {
            f"prev_{name}": F.max(name).over(prior_season_window)
            for name in ("fp", "rank")
        }
    )


def compute_weekly_standings(
    games: DataFrame, roster: DataFrame, last_week: int = DEFAULT_SCOPE.max_week
) -> DataFrame:
    """Compute cumulative points and position rank for every week from a player's first game."""
    weekly_points = games.groupBy("player_id", "week").agg(
        F.sum(to_hundredths("full_ppr")).alias("points")
    )
    week_window = Window.partitionBy("player_id").orderBy("week")
    # Forward-fill each played week over the following weeks without a game.
    week_ranges = enrich_with_roster(weekly_points, roster).withColumns(
        {
            "so_far": F.sum("points").over(week_window),
            "first_week": F.expr("greatest(week, 1)"),
            "final_week": F.lead("week", default=last_week + 1).over(week_window) - 1,
        }
    )
    filled_weeks = week_ranges.filter("first_week <= final_week").withColumn(
        "shown", F.expr("explode(sequence(first_week, final_week))")
    )
    standings = filled_weeks.select(
        "player_id",
        F.expr("shown AS week"),
        "position",
        F.expr("if(shown = week, points, 0) / 100 AS week_points"),
        mean_to_one_decimal("so_far").alias("fp"),
    )
    return add_finish_rank(standings, ["week"])


def apply_custom_scoring(
    games: DataFrame, roster: DataFrame, rules: DataFrame
) -> DataFrame:
    """Compute each player's points and finish rank under every scoring format in ``rules``."""
    measures = [*MEASURES, *MILESTONES]
    totals = games.groupBy("player_id").agg(
        *(F.expr(f"sum({m}) AS {m}") for m in measures)
    )
    amounts = enrich_with_roster(totals, roster).unpivot(
        ["player_id", "position"], measures, "stat", "amount"
    )
    # Map rules for unknown measures to zero-point rules so that the join does not drop their format.
    is_known = F.col("stat").isin(measures)
    rates = rules.distinct().select(
        "scoring",
        F.when(is_known, F.col("stat")).otherwise(measures[0]).alias("stat"),
        F.when(is_known, to_hundredths("points")).otherwise(0).alias("rate"),
    )
    grouped = amounts.join(rates, "stat").groupBy("scoring", "player_id", "position")
    return add_finish_rank(
        grouped.agg(mean_to_one_decimal("sum(amount * rate)").alias("fp")), ["scoring"]
    )


def aggregate_season_totals(games: DataFrame) -> DataFrame:
    """Aggregate each player's game count, latest week, yards and unrounded points."""
    return games.groupBy("player_id").agg(
        F.expr("count(*) AS games"),
        F.expr("max(week) AS last_week"),
        *(
            F.expr(f"sum({name}) AS {name}")
            for name in ("pass_yards", "rush_yards", "rec_yards")
        ),
        *(
            (F.sum(to_hundredths(name)) / 100).alias(name)
            for name in ("half_ppr", "full_ppr")
        ),
    )


def compute_usage_shares(games: DataFrame, team_totals: DataFrame) -> DataFrame:
    """Compute each player's share of team carries, targets and air yards in the games they played."""
    return (
        lookup_join(_drop_unknown_keys(games), team_totals, TEAM_GAME_KEYS)
        .groupBy("player_id", "posteam")
        .agg(
            F.expr("count(*) AS games"),
            F.expr("sum(carries) AS carries"),
            F.expr("sum(targets) AS targets"),
            F.expr("sum(rec_air_yards) AS air_yards"),
            F.expr("try_divide(sum(carries), sum(team_carries)) AS carry_share"),
            F.expr("try_divide(sum(targets), sum(team_targets)) AS target_share"),
            F.expr(
                "try_divide(sum(rec_air_yards), sum(team_air_yards)) AS air_yard_share"
            ),
        )
    )


def compute_teammate_correlation(games: DataFrame, roster: DataFrame) -> DataFrame:
    """Compute the correlation of points for each pair of teammates over the games both played.

    A positive ``estimate`` means they tend to score well in the same games, a negative one that one
    scores more when the other scores less. A traded player is paired separately within each team.
    """
    join_keys = ["posteam", "game_id"]
    pair_keys = ["posteam", "player_a", "player_b"]
    scores = enrich_with_roster(
        _drop_unknown_keys(games).select(*join_keys, "player_id", "full_ppr"), roster
    )
    scores = scores.withColumns(
        {"player": F.col("player_id"), "points": to_hundredths("full_ppr")}
    )
    pairs = blocked_self_join(
        stored(scores.select(*join_keys, "player", "position", "points")), join_keys
    )
    group_keys = [*pair_keys, "position_a", "position_b"]
    pair_stats = (
        pairs.filter("player_a < player_b")
        .groupBy(*group_keys)
        .agg(
            F.expr("count(*) AS n"),
            F.expr("avg(points_a + points_b) / 100 AS mean_combined"),
            *(
                F.expr(f"regr_{name}(points_b, points_a) AS {name}")
                for name in ("sxx", "sxy", "syy")
            ),
        )
    )
    estimate = correlation().alias("estimate")
    return pair_stats.select(
        *group_keys, F.expr("n AS games"), "mean_combined", estimate
    )


def _drop_unknown_keys(games: DataFrame) -> DataFrame:
    return games.filter(f"'{UNKNOWN_KEY}' NOT IN (player_id, posteam, game_id)")
