"""Learned expectations: what a play is worth, what a player will score, where an ADP goes next.

Every result has a ``baseline`` column, the naive guess that the model is measured against.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from draftlens.functions.names import is_individual
from draftlens.operators.joins import null_safe_join
from draftlens.operators.ridge import Ridge
from draftlens.plans import features
from draftlens.plans.accuracy import filter_unambiguous_results
from draftlens.plans.markets import daily_quotes
from draftlens.plans.players import join_outcomes, add_rookie_flag
from draftlens.sources.schemas import MARKET_PLAYER_KEYS
from draftlens.workspace import stored

# Play models train on the weeks up to this one and are tested on the rest.
LAST_TRAINING_WEEK = 12
# An ADP is forecast only after this many earlier quotes.
MIN_QUOTES = 3

# Positions with an effect of their own. All others, new ones included, share the intercept.
_POSITION_FEATURES = [
    f"int(position <=> '{position}')" for position in ("QB", "RB", "WR", "TE")
]

# Model inputs are held to what a field allows, so that one corrupt value cannot tilt a fit.
_YARDLINE = "least(greatest(yardline_100, 0), 100)"
_DEPTH = "least(greatest(coalesce(air_yards, 0), -30), 100)"
_CP = "least(greatest(coalesce(nanvl(cp, NULL), 0.65D), 0), 1)"

_RUSH_FEATURES = [_YARDLINE, *(f"exp(-{_YARDLINE} / {yards})" for yards in (2, 5, 15))]


def _build_throw_features(run_after_catch: str) -> list[str]:
    """A throw earns its yards if caught, and more often a touchdown the less field is left."""
    room = f"greatest({_YARDLINE} - {_DEPTH}, 0)"
    if_caught = [
        "1",
        _DEPTH,
        f"least(greatest(coalesce(nanvl({run_after_catch}, NULL), 0), -30), 100)",
        f"int({room} = 0)",
        *(f"exp(-{room} / {yards})" for yards in (5, 15)),
    ]
    return [_YARDLINE, _DEPTH, *(f"{_CP} * {term}" for term in if_caught)]


def predict_pass_points(plays: DataFrame) -> DataFrame:
    """Every pass with ``expected_fp``, what such a pass earned in the training weeks."""
    terms = [*_build_throw_features("xyac_mean_yardage"), "season_c"]
    return _score_plays(features.build_pass_features(plays), terms)


def predict_rush_points(plays: DataFrame, roster: DataFrame) -> DataFrame:
    """Every rush with ``expected_fp``, from its field position and the rusher's position."""
    terms = [*_RUSH_FEATURES, *_POSITION_FEATURES, "season_c"]
    return _score_plays(features.build_rush_features(plays, roster), terms, "position")


def predict_target_points(plays: DataFrame, roster: DataFrame) -> DataFrame:
    """Every target of known depth with ``expected_fp``, from what was known at the throw."""
    targets = features.build_target_features(plays, roster).filter(
        "air_yards IS NOT NULL"
    )
    terms = [
        *_build_throw_features("xyac_median_yardage"),
        *_POSITION_FEATURES,
        "season_c",
    ]
    return _score_plays(targets, terms, "position")


def points_over_expected(plays: DataFrame) -> DataFrame:
    """Per season and player: the ``surplus`` of points over what the rushes and targets promised.

    Each chance is scored by a model trained on other games. The baseline is its role's mean.
    """
    located = plays.filter("yardline_100 IS NOT NULL")
    credited = features.explode_play_roles(located, ["rusher", "receiver"]).filter(
        "points IS NOT NULL"
    )
    unknowns = ["int(air_yards IS NULL)", "int(nanvl(cp, NULL) IS NULL)"]
    by_role = {
        "rusher": _RUSH_FEATURES,
        "receiver": ["1", *_build_throw_features("xyac_median_yardage"), *unknowns],
    }
    terms = [
        f"if(role = '{role}', {term}, 0)" for role in by_role for term in by_role[role]
    ]
    expected = Ridge("points / 100", terms).cross_fit(credited, unit="game_id")
    role_means = credited.groupBy("role").agg(F.expr("avg(points) / 100 AS baseline"))
    return (
        credited.join(stored(role_means), "role", "left")
        .groupBy("season", "player_id")
        .agg(
            F.expr("count(*) AS chances"),
            F.expr("sum(points) / 100 AS fp"),
            F.sum(expected).alias("expected_fp"),
            F.expr("sum(baseline) AS baseline"),
        )
        .withColumn("surplus", F.expr("fp - expected_fp"))
    )


def season_points_forecast(
    snapshots: DataFrame, aliases: DataFrame, rookies: DataFrame, results: DataFrame
) -> DataFrame:
    """Each drafted player's ``predicted_fp`` from the markets' opinion, learned on other players.

    The baseline is the mean of the player's position.
    """
    # Quotes beyond the undrafted pick say no more than that the player is an afterthought.
    price = "least(greatest(double(adp), 1), 300)"
    opinions = (
        snapshots.filter(is_individual())
        .dropna(subset=["player", "adp"])
        .groupBy("player")
        .agg(
            F.expr("count(*) AS quotes"),
            F.expr(f"sum(ln({price})) AS log_total"),
            F.expr(f"min({price}) AS best"),
        )
    )
    labels = ["player_id", "position", "fp"]
    outcomes = filter_unambiguous_results(results).select("full_player_name", *labels)
    players = stored(
        join_outcomes(add_rookie_flag(opinions, rookies), aliases, outcomes)
        .groupBy(*labels)
        .agg(
            F.expr("exp(sum(log_total) / sum(quotes)) AS typical"),
            F.expr("min(best) AS best"),
            F.expr("sum(quotes) AS quotes"),
            F.expr("max(rookie) AS rookie"),
        )
    )
    terms = [
        "typical",
        "ln(typical)",
        "ln(best)",
        "ln(quotes)",
        "rookie",
        *(
            f"{position} * {term}"
            for position in _POSITION_FEATURES
            for term in ("1", "ln(typical / 100)")
        ),
    ]
    predicted = Ridge("fp", terms).cross_fit(players, unit="player_id")
    position_means = players.groupBy("position").agg(F.expr("avg(fp) AS baseline"))
    scored = players.select(*labels, predicted.alias("predicted_fp"))
    return null_safe_join(scored, position_means, ["position"], "left")


def next_board_forecast(snapshots: DataFrame) -> DataFrame:
    """Each player's ``predicted_adp`` on a market's latest board, learned from the earlier ones.

    A day's ADP rests on few drafts, so the model learns how far a quote falls back toward the
    player's recent averages. The baseline is the previous quote.
    """
    by_date = Window.partitionBy(*MARKET_PLAYER_KEYS).orderBy("scrape_date")
    price = F.col("adp").cast("double")
    previous = F.lag("adp").over(by_date)
    pulls = {
        f"pull_{days}": F.avg(price).over(by_date.rowsBetween(-days, -1)) - previous
        for days in (3, 8, 21)
    }
    earlier = F.row_number().over(by_date) - 1
    daily = daily_quotes(snapshots)
    quotes = stored(
        daily.withColumns({"prev_adp": previous, "earlier": earlier, **pulls})
    )
    last_days = stored(
        quotes.groupBy("market_id").agg(F.expr("max(scrape_date) AS last_day"))
    )
    usable = quotes.filter(f"earlier >= {MIN_QUOTES}").join(
        last_days, "market_id", "left"
    )
    model = Ridge("adp - prev_adp", [*pulls, "pull_21 / earlier"])
    change = model.fit(usable.filter("scrape_date < last_day"))
    return usable.filter("scrape_date = last_day").select(
        *MARKET_PLAYER_KEYS,
        "scrape_date",
        "adp",
        "prev_adp",
        (F.col("prev_adp") + change).alias("predicted_adp"),
        F.expr("double(prev_adp) AS baseline"),
    )


def evaluate_predictions(held_out: DataFrame, actual: str, predicted: str) -> DataFrame:
    """One row: the number of held-out rows, and the mean squared error of model and baseline."""
    return held_out.selectExpr(
        "count(*) AS n",
        f"avg(pow({actual} - {predicted}, 2)) AS mse",
        f"avg(pow({actual} - baseline, 2)) AS baseline_mse",
    )


def _score_plays(plays: DataFrame, terms: Sequence[str], *shown: str) -> DataFrame:
    """Score all plays by a model of the training weeks. The baseline is those weeks' mean."""
    known = plays.dropna(subset=["fp", "yardline_100"])
    training = known.filter(f"week <= {LAST_TRAINING_WEEK}")
    return known.select(
        "season",
        "week",
        "game_id",
        "play_id",
        *shown,
        F.expr(f"week > {LAST_TRAINING_WEEK} AS is_test"),
        "fp",
        Ridge("fp", terms).fit(training).alias("expected_fp"),
        training.agg(F.avg("fp")).scalar().alias("baseline"),
    )
