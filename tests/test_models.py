"""Ratings against direct computations, and forecasts on held-out rows."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from draftlens.operators.ranking import MAX_GROUP_ROWS_KEY
from draftlens.plans import forecasts
from draftlens.queries import catalog
from draftlens.sources.tables import read_table
from tests.support import assert_same_rows, connect_duckdb, run_sql_definition

QUERIES = catalog()


def mse(actual, predicted) -> float:
    return ((actual - predicted) ** 2).mean()


def test_choice_strengths_match_reference_for_small_and_large_markets(
    spark, data_dir, setting
):
    setting(MAX_GROUP_ROWS_KEY, 2000)
    pick_orders_query = connect_duckdb(data_dir).sql(
        """SELECT list((market_id, player) ORDER BY pick)
           FROM (SELECT market_id, draft_id, player, min(pick) AS pick FROM draft_picks
                 WHERE player IS NOT NULL GROUP BY ALL)
           GROUP BY market_id, draft_id"""
    )
    pick_orders = [order for (order,) in pick_orders_query.fetchall()]
    draft_counts = Counter(player for order in pick_orders for player in order)
    strength = dict.fromkeys(draft_counts, 1.0)
    for _ in range(10):
        exposure = defaultdict(float)
        for order in pick_orders:
            remaining_strength = np.cumsum(
                [strength[player] for player in order[::-1]]
            )[::-1]
            for player, draft_exposure in zip(order, np.cumsum(1 / remaining_strength)):
                exposure[player] += draft_exposure
        strength = {
            player: (1 + n) / (1 + exposure[player])
            for player, n in draft_counts.items()
        }

    rows = QUERIES["draft_choice_strength"](spark, data_dir).collect()
    assert {row[:2]: row.drafts for row in rows} == draft_counts
    assert {row[:2]: row.strength for row in rows} == approx(strength, rel=1e-9)


def test_team_ratings_match_ridge_regression_solution(spark, data_dir):
    team_games = connect_duckdb(data_dir).sql(
        """WITH sides AS (
               SELECT season, game_id, posteam, sum(coalesce(yards_gained, 0)) AS yards
               FROM play_by_play
               WHERE week <= 16 AND play_type IN ('pass', 'run') AND posteam IS NOT NULL
                 AND game_id != '2011120406'
               GROUP BY season, game_id, posteam
               QUALIFY count(*) OVER (PARTITION BY season, game_id) = 2)
           SELECT season, a.posteam AS team, b.posteam AS opponent, a.yards
           FROM sides a JOIN sides b USING (season, game_id) WHERE a.posteam != b.posteam"""
    )
    ratings = (
        QUERIES["opponent_adjusted_ratings"](spark, data_dir).orderBy("team").toPandas()
    )
    for season, games in team_games.df().groupby("season"):
        season_ratings, teams = ratings[ratings.season == season], np.unique(games.team)
        design = (
            np.hstack(
                [games[[column]].to_numpy() == teams for column in ("team", "opponent")]
            )
            * 1
        )
        regularized_gram = design.T @ design + 4 * np.eye(2 * len(teams))
        expected = np.linalg.solve(
            regularized_gram, design.T @ (games.yards - games.yards.mean())
        )
        assert dict(zip(season_ratings.team, season_ratings.games)) == Counter(
            games.team
        )
        assert list(season_ratings.season_mean) == approx(
            [games.yards.mean()] * len(teams)
        )
        assert [*season_ratings.offence, *season_ratings.defence] == approx(
            expected, abs=0.002
        )


def test_tiers_cover_recent_ranking_and_converge(spark, data_dir):
    tiers = QUERIES["draft_tiers"](spark, data_dir).toArrow()
    columns = ["market_id", "rk", "player", "position", "adp"]
    ranking = run_sql_definition("recent_ranking", data_dir).select(columns).drop_null()
    assert_same_rows(tiers.select(columns), ranking)
    for _, group in tiers.to_pandas().groupby(["market_id", "position"]):
        centers = group.groupby("tier").adp.mean()
        assert len(centers) == min(5, group.adp.nunique())
        assert list(group.center) == approx(list(centers[group.tier]))
        min_distances = np.abs(group[["adp"]].to_numpy() - centers.to_numpy()).min(
            axis=1
        )
        assert list((group.adp - group.center).abs()) == approx(min_distances, abs=1e-6)


@pytest.mark.parametrize(
    "role, needs, ratio",
    [("pass", [], 0.92), ("rush", [], 0.99), ("target", ["air_yards"], 0.95)],
)
def test_play_models_beat_mean_baseline_on_held_out_weeks(
    spark, data_dir, caplog, role, needs, ratio
):
    with caplog.at_level("INFO", "draftlens"):
        scored = QUERIES[f"expected_{role}_points"](spark, data_dir).toPandas()
    plays = run_sql_definition(f"{role}_features", data_dir).to_pandas()
    assert sorted(scored.fp) == sorted(
        plays.dropna(subset=["fp", "yardline_100", *needs]).fp
    )
    assert np.isfinite(scored.expected_fp).all() and scored.is_test.equals(
        scored.week > 12
    )
    test = scored[scored.is_test]
    train = scored[~scored.is_test]
    assert mse(test.fp, test.expected_fp) <= ratio * mse(test.fp, train.fp.mean())
    assert f"{len(test)} held-out rows" in caplog.text


def test_held_out_labels_do_not_leak_into_play_model(spark, data_dir):
    plays = read_table(spark, data_dir, "play_by_play")
    perturbed_plays = plays.withColumn(
        "yards_gained", F.expr("yards_gained + if(week > 12, 50, 0)")
    )
    before, after = (
        forecasts.predict_pass_points(df).drop("fp") for df in (plays, perturbed_plays)
    )
    assert_same_rows(after, before)


def test_expected_points_match_totals_and_beat_role_mean_baseline(spark, data_root):
    dataset_dir = str(data_root / "sf0.1")
    opportunities = connect_duckdb(dataset_dir).sql(
        """SELECT season, unnest([rusher_player_id, receiver_player_id]) AS player_id,
                  unnest(['rush', 'target']) AS role,
                  yards_gained / 10 + 6 * touchdown + unnest([0, complete_pass / 2]) AS fp
           FROM play_by_play WHERE week <= 16 AND yardline_100 IS NOT NULL"""
    )
    opportunities = opportunities.df().dropna()
    keys = ["season", "player_id"]
    by_player = opportunities.assign(
        usual=opportunities.groupby("role").fp.transform("mean")
    ).groupby(keys)
    result = (
        QUERIES["points_over_expected"](spark, dataset_dir).orderBy(*keys).toPandas()
    )
    assert list(result.chances) == list(by_player.size())
    assert list(result.fp) == approx(list(by_player.fp.sum()))
    assert result.expected_fp.sum() == approx(result.fp.sum(), rel=0.05)
    assert mse(result.surplus, 0) < mse(by_player.fp.sum(), by_player.usual.sum())


def test_season_forecasts_beat_position_mean_baseline(spark, data_dir):
    result = QUERIES["season_points_forecast"](spark, data_dir).toPandas()
    drafted = connect_duckdb(data_dir).sql(
        "SELECT DISTINCT player FROM adp_snapshots WHERE adp IS NOT NULL AND position != 'TDSP'"
    )
    names = (
        run_sql_definition("clean_names", data_dir)
        .to_pandas()
        .merge(drafted.df().dropna())
        .clean_name
    )
    season_results = run_sql_definition("season_results", data_dir).to_pandas()
    unambiguous_results = season_results.drop_duplicates("full_player_name", keep=False)
    expected = unambiguous_results[unambiguous_results.full_player_name.isin(names)]
    assert sorted(zip(result.player_id, result.fp)) == sorted(
        zip(expected.player_id, expected.fp)
    )
    baseline = result.groupby("position", dropna=False).fp.transform("mean")
    assert mse(result.fp, result.predicted_fp) <= 0.8 * mse(result.fp, baseline)


def test_board_forecasts_beat_previous_adp_baseline_without_leakage(spark, data_dir):
    forecast = QUERIES["next_board_forecast"](spark, data_dir)
    quotes = run_sql_definition("daily_quotes", data_dir).to_pandas()
    keys = ["market_id", "player"]
    history = quotes.sort_values("scrape_date").groupby(keys)
    is_last_day = quotes.scrape_date == quotes.groupby(
        "market_id"
    ).scrape_date.transform("max")
    expected = quotes.assign(prev_adp=history.adp.shift())[
        is_last_day & (history.cumcount() >= 3)
    ]
    result = forecast.toPandas()
    assert sorted(result[expected.columns].values.tolist()) == sorted(
        expected.values.tolist()
    )
    adp = result.adp.astype(float)
    prev_adp = result.prev_adp.astype(float)
    assert mse(adp, result.predicted_adp) <= 0.9 * mse(adp, prev_adp)

    perturbed_adp_expr = (
        "adp + if(scrape_date = max(scrape_date) OVER (PARTITION BY market_id), 40, 0)"
    )
    snapshots = read_table(spark, data_dir, "adp_snapshots")
    perturbed_forecast = forecasts.next_board_forecast(
        snapshots.withColumn("adp", F.expr(perturbed_adp_expr))
    )
    assert_same_rows(
        *(df.select(*keys, "predicted_adp") for df in (perturbed_forecast, forecast))
    )
