"""Tests for rankings, trends and per-player models against hand-computed results."""

import numpy as np
import pytest

from draftlens.plans import history, markets, trends
from draftlens.workspace import materialize, stored
from tests.support import assert_same_rows, day, table, collect_sorted_tuples


def boards(spark, *rows, **defaults):
    defaults = {
        "market_id": 1,
        "scrape_date": day(1),
        "picks": 1,
        "position": "RB",
        **defaults,
    }
    return table(spark, "adp_snapshots", list(rows), **defaults)


def test_adp_is_weighted_and_rounded_half_even_before_ranking(spark):
    adp_rows = [
        *(("Zed", 4.96, 1), ("Abe", 5.04, 1), ("Even", 2.25, 1), ("Odd", 2.75, 1)),
        *(
            ("Mix", 10, 1),
            ("Mix", 20, 3),
            ("Gap", 1, 1),
            ("Gap", None, 1),
            (None, 1, 0),
        ),
    ]
    snapshots_df = boards(
        spark, *(dict(zip(("player", "adp", "picks"), row)) for row in adp_rows)
    )
    assert collect_sorted_tuples(
        trends.compute_opening_ranking(snapshots_df), "rk", "player", "adp", "picks"
    ) == [
        (1, "Even", 2.2, 1),
        (2, "Odd", 2.8, 1),
        (3, "Abe", 5.0, 1),
        (4, "Zed", 5.0, 1),
        (5, "Mix", 17.5, 4),
        (6, "Gap", None, 2),
        (7, None, None, 0),
    ]


def test_windows_span_eight_days_and_may_overlap(spark):
    snapshots_df = boards(
        spark, *({"scrape_date": day(day_num)} for day_num in range(1, 13))
    )
    window_rows = collect_sorted_tuples(
        trends.filter_to_windows(snapshots_df, ["opening", "recent"]),
        "edge",
        "scrape_date",
    )
    opening_days = range(1, 9)
    recent_days = range(5, 13)
    assert window_rows == [("opening", day(n)) for n in opening_days] + [
        ("recent", day(n)) for n in recent_days
    ]


def test_traded_player_has_two_rows_and_new_player_gets_default_start_rank(spark):
    snapshots_df = boards(
        spark,
        {"player": "Abe", "adp": 9, "scrape_date": day(1)},
        {"player": "Abe", "adp": 2, "team": "X"},
        {"player": "Abe", "adp": 3, "team": "Y"},
        {"player": "B.J.", "adp": 1, "position": None},
        {"player": "Cut", "adp": 4},
        scrape_date=day(20),
    )
    rookies_df = table(
        spark,
        "rookies",
        [{"player": name} for name in ("B.J.", "B.J.", "abe")],
        rookie=1,
    )
    trend_df = trends.draft_trend(snapshots_df, rookies_df, max_rank=3)
    assert collect_sorted_tuples(
        trend_df, "rk", "player", "start_rank", "diff", "pos_rank", "rookie"
    ) == [
        (1, "B.J.", 300, -299, "NA1", 1),
        (2, "Abe", 1, 1, "RB1", 0),
        (3, "Abe", 1, 2, "RB2", 0),
    ]


def test_near_max_flag_uses_exclusive_threshold(spark):
    listings_df = boards(spark, *({"picks": picks} for picks in (13, 9, 8, None)))
    flags = collect_sorted_tuples(
        trends.add_near_max_flag(listings_df), "picks", "near_max"
    )
    assert flags == [(8, False), (9, True), (13, True), (None, False)]


def test_custom_linear_model_matches_built_in_residuals(spark):
    def fit_linear_model(group):
        x = group["year"] - 2020
        degree = min(len(set(group["year"])) - 1, 1)
        coefficients = np.polyfit(x, group["rk"], degree, w=np.sqrt(group["rows"]))
        return {
            "scrape_date": group["scrape_date"],
            "fitted": np.polyval(coefficients, x),
        }

    ranks = [
        ("Abe", 1, 5),
        ("Abe", 1, 9),
        ("Abe", 2, 4),
        ("Abe", 9, 1),
        ("Abe", 10, None),
    ]
    ranks += [(None, 1, 2), (None, 1, 3)]
    rows = (
        {"player": name, "scrape_date": day(day_num), "rk": rk}
        for name, day_num, rk in ranks
    )
    snapshots_df = boards(spark, *rows)
    residuals_df = history.compute_model_residuals(
        snapshots_df, fit_linear_model, "scrape_date date, fitted double"
    )
    assert_same_rows(residuals_df, history.compute_trend_residuals(snapshots_df))


@pytest.mark.parametrize("counted", [False, True])
def test_custom_model_receives_raw_ranks(spark, counted):
    def fit_median_model(group):
        ranks = group["rk"].repeat(group["rows"]) if counted else group["rk"]
        return {
            "scrape_date": group["scrape_date"],
            "fitted": [np.median(ranks)] * len(group["rk"]),
        }

    rows = (
        {"scrape_date": day(day_num), "rk": rk}
        for day_num, rk in [(1, 1), (1, 1), (1, 100), (2, 2)]
    )
    residuals_df = history.compute_model_residuals(
        boards(spark, *rows),
        fit_median_model,
        "scrape_date date, fitted double",
        counted,
    )
    assert collect_sorted_tuples(residuals_df, "rk", "fitted") == [
        (1, 1.5),
        (1, 1.5),
        (2, 1.5),
        (100, 1.5),
    ]


@pytest.mark.parametrize("block_markets", [1000, 1])
def test_compares_markets_sharing_only_high_frequency_players(spark, block_markets):
    players_by_market = {1: "abcx", 2: "cbay", 3: "abz", 4: "ab"}
    rows = [
        {"market_id": market_id, "player": player, "rk": rank}
        for market_id, players in players_by_market.items()
        for rank, player in enumerate(players, 1)
    ]
    agreement_df = markets.compute_market_agreement(
        boards(spark, *rows), 3, block_markets
    )
    assert collect_sorted_tuples(agreement_df) == [(1, 2, 3, -1.0, 4 / 3)]


def test_daily_draft_count_is_max_picks_regardless_of_duplicate_loads(spark):
    picks_by_market_day = {
        (1, 1): [7, 3, None],
        (1, 2): [4, 5] * 2,
        (1, 3): [None, None],
        (2, 1): [0],
    }
    rows = [
        {"market_id": market_id, "scrape_date": day(day_num), "picks": picks}
        for (market_id, day_num), pick_counts in picks_by_market_day.items()
        for picks in pick_counts
    ]
    assert collect_sorted_tuples(
        trends.count_daily_drafts(table(spark, "adp_snapshots", rows))
    ) == [
        (1, day(1), 7),
        (1, day(2), 5),
        (1, day(3), None),
        (2, day(1), 0),
    ]


def test_top_movers_scans_snapshots_only_for_sums_recent_days_and_history(
    spark, monkeypatch, capsys
):
    def explain_and_store(df):
        df.explain()
        return stored(df)

    monkeypatch.setattr(trends, "stored", explain_and_store)
    rows = [{"scrape_date": day(n), "rk": n} for n in range(1, 13)]
    source_df = materialize(boards(spark, *rows, player="Abe"))
    movers_df = explain_and_store(trends.top_movers(source_df))
    assert capsys.readouterr().out.count("Scan ExistingRDD") == 3
    assert collect_sorted_tuples(movers_df, "mover_rank", "estimate") == [(1, 365)] * 12
