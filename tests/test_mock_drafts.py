"""Tests for board-driven mock drafts against hand-computed results. All names are fictional."""

from draftlens.plans.mock_drafts import (
    simulate_mock_drafts,
    score_mock_drafts,
    simulate_snake_draft,
)
from tests.support import day, table, collect_sorted_tuples


def test_snake_draft_reverses_order_and_skips_seats_without_eligible_players():
    picks = simulate_snake_draft(
        ["QB", "QB", "QB", "RB", "K", "RB", "RB"], 2, {"QB": 1, "RB": 2}
    )
    assert list(picks) == [(1, 1, 0), (2, 2, 1), (3, 2, 3), (4, 1, 5), (5, 1, 6)]
    picks = simulate_snake_draft(["RB", "QB", "QB"], 2, {"QB": 1, "RB": 1})
    assert list(picks) == [(1, 1, 0), (2, 2, 1), (4, 1, 2)]


def test_mock_drafts_deduplicate_players_and_score_only_unique_matches(
    spark, any_group_size
):
    board_entries = [
        *[(1, "A.J.", "RB")] * 50,
        (2, None, "RB"),
        (3, "Bo", None),
        (4, "Bo", "RB"),
        (5, "Di", "QB"),
        (5, "Cy", "QB"),
        (6, "Ed", "QB"),
        (None, "Al", "RB"),
        (9, "Twin", "RB"),
    ]
    rows = [dict(zip(("rk", "player", "position"), row)) for row in board_entries]
    rows.append({"scrape_date": day(2), "player": "Defence", "position": "TDSP"})
    boards = table(spark, "adp_snapshots", rows, market_id=1, scrape_date=day(1))
    aliases = table(
        spark, "name_aliases", [{"draft_name": "Di", "roster_name": "D"}], alias_seq=1
    )
    points = [("AJ", 0.1), ("D", 0.2), ("Twin", 5.0), ("Twin", 6.0), ("Bo", 9.0)]
    results = spark.createDataFrame(points, "full_player_name string, fp double")
    scored = score_mock_drafts(
        simulate_mock_drafts(boards, 2, {"QB": 1, "RB": 2}), aliases, results
    )
    assert collect_sorted_tuples(scored.drop("market_id", "scrape_date")) == [
        (1, 1, "A.J.", "RB", 0.1, 0.3),
        (2, 2, "Cy", "QB", None, 0.0),
        (3, 2, "Twin", "RB", None, 0.0),
        (4, 1, "Di", "QB", 0.2, 0.3),
        (5, 1, "Al", "RB", None, 0.3),
    ]
