"""Scalability tests for shuffles and partition sizes when no table is small enough to broadcast."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from draftlens import workspace
from draftlens.jobs.drafts import screen_drafts
from draftlens.operators.ranking import MAX_GROUP_ROWS_KEY
from draftlens.plans import accuracy, drafts, history, markets, ratings, squads
from draftlens.sources.schemas import BOARD_KEYS
from tests.support import day, utc_timestamp, table, collect_sorted_tuples

# Each fixture table has ROWS rows, and each task should process ROWS / TASKS of them.
ROWS, TASKS = 480, 16


@pytest.fixture
def shuffles(setting, monkeypatch, capsys):
    """Return a function listing the columns, keys and partition count of a query's shuffles."""
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.draftlens.taskRows", ROWS // TASKS)

    def explain_and_store(df, created, store=workspace._store, **options):
        df.explain("formatted")
        return store(df, created, **options)

    def list_shuffles(df):
        df.explain("formatted")
        pattern = (
            r"Exchange\nInput \[\d+\]: (.*)\nArguments: hashpartitioning\((.*), (\d+)\)"
        )
        return [
            (
                set(re.findall(r"(\w+)#", columns)),
                set(re.findall(r"(\w+)#", keys)),
                int(partitions),
            )
            for columns, keys, partitions in re.findall(
                pattern, capsys.readouterr().out
            )
        ]

    monkeypatch.setattr(workspace, "_store", explain_and_store)
    return list_shuffles


@pytest.fixture
def picks(spark):
    rng = np.random.default_rng(3)
    rows = [
        {"market_id": draft % 2, "draft_id": draft, "pick": pick, "seat": 1 + pick % 12}
        | {"player": f"P{player}", "position": "QB"}
        for draft, size in enumerate([12, 24] * 10 + [120])
        for pick, player in enumerate(rng.permutation(size + 5)[:size], 1)
    ]
    return table(
        spark,
        "draft_picks",
        rows,
        draft_date=day(1),
        num_teams=12,
        picked_at=utc_timestamp(1),
    )


@pytest.fixture
def snapshots(spark):
    rows = [
        {
            "market_id": market,
            "scrape_date": day(day_number),
            "player": f"P{(rk + day_number // 5) % 12}",
        }
        | {"rk": rk, "adp": rk}
        for market in range(4)
        for day_number in range(10)
        for rk in range(1, 13)
    ]
    return table(spark, "adp_snapshots", rows, position="QB", picks=1)


def test_plackett_luce_iterations_do_not_reshuffle_picks(picks, shuffles):
    exchanges = shuffles(ratings.fit_plackett_luce(picks, updates=3))
    assert sum("pick" in columns for columns, *_ in exchanges) == 1


def test_plackett_luce_matches_reference_with_split_groups_and_oversized_draft(
    picks, setting
):
    setting(MAX_GROUP_ROWS_KEY, 100)
    players_by_draft, strength = {}, {}
    for draft, _, *player in collect_sorted_tuples(
        picks, "draft_id", "pick", "market_id", "player"
    ):
        players_by_draft.setdefault(draft, []).append(tuple(player))
    draft_counts = Counter(
        player for players in players_by_draft.values() for player in players
    )
    for _ in range(2):
        exposure = Counter()
        for players in players_by_draft.values():
            suffix_sums = np.cumsum(
                [strength.get(player, 1) for player in reversed(players)]
            )[::-1]
            exposure.update(dict(zip(players, np.cumsum(1 / suffix_sums))))
        strength = {
            player: (1 + n) / (1 + exposure[player])
            for player, n in draft_counts.items()
        }
    actual = ratings.fit_plackett_luce(picks.union(picks), updates=2).collect()
    assert {row[:2]: row.drafts for row in actual} == draft_counts
    assert {row[:2]: row.strength for row in actual} == pytest.approx(strength)


def test_spearman_accuracy_partitions_scale_with_row_count(spark, snapshots, shuffles):
    final_ranks = [{"full_player_name": f"P{n}", "rank": n} for n in range(12)]
    results = table(spark, "full_player_name string, rank int", final_ranks)
    accuracy_df = accuracy.rank_order_accuracy(
        snapshots, table(spark, "name_aliases", []), results
    )
    partition_counts = [
        n
        for columns, keys, n in shuffles(accuracy_df)
        if "ties" in columns and "position" in keys
    ]
    assert min(partition_counts) >= TASKS


def test_win_rates_do_not_shuffle_picks_by_squad(picks, shuffles):
    standings = picks.selectExpr(
        *squads.SQUAD_KEYS, "double(-seat) AS points", "seat AS place"
    ).distinct()
    rates = squads.compute_win_rates(picks, standings)
    shuffle_keys = [
        keys for columns, keys, _ in shuffles(rates) if {"seat", "player"} <= columns
    ]
    assert shuffle_keys == [{"market_id", "bundle"}]
    assert collect_sorted_tuples(rates.selectExpr("sum(squads)", "sum(wins)")) == [
        (ROWS, ROWS // 12)
    ]


def test_rolling_ranking_shuffles_once_into_bounded_partitions(snapshots, shuffles):
    exchanges = shuffles(history.compute_rolling_ranking(snapshots))
    (num_partitions,) = (n for columns, _, n in exchanges if "player" in columns)
    assert num_partitions >= TASKS


def test_change_point_partitions_scale_with_row_count(snapshots, shuffles):
    ((*_, num_partitions),) = shuffles(history.detect_change_points(snapshots))
    assert num_partitions >= TASKS


def test_standings_never_shuffle_weekly_scores_per_squad(spark, picks, shuffles):
    roster_rows = [
        {"roster_seq": n, "player_id": str(n), "full_player_name": f"P{n}"}
        for n in range(125)
    ]
    game_rows = [
        {"player_id": str(n), "week": week} for n in range(125) for week in (1, 2)
    ]
    games = table(
        spark, "player_id string, week int, full_ppr double", game_rows, full_ppr=1.5
    )
    aliases = table(spark, "name_aliases", [])
    roster = table(spark, "roster", roster_rows)
    standings = squads.compute_standings(picks, aliases, games, roster)
    squad_shuffle_cols = set().union(
        *(columns for columns, *_ in shuffles(standings) if "seat" in columns)
    )
    assert "player" in squad_shuffle_cols and not squad_shuffle_cols & {"week", "weeks"}
    assert set(collect_sorted_tuples(standings, "seat", "points", "place")) == {
        (n, 3.0, n) for n in range(1, 13)
    }


def test_reconciliation_shuffles_picks_totals_and_snapshots_by_board(
    picks, snapshots, shuffles
):
    exchanges = shuffles(drafts.reconcile_boards(snapshots, drafts.daily_boards(picks)))
    assert [keys for columns, keys, _ in exchanges if "player" in columns] == [
        set(BOARD_KEYS)
    ] * 3


def test_daily_boards_are_unchanged_by_skewed_day(picks, setting):
    expected = collect_sorted_tuples(drafts.daily_boards(picks))
    setting(MAX_GROUP_ROWS_KEY, ROWS // 2)
    assert (
        collect_sorted_tuples(
            drafts.daily_boards(picks.union(picks.filter("market_id = 1")))
        )
        == expected
    )


def test_drafts_are_validated_and_written_in_bounded_partitions(
    picks, shuffles, tmp_path
):
    ((*_, num_partitions),) = shuffles(drafts.validate_drafts(picks))
    assert num_partitions >= TASKS
    screen_drafts(picks, str(tmp_path))
    assert len(list(tmp_path.glob("valid_picks/*/*.parquet"))) >= TASKS // 2


def test_board_audit_partitions_scale_with_row_count(snapshots, shuffles):
    ((*_, num_partitions),) = shuffles(markets.audit_board_quality(snapshots))
    ((*_, num_partitions_doubled),) = shuffles(
        markets.audit_board_quality(snapshots.union(snapshots))
    )
    assert num_partitions >= TASKS and num_partitions_doubled >= 2 * TASKS


def test_board_audit_keeps_partitions_bounded_with_skewed_board(
    snapshots, shuffles, setting
):
    skewed_board = snapshots.withColumns(
        {"market_id": F.lit(9), "scrape_date": F.lit(day(1))}
    )
    expected = collect_sorted_tuples(
        markets.audit_board_quality(snapshots.union(skewed_board))
    )
    setting(MAX_GROUP_ROWS_KEY, 100)
    audit = markets.audit_board_quality(snapshots.union(skewed_board))
    shuffle_keys = [
        keys
        for columns, keys, n in shuffles(audit)
        if "adp" in columns and n >= 2 * TASKS
    ]
    assert {*BOARD_KEYS, "_slice"} in shuffle_keys and set(BOARD_KEYS) in shuffle_keys
    assert collect_sorted_tuples(audit) == expected


def test_robust_slopes_use_bounded_partitions_without_shuffling_bands(
    snapshots, shuffles
):
    exchanges = shuffles(history.fit_robust_slopes(snapshots))
    assert not any("band" in columns for columns, *_ in exchanges)
    _, keys, num_partitions = exchanges[0]
    assert keys == {"market_id", "player"} and num_partitions >= TASKS
