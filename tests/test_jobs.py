"""Tests for batch job outputs, failure recovery and idempotent reruns. All input is synthetic."""

from pathlib import Path

import pytest

from draftlens import cli
from draftlens.jobs import drafts, seasons, trends
from draftlens.plans.box_scores import PlayScope, build_player_games
from draftlens.sources.partitions import read_partitions
from draftlens.sources.results import read_result
from tests.boards import make_daily_csv, make_page, make_page_row
from tests.support import (
    day,
    get_file_mtimes,
    utc_timestamp,
    table,
    collect_sorted_tuples,
)


def stop(*_):
    raise InterruptedError


def make_captures_df(spark, *days_and_pages, **defaults):
    rows = [
        {
            "capture_id": n,
            "scrape_date": day(day_number),
            "html": html,
            "captured_at": utc_timestamp(7, n),
        }
        for n, (day_number, html) in enumerate(days_and_pages)
    ]
    return table(spark, "captured_pages", rows, market_id=1, **defaults)


def make_snapshot_files_df(spark, **contents):
    rows = [
        {"file_id": n, "file_name": f"ADP_2020-03-{name[-2:]}.csv", "content": content}
        for n, (name, content) in enumerate(contents.items())
    ]
    return table(
        spark, "snapshot_files", rows, market_id=1, arrived_at=utc_timestamp(7)
    )


def read_csv_lines(directory):
    (file,) = directory.glob("*.csv")
    return file.read_text().splitlines()


def test_refresh_resumes_after_failure_and_is_idempotent(spark, tmp_path, monkeypatch):
    pages = make_captures_df(
        spark,
        (1, make_page()),
        (20, make_page(make_page_row(1, "Bo") + make_page_row(2, "Abe"))),
    )
    files = make_snapshot_files_df(
        spark, day01=make_daily_csv("2020-03-01", "Abe", "Bo")
    )
    inputs = pages, files, table(spark, "rookies", [])

    def run_refresh():
        return collect_sorted_tuples(
            trends.refresh_markets(*inputs, str(tmp_path), day(1), day(21)),
            "player",
            "diff",
        )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(trends, "replace_table", stop)
        run_refresh()
    backfill_mtimes = get_file_mtimes(tmp_path / "backfill")
    assert run_refresh() == run_refresh() == [("Abe", 1), ("Bo", -1)]
    assert backfill_mtimes and get_file_mtimes(tmp_path / "backfill") == backfill_mtimes


def runs(spark, yards, weeks, season=2020):
    rows = [{"week": week, "game_id": f"g{week}"} for week in weeks]
    defaults = {"play_type": "run", "down": 1, "rusher_player_id": "p", "posteam": "T"}
    return table(
        spark, "play_by_play", rows, season=season, yards_gained=yards, **defaults
    )


def test_box_score_rebuild_overwrites_only_selected_seasons(spark, tmp_path):
    roster = table(spark, "roster", [])
    plays = runs(spark, 1, [1], 2019).union(runs(spark, 2, [1, 2]))
    seasons.store_box_scores(
        plays, roster, str(tmp_path), PlayScope(seasons=[2019, 2020])
    )
    result = seasons.store_box_scores(runs(spark, 3, [1]), roster, str(tmp_path))
    assert collect_sorted_tuples(result, "season", "rush_yards") == [(2020, 3)]
    stored = read_partitions(spark, str(tmp_path / "box_scores"), result.schema)
    assert collect_sorted_tuples(stored, "season", "rush_yards") == [
        (2019, 1),
        (2020, 3),
    ]

    empty_scope = PlayScope(excluded_games=["g1"])
    assert seasons.store_box_scores(
        runs(spark, 3, [1]), roster, str(tmp_path), empty_scope
    ).isEmpty()
    stored = read_partitions(spark, str(tmp_path / "box_scores"), result.schema)
    assert collect_sorted_tuples(stored, "season", "rush_yards") == [(2019, 1)]


def test_season_totals_recover_after_failure_between_writes(
    spark, tmp_path, monkeypatch
):
    store = seasons.SeasonStore(spark, str(tmp_path))
    store.merge(build_player_games(runs(spark, 10, [1, 2])))
    monkeypatch.setattr(store.totals, "write", stop)
    with pytest.raises(InterruptedError):
        store.merge(build_player_games(runs(spark, 100, [2, 3])))

    resumed_store = seasons.SeasonStore(spark, str(tmp_path))
    assert collect_sorted_tuples(
        resumed_store.totals.read(), "games", "rush_yards"
    ) == [(2, 20)]
    resumed_store.update_totals()
    assert collect_sorted_tuples(
        resumed_store.totals.read(), "games", "last_week", "rush_yards"
    ) == [(3, 3, 210)]


def make_picks_df(spark, *rows):
    defaults = {
        "market_id": 1,
        "draft_date": day(1),
        "num_teams": 12,
        "picked_at": utc_timestamp(1),
    }
    return table(
        spark, "draft_picks", list(rows), draft_id=1, pick=1, seat=1, **defaults
    )


def test_daily_board_rebuild_overwrites_only_selected_dates(spark, tmp_path):
    def make_pick_log(player):
        rows = ({"draft_id": n, "draft_date": day(n), "player": player} for n in (1, 2))
        return make_picks_df(spark, *rows)

    drafts.store_daily_boards(make_pick_log("Abe"), str(tmp_path))
    boards = drafts.store_daily_boards(
        make_pick_log("Bo"), str(tmp_path), dates=[day(2)]
    )
    assert collect_sorted_tuples(boards, "scrape_date", "player") == [
        (day(1), "Abe"),
        (day(2), "Bo"),
    ]

    ten_team_picks = make_picks_df(
        spark, {"draft_date": day(2), "num_teams": 10, "player": "Bo"}
    )
    boards = drafts.store_daily_boards(ten_team_picks, str(tmp_path), dates=[day(2)])
    assert collect_sorted_tuples(boards, "scrape_date", "player") == [(day(1), "Abe")]
    assert drafts.store_daily_boards(ten_team_picks, str(tmp_path)).isEmpty()


def test_reconcile_assigns_each_status_and_empty_rerun_clears_outputs(spark, tmp_path):
    pick_rows = [{"pick": n, "player": name} for n, name in enumerate("ABCDE", 1)]
    picks = make_picks_df(
        spark, *pick_rows, {"draft_id": 2, "draft_date": day(2), "player": "A"}
    )
    board_entries = [
        ("A", 1, 1),
        ("A", 1, 1),
        ("B", 2.5, 2),
        ("C", 3, 3),
        ("C", 4, 3),
        ("E", 5, None),
        ("F", 6, 6),
    ]
    rows = [
        {"player": name, "adp": adp, "min_pick": pick, "max_pick": pick}
        for name, adp, pick in board_entries
    ]
    rows += [
        {"scrape_date": day(3), "player": "A"},
        {"scrape_date": day(2), "player": None},
    ]
    boards = table(
        spark, "adp_snapshots", rows, market_id=1, scrape_date=day(1), picks=1
    )
    reconciled = drafts.reconcile(boards, picks, str(tmp_path))
    assert collect_sorted_tuples(
        reconciled, "scrape_date", "player", "status", "adp_gap"
    ) == [
        (day(1), "A", "match", 0),
        (day(1), "B", "differs", 0.5),
        (day(1), "C", "ambiguous", None),
        (day(1), "D", "log_only", None),
        (day(1), "E", "differs", 0),
        (day(1), "F", "board_only", None),
        (day(2), "A", "no_board", None),
        (day(3), "A", "no_log", None),
    ]
    expected_counts = {"mismatches": 7, "status_counts": 7}
    assert {
        name: read_result(spark, str(tmp_path / name)).count()
        for name in expected_counts
    } == expected_counts
    drafts.reconcile(boards.limit(0), picks.limit(0), str(tmp_path))
    assert all(
        read_result(spark, str(tmp_path / name)).isEmpty() for name in expected_counts
    )


def test_screen_drafts_deduplicates_valid_picks_and_quarantines_invalid_drafts(
    spark, tmp_path
):
    pick_keys = [(1, 1), (1, 2), (1, 2), (2, 2), (2, 2)]
    picks = make_picks_df(
        spark, *({"draft_id": d, "pick": p, "num_teams": 2} for d, p in pick_keys)
    )
    checks = drafts.screen_drafts(picks, str(tmp_path))
    assert collect_sorted_tuples(checks, "draft_id", "lost_picks", "is_valid") == [
        (1, 0, True),
        (2, 1, False),
    ]
    for name, expected in (
        ("valid_picks", pick_keys[:2]),
        ("quarantined_picks", pick_keys[3:]),
    ):
        assert (
            collect_sorted_tuples(
                read_result(spark, str(tmp_path / name)), "draft_id", "pick"
            )
            == expected
        )


def test_daily_summaries_accumulate_across_runs(spark, tmp_path):
    for day_number, player in ((1, "Abe"), (2, None), (1, "Abe")):
        picks = make_picks_df(
            spark,
            {"draft_id": day_number, "draft_date": day(day_number), "player": player},
        )
        counts = drafts.count_distinct_drafted(picks, str(tmp_path))
    assert collect_sorted_tuples(counts, "period", "n_rows", "drafts", "players") == [
        ("2020-03", 2, 2, 1),
        ("2020-03-01", 1, 1, 1),
        ("2020-03-02", 1, 1, 0),
        ("all", 2, 2, 1),
    ]


def test_trend_report_reads_csv_files_and_rerun_overwrites_output(spark, tmp_path):
    csv_dir = tmp_path / "boards"
    rookies_csv = tmp_path / "first-years.csv"
    output_dir = tmp_path / "out"
    csv_dir.mkdir()
    rookies_csv.write_text('"Player","Rookie"\n"Bo",1\n')
    (csv_dir / "ADP_2020-02-29.csv").write_text("\n")
    for date, ranked_players in (
        ("2020-03-01", ["Abe", "Bo"]),
        ("2020-03-20", ["Bo", "Abe"]),
    ):
        (csv_dir / f"ADP_{date}.csv").write_text(make_daily_csv(date, *ranked_players))
        input_args = [f"--csv-folder={csv_dir}", f"--rookies-csv={rookies_csv}"]
        cli.main(["trend-report", *input_args, f"--output={output_dir}"])

    trend = read_result(spark, str(output_dir / "draft_trend"))
    assert collect_sorted_tuples(trend, "pos_rank", "player", "diff", "rookie") == [
        ("RB1", "Bo", -1, 1),
        ("RB2", "Abe", 1, 0),
    ]
    expected_counts = {
        "daily_drafts": 2,
        "slopes": 2,
        "top_movers": 4,
        "rejected_lines": 0,
    }
    for name, row_count in expected_counts.items():
        assert read_result(spark, str(output_dir / name)).count() == row_count


def test_cli_builds_accuracy_table_from_csv_files_end_to_end(spark, tmp_path):
    csv_dir = tmp_path / "boards"
    roster_csv = tmp_path / "roster.csv"
    store_dir = tmp_path / "store"
    csv_dir.mkdir()
    (csv_dir / "ADP_2020-03-01.csv").write_text(
        make_daily_csv("2020-03-01", "A.J.", "Bo", "Cy")
    )
    roster_csv.write_text(
        "position,full_player_name,player,player_id\nRB,AJ,A,a\nRB,Bo,B,b\nRB,Cy,C,c\nWR,Bo,B,b\n"
    )
    rows = [
        {"rusher_player_id": player_id, "yards_gained": yards}
        for player_id, yards in zip("abc", (30, 10, 20))
    ]
    defaults = {
        "season": 2020,
        "week": 1,
        "game_id": "g",
        "play_type": "run",
        "down": 1,
    }
    table(spark, "play_by_play", rows, **defaults).write.parquet(
        f"{tmp_path}/play_by_play.parquet"
    )

    def run_cli(*args, output):
        cli.main([*args, f"--output={output}"])
        return collect_sorted_tuples(
            read_result(spark, f"{output}/rank_accuracy"), "position", "n", "estimate"
        )

    # Draft ranks 1, 2, 3 are compared with end-of-season ranks 1, 3, 2.
    input_args = (
        f"--data={tmp_path}",
        f"--csv-folder={csv_dir}",
        f"--roster-csv={roster_csv}",
    )
    assert run_cli("accuracy-report", *input_args, output=store_dir) == [("RB", 3, 0.5)]
    assert collect_sorted_tuples(
        read_result(spark, f"{store_dir}/roster"), "roster_seq", "is_first"
    )[-1] == (4, False)
    assert read_result(spark, f"{store_dir}/accuracy_curves").columns[-3:] == [
        "fit",
        "lower",
        "upper",
    ]

    rerun_dir = tmp_path / "again"
    assert run_cli("accuracy", f"--data={store_dir}", output=rerun_dir) == [
        ("RB", 3, 0.5)
    ]
    results = collect_sorted_tuples(
        read_result(spark, f"{rerun_dir}/season_results"), "player_id", "fp", "rank"
    )
    assert results == [("a", 3, 1), ("b", 1, 3), ("c", 2, 2)]
    accuracy_without_games = run_cli(
        "accuracy-report", f"--data={store_dir}", "--excluded-games=g", output=rerun_dir
    )
    assert accuracy_without_games == [("RB", 0, None)]
    assert read_result(spark, f"{rerun_dir}/season_results").isEmpty()
