"""Test resolving drafted names to roster IDs against hand-computed results. Names are synthetic."""

from draftlens.jobs.seasons import store_crosswalk
from draftlens.plans import crosswalk
from draftlens.sources.results import read_result
from tests.support import day, table, collect_sorted_tuples


def make_input_dfs(spark, snapshot_rows, roster_rows, play_rows):
    def make_df(table_name, columns, rows, **defaults):
        return table(
            spark,
            table_name,
            [dict(zip(columns.split(), row)) for row in rows],
            **defaults,
        )

    return (
        make_df(
            "adp_snapshots",
            "player team position",
            snapshot_rows,
            market_id=1,
            scrape_date=day(1),
        ),
        make_df(
            "name_aliases", "draft_name roster_name", [("Jay", "J.J.")], alias_seq=1
        ),
        make_df("roster", "player_id full_player_name position", roster_rows),
        make_df(
            "play_by_play",
            "season posteam passer_player_id receiver_player_id",
            play_rows,
        ),
    )


def test_disambiguates_by_team_then_position_and_rerun_overwrites_output(
    spark, tmp_path
):
    roster_rows = [
        *[
            ("a", "Sam", "QB"),
            ("b", "Sam", "WR"),
            ("c", "Sam", "WR"),
            ("d", "Sam", "WR"),
        ],
        *[
            ("d", "Samuel", "TE"),
            ("j", "JJ", "RB"),
            ("j", "J.J", "RB"),
            (None, "No Id", "RB"),
        ],
    ]
    play_rows = [(2020, "X", "a", "b"), (2020, "X", None, "c"), (2020, "Y", None, "b")]
    play_rows += [(2019, "Y", "d", None), (2020, None, "d", None)]
    expected = [
        ("Jay", "X", "QB", "J.J.", 1, "by_name", "j"),
        ("No Id", "X", "RB", "No Id", 0, "unknown", None),
        ("Sam", "X", "QB", "Sam", 4, "by_position", "a"),
        # The team filter excludes the only tight end, so the position filter is skipped.
        ("Sam", "X", "TE", "Sam", 4, "ambiguous", None),
        ("Sam", "X", "WR", "Sam", 4, "ambiguous", None),
        ("Sam", "Y", "QB", "Sam", 4, "by_team", "b"),
        ("Sam", None, "TE", "Sam", 4, "by_position", "d"),
        ("sam", "X", "QB", "sam", 0, "unknown", None),
    ]
    snapshot_rows = [row[:3] for row in expected * 2]
    snapshot_rows += [("Sam", "X", None), ("Sam", "X", "TDSP"), (None, "X", "QB")]
    output_dir = str(tmp_path)
    resolved = store_crosswalk(
        *make_input_dfs(spark, snapshot_rows, roster_rows, play_rows), 2020, output_dir
    )
    assert collect_sorted_tuples(resolved) == expected
    review_df = read_result(spark, f"{output_dir}/names_to_review")
    assert collect_sorted_tuples(review_df, "player", "position", "candidate_id") == [
        ("No Id", "RB", None),
        *(("Sam", "TE", player_id) for player_id in "abc"),
        *(("Sam", "WR", player_id) for player_id in "bc"),
        ("sam", "QB", None),
    ]
    assert store_crosswalk(
        *make_input_dfs(spark, [], [], []), 2020, output_dir
    ).isEmpty()
    assert read_result(spark, f"{output_dir}/names_to_review").isEmpty()


def test_duplicate_names_do_not_cause_join_explosion(spark):
    _, aliases, _, plays = make_input_dfs(spark, [], [], [(2020, "7", "7", None)])
    base_df = spark.range(50_000).selectExpr("string(id) AS id", "'RB' AS position")
    roster = base_df.selectExpr(
        "id AS player_id", "'Sam' AS full_player_name", "position"
    )
    boards = base_df.selectExpr("'Sam' AS player", "id AS team", "position")
    resolved = crosswalk.resolve_names(
        boards, aliases, crosswalk.build_match_candidates(roster, plays, 2020)
    )
    assert collect_sorted_tuples(resolved.groupBy("status", "candidates").count()) == [
        ("ambiguous", 50_000, 49_999),
        ("by_team", 50_000, 1),
    ]
