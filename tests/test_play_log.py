"""Tests for play-by-play validation. The plays are synthetic, and most are deliberately invalid."""

from draftlens import cli
from draftlens.jobs.seasons import screen_plays
from draftlens.plans.play_log import FLAG_COLUMNS
from draftlens.sources.partitions import read_partitions
from draftlens.sources.results import read_result
from draftlens.sources.tables import read_seasons
from tests.support import table, collect_sorted_tuples

RUN_PLAY = {
    **{
        "season": 2020,
        "week": 1,
        "game_id": "g",
        "posteam": "T",
        "play_type": "run",
        "down": 1,
    },
    **{"rusher_player_id": "p", "yards_gained": 4, **dict.fromkeys(FLAG_COLUMNS, 0)},
}
PLAY_LOG = [
    *[{"play_id": 1}] * 3,
    {"play_id": 2, "play_type": "punt", "posteam": None, "sack": None},
    {"play_id": 3, "play_type": None, "rusher_player_id": None},
    # The row with a null week is quarantined as "unkeyed" but still conflicts with the other row.
    *[{"play_id": 4}, {"play_id": 4, "week": None, "receiver_player_id": "x"}] * 2,
    {"play_id": 5, "play_type": "pass", "receiver_player_id": "x"},
    {"play_id": 6, "fumble_lost": 2, "passer_player_id": "y"},
    {"play_id": 7, "touchdown": None},
    {"play_id": 8, "yards_gained": None},
    {"play_id": 1, "season": 2019},
    {"play_id": 9, "game_id": None, "rusher_player_id": "x"},
]


def test_every_row_is_valid_or_quarantined_and_rerun_overwrites_outputs(
    spark, tmp_path
):
    roster = table(spark, "roster", [{"player_id": "p"}, {}])
    output_dir = str(tmp_path)
    plays = table(spark, "play_by_play", PLAY_LOG, **RUN_PLAY)
    assert collect_sorted_tuples(screen_plays(plays, roster, output_dir)) == [
        (2019, "g", 1, 0, 0, 0, 0, 1, 0),
        (2020, "g", 13, 4, 1, 1, 4, 3, 2),
        (2020, None, 1, 0, 1, 0, 0, 0, 1),
    ]
    valid_plays = collect_sorted_tuples(
        read_seasons(spark, f"{output_dir}/plays", None), "season", "play_id"
    )
    assert valid_plays == [(2019, 1), (2020, 1), (2020, 2), (2020, 3)]
    quarantined = read_result(spark, f"{output_dir}/quarantined_plays")
    assert collect_sorted_tuples(quarantined, "play_id", "reason", "copies") == [
        (1, "repeat", 2),
        *[(4, "conflicting", 1), (4, "repeat", 1), (4, "repeat", 1), (4, "unkeyed", 1)],
        *((play_id, "incomplete", 1) for play_id in (5, 6, 7, 8)),
        (9, "unkeyed", 1),
    ]
    assert screen_plays(plays.limit(0), roster, output_dir).isEmpty()
    assert read_seasons(spark, f"{output_dir}/plays", None).isEmpty()
    assert read_result(spark, f"{output_dir}/quarantined_plays").isEmpty()


def test_box_scores_are_built_from_validated_plays(spark, tmp_path):
    table(spark, "play_by_play", PLAY_LOG, **RUN_PLAY).write.parquet(
        f"{tmp_path}/play_by_play.parquet"
    )
    roster_csv = tmp_path / "roster.csv"
    store_dir = tmp_path / "store"
    roster_csv.write_text("player_id,player,full_player_name,position\np,P,Pat,RB\n")
    cli.main(
        [
            "screen-plays",
            f"--data={tmp_path}",
            f"--roster-csv={roster_csv}",
            f"--output={store_dir}",
        ]
    )
    cli.main(["box-scores", f"--data={store_dir}", f"--output={store_dir}"])
    schema = "full_player_name string, carries long, rush_yards long, season int"
    assert collect_sorted_tuples(
        read_partitions(spark, f"{store_dir}/box_scores", schema)
    ) == [("Pat", 1, 4, 2020)]
