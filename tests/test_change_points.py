"""Test change point detection on rank histories against hand-computed results."""

from pytest import approx

from draftlens.plans import history
from tests.support import day, table, collect_sorted_tuples

LARGE_VALUE = 2_000_000_000


def test_change_points_handle_steps_ties_constant_and_short_series(
    spark, any_group_size
):
    series = {
        "step": [10, 12, 11, 11, 2, 4, 3],
        "tie": [1, 1, 1, 5, 1, 1, 1],
        "flat": [4] * 8,
        "edge": [90, 1, 1, 1, 1, 1],
        "huge": [LARGE_VALUE] * 4 + [LARGE_VALUE + 1] * 3,
        "short": [1, 2, 3, 4, 5, None],
        None: [1, 1, 1, 9, 9, 9],
    }
    rows = [
        {"player": player, "scrape_date": day(2 * n), "rk": rank}
        for player, ranks in series.items()
        for n, rank in enumerate(ranks)
    ]
    same_name_row = {"player": "step", "scrape_date": day(0), "rk": 200}
    boards = table(spark, "adp_snapshots", [*rows, *rows, same_name_row], market_id=1)
    assert collect_sorted_tuples(
        history.detect_change_points(boards).drop("market_id")
    ) == [
        ("edge", 6, day(6), approx(92 / 3), 1, approx(-89 / 3), approx(0.2)),
        ("flat", 8, day(6), 4, 4, 0, None),
        ("huge", 7, day(8), LARGE_VALUE, LARGE_VALUE + 1, 1, approx(1, abs=1e-6)),
        # The segments' residual sum of squares is 2 + 2; the total sum of squares is 796 / 7.
        ("step", 7, day(8), 11, 3, -8, approx(1 - 28 / 796)),
        ("tie", 7, day(6), 1, 2, 1, approx(1 / 8)),
    ]
