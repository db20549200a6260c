"""Backtest draft boards by simulating drafts in which every seat picks strictly in board order."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from draftlens.functions.arithmetic import to_hundredths
from draftlens.operators.grouped import group_apply
from draftlens.operators.ranking import colocate, keep_first, top_n_per_group
from draftlens.plans.players import join_outcomes
from draftlens.sources.schemas import BOARD_KEYS

NUM_SEATS = 12
# Maximum number of players per position in a squad.
POSITION_LIMITS = {"QB": 1, "RB": 2, "WR": 3, "TE": 1}


def simulate_mock_drafts(
    snapshots: DataFrame,
    num_seats: int = NUM_SEATS,
    limits: Mapping[str, int] = POSITION_LIMITS,
) -> DataFrame:
    """Run :func:`simulate_snake_draft` per board and return one row per ``pick`` with its ``seat``.

    Players are deduplicated by name, keeping the best-ranked row. Each position is drafted in board
    order, so only its top ``num_seats * limit`` players can be picked. The rest are filtered out
    before the simulation, which bounds its input regardless of board size.
    """

    def draft_board(board: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
        pick, seat, indices = np.array(
            list(simulate_snake_draft(board["position"], num_seats, limits))
        ).T
        selected = {name: board[name][indices] for name in ("player", "position")}
        return {"pick": pick, "seat": seat, **selected}

    rows = snapshots.filter("player IS NOT NULL").select(
        *BOARD_KEYS, "rk", "player", "position"
    )
    deduplicated = keep_first(
        colocate(rows, BOARD_KEYS), [*BOARD_KEYS, "player"], ["rk", "position"]
    )
    depth_limits = F.map_from_arrays(
        F.lit(list(limits)), F.lit([num_seats * n for n in limits.values()])
    )
    max_depth = num_seats * max(limits.values())
    ranked = top_n_per_group(
        deduplicated, [*BOARD_KEYS, "position"], ["rk", "player"], max_depth, "depth"
    )
    candidates = ranked.filter(F.col("depth") <= depth_limits[F.col("position")])
    draft_input = candidates.selectExpr(
        *BOARD_KEYS, "rk IS NULL AS unranked", "rk", "player", "position"
    )
    return group_apply(
        draft_input,
        BOARD_KEYS,
        draft_board,
        "pick int, seat int, player string, position string",
    )


def simulate_snake_draft(
    positions: Sequence[str], num_seats: int, limits: Mapping[str, int]
) -> Iterator[tuple[int, int, int]]:
    """Yield (pick number, seat, index into ``positions``) for each pick of a snake draft.

    There is one round per squad slot, and the seat order reverses after each round. Each seat takes
    the first available player whose position has an open slot, or passes if there is none.
    """
    available = list(enumerate(positions))
    open_slots = [Counter(limits) for _ in range(num_seats)]
    for turn in range(num_seats * sum(limits.values())):
        round_index, offset = divmod(turn, num_seats)
        seat = num_seats - 1 - offset if round_index % 2 else offset
        if player := next(
            (player for player in available if open_slots[seat][player[1]]), None
        ):
            available.remove(player)
            open_slots[seat][player[1]] -= 1
            yield turn + 1, seat + 1, player[0]


def score_mock_drafts(
    picks: DataFrame, aliases: DataFrame, results: DataFrame
) -> DataFrame:
    """Add each pick's season points (``fp``) and the exact total per seat (``squad_fp``).

    A name that matches zero or multiple results gets null points, which count as 0 in the total.
    """
    unambiguous_fp = F.expr("if(count(*) = 1, max(fp), NULL) AS fp")
    outcomes = results.groupBy("full_player_name").agg(unambiguous_fp)
    squad_total = F.sum(to_hundredths("fp")).over(
        Window.partitionBy(*BOARD_KEYS, "seat")
    )
    scored = join_outcomes(picks, aliases, outcomes, "left")
    return scored.withColumn("squad_fp", F.coalesce(squad_total, F.lit(0)) / 100)
