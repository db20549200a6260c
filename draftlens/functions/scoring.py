"""Fantasy scoring rules. Points are computed as integer hundredths so that sums are exact."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Per-game yardage milestones: flag -> (measure, minimum yards).
MILESTONES = {
    "over300_pass": ("pass_yards", 300),
    "over400_pass": ("pass_yards", 400),
    "over100_rush": ("rush_yards", 100),
    "over175_rush": ("rush_yards", 175),
    "over100_rec": ("rec_yards", 100),
    "over175_rec": ("rec_yards", 175),
}

# Points per unit of each box-score measure. PPR means points per reception.
HALF_PPR = {
    "pass_yards": 0.04,
    "pass_tds": 4,
    "ints": -1,
    "rush_yards": 0.1,
    "rush_tds": 6,
    "fum_lost": -1,
    "rec_yards": 0.1,
    "rec_tds": 6,
    "catches": 0.5,
}
FULL_PPR = {**HALF_PPR, "catches": 1}
BONUS_PPR = {**HALF_PPR, "pass_tds": 5, "ints": -2, **dict.fromkeys(MILESTONES, 3)}

# Points per unit of each play-level measure, keyed by player role.
PLAY_POINTS = {
    "passer": {"yards_gained": 0.04, "touchdown": 4, "interception": -1},
    "rusher": {"yards_gained": 0.1, "touchdown": 6},
    "receiver": {"complete_pass": 0.5, "yards_gained": 0.1, "touchdown": 6},
}


def fantasy_points(weights: Mapping[str, float]) -> Column:
    """Return a row's points in hundredths using ``weights``, or null if any measure is null."""
    terms = []
    for measure, points in weights.items():
        hundredths_per_unit = Decimal(str(points)) * 100
        if hundredths_per_unit % 1:
            raise ValueError(
                f"{points} points per {measure} is finer than a hundredth."
            )
        terms.append(f"{int(hundredths_per_unit)}L * {measure}")
    return F.expr(" + ".join(terms))


def play_points(role: str) -> Column:
    """Return a play's points in hundredths for its passer, rusher or receiver."""
    return fantasy_points(PLAY_POINTS[role])


def milestone_flags() -> dict[str, Column]:
    """Return the 0/1 milestone flags for a box score, keyed by column name."""
    return {
        flag: F.expr(f"int({measure} >= {yards})")
        for flag, (measure, yards) in MILESTONES.items()
    }
