"""Per-play feature tables: fantasy points and play context for passes, rushes and targets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftlens.functions.scoring import PLAY_POINTS, play_points

# Output columns of each published table. The functions below also retain the other play columns.
PASS_COLUMNS = [
    "season",
    "play_id",
    "game_id",
    "yardline_100",
    "air_yards",
    "cp",
    "fp",
    "xyac_mean_yardage",
    "season_c",
]
RUSH_COLUMNS = [
    "season",
    "play_id",
    "game_id",
    "yardline_100",
    "fp",
    "position",
    "season_c",
]
TARGET_COLUMNS = [
    "season",
    "play_desc",
    "play_id",
    "game_id",
    "yardline_100",
    "air_yards",
    "yards_gained",
    "touchdown",
    "position",
    "cp",
    "xyac_median_yardage",
    "fp",
    "season_c",
]

_HAS_CP = "cp IS NOT NULL AND NOT isnan(cp)"


def median_center(df: DataFrame, column: str = "season") -> DataFrame:
    """Add ``<column>_c``, the column minus its exact median. Requires a low-cardinality column."""
    median = df.agg(F.median(column)).scalar()
    return df.withColumn(f"{column}_c", F.col(column) - median)


def explode_play_roles(
    plays: DataFrame, roles: Sequence[str] = tuple(PLAY_POINTS)
) -> DataFrame:
    """Return one row per play and ``role`` that has a ``player_id``, with ``points`` in hundredths.

    Passer rows are kept only where ``sack`` is 0, so a null ``sack`` excludes them too.
    """
    role_structs = (
        F.struct(
            F.lit(role).alias("role"),
            F.col(f"{role}_player_id").alias("player_id"),
            play_points(role).alias("points"),
        )
        for role in roles
    )
    play_roles = plays.select("*", F.inline(F.array(*role_structs)))
    return play_roles.filter("player_id IS NOT NULL AND (role != 'passer' OR sack = 0)")


def build_pass_features(plays: DataFrame) -> DataFrame:
    """Build features for passes with known air yards and ``cp``. The median season uses all passes."""
    passes = median_center(plays.filter("passer_player_id IS NOT NULL AND sack = 0"))
    valid_passes = passes.filter(f"air_yards IS NOT NULL AND {_HAS_CP}")
    return valid_passes.withColumn("fp", play_points("passer") / 100).fillna(
        {"xyac_mean_yardage": 0}
    )


def build_rush_features(plays: DataFrame, roster: DataFrame) -> DataFrame:
    """Build rush features, with one row per rush and matching roster row that has a position."""
    return _add_positions_and_points(plays, roster, "rusher")


def build_target_features(plays: DataFrame, roster: DataFrame) -> DataFrame:
    """Build features for targets with a known ``cp``, one row per roster match with a position."""
    targets = _add_positions_and_points(plays, roster, "receiver")
    return targets.filter(_HAS_CP).fillna({"xyac_median_yardage": 0})


def _add_positions_and_points(
    plays: DataFrame, roster: DataFrame, role: str
) -> DataFrame:
    join_key = f"{role}_player_id"
    positions = roster.selectExpr(f"player_id AS {join_key}", "position")
    # Filter null positions after centering so those plays still count toward the median.
    joined = median_center(
        plays.filter(f"{join_key} IS NOT NULL").join(positions, join_key, "left")
    )
    return joined.filter("position IS NOT NULL").withColumn(
        "fp", play_points(role) / 100
    )
