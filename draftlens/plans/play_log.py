"""Validate play-by-play data before scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftlens.operators.joins import lookup_join, null_safe_join
from draftlens.workspace import stored

GAME_KEYS = ["season", "game_id"]
VALIDATION_STATUSES = ["unkeyed", "conflicting", "incomplete", "sound"]
# The columns that must be 0 or 1 on a pass or a run.
FLAG_COLUMNS = [
    "sack",
    "touchdown",
    "interception",
    "complete_pass",
    "pass_touchdown",
    "rush_touchdown",
    "fumble_lost",
]


def explode_player_ids(plays: DataFrame, *columns: str) -> DataFrame:
    """Return one row per passer, rusher and receiver, with ``player_id`` and the given ``columns``."""
    ids = F.array("passer_player_id", "rusher_player_id", "receiver_player_id")
    return plays.select(*columns, F.explode(ids).alias("player_id")).filter(
        "player_id IS NOT NULL"
    )


def classify_plays(plays: DataFrame) -> DataFrame:
    """Deduplicate plays, adding the row count (``copies``) and the first matching ``verdict``.

    - ``unkeyed``: the week, game id or play id is null.
    - ``conflicting``: a different row has the same season, game and play id.
    - ``incomplete``: a pass or run that lacks its team, yards, passer or rusher, or a valid flag.
    - ``sound``: the row passes all checks.
    """
    play_keys = [*GAME_KEYS, "play_id"]
    deduplicated = stored(
        plays.groupBy(*plays.columns).agg(F.expr("count(*) AS copies"))
    )
    conflicts = (
        deduplicated.groupBy(*play_keys)
        .agg(F.expr("count(*) AS versions"))
        .filter("versions > 1")
    )
    completeness_checks = [
        "posteam IS NOT NULL",
        "yards_gained IS NOT NULL",
        "if(play_type = 'run', rusher_player_id, passer_player_id) IS NOT NULL",
        *(f"{flag} IN (0, 1)" for flag in FLAG_COLUMNS),
    ]
    status_expr = f"""
        CASE WHEN week IS NULL OR game_id IS NULL OR play_id IS NULL THEN 'unkeyed'
             WHEN versions > 1 THEN 'conflicting'
             WHEN play_type IN ('pass', 'run') AND ({" AND ".join(completeness_checks)}) IS NOT TRUE
                 THEN 'incomplete'
             ELSE 'sound' END"""
    joined = lookup_join(deduplicated, stored(conflicts), play_keys)
    return joined.withColumn("verdict", F.expr(status_expr)).drop("versions")


def get_valid_plays(classified: DataFrame) -> DataFrame:
    """Return the deduplicated plays that passed validation, with their original columns."""
    return classified.filter("verdict = 'sound'").drop("verdict", "copies")


def get_quarantined_plays(classified: DataFrame) -> DataFrame:
    """Return invalid and duplicate rows with a ``reason`` and the number of ``copies`` it covers.

    The reason is the verdict for an invalid row's first occurrence and ``repeat`` for duplicates.
    """
    reasons_expr = "stack(2, verdict, 1L, 'repeat', copies - 1) AS (reason, n)"
    rows = classified.selectExpr(
        *classified.drop("verdict", "copies").columns, reasons_expr
    )
    return rows.filter("reason != 'sound' AND n > 0").withColumnRenamed("n", "copies")


def build_game_quality_report(classified: DataFrame, roster: DataFrame) -> DataFrame:
    """Count each game's rows, duplicates, plays by verdict and players missing from the roster."""
    play_counts = classified.groupBy(*GAME_KEYS).agg(
        F.expr("sum(copies) AS n_rows"),
        F.expr("sum(copies - 1) AS repeats"),
        *(
            F.expr(f"count_if(verdict = '{status}') AS {status}")
            for status in VALIDATION_STATUSES
        ),
    )
    roster_ids = roster.select("player_id").distinct()
    unmatched_players = lookup_join(
        explode_player_ids(classified, *GAME_KEYS).distinct(),
        roster_ids,
        ["player_id"],
        "left_anti",
    )
    unmatched_counts = unmatched_players.groupBy(*GAME_KEYS).agg(
        F.expr("count(*) AS unlisted_players")
    )
    return null_safe_join(play_counts, unmatched_counts, GAME_KEYS, "left").fillna(
        {"unlisted_players": 0}
    )
