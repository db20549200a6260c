"""Entity resolution from drafted names to roster ids, disambiguated by team and position.

A *match key* is a name with an optional team and position, where null acts as a wildcard. Candidate
ids are counted per match key first, so each drafted name looks up four counts instead of joining to
every player with the same name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftlens.functions.names import is_individual, strip_periods
from draftlens.operators.joins import lookup_join, null_safe_join
from draftlens.plans.play_log import explode_player_ids
from draftlens.plans.players import apply_aliases
from draftlens.workspace import stored

LISTED_NAME_COLUMNS = ["player", "team", "position", "clean_name"]
MATCH_KEYS = ["name", "clue_team", "clue_position"]


def build_match_candidates(
    roster: DataFrame, plays: DataFrame, season: int
) -> DataFrame:
    """Build one row per match key and candidate ``player_id``.

    An id matches the names and positions in all its roster rows, and every team for which the
    player passed, rushed or was targeted in ``season``. Periods in names are ignored.
    """
    names = roster.select(
        "player_id", strip_periods("full_player_name").alias("name")
    ).dropna()
    names = stored(names.distinct())
    teams = explode_player_ids(plays.filter(F.col("season") == season), "posteam")

    def add_wildcards(df: DataFrame, source_col: str, key_col: str) -> DataFrame:
        values = df.select("player_id", F.col(source_col).alias(key_col))
        return values.unionByName(
            names.select("player_id"), allowMissingColumns=True
        ).distinct()

    with_teams = lookup_join(
        names, add_wildcards(teams, "posteam", "clue_team"), ["player_id"]
    )
    return lookup_join(
        with_teams, add_wildcards(roster, "position", "clue_position"), ["player_id"]
    )


def resolve_names(
    snapshots: DataFrame, aliases: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return ``candidates``, ``status`` and ``player_id`` per drafted name, team and position.

    Candidates are filtered by team and then by position, skipping a filter that would leave none.
    The status records which step found a unique match: ``by_name``, ``by_team`` or ``by_position``.
    Otherwise it is ``ambiguous``, or ``unknown`` if there are no candidates. The :data:`MATCH_KEYS`
    columns identify the remaining candidates. Team defences are excluded.
    """
    drafted = snapshots.filter(is_individual() & F.col("player").isNotNull())
    listed_names = apply_aliases(
        drafted.select("player", "team", "position").distinct(), aliases
    )
    lookup_keys = listed_names.withColumn(
        "name", strip_periods("clean_name")
    ).selectExpr(
        "*",
        """stack(4, NULL, NULL, NULL, position, team, NULL, team, position)
           AS (clue_team, clue_position)""",
    )
    counts = candidates.groupBy(*MATCH_KEYS).agg(
        F.expr("count(*) AS n"), F.expr("min(player_id) AS id")
    )
    specificity_sql = (
        "if(n IS NULL, NULL, struct(clue_team IS NOT NULL, clue_position IS NOT NULL))"
    )
    grouped = null_safe_join(lookup_keys, counts, MATCH_KEYS, "left").groupBy(
        *LISTED_NAME_COLUMNS, "name"
    )
    status_sql = """
        CASE WHEN candidates = 0 THEN 'unknown'
             WHEN candidates = 1 THEN 'by_name'
             WHEN on_team = 1 THEN 'by_team'
             WHEN best.n = 1 THEN 'by_position'
             ELSE 'ambiguous' END"""
    return grouped.agg(
        F.expr("coalesce(max(n), 0) AS candidates"),
        F.expr("max(n) FILTER (WHERE clue_team IS NOT NULL) AS on_team"),
        F.expr(
            f"max_by(struct(n, id, clue_team, clue_position), {specificity_sql}) AS best"
        ),
    ).selectExpr(
        *LISTED_NAME_COLUMNS,
        "candidates",
        f"{status_sql} AS status",
        "if(best.n = 1, best.id, NULL) AS player_id",
        "name",
        "best.clue_team",
        "best.clue_position",
    )


def build_review_list(resolved: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return one row per unresolved name and remaining ``candidate_id`` (null if there is none)."""
    unresolved = resolved.filter("player_id IS NULL").select(
        *LISTED_NAME_COLUMNS, "status", *MATCH_KEYS
    )
    candidate_ids = candidates.withColumnRenamed("player_id", "candidate_id")
    return null_safe_join(unresolved, candidate_ids, MATCH_KEYS, "left").drop(
        *MATCH_KEYS
    )
