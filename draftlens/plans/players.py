"""Player lookups and name matching. Names are the only join key between draft boards and games."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftlens.functions.names import normalize_name, is_individual, strip_periods
from draftlens.operators.components import connected_components
from draftlens.operators.joins import lookup_join, union_by_name
from draftlens.operators.spelling import find_pairs_within_one_edit
from draftlens.workspace import materialize, stored


def add_rookie_flag(
    df: DataFrame, rookies: DataFrame, name_col: str = "player"
) -> DataFrame:
    """Add ``rookie``: 1 if the rookie list has exactly this name, periods and case included, else 0."""
    rookie_names = (
        rookies.filter("rookie = 1")
        .selectExpr(f"player AS {name_col}", "rookie")
        .distinct()
    )
    return lookup_join(df, rookie_names, [name_col]).fillna({"rookie": 0})


def deduplicate_roster(roster: DataFrame) -> DataFrame:
    """Return the earliest roster row per player id, with the id's row count as ``n_rows``."""
    by_player = roster.filter("player_id IS NOT NULL").groupBy("player_id")
    return by_player.agg(
        F.expr(
            "min(struct(roster_seq, player, full_player_name, position)) AS first_row"
        ),
        F.expr("count(*) AS n_rows"),
    ).select("player_id", "first_row.*", "n_rows")


def add_first_row_flag(roster: DataFrame) -> DataFrame:
    """Add ``is_first``: whether the row is the earliest for its player id."""
    first_seqs = roster.groupBy("player_id").agg(F.expr("min(roster_seq) AS first_seq"))
    joined = lookup_join(roster, first_seqs, ["player_id"])
    return joined.selectExpr(*roster.columns, "roster_seq <=> first_seq AS is_first")


def enrich_with_roster(df: DataFrame, roster: DataFrame) -> DataFrame:
    """Add name and position after ``player_id``, deduplicating the roster to avoid join fan-out."""
    roster_cols = ["player_id", "full_player_name", "position"]
    joined = lookup_join(
        df, deduplicate_roster(roster).select(*roster_cols), ["player_id"]
    )
    return joined.select(
        *roster_cols, *(name for name in df.columns if name != "player_id")
    )


def player_lookup(roster: DataFrame, rookies: DataFrame) -> DataFrame:
    """Return one row per player id, with a rookie flag matched on the player's full name."""
    return add_rookie_flag(deduplicate_roster(roster), rookies, "full_player_name")


def apply_aliases(df: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add ``clean_name``: the drafted ``player`` name mapped to its expected roster spelling.

    Periods are stripped first, then the earliest matching alias is applied. Aliases are not
    resolved transitively.
    """
    stripped = df.withColumn("draft_name", strip_periods("player"))
    joined = lookup_join(stripped, _build_alias_lookup(aliases), ["draft_name"])
    clean_name = F.coalesce("full_player_name", "draft_name")
    return joined.withColumn("clean_name", clean_name).drop(
        "full_player_name", "draft_name"
    )


def join_outcomes(
    df: DataFrame, aliases: DataFrame, outcomes: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each drafted ``player`` to the outcomes whose ``full_player_name`` is its clean name.

    Equivalent to a join after :func:`apply_aliases`, but the aliases are applied in reverse to the
    outcomes, so the much larger draft side is joined once instead of twice.
    """
    alias_lookup = _build_alias_lookup(aliases)
    named = outcomes.filter("full_player_name IS NOT NULL")
    aliased = lookup_join(named, alias_lookup, ["full_player_name"], "inner").drop(
        "full_player_name"
    )
    direct = named.withColumnRenamed("full_player_name", "draft_name")
    lookup = stored(
        aliased.unionByName(
            lookup_join(direct, alias_lookup, ["draft_name"], "left_anti")
        )
    )
    stripped = df.withColumn("draft_name", strip_periods("player"))
    return stripped.join(lookup, "draft_name", how).drop("draft_name")


def get_roster_names(roster: DataFrame) -> DataFrame:
    """Return the distinct full names on the roster as ``clean_name``."""
    return roster.selectExpr("full_player_name AS clean_name").dropna().distinct()


def find_unmatched_names(
    snapshots: DataFrame, aliases: DataFrame, results: DataFrame, roster: DataFrame
) -> DataFrame:
    """Return drafted names matching zero or multiple season results, with a reason and board stats."""
    drafted = (
        snapshots.filter(is_individual() & F.col("player").isNotNull())
        .groupBy("player")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("count(DISTINCT market_id) AS markets"),
            F.expr("min(rk) AS best_rk"),
        )
    )
    match_counts = results.groupBy(F.expr("full_player_name AS clean_name")).agg(
        F.expr("count(*) AS matches")
    )
    reason = "if(matches > 1, 'ambiguous', if(listed, 'no_result', 'unknown'))"
    return (
        apply_aliases(drafted, aliases)
        .join(match_counts, "clean_name", "left")
        .join(
            get_roster_names(roster).withColumn("listed", F.lit(True)),
            "clean_name",
            "left",
        )
        .fillna({"matches": 0})
        .filter("matches != 1")
        .withColumn("reason", F.expr(reason))
        .select(
            "player", "clean_name", "matches", "reason", "n_rows", "markets", "best_rk"
        )
    )


def suggest_aliases(
    snapshots: DataFrame, aliases: DataFrame, roster: DataFrame
) -> DataFrame:
    """Suggest roster names within one edit of each unmatched drafted name, after normalization."""
    drafted = snapshots.filter(is_individual()).select("player").dropna().distinct()
    roster_names = get_roster_names(roster)
    unmatched = apply_aliases(drafted, aliases).join(
        roster_names, "clean_name", "left_anti"
    )
    draft_forms = stored(
        unmatched.select("player", normalize_name("clean_name").alias("draft_form"))
    )
    roster_forms = roster_names.select(
        F.expr("clean_name AS full_player_name"),
        normalize_name("clean_name").alias("roster_form"),
    )
    fuzzy_matches = find_pairs_within_one_edit(
        draft_forms.select("draft_form"), roster_forms.select("roster_form")
    )
    suggestions = fuzzy_matches.join(draft_forms, "draft_form").join(
        roster_forms, "roster_form"
    )
    return suggestions.select("player", "full_player_name", "distance")


def build_identity_groups(
    snapshots: DataFrame, aliases: DataFrame, roster: DataFrame
) -> DataFrame:
    """Group spellings transitively linked by aliases, shared roster ids or period-only differences."""
    roster_names = roster.selectExpr("player_id", "full_player_name AS name").filter(
        "name IS NOT NULL"
    )
    spellings = union_by_name(
        [
            snapshots.selectExpr("player AS name").dropna(),
            roster_names.select("name"),
            aliases.selectExpr("explode(array(draft_name, roster_name)) AS name"),
        ]
    ).distinct()
    # Link each id's names to one canonical name, which connects them without generating all pairs.
    canonical_names = roster_names.groupBy("player_id").agg(
        F.min("name").alias("other")
    )
    edges = union_by_name(
        [
            lookup_join(roster_names, canonical_names, ["player_id"], "inner").select(
                "name", "other"
            ),
            aliases.selectExpr("draft_name AS name", "roster_name AS other"),
        ]
    )
    # Strip periods first so that spellings differing only in periods share a node.
    components = connected_components(
        edges.select(
            strip_periods("name").alias("a"), strip_periods("other").alias("b")
        )
    )
    nodes = spellings.withColumn("node", strip_periods("name")).join(
        components, "node", "left"
    )
    members = materialize(nodes.selectExpr("name", "coalesce(root, node) AS root"))
    groups = members.groupBy("root").agg(
        F.expr("min(name) AS group_name"), F.expr("count(*) AS group_size")
    )
    return lookup_join(members, groups, ["root"]).drop("root")


def _build_alias_lookup(aliases: DataFrame) -> DataFrame:
    earliest_alias = F.expr("min_by(roster_name, alias_seq) AS full_player_name")
    return aliases.groupBy("draft_name").agg(earliest_alias)
