"""Squad-level metrics: draft reaches, co-drafted pairs, standings and win rates."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from draftlens.functions.arithmetic import to_hundredths
from draftlens.operators.joins import asof_join, lookup_join
from draftlens.operators.ranking import (
    SkewAwareGroups,
    add_row_numbers,
    top_n_per_group,
)
from draftlens.plans.bundles import BUCKET_KEYS, DraftBuckets
from draftlens.plans.drafts import DRAFT_KEYS, deduplicate_picks, validate_drafts
from draftlens.plans.markets import daily_quotes
from draftlens.plans.players import join_outcomes, enrich_with_roster
from draftlens.sources.schemas import MARKET_PLAYER_KEYS
from draftlens.workspace import stored

SQUAD_KEYS = [*DRAFT_KEYS, "seat"]

# Weekly lineup slots for each drafted position.
LINEUP = {"QB": 1, "RB": 2, "WR": 3, "TE": 1}
# Estimated fan-out: the number of score rows per pick.
_SCORES_PER_PICK = 2

# Number of pairs reported per market, and the minimum number of squads that must contain a pair.
TOP_PAIRS = 20
MIN_PAIR_SUPPORT = 2


def compute_draft_reaches(picks: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Compute how far ahead of ADP each drafter picked, using the latest quotes before the draft."""
    quotes = daily_quotes(snapshots).select(
        *MARKET_PLAYER_KEYS,
        F.expr("scrape_date AS draft_date"),
        to_hundredths("adp").alias("price"),
    )
    named_picks = picks.filter("player IS NOT NULL")
    picks_with_adp = asof_join(
        named_picks, quotes, MARKET_PLAYER_KEYS, "draft_date", "price"
    )
    return (
        deduplicate_picks(picks_with_adp, "market_id", "seat", "price")
        .groupBy(*SQUAD_KEYS)
        .agg(
            F.expr("count(*) AS picks"),
            F.expr("count(price) AS priced"),
            F.expr("sum(price - 100L * pick) / 100 AS total_reach"),
            F.expr("max(price - 100L * pick) / 100 AS max_reach"),
        )
    )


def find_co_drafted_pairs(picks: DataFrame, top: int = TOP_PAIRS) -> DataFrame:
    """Return each market's ``top`` player pairs by support, the number of squads containing both.

    A pair's support cannot exceed that of its less drafted player. A first pass over each market's
    most drafted players gives a lower bound on the support of the last reported pair. The second
    pass prunes only players below that bound, so the result is exact.
    """
    members = stored(
        picks.filter("player IS NOT NULL").select(*SQUAD_KEYS, "player").distinct()
    )
    player_support = members.groupBy(*MARKET_PLAYER_KEYS).agg(
        F.expr("count(*) AS squads")
    )
    # Encode players as integers, which preserve name order and are cheaper to group by.
    players = stored(
        add_row_numbers(player_support, ["market_id"], ["player"], "number")
    )

    most_drafted = top_n_per_group(
        players, ["market_id"], ["-squads", "player"], 2 * top, "place"
    )
    support_bounds = (
        _find_top_pairs(members, most_drafted, top)
        .filter(f"pair_rank = {top}")
        .selectExpr("market_id", "together AS floor")
    )
    candidates = lookup_join(players, support_bounds, ["market_id"]).filter(
        f"squads >= coalesce(floor, {MIN_PAIR_SUPPORT})"
    )
    pairs = _find_top_pairs(members, candidates, top)

    for side in "ab":
        side_players = players.toDF(
            "market_id", f"player_{side}", f"squads_{side}", side
        )
        pairs = pairs.join(side_players, ["market_id", side])
    market_totals = members.groupBy("market_id").agg(
        F.expr("count(DISTINCT draft_id, seat) AS squads")
    )
    return pairs.join(market_totals, "market_id").selectExpr(
        "market_id",
        "pair_rank",
        "player_a",
        "player_b",
        "together",
        "squads_a",
        "squads_b",
        "double(together) * squads / (double(squads_a) * squads_b) AS lift",
    )


def compute_standings(
    picks: DataFrame,
    aliases: DataFrame,
    games: DataFrame,
    roster: DataFrame,
    lineup: Mapping[str, int] = LINEUP,
) -> DataFrame:
    """Compute each squad's season ``points`` from its best weekly lineups and ``place`` in its draft."""
    buckets = DraftBuckets(picks, fan_out=_SCORES_PER_PICK)
    # Encode each position as its lineup index: integers group and sort faster than strings.
    encoded_picks = picks.filter("player IS NOT NULL").withColumn(
        "position", F.array_position(F.lit(list(lineup)), F.col("position"))
    )
    members = stored(
        buckets.colocate(buckets.label(encoded_picks))
        .groupBy(*SQUAD_KEYS, "bundle", "player")
        .agg(F.expr("int(min_by(position, pick)) AS position"))
        .filter("position > 0")
        .withColumn(
            "slots", F.element_at(F.lit(list(lineup.values())), F.col("position"))
        )
    )
    scores = _join_member_scores(
        members, buckets, aliases, _collect_weekly_scores(games, roster)
    )
    group_keys = [*SQUAD_KEYS, "bundle", "position", "week"]
    # Use a hash as the leading sort key so that the remaining keys rarely need comparing.
    hashed = scores.withColumn("contest", F.xxhash64(*group_keys))
    top_scores = top_n_per_group(
        hashed, ["contest", *group_keys], ["-score"], max(lineup.values()), "slot"
    )
    points = F.expr("sum(score) / 100 AS points")
    totals = (
        top_scores.filter("slot <= slots")
        .groupBy(*SQUAD_KEYS, "bundle")
        .agg(points)
        .drop("bundle")
    )
    squads = (
        picks.select(*SQUAD_KEYS)
        .distinct()
        .join(totals, SQUAD_KEYS, "left")
        .fillna({"points": 0})
    )
    squads = stored(squads, replacing=[members])
    return SkewAwareGroups(squads, DRAFT_KEYS).number(
        squads, ["-points", "seat"], "place"
    )


def compute_win_rates(picks: DataFrame, standings: DataFrame) -> DataFrame:
    """Compute actual and expected wins in valid drafts for the squads containing each player.

    ``standings`` is the output of :func:`compute_standings`. A squad's baseline win probability is
    ``1 / seats``, and ``lift`` is the player's wins divided by the sum of those probabilities.
    """
    valid_drafts = validate_drafts(picks).filter("is_valid").select(*DRAFT_KEYS)
    squads = stored(lookup_join(standings, valid_drafts, DRAFT_KEYS, "left_semi"))
    seat_counts = squads.groupBy(*DRAFT_KEYS).agg(F.expr("count(*) AS seats"))
    named_picks = picks.filter("player IS NOT NULL").select(
        *SQUAD_KEYS, "player", "pick"
    )
    # A task with whole buckets has few players, so partial aggregation shrinks the final shuffle.
    buckets = DraftBuckets(picks)
    outcomes = buckets.label(lookup_join(squads, seat_counts, DRAFT_KEYS))
    return (
        buckets.join(buckets.label(named_picks), outcomes, ["draft_id", "seat"])
        .groupBy(*SQUAD_KEYS, "bundle", "player", "points", "place", "seats")
        .agg(F.expr("min(pick) AS pick"))
        .groupBy(*MARKET_PLAYER_KEYS)
        .agg(
            F.expr("count(*) AS squads"),
            F.expr("count_if(place = 1) AS wins"),
            F.expr("count_if(place = 1) / count(*) AS win_rate"),
            F.expr("sum(1 / seats) AS expected_wins"),
            F.expr("count_if(place = 1) / sum(1 / seats) AS lift"),
            F.expr("avg(pick) AS mean_pick"),
            (F.avg(to_hundredths("points")) / 100).alias("mean_points"),
        )
    )


def _collect_weekly_scores(games: DataFrame, roster: DataFrame) -> DataFrame:
    """Collect each player name's best score per week into a small array, with their ``total``."""
    return (
        enrich_with_roster(games.select("player_id", "week", "full_ppr"), roster)
        .groupBy("full_player_name", "week")
        .agg(F.max(to_hundredths("full_ppr")).alias("score"))
        .groupBy("full_player_name")
        .agg(
            F.expr("collect_list(struct(week, score)) AS weeks"),
            F.expr("sum(score) AS total"),
        )
    )


def _join_member_scores(
    members: DataFrame,
    buckets: DraftBuckets,
    aliases: DataFrame,
    weekly_scores: DataFrame,
) -> DataFrame:
    """Return each squad member's ``score`` per ``week``, shuffling a player's scores once per bucket."""
    position_keys = [*SQUAD_KEYS, "bundle", "position"]
    bucket_scores = join_outcomes(
        members.select(*BUCKET_KEYS, "player").distinct(), aliases, weekly_scores
    )
    scored = buckets.join(members, bucket_scores, ["player"])
    if buckets.all_small:
        # If every player at a position has a slot, use the season total instead of exploding weeks.
        scored = scored.withColumn(
            "rivals", F.count("*").over(Window.partitionBy(*position_keys))
        )
        weeks_expr = (
            "if(rivals > slots, weeks, array(struct(0 AS week, total AS score)))"
        )
        scored = scored.withColumn("weeks", F.expr(weeks_expr))
    return scored.selectExpr(*position_keys, "slots", "inline(weeks)")


def _find_top_pairs(members: DataFrame, players: DataFrame, top: int) -> DataFrame:
    """Return each market's most frequent pairs among ``players``, as integer codes ``a`` and ``b``."""
    player_codes = stored(players.select(*MARKET_PLAYER_KEYS, "number"))
    encoded_members = members.join(player_codes, MARKET_PLAYER_KEYS).select(
        *SQUAD_KEYS, "number"
    )
    left, right = (encoded_members.withColumnRenamed("number", side) for side in "ab")
    # A sort-merge join reuses one shuffle for both sides, and Spark can split it for a skewed squad.
    pairs = (
        left.join(right.hint("merge"), ["draft_id", "seat", "market_id"])
        .filter("a < b")
        .groupBy("market_id", "a", "b")
        .agg(F.expr("count(*) AS together"))
        .filter(f"together >= {MIN_PAIR_SUPPORT}")
    )
    return top_n_per_group(
        pairs, ["market_id"], ["-together", "a", "b"], top, "pair_rank"
    )
