"""Board- and market-level analysis: data quality, composition and cross-market comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftlens.functions.arithmetic import to_hundredths, mean_to_one_decimal
from draftlens.operators.clusters import group_clusters
from draftlens.operators.joins import lookup_join, blocked_self_join
from draftlens.operators.ranking import SkewAwareGroups, top_n_per_group
from draftlens.operators.regression import correlation, moment_sums, add_centered_sums
from draftlens.plans.players import add_rookie_flag
from draftlens.plans.trends import add_pick_weights, aggregate_weights
from draftlens.sources.schemas import BOARD_KEYS, BOARD_HEADERS, MARKET_PLAYER_KEYS
from draftlens.workspace import stored

# Minimum number of players that two markets' latest boards must share to be compared.
MIN_SHARED_PLAYERS = 10
NUM_TIERS = 5


def audit_board_quality(snapshots: DataFrame) -> DataFrame:
    """Count duplicate, incomplete and invalid rows per board, and validate its rank order.

    ``ranks_ok`` means that the ranks are exactly 1 to the number of rows. ``order_ok`` means that
    ADP is non-decreasing in rank order.
    """
    board_groups = SkewAwareGroups(snapshots, BOARD_KEYS)
    ordered = board_groups.running(
        snapshots, ["rk", "adp"], place=("sum", "1"), highest_adp=("max", "adp")
    )
    return (
        _aggregate_board_checks(ordered)
        if board_groups.all_small
        else board_groups.reduce(ordered, _aggregate_board_checks)
    )


def _aggregate_board_checks(ordered: DataFrame) -> DataFrame:
    """Aggregate checks per board, given ``place`` (row number) and ``highest_adp`` (running max)."""
    distinct_rows = ordered.groupBy(*BOARD_KEYS, *BOARD_HEADERS).agg(
        F.expr("count(*) AS copies"),
        F.expr("every(rk <=> place) AS ranks_ok"),
        F.expr("every(rk IS NULL OR adp IS NULL OR adp = highest_adp) AS order_ok"),
    )
    flags = [F.expr(f"every({flag}) AS {flag}") for flag in ("ranks_ok", "order_ok")]
    has_nulls = " OR ".join(f"{name} IS NULL" for name in BOARD_HEADERS)
    players = distinct_rows.groupBy(*BOARD_KEYS, "player").agg(
        F.expr("sum(copies) AS n_rows"),
        F.expr("sum(copies - 1) AS repeated_rows"),
        F.expr(f"sum(if({has_nulls}, copies, 0)) AS null_rows"),
        F.expr("sum(if(min_pick > max_pick OR picks < 1, copies, 0)) AS bad_ranges"),
        *flags,
    )
    return players.groupBy(*BOARD_KEYS).agg(
        F.expr("sum(n_rows) AS n_rows"),
        F.expr("sum(repeated_rows) AS repeated_rows"),
        F.expr("sum(null_rows) AS null_rows"),
        F.expr("count_if(player IS NOT NULL AND n_rows > 1) AS repeated_players"),
        F.expr("sum(bad_ranges) AS bad_ranges"),
        *flags,
    )


def compute_pooled_ranking(snapshots: DataFrame) -> DataFrame:
    """Rank players by pick-weighted ADP across all markets and days, overall and by position."""
    weighted_rows = add_pick_weights(
        snapshots.filter("player IS NOT NULL AND adp IS NOT NULL AND picks > 0")
    )
    players = (
        aggregate_weights(weighted_rows, [*MARKET_PLAYER_KEYS, "position"])
        .groupBy("player", "position")
        .agg(
            F.expr("count(*) AS markets"),
            F.expr("sum(picks) AS picks"),
            mean_to_one_decimal("sum(weight)", "sum(picks)").alias("adp"),
        )
    )
    order_by = ["adp", "player", "position"]
    rank_partitions = {"rk": [], "position_rank": ["position"]}
    return SkewAwareGroups(players, []).number_within(
        players, order_by, rank_partitions, data_type="bigint"
    )


def daily_quotes(snapshots: DataFrame) -> DataFrame:
    """Return the daily quote, defined as the minimum ``adp`` per market, player and day."""
    valid_rows = snapshots.filter("player IS NOT NULL AND adp IS NOT NULL")
    return valid_rows.groupBy(*MARKET_PLAYER_KEYS, "scrape_date").agg(
        F.expr("min(adp) AS adp")
    )


def compute_cross_market_spread(snapshots: DataFrame) -> DataFrame:
    """Compute the cross-market ADP spread and the market with the highest ADP per player and day."""
    player_day_keys = ["player", "scrape_date"]
    quotes = daily_quotes(snapshots).withColumn("price", to_hundredths("adp"))
    # The exact median stores a count per distinct value, which is cheap as ADP has low cardinality.
    spreads = quotes.groupBy(*player_day_keys).agg(
        F.expr("count(*) AS markets"),
        F.expr("min(adp) AS min_adp"),
        F.expr("max(adp) AS max_adp"),
        F.expr("median(price) / 100 AS median_adp"),
        F.expr("stddev_samp(price) / 100 AS sd_adp"),
        F.expr("min(struct(-price, market_id)).market_id AS latest_market_id"),
    )
    return spreads.filter("markets >= 2")


def get_latest_ranks(snapshots: DataFrame) -> DataFrame:
    """Return each player's best rank on each market's latest board."""
    latest_dates = snapshots.groupBy("market_id").agg(
        F.expr("max(scrape_date) AS scrape_date")
    )
    latest_boards = snapshots.join(
        stored(latest_dates), BOARD_KEYS, "left_semi"
    ).dropna(subset=["player", "rk"])
    return latest_boards.groupBy(*MARKET_PLAYER_KEYS).agg(F.expr("min(rk) AS rk"))


def compute_market_agreement(
    snapshots: DataFrame, min_shared: int = MIN_SHARED_PLAYERS, block_size: int = 1000
) -> DataFrame:
    """Compute rank agreement for market pairs whose latest boards share enough players.

    Candidate pairs are found by prefix filtering, with players ordered by how many boards list
    them. If two boards share ``min_shared`` players, the rarest is outside the ``min_shared - 1``
    most common players of both. Those would match every market, so candidate generation skips them.
    Any other widely listed player is self-joined in blocks of about ``block_size`` markets.
    """
    ranks = stored(get_latest_ranks(snapshots))
    board_counts = (
        ranks.groupBy("player").agg(F.expr("count(*) AS boards")).filter("boards > 1")
    )
    shared_ranks = stored(lookup_join(ranks, board_counts, ["player"], "inner"))
    common_players = top_n_per_group(
        shared_ranks, ["market_id"], ["-boards", "player"], min_shared - 1, "place"
    )
    sizes = shared_ranks.groupBy("market_id").agg(F.expr("count(*) AS size"))
    prefix_players = lookup_join(
        shared_ranks.join(common_players, MARKET_PLAYER_KEYS, "left_anti"),
        sizes,
        ["market_id"],
    )

    def alias_join_side(df: DataFrame, side: str, column: str) -> DataFrame:
        return df.selectExpr(
            f"market_id AS {side}", "player", f"{column} AS {side}_{column}"
        )

    # Verify each candidate pair by looking up the shorter board's players on the longer board.
    paired_ranks = (
        blocked_self_join(
            stored(prefix_players.select(*MARKET_PLAYER_KEYS, "size")),
            ["player"],
            block_size,
        )
        .filter("(size_a, market_id_a) < (size_b, market_id_b)")
        .selectExpr("market_id_a AS shorter", "market_id_b AS longer")
        .distinct()
        .join(alias_join_side(shared_ranks, "shorter", "rk"), "shorter")
        .join(alias_join_side(shared_ranks, "longer", "rk"), ["longer", "player"])
    )
    moments = paired_ranks.groupBy("shorter", "longer").agg(
        *moment_sums("shorter_rk", "longer_rk"),
        F.expr("avg(abs(bigint(shorter_rk) - longer_rk)) AS mean_gap"),
    )
    return add_centered_sums(moments.filter(f"n >= {min_shared}")).select(
        F.expr("least(shorter, longer) AS market_a"),
        F.expr("greatest(shorter, longer) AS market_b"),
        F.expr("n AS shared_players"),
        correlation().alias("estimate"),
        "mean_gap",
    )


def compute_rookie_share(snapshots: DataFrame, rookies: DataFrame) -> DataFrame:
    """Compute the rookie share of picks per board and position. A null position marks the total."""
    flagged_rows = add_rookie_flag(
        snapshots.filter("position IS NOT NULL AND picks > 0"), rookies
    )
    position_keys = [*BOARD_KEYS, "position"]
    position_totals = flagged_rows.groupBy(*position_keys).agg(
        F.expr("sum(picks) AS picks"),
        F.expr("sum(picks * rookie) AS rookie_picks"),
        F.expr("min(rk) FILTER (WHERE rookie = 1) AS best_rookie_rk"),
    )
    return position_totals.groupingSets(
        [position_keys, BOARD_KEYS], *position_keys
    ).agg(
        F.expr("sum(picks) AS picks"),
        F.expr("sum(rookie_picks) AS rookie_picks"),
        F.expr("sum(rookie_picks) / sum(picks) AS share"),
        F.expr("min(best_rookie_rk) AS best_rookie_rk"),
    )


def draft_tiers(ranking: DataFrame, num_tiers: int = NUM_TIERS) -> DataFrame:
    """Cluster players into tiers of similar ADP within each market and position."""
    group_keys = ["market_id", "position"]
    players = ranking.select("market_id", "rk", "player", "position", "adp").dropna()
    tiered = players.join(
        group_clusters(players, group_keys, "adp", num_tiers), [*group_keys, "adp"]
    )
    return tiered.selectExpr(*players.columns, "cluster AS tier", "center")
