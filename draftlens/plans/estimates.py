"""Fast pick log summaries based on sketches, frequent items and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftlens.operators.joins import lookup_join
from draftlens.operators.ranking import SkewAwareGroups
from draftlens.operators.regression import Z_CRITICAL_95
from draftlens.plans.drafts import (
    DRAFT_KEYS,
    UNDRAFTED_PICK,
    first_picks,
    deduplicate_picks,
)
from draftlens.sources.schemas import MARKET_PLAYER_KEYS
from draftlens.workspace import materialize, stored

# Quantile rank error is at most 1 / QUANTILE_ACCURACY of a player's pick count.
QUANTILE_ACCURACY = 1000
# A distinct-count sketch retains 2^14 hashes: exact up to that count, within about 0.8% above it.
SKETCH_BITS = 14
# Minimum share of all first-round picks for a player to count as frequent.
MIN_FREQUENT_SHARE = 0.002
# Sample one in ten drafts, with a minimum of thirty.
SAMPLE_ONE_IN = 10
MIN_SAMPLE_SIZE = 30


def estimate_pick_quantiles(picks: DataFrame) -> DataFrame:
    """Estimate the ``p10``, ``p50`` and ``p90`` pick numbers per market and player."""
    quantiles = f"approx_percentile(pick, array(0.1, 0.5, 0.9), {QUANTILE_ACCURACY})"
    return (
        deduplicate_picks(picks.filter("player IS NOT NULL"), *MARKET_PLAYER_KEYS)
        .groupBy(*MARKET_PLAYER_KEYS)
        .agg(F.expr("count(*) AS n"), F.expr(f"{quantiles} AS at"))
        .selectExpr(
            *MARKET_PLAYER_KEYS, "n", "at[0] AS p10", "at[1] AS p50", "at[2] AS p90"
        )
    )


def build_daily_sketches(picks: DataFrame) -> DataFrame:
    """Build daily row counts and mergeable theta sketches of drafts and players."""
    # Theta sketches ignore empty strings, so prefix every name.
    return picks.groupBy("draft_date").agg(
        F.expr("count(*) AS n_rows"),
        F.expr(f"theta_sketch_agg(draft_id, {SKETCH_BITS}) AS drafts"),
        F.expr(f"theta_sketch_agg(concat(':', player), {SKETCH_BITS}) AS players"),
    )


def estimate_distinct_counts(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct drafts and players by day, month and overall from :func:`build_daily_sketches`."""
    periods = """
        stack(3, 'day', date_format(draft_date, 'yyyy-MM-dd'),
                 'month', date_format(draft_date, 'yyyy-MM'),
                 'all', 'all') AS (level, period)"""
    estimates = [
        F.expr(
            f"theta_sketch_estimate(theta_union_agg({name}, {SKETCH_BITS})) AS {name}"
        )
        for name in ("drafts", "players")
    ]
    by_period = daily_sketches.selectExpr("*", periods).groupBy("level", "period")
    return by_period.agg(F.expr("sum(n_rows) AS n_rows"), *estimates)


def find_frequent_first_rounders(
    picks: DataFrame, min_share: float = MIN_FREQUENT_SHARE
) -> DataFrame:
    """Return exact counts for players with at least ``min_share`` of all first-round picks."""
    first_round = deduplicate_picks(
        picks.filter("player IS NOT NULL AND pick <= num_teams"), "player"
    )
    counts = materialize(first_round.groupBy("player").agg(F.expr("count(*) AS picks")))
    with_total = counts.withColumn("total", counts.agg(F.sum("picks")).scalar())
    return with_total.filter(f"picks >= total * {min_share}")


def estimate_adp_from_sample(
    picks: DataFrame, seed: int = 0, undrafted_pick: int = UNDRAFTED_PICK
) -> DataFrame:
    """Estimate each drafted player's ADP from a uniform sample of whole drafts per market.

    ``margin`` is a 95% margin of error, and is 0 only if every draft was sampled. It combines the
    observed sampling error with a rule-of-three bound on unobserved outcomes: a sample of size n
    can miss up to 3 in n drafts, each differing by up to the gap between pick 1 and undrafted.

    Drafts are sampled in seeded hash order, so the sample is deterministic for a given seed
    regardless of partitioning or task retries.
    """
    drafts = materialize(picks.select(*DRAFT_KEYS).distinct())
    sample_size = f"least(greatest(ceil(count(*) / {SAMPLE_ONE_IN}), {MIN_SAMPLE_SIZE}), count(*))"
    market_counts = drafts.groupBy("market_id").agg(
        F.expr("count(*) AS drafts"), F.expr(f"{sample_size} AS sampled")
    )
    hashed_drafts = drafts.withColumn("lot", F.xxhash64(F.lit(seed), *DRAFT_KEYS))
    ranked_drafts = SkewAwareGroups(drafts, ["market_id"]).number(
        hashed_drafts, ["lot", "draft_id"], "turn"
    )
    sampled_drafts = lookup_join(ranked_drafts, market_counts, ["market_id"]).filter(
        "turn <= sampled"
    )
    sample = stored(sampled_drafts.select(*DRAFT_KEYS))

    # Use offsets from the undrafted pick: drafts without the player contribute 0 and need no row.
    offset_sums = (
        first_picks(picks.join(sample, DRAFT_KEYS, "left_semi"))
        .withColumn("lead", F.expr(f"{undrafted_pick}L - pick"))
        .groupBy(*MARKET_PLAYER_KEYS)
        .agg(F.expr("sum(lead) AS total"), F.expr("sum(pow(lead, 2)) AS squares"))
    )
    variance = (
        "greatest(squares - pow(total, 2) / sampled, 0) / greatest(sampled - 1, 1)"
    )
    observed_margin = f"{Z_CRITICAL_95} * sqrt({variance} / sampled)"
    unobserved_margin = f"3 * {undrafted_pick - 1} / sampled"
    players = picks.select(*MARKET_PLAYER_KEYS).dropna().distinct()
    return (
        lookup_join(
            players.join(offset_sums, MARKET_PLAYER_KEYS, "left"),
            market_counts,
            ["market_id"],
        )
        .fillna(0, ["total", "squares"])
        .selectExpr(
            *MARKET_PLAYER_KEYS,
            "drafts",
            "sampled",
            f"({undrafted_pick} * sampled - total) / sampled AS adp",
            f"hypot({observed_margin}, {unobserved_margin}) * sqrt(1 - sampled / drafts) AS margin",
        )
    )
