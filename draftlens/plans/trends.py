"""ADP trend analysis: opening and recent pick-weighted rankings per market, and rank slopes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from draftlens.functions.arithmetic import (
    to_hundredths,
    mean_to_one_decimal,
    sum_or_null,
)
from draftlens.functions.dates import DAYS_PER_YEAR, date_spine, decimal_year, trend_day
from draftlens.functions.names import position_label
from draftlens.operators.joins import lookup_join, null_safe_join
from draftlens.operators.ranking import (
    SkewAwareGroups,
    add_row_numbers,
    top_n_per_group,
)
from draftlens.operators.regression import (
    fit_ols_by_group,
    moment_sums,
    fit_ols_from_sums,
)
from draftlens.operators.smoothing import fit_loess_by_group
from draftlens.plans.players import add_rookie_flag
from draftlens.sources.schemas import BOARD_KEYS, MARKET_PLAYER_KEYS
from draftlens.workspace import materialize, stored

# A window covers a market's first or last day plus this many additional days.
WINDOW_DAYS = 7
# Rank cutoff for the report, and the default rank for players missing from the opening window.
MAX_RANK = 250
MISSING_RANK = 300
# A player counts as regularly drafted if their pick count exceeds the market maximum minus this.
NEAR_MAX_TOLERANCE = 5
# Number of top movers to report per market.
NUM_MOVERS = 20

# The recent window ranks listings, so a traded player appears once per team.
LISTING_KEYS = [*MARKET_PLAYER_KEYS, "position", "team"]
_LISTING_ORDER = ["adp", "player", "position", "team"]

TREND_SCHEMA = """
    market_id bigint, player string, position string, team string, picks bigint, adp double,
    rk int, start_rank int, diff int, rank int, pos_rank string, rookie int"""


def count_daily_drafts(snapshots: DataFrame) -> DataFrame:
    """Count drafts per market and day as max ``picks``, since some player is in every draft."""
    return snapshots.groupBy(*BOARD_KEYS).agg(F.max("picks").alias("picks"))


def build_window_dates(rows: DataFrame, window_days: int = WINDOW_DAYS) -> DataFrame:
    """Return the dates in each market's ``opening`` and ``recent`` windows, labeled by ``edge``."""
    bounds = rows.groupBy("market_id").agg(
        F.expr("min(scrape_date) AS opening"),
        F.expr(f"date_sub(max(scrape_date), {window_days}) AS recent"),
    )
    window_starts = bounds.unpivot("market_id", ["opening", "recent"], "edge", "start")
    date_col = date_spine("start", f"date_add(start, {window_days + 1})")
    return stored(
        window_starts.select("market_id", "edge", date_col.alias("scrape_date"))
    )


def filter_to_windows(
    rows: DataFrame, window_names: Sequence[str], window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Filter rows to the given windows and add ``edge``. A row in both windows appears twice.

    The date is a join key, which enables dynamic partition pruning on date-partitioned tables.
    """
    return rows.join(
        build_window_dates(rows, window_days).filter(F.col("edge").isin(*window_names)),
        BOARD_KEYS,
    )


def add_pick_weights(snapshots: DataFrame) -> DataFrame:
    """Add a ``weight`` column: ADP in hundredths multiplied by the pick count."""
    return snapshots.withColumn("weight", to_hundredths("adp") * F.col("picks"))


def aggregate_weights(weights: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum ``weight`` and ``picks`` per group. The totals can be rolled up to coarser keys."""
    return weights.groupBy(*keys).agg(
        sum_or_null("weight").alias("weight"), sum_or_null("picks").alias("picks")
    )


def compute_weighted_adp(weights: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``adp_agg`` (sum of ADP times picks), ``picks`` and their ratio ``adp`` per group.

    ``adp`` is rounded to one decimal. Any null input makes its sum null, and that group ranks last.
    """
    return aggregate_weights(weights, keys).select(
        *keys,
        F.expr("weight / 100 AS adp_agg"),
        "picks",
        mean_to_one_decimal("weight", "picks").alias("adp"),
    )


def compute_opening_ranking(
    snapshots: DataFrame, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Rank all players in each market's opening window by pick-weighted ADP."""
    player_adp = compute_weighted_adp(
        filter_to_windows(add_pick_weights(snapshots), ["opening"], window_days),
        MARKET_PLAYER_KEYS,
    )
    return add_row_numbers(player_adp, ["market_id"], ["adp", "player"], "rk")


def compute_recent_adp(
    snapshots: DataFrame, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Compute pick-weighted ADP per listing over each market's recent window."""
    return compute_weighted_adp(
        filter_to_windows(add_pick_weights(snapshots), ["recent"], window_days),
        LISTING_KEYS,
    )


def recent_ranking(snapshots: DataFrame, window_days: int = WINDOW_DAYS) -> DataFrame:
    """Rank all listings in each market's recent window by pick-weighted ADP."""
    return add_row_numbers(
        compute_recent_adp(snapshots, window_days), ["market_id"], _LISTING_ORDER, "rk"
    )


def add_near_max_flag(
    listings: DataFrame, slack: int = NEAR_MAX_TOLERANCE
) -> DataFrame:
    """Add ``near_max``: whether the listing was picked in nearly every draft in its market."""
    max_picks = listings.groupBy("market_id").agg(F.max("picks").alias("most_picks"))
    is_near_max = F.expr(f"coalesce(picks > most_picks - {slack}, false)")
    flagged = lookup_join(listings, max_picks, ["market_id"]).withColumn(
        "near_max", is_near_max
    )
    return flagged.drop("most_picks")


def add_rank_change(
    recent: DataFrame, opening: DataFrame, missing_rank: int = MISSING_RANK
) -> DataFrame:
    """Add each player's ``start_rank`` and rank change ``diff``, which is negative for a riser."""
    start_ranks = opening.selectExpr(*MARKET_PLAYER_KEYS, "rk AS start_rank")
    joined = null_safe_join(recent, start_ranks, MARKET_PLAYER_KEYS, "left")
    return joined.fillna({"start_rank": missing_rank}).withColumn(
        "diff", F.expr("rk - start_rank")
    )


def draft_trend(snapshots: DataFrame, rookies: DataFrame, **options: int) -> DataFrame:
    """Build the trend report from snapshots. See :func:`build_trend_from_weights` for options."""
    return build_trend_from_weights(add_pick_weights(snapshots), rookies, **options)


def build_trend_from_weights(
    weights: DataFrame,
    rookies: DataFrame,
    window_days: int = WINDOW_DAYS,
    max_rank: int = MAX_RANK,
    missing_rank: int = MISSING_RANK,
) -> DataFrame:
    """Return each market's top recent listings with their rank change since the opening window.

    ``weights`` is the output of :func:`add_pick_weights`, optionally pre-aggregated by listing and
    day. Both windows are aggregated in a single pass.
    """
    window_rows = filter_to_windows(weights, ["opening", "recent"], window_days)
    totals = materialize(aggregate_weights(window_rows, ["edge", *LISTING_KEYS]))
    opening_totals = totals.filter("edge = 'opening'")
    opening_adp = compute_weighted_adp(opening_totals, MARKET_PLAYER_KEYS)
    recent_adp = compute_weighted_adp(
        totals.filter("edge = 'recent'"), LISTING_KEYS
    ).drop("adp_agg")
    rank_changes = add_rank_change(
        top_n_per_group(recent_adp, ["market_id"], _LISTING_ORDER, max_rank, "rk"),
        SkewAwareGroups(opening_totals, ["market_id"]).number(
            opening_adp, ["adp", "player"], "rk"
        ),
        missing_rank,
    )
    # At most max_rank rows remain per market, so this window needs no skew handling.
    position_window = Window.partitionBy("market_id", "position").orderBy("rk")
    ranked = rank_changes.withColumn("rank", F.row_number().over(position_window))
    return add_rookie_flag(
        ranked.withColumn("pos_rank", position_label("position", "rank")), rookies
    )


def rank_slopes(snapshots: DataFrame) -> DataFrame:
    """Fit each player's OLS slope in ranks per year, with a t-test. Positive means falling."""
    observations = snapshots.withColumn("day", trend_day("scrape_date"))
    return fit_ols_by_group(
        observations, MARKET_PLAYER_KEYS, "day", "rk", x_per_unit=DAYS_PER_YEAR
    )


def find_top_slopes(
    snapshots: DataFrame, num_movers: int = NUM_MOVERS, rising: bool = False
) -> DataFrame:
    """Return each market's top regularly drafted fallers (or risers), ranked by ``mover_rank``.

    One scan of the history computes both the regression sums and each market's latest date. The
    second scan reads only the recent window.
    """
    by_player = snapshots.withColumn("day", trend_day("scrape_date")).groupBy(
        *MARKET_PLAYER_KEYS
    )
    latest_date = F.max("scrape_date").alias("scrape_date")
    sums = stored(by_player.agg(*moment_sums("day", "rk"), latest_date))
    recent = snapshots.join(
        build_window_dates(sums).filter("edge = 'recent'"), BOARD_KEYS
    )
    listings = stored(
        recent.groupBy(*LISTING_KEYS).agg(sum_or_null("picks").alias("picks"))
    )
    eligible_players = (
        add_near_max_flag(listings).filter("near_max").select(*MARKET_PLAYER_KEYS)
    )
    eligible_sums = null_safe_join(
        sums, eligible_players, MARKET_PLAYER_KEYS, "left_semi"
    )
    slopes = fit_ols_from_sums(
        eligible_sums, MARKET_PLAYER_KEYS, x_per_unit=DAYS_PER_YEAR
    )
    # Round so that slopes differing only by floating-point error tie, then break ties by name.
    rounded = slopes.withColumn("fall", F.round("estimate", 6))
    order_by = ["fall" if rising else "-fall", "player"]
    top_slopes = top_n_per_group(
        rounded, ["market_id"], order_by, num_movers, "mover_rank"
    )
    return top_slopes.select(
        *MARKET_PLAYER_KEYS,
        "mover_rank",
        "estimate",
        "std_error",
        "statistic",
        "p_value",
    )


def top_movers(
    snapshots: DataFrame, num_movers: int = NUM_MOVERS, rising: bool = False
) -> DataFrame:
    """Join the players and slopes from :func:`find_top_slopes` to their full snapshot history."""
    top_slopes = stored(find_top_slopes(snapshots, num_movers, rising))
    history = null_safe_join(snapshots, top_slopes, MARKET_PLAYER_KEYS)
    year = decimal_year("scrape_date").alias("year")
    return history.select(
        *top_slopes.columns,
        "scrape_date",
        year,
        "rk",
        "adp",
        "picks",
        "team",
        "position",
    )


def fit_mover_curves(movers: DataFrame) -> DataFrame:
    """Fit a LOESS curve to the rank history of each player from :func:`top_movers`."""
    return fit_loess_by_group(movers, MARKET_PLAYER_KEYS, "year", "rk")
