"""Metrics for how well the draft markets predicted season results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftlens.functions.arithmetic import to_hundredths
from draftlens.functions.names import is_individual
from draftlens.operators.effort import with_column_once
from draftlens.operators.isotonic import fit_isotonic_by_group
from draftlens.operators.joins import lookup_join
from draftlens.operators.ranking import SkewAwareGroups, keep_first
from draftlens.operators.regression import (
    run_correlation_tests_from_sums,
    correlation,
    paired_moment_sums,
    value_sums,
    add_centered_sums,
)
from draftlens.operators.smoothing import fit_loess_by_group, fit_spline_by_group
from draftlens.plans.drafts import deduplicate_picks
from draftlens.plans.players import join_outcomes
from draftlens.sources.schemas import BOARD_KEYS, MARKET_PLAYER_KEYS
from draftlens.workspace import materialize, stored

_BOARD_POSITION_KEYS = [*BOARD_KEYS, "position"]
_BOARD_ORDER = ["rk", "player", "position"]


def add_daily_ranks(snapshots: DataFrame) -> DataFrame:
    """Return board rows with a consecutive daily ``overall_rank`` and ``position_rank``."""
    boards = snapshots.select(*BOARD_KEYS, *_BOARD_ORDER)
    rank_partitions = {"overall_rank": [], "position_rank": ["position"]}
    return SkewAwareGroups(boards, BOARD_KEYS).number_within(
        boards, _BOARD_ORDER, rank_partitions
    )


def rank_accuracy(
    snapshots: DataFrame,
    aliases: DataFrame,
    results: DataFrame,
    order: Sequence[str] = tuple(_BOARD_ORDER),
) -> DataFrame:
    """Compute Pearson's r between rank by ``order`` and finish rank, per board and position."""
    boards = snapshots.select(
        *dict.fromkeys([*BOARD_KEYS, *order, "player", "position"])
    )
    # Team defences occupy board ranks, so filter them out only after ranking.
    ranked = (
        SkewAwareGroups(boards, BOARD_KEYS)
        .number(boards, order, "place")
        .filter(is_individual())
    )
    centered_sums = _compute_rank_finish_sums(ranked, aliases, results)
    return centered_sums.select(
        *_BOARD_POSITION_KEYS, "n", correlation().alias("estimate")
    )


def run_positional_correlation_tests(
    snapshots: DataFrame, aliases: DataFrame, results: DataFrame
) -> DataFrame:
    """Test the correlation between positional rank and finish rank, per board and position."""
    boards = snapshots.select(*BOARD_KEYS, *_BOARD_ORDER).filter(is_individual())
    ranked = SkewAwareGroups(boards, _BOARD_POSITION_KEYS).number(
        boards, _BOARD_ORDER, "place"
    )
    return run_correlation_tests_from_sums(
        _compute_rank_finish_sums(ranked, aliases, results), _BOARD_POSITION_KEYS
    )


def rank_order_accuracy(
    snapshots: DataFrame, aliases: DataFrame, results: DataFrame
) -> DataFrame:
    """Compute Spearman's ``rho``, which is robust to outlier finishes, per board and position.

    Ties get their average rank. ``x`` and ``y`` hold twice that rank, so they are whole numbers.
    Draft ranks tie when one board row matches several players with the same name.
    """
    boards = snapshots.select(*BOARD_KEYS, *_BOARD_ORDER).filter(is_individual())
    groups = SkewAwareGroups(boards, _BOARD_POSITION_KEYS)
    doubled_rank = F.expr("double(2 * last_place - ties + 1)")

    results = stored(results.selectExpr("full_player_name", "rank AS finish"))
    name_counts = results.groupBy("full_player_name").agg(F.expr("count(*) AS ties"))
    with_counts = join_outcomes(boards, aliases, name_counts, "left").fillna(
        {"ties": 0}
    )
    running_counts = groups.running(
        with_counts, _BOARD_ORDER, last_place=("sum", "ties")
    )
    ranked = running_counts.withColumn("x", F.when(F.col("ties") > 0, doubled_rank))
    # Aggregate by name before joining to the results to avoid a many-to-many join.
    sums_by_name = ranked.groupBy(*_BOARD_POSITION_KEYS, "player").agg(
        F.expr("max(ties) AS draft_ties"),
        F.expr("count(x) AS ties"),
        F.expr("sum(x) AS x"),
        F.expr("sum(x * x) AS xx"),
    )
    sums_by_finish = (
        groups.colocate(join_outcomes(sums_by_name, aliases, results, "left"))
        .groupBy(*_BOARD_POSITION_KEYS, "finish")
        .agg(
            F.expr("max(draft_ties) AS draft_ties"),
            *(F.expr(f"sum({name}) AS {name}") for name in ("ties", "x", "xx")),
        )
    )
    # Doubled ranks have mean n + 1, so centering subtracts the same term from each sum of products.
    centering_sql = "sum(ties) * pow(sum(ties) + 1, 2)"
    centered_sums = (
        groups.running(sums_by_finish, ["finish"], last_place=("sum", "ties"))
        .withColumn("y", doubled_rank)
        .groupBy(*_BOARD_POSITION_KEYS)
        .agg(
            F.expr("sum(ties) AS n"),
            F.expr(
                f"if(max(draft_ties) = sum(ties), 0, sum(xx) - {centering_sql}) AS sxx"
            ),
            F.expr(f"sum(x * y) - {centering_sql} AS sxy"),
            F.expr(
                f"if(max(ties) = sum(ties), 0, sum(ties * y * y) - {centering_sql}) AS syy"
            ),
        )
    )
    return centered_sums.select(*_BOARD_POSITION_KEYS, "n", correlation().alias("rho"))


def fit_accuracy_curves(accuracy: DataFrame) -> DataFrame:
    """Smooth :func:`rank_accuracy` over time per market and position, with a 95% band."""
    return fit_loess_by_group(
        _filter_to_chart_range(accuracy),
        ["market_id", "position"],
        "day",
        "estimate",
        band=True,
    )


def fit_pooled_accuracy_spline(accuracy: DataFrame) -> DataFrame:
    """Fit a penalized spline with a 95% band to all markets' rank accuracy, per position."""
    return fit_spline_by_group(
        _filter_to_chart_range(accuracy), ["position"], "day", "estimate"
    )


def filter_unambiguous_results(results: DataFrame) -> DataFrame:
    """Return the season results whose player name is unique."""
    name_counts = results.groupBy("full_player_name").count()
    return lookup_join(
        results, name_counts.filter("count = 1"), ["full_player_name"], "left_semi"
    )


def compare_draft_rank_to_finish(
    ranking: DataFrame, aliases: DataFrame, results: DataFrame
) -> DataFrame:
    """Find each market's steals and busts: ``gain`` is positional draft rank minus finish rank."""
    with_adp = ranking.filter(is_individual()).dropna(subset=["player", "adp"])
    finishes = filter_unambiguous_results(results).select(
        "full_player_name", "player_id", "fp"
    )
    matched = join_outcomes(
        keep_first(with_adp, MARKET_PLAYER_KEYS, ["rk"]), aliases, finishes
    )
    columns = [*MARKET_PLAYER_KEYS, "position", "player_id", "adp", "fp"]
    players = materialize(matched.select(*columns, "rk"))
    groups = SkewAwareGroups(players, ["market_id", "position"])
    ranked = groups.number(
        groups.number(players, ["rk"], "draft_rank"), ["-fp", "rk"], "finish_rank"
    )
    return ranked.withColumn("gain", F.expr("draft_rank - finish_rank")).drop("rk")


def summarize_outcomes_by_trend(
    trend: DataFrame, aliases: DataFrame, results: DataFrame
) -> DataFrame:
    """Summarize season points by position, rookie status and trend direction across all markets."""
    totals_by_name = results.groupBy("full_player_name").agg(
        F.expr("count(*) AS namesakes"), F.sum(to_hundredths("fp")).alias("points")
    )
    direction_sql = (
        "CASE WHEN diff < 0 THEN 'riser' WHEN diff > 0 THEN 'faller' ELSE 'flat' END"
    )
    entries = join_outcomes(
        trend.filter(is_individual()), aliases, totals_by_name, "left"
    )
    return entries.groupBy(
        "position", "rookie", F.expr(f"{direction_sql} AS direction")
    ).agg(
        F.expr("count(*) AS entries"),
        F.expr("sum(diff) / count(*) AS mean_diff"),
        F.expr("coalesce(sum(namesakes), 0) AS pairs"),
        F.expr("sum(points) / (100 * sum(namesakes)) AS mean_fp"),
    )


def compute_pick_values(
    picks: DataFrame, aliases: DataFrame, results: DataFrame
) -> DataFrame:
    """Estimate the value of each pick number in season points, per market.

    ``mean_fp`` averages the ``n`` picks whose name matches exactly one result. ``value`` is the
    isotonic regression of those means, constrained so that a later pick is never worth more.
    """
    season_points = filter_unambiguous_results(results).select(
        "full_player_name", to_hundredths("fp").alias("points")
    )
    unique_picks = deduplicate_picks(
        picks.filter("player IS NOT NULL"), *MARKET_PLAYER_KEYS
    )
    means = (
        join_outcomes(unique_picks, aliases, season_points)
        .groupBy("market_id", "pick")
        .agg(
            F.expr("count(*) AS n"), F.expr("sum(points) / (100 * count(*)) AS mean_fp")
        )
    )
    fitted = fit_isotonic_by_group(means, ["market_id"], "pick", "mean_fp", "n")
    return fitted.selectExpr(*means.columns, "fit AS value")


def _compute_rank_finish_sums(
    ranked: DataFrame, aliases: DataFrame, results: DataFrame
) -> DataFrame:
    """Compute centered sums, pairing each row's ``place`` with every finish rank for its name."""
    sums_by_name = results.groupBy("full_player_name").agg(*value_sums("rank"))
    joined = join_outcomes(ranked, aliases, sums_by_name, "left")
    return add_centered_sums(
        joined.groupBy(*_BOARD_POSITION_KEYS).agg(*paired_moment_sums("place"))
    )


def _filter_to_chart_range(accuracy: DataFrame) -> DataFrame:
    """Exclude estimates outside the chart's [0, 1] range from the fit, and add a ``day`` column."""
    in_range = with_column_once(accuracy, "height", F.round("estimate", 9)).filter(
        "height BETWEEN 0 AND 1"
    )
    return in_range.withColumn("day", F.unix_date("scrape_date"))
