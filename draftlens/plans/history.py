"""Player history by market: rank changes, team history, rolling rankings and per-player models.

Boards are reduced to one row per player and day before any window runs over a player's history,
so the size of each window partition is bounded by the number of days.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from draftlens.functions.dates import DAYS_PER_YEAR, date_spine, decimal_year, trend_day
from draftlens.functions.ordering import sortable_struct
from draftlens.operators.change_points import group_change_points
from draftlens.operators.grouped import GroupModel, group_apply
from draftlens.operators.huber import group_huber
from draftlens.operators.joins import null_safe_join
from draftlens.operators.ranking import SkewAwareGroups, colocate, keep_first
from draftlens.operators.regression import (
    compute_centered_sums,
    moment_sums,
    slope,
    add_centered_sums,
)
from draftlens.plans.trends import WINDOW_DAYS, add_pick_weights, compute_weighted_adp
from draftlens.sources.schemas import BOARD_KEYS, MARKET_PLAYER_KEYS
from draftlens.workspace import stored

# Minimum days for a robust trend, and the residual (in ranks) above which a row is downweighted.
ROBUST_MIN_DAYS = 5
ROBUST_THRESHOLD = 10

_PLAYER_DAY_KEYS = [*MARKET_PLAYER_KEYS, "scrape_date"]
_LISTING_COLUMNS = ["rk", "adp", "picks", "team", "position"]


def detect_change_points(snapshots: DataFrame, min_days: int = 3) -> DataFrame:
    """Detect the rank change point per market and player, with the mean rank before and after.

    Uses the player's best rank per day, and each segment spans at least ``min_days`` listed days.
    ``shift`` is negative when the rank improves, and ``explained`` measures how well the step fits.
    """
    ranked_rows = snapshots.select(*_PLAYER_DAY_KEYS, "rk").dropna()
    # A task holds each row twice: once to find the best daily rank and once to score the splits.
    player_groups = SkewAwareGroups(ranked_rows, MARKET_PLAYER_KEYS, fan_out=2)
    daily_ranks = (
        player_groups.colocate(ranked_rows)
        .groupBy(*_PLAYER_DAY_KEYS)
        .agg(F.min("rk").alias("rk"))
    )
    return group_change_points(
        daily_ranks, MARKET_PLAYER_KEYS, "scrape_date", "rk", min_days
    ).selectExpr(
        *MARKET_PLAYER_KEYS,
        "n AS days",
        "scrape_date AS change_date",
        "before AS rk_before",
        "after AS rk_after",
        "after - before AS shift",
        "explained",
    )


def build_nested_history(snapshots: DataFrame) -> DataFrame:
    """Collect board rows into one date-ordered array per market and player."""
    fields = ["scrape_date", *_LISTING_COLUMNS]
    # Collapse duplicates into one entry with a count, and expand them only in the final array.
    rows = colocate(snapshots, MARKET_PLAYER_KEYS)
    entries = rows.groupBy(*MARKET_PLAYER_KEYS, *fields).agg(
        F.expr("count(*) AS copies")
    )
    players = entries.groupBy(*MARKET_PLAYER_KEYS).agg(
        F.expr("sum(copies) AS n"),
        F.expr("min(scrape_date) AS first_date"),
        F.expr("max(scrape_date) AS last_date"),
        F.sort_array(F.collect_list(sortable_struct([*fields, "copies"]))).alias(
            "history"
        ),
    )
    struct_fields = ", ".join(f"entry.{name} AS {name}" for name in fields)
    repeated = f"transform(history, entry -> array_repeat(struct({struct_fields}), int(entry.copies)))"
    return players.withColumn("history", F.expr(f"flatten({repeated})"))


def compute_trend_residuals(snapshots: DataFrame) -> DataFrame:
    """Return each ranked row with the ``fitted`` rank and ``residual`` from its player's trend."""
    points = _select_ranked_rows(snapshots).withColumn("day", trend_day("scrape_date"))
    fits = compute_centered_sums(points, MARKET_PLAYER_KEYS, "day", "rk").select(
        *MARKET_PLAYER_KEYS,
        "n",
        "sum_x",
        "sum_y",
        F.coalesce(slope(), F.lit(0)).alias("slope"),
    )
    return (
        null_safe_join(points, stored(fits), MARKET_PLAYER_KEYS, "left")
        .selectExpr(
            *_PLAYER_DAY_KEYS, "rk", "(sum_y + slope * (n * day - sum_x)) / n AS fitted"
        )
        .withColumn("residual", F.expr("rk - fitted"))
    )


def apply_history_model(
    snapshots: DataFrame,
    model: GroupModel,
    schema: str,
    collapse_duplicates: bool = False,
) -> DataFrame:
    """Apply a custom model to each player's history and return its output with ``schema``.

    The model receives every ranked row as ``scrape_date``, ``rk``, ``year`` and ``rows`` (set to 1).
    Duplicates are shuffled as one row with a count. With ``collapse_duplicates`` the model receives
    them in that form too, which helps when a player's duplicates exceed task memory. See
    :func:`draftlens.operators.grouped.group_apply`.
    """

    def expand_and_apply(entries: dict[str, np.ndarray]):
        rows = {
            name: values.repeat(entries["rows"]) for name, values in entries.items()
        }
        return model(rows | {"rows": np.ones_like(rows["rows"])})

    entries = (
        _select_ranked_rows(snapshots)
        .groupBy(*_PLAYER_DAY_KEYS, "rk")
        .agg(F.expr("count(*) AS rows"))
        .withColumn("year", decimal_year("scrape_date"))
    )
    return group_apply(
        entries,
        MARKET_PLAYER_KEYS,
        model if collapse_duplicates else expand_and_apply,
        schema,
    )


def compute_model_residuals(
    snapshots: DataFrame,
    model: GroupModel,
    schema: str,
    collapse_duplicates: bool = False,
) -> DataFrame:
    """Compute residuals like :func:`compute_trend_residuals`, using a custom model.

    The model must return ``fitted`` by ``scrape_date``, either once per day or once per row. If
    fitted values differ within a day, it must also return ``rk``.
    """
    fits = apply_history_model(snapshots, model, schema, collapse_duplicates)
    keys = [*_PLAYER_DAY_KEYS, "rk"] if "rk" in fits.columns else _PLAYER_DAY_KEYS
    joined = null_safe_join(
        _select_ranked_rows(snapshots), fits.dropDuplicates(keys), keys, "left"
    )
    return joined.withColumn("residual", F.expr("rk - fitted"))


def fit_robust_slopes(snapshots: DataFrame) -> DataFrame:
    """Fit an outlier-robust Huber regression of rank on years since each player's first day."""
    points = (
        _select_ranked_rows(snapshots)
        .dropna()
        .withColumn("day", F.unix_date("scrape_date"))
    )
    fits = group_huber(
        points, MARKET_PLAYER_KEYS, "day", "rk", ROBUST_THRESHOLD, ROBUST_MIN_DAYS
    )
    return fits.withColumn("slope", F.col("slope") * DAYS_PER_YEAR)


def compute_daily_rank_changes(snapshots: DataFrame) -> DataFrame:
    """Compare each player's best daily rank with the previous listing and add the running best."""
    daily_ranks = (
        _select_ranked_rows(snapshots)
        .dropna()
        .groupBy(*_PLAYER_DAY_KEYS)
        .agg(F.expr("min(rk) AS rk"))
    )
    date_window = Window.partitionBy(*MARKET_PLAYER_KEYS).orderBy("scrape_date")
    previous_date, previous_rk = (
        F.lag(name).over(date_window) for name in ("scrape_date", "rk")
    )
    return daily_ranks.withColumns(
        {
            "prev_date": previous_date,
            "prev_rk": previous_rk,
            "move": F.col("rk") - previous_rk,
            "gap_days": F.datediff("scrape_date", previous_date),
            "best_rk": F.min("rk").over(date_window),
        }
    )


def build_team_history(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of team and position. The current row has a null ``valid_to``."""
    valid_rows = snapshots.select(*_PLAYER_DAY_KEYS, "rk", "team", "position").dropna(
        subset=["player", "team", "position"]
    )
    daily_listings = keep_first(
        valid_rows, _PLAYER_DAY_KEYS, ["rk", "team", "position"]
    )
    player_window = Window.partitionBy(*MARKET_PLAYER_KEYS)
    date_window = player_window.orderBy("scrape_date")
    team_position = F.struct("team", "position")
    return (
        daily_listings.withColumn(
            "changed", ~team_position.eqNullSafe(F.lag(team_position).over(date_window))
        )
        .withColumn("spell_num", F.count_if("changed").over(date_window).cast("int"))
        .groupBy(*MARKET_PLAYER_KEYS, "spell_num", "team", "position")
        .agg(
            F.expr("min(scrape_date) AS valid_from"), F.expr("count(*) AS days_listed")
        )
        .select(
            *MARKET_PLAYER_KEYS,
            "spell_num",
            "team",
            "position",
            "valid_from",
            F.lead("valid_from")
            .over(player_window.orderBy("spell_num"))
            .alias("valid_to"),
            "days_listed",
        )
    )


def compute_rolling_ranking(snapshots: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Rank players by pick-weighted ADP over a trailing window for each board date, ``as_of``."""
    board_dates = snapshots.groupBy("market_id").agg(
        F.expr("collect_set(scrape_date) AS dates")
    )
    market_groups = SkewAwareGroups(snapshots, ["market_id"])
    # Joining on market_id alone preserves the partitioning, so exploded rows are never shuffled.
    rows = (
        market_groups.colocate(add_pick_weights(snapshots))
        .join(stored(board_dates), "market_id")
        .withColumn(
            "as_of", date_spine("scrape_date", f"date_add(scrape_date, {days + 1})")
        )
        .filter("array_contains(dates, as_of)")
    )
    players = compute_weighted_adp(rows, ["market_id", "as_of", "player"]).drop(
        "adp_agg"
    )
    return market_groups.number_within(
        players, ["as_of", "adp", "player"], {"rk": ["as_of"]}
    )


def get_latest_listings(snapshots: DataFrame) -> DataFrame:
    """Return each player's first and last dates and best-ranked latest row. Supports streaming."""
    with_age = snapshots.filter("player IS NOT NULL").withColumn(
        "age", -F.unix_date("scrape_date")
    )
    players = with_age.groupBy(*MARKET_PLAYER_KEYS).agg(
        F.expr("min(scrape_date) AS first_date"),
        F.expr("max(scrape_date) AS last_date"),
        F.min(sortable_struct(["age", *_LISTING_COLUMNS])).alias("latest"),
    )
    latest_columns = [f"latest.{name}" for name in _LISTING_COLUMNS]
    return players.selectExpr(
        *MARKET_PLAYER_KEYS, "first_date", "last_date", *latest_columns
    )


def compute_running_slopes(snapshots: DataFrame) -> DataFrame:
    """Compute mean rank and trend slope. Supports streaming, with a few sums per player as state."""
    points = (
        _select_ranked_rows(snapshots)
        .dropna()
        .withColumn("day", trend_day("scrape_date"))
    )
    moments = points.groupBy(*MARKET_PLAYER_KEYS).agg(
        *moment_sums("day", "rk"), F.expr("max(scrape_date) AS last_date")
    )
    return add_centered_sums(moments).select(
        *MARKET_PLAYER_KEYS,
        "n",
        F.expr("sum_y / n AS mean_rk"),
        "last_date",
        slope(DAYS_PER_YEAR).alias("estimate"),
    )


def _select_ranked_rows(snapshots: DataFrame) -> DataFrame:
    return snapshots.filter("rk IS NOT NULL").select(*_PLAYER_DAY_KEYS, "rk")
