"""Pick log transformations: ADP boards, draft validation and per-round statistics.

Redelivered picks are exact duplicates, so ``distinct`` over the draft, the pick and any other
columns deduplicates them. It also drops duplicates within each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from draftlens.functions.arithmetic import round_ratio
from draftlens.functions.dates import covering_blocks, enclosing_blocks
from draftlens.operators.effort import repartition_if_needed
from draftlens.operators.joins import lookup_join, null_safe_join, union_by_name
from draftlens.operators.ranking import SkewAwareGroups, colocate
from draftlens.sources.schemas import BOARD_KEYS, BOARD_HEADERS, MARKET_PLAYER_KEYS
from draftlens.workspace import materialize, stored

# League size of the published boards, and the number of rounds in a full draft.
LEAGUE_SIZE = 12
DRAFT_ROUNDS = 20
# Pick number imputed for a player who goes undrafted.
UNDRAFTED_PICK = 281

DRAFT_KEYS = ["market_id", "draft_id"]


def filter_by_league_size(picks: DataFrame, num_teams: int = LEAGUE_SIZE) -> DataFrame:
    """Filter the pick log to one league size."""
    return picks.filter(f"num_teams = {num_teams}")


def deduplicate_picks(picks: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct combinations of ``draft_id``, ``pick`` and ``columns``."""
    return picks.select("draft_id", "pick", *columns).distinct()


def first_picks(picks: DataFrame, *columns: str) -> DataFrame:
    """Return the lowest ``pick`` for each draft and non-null player.

    Any ``columns`` are retained and should be constant within a draft.
    """
    named_picks = picks.filter("player IS NOT NULL")
    return named_picks.groupBy(*DRAFT_KEYS, *columns, "player").agg(
        F.expr("min(pick) AS pick")
    )


def adp_expr(undrafted_pick: int = UNDRAFTED_PICK) -> Column:
    """Compute ADP to two decimals from a player's ``pick_sum`` and ``picks`` and total ``drafts``."""
    total = f"pick_sum + {undrafted_pick} * (drafts - picks)"
    rounded = round_ratio(f"100 * ({total})", "drafts", ties="up")
    return (rounded.cast("decimal(19, 0)") / 100).try_cast("decimal(7, 2)")


def daily_boards(
    picks: DataFrame, num_teams: int = LEAGUE_SIZE, undrafted_pick: int = UNDRAFTED_PICK
) -> DataFrame:
    """Build a board per market and day, assigning each pick to its draft's start date."""
    pick_log = filter_by_league_size(picks, num_teams).withColumnRenamed(
        "draft_date", "scrape_date"
    )
    board_groups = SkewAwareGroups(pick_log, BOARD_KEYS)
    totals = board_groups.reduce(
        pick_log, lambda df: _aggregate_pick_totals(df, BOARD_KEYS)
    )
    return _build_ranked_boards(
        totals, _count_drafts(pick_log, BOARD_KEYS), BOARD_KEYS, undrafted_pick
    )


def build_range_boards(
    requests: DataFrame, picks: DataFrame, undrafted_pick: int = UNDRAFTED_PICK
) -> DataFrame:
    """Build a board for each requested market, date range and league size.

    The log is pre-aggregated into one cell per market, day and league size. Cells roll up into
    aligned blocks of 1, 2, 4, ... days, and a request merges at most two blocks of each length. The
    cost of an extra request is therefore logarithmic in its date range, regardless of draft count.
    The few drafts with an inconsistent date or league size would be counted once per cell, so they
    are aggregated per request from their raw rows instead.
    """
    cell_keys = ["market_id", "draft_date", "num_teams"]
    block_keys = ["market_id", "wanted_teams", "days"]
    query_keys = ["market_id", "start_date", "end_date", "wanted_teams"]
    result_keys = ["answer_id"]
    renamed_requests = requests.withColumnRenamed("num_teams", "wanted_teams")
    queries = renamed_requests.groupBy(*query_keys).agg(
        F.expr("min(request_id) AS answer_id")
    )
    covering_block = F.explode(covering_blocks("start_date", "end_date"))
    query_blocks = stored(
        queries.withColumn("days", covering_block).select(*result_keys, *block_keys)
    )

    draft_cells = stored(picks.select("draft_id", *cell_keys).distinct())
    candidate_blocks = (
        draft_cells.select(*cell_keys)
        .distinct()
        .withColumn(
            "wanted_teams", F.expr("explode(array_distinct(array(num_teams, NULL)))")
        )
        .withColumn("days", F.explode(enclosing_blocks("draft_date")))
    )
    cell_blocks = stored(
        null_safe_join(candidate_blocks, query_blocks, block_keys, "left_semi")
    )
    multi_cell_drafts = draft_cells.groupBy(*DRAFT_KEYS).count().filter("count > 1")

    def join_cell_blocks(df: DataFrame) -> DataFrame:
        return null_safe_join(df, cell_blocks, cell_keys)

    def join_query_blocks(df: DataFrame) -> DataFrame:
        return null_safe_join(df, query_blocks, block_keys).drop(*block_keys)

    totals, counts = [], []
    if not multi_cell_drafts.isEmpty():
        multi_cell_drafts = stored(multi_cell_drafts)
        rows = join_query_blocks(
            join_cell_blocks(
                picks.join(multi_cell_drafts, DRAFT_KEYS, "left_semi").distinct()
            )
        )
        totals = [_aggregate_pick_totals(rows, result_keys)]
        counts = [_count_drafts(rows, result_keys)]
        picks, draft_cells = (
            df.join(multi_cell_drafts, DRAFT_KEYS, "left_anti")
            for df in (picks, draft_cells)
        )
    matched_picks = repartition_if_needed(
        null_safe_join(picks, cell_blocks.select(*cell_keys), cell_keys, "left_semi"),
        *cell_keys,
    )
    sum_drafts = F.expr("sum(drafts) AS drafts")
    cell_counts = draft_cells.groupBy(*cell_keys).agg(F.expr("count(*) AS drafts"))
    totals.append(
        join_query_blocks(
            _merge_totals(
                join_cell_blocks(_aggregate_pick_totals(matched_picks, cell_keys)),
                block_keys,
            )
        )
    )
    counts.append(
        join_query_blocks(
            join_cell_blocks(cell_counts).groupBy(*block_keys).agg(sum_drafts)
        )
    )

    merged_totals = _merge_totals(union_by_name(totals), result_keys)
    draft_counts = union_by_name(counts).groupBy(*result_keys).agg(sum_drafts)
    boards = _build_ranked_boards(
        merged_totals, draft_counts, result_keys, undrafted_pick
    )
    request_mapping = null_safe_join(renamed_requests, queries, query_keys).select(
        "request_id", "market_id", *result_keys
    )
    return null_safe_join(request_mapping, boards, result_keys).drop(*result_keys)


def reconcile_boards(published_boards: DataFrame, log_boards: DataFrame) -> DataFrame:
    """Compare published boards with the :func:`daily_boards` of the pick log, player by player.

    Metrics are prefixed with ``board_`` or ``log_`` by source. ``status`` is the first of these
    that applies: ``no_board`` or ``no_log`` if a source is missing the whole day, ``log_only`` or
    ``board_only``, ``ambiguous`` if the board has conflicting metrics (which are set to null),
    ``match`` if all metrics are non-null and equal, and otherwise ``differs``.
    """
    listing_keys = [*BOARD_KEYS, "player"]
    metrics = ["adp", "min_pick", "max_pick", "picks"]

    def prefix_metrics(boards: DataFrame, prefix: str) -> DataFrame:
        named_rows = boards.filter("player IS NOT NULL").withColumn(
            "picks", F.expr("bigint(picks)")
        )
        prefixed_metrics = [f"{metric} AS {prefix}_{metric}" for metric in metrics]
        return named_rows.selectExpr(
            *listing_keys, *prefixed_metrics, f"1 AS {prefix}_versions"
        )

    combined = stored(
        union_by_name(
            [
                prefix_metrics(published_boards, "board"),
                prefix_metrics(log_boards, "log"),
            ]
        )
    )
    players = (
        colocate(combined, BOARD_KEYS)
        .distinct()
        .groupBy(*listing_keys)
        .agg(
            *(
                F.max(f"{s}_{m}").alias(f"{s}_{m}")
                for m in metrics
                for s in ("board", "log")
            ),
            F.expr("count(board_versions) AS versions"),
            F.expr("count(log_versions) > 0 AS logged"),
        )
    )
    daily_coverage = combined.groupBy(*BOARD_KEYS).agg(
        *(F.expr(f"count({s}_versions) > 0 AS has_{s}") for s in ("board", "log"))
    )
    status = f"""
        CASE WHEN NOT has_board THEN 'no_board'
             WHEN NOT has_log THEN 'no_log'
             WHEN versions = 0 THEN 'log_only'
             WHEN NOT logged THEN 'board_only'
             WHEN versions > 1 THEN 'ambiguous'
             WHEN {" AND ".join(f"board_{name} = log_{name}" for name in metrics)} THEN 'match'
             ELSE 'differs' END"""
    compared = players.join(stored(daily_coverage), BOARD_KEYS, "left").selectExpr(
        *listing_keys,
        f"{status} AS status",
        *(f"if(versions = 1, board_{name}, NULL) AS board_{name}" for name in metrics),
        *(f"log_{name}" for name in metrics),
    )
    return compared.withColumn("adp_gap", F.expr("board_adp - log_adp"))


def validate_drafts(picks: DataFrame) -> DataFrame:
    """Count missing picks, skipped picks and duplicate players per draft, and flag valid drafts."""
    player_columns = ["player", "team", "position"]
    pick_log = colocate(picks, DRAFT_KEYS)
    unique_picks = pick_log.groupBy(
        *DRAFT_KEYS, "num_teams", "pick", *player_columns
    ).agg(F.expr("count(*) AS n_rows"))
    common_aggs = [
        F.expr("max(num_teams) AS num_teams"),
        F.expr("sum(n_rows) AS n_rows"),
    ]
    players = unique_picks.groupBy(*DRAFT_KEYS, *player_columns).agg(
        *common_aggs,
        F.expr("count(*) AS n_picks"),
        F.expr("count_if(pick >= 1) AS numbered"),
        F.expr("max(pick) AS last_pick"),
    )
    drafts = players.groupBy(*DRAFT_KEYS).agg(
        *common_aggs,
        F.expr("sum(n_picks) AS n_picks"),
        F.expr("max(last_pick) AS last_pick"),
        F.expr("greatest(max(last_pick), 0) - sum(numbered) AS lost_picks"),
        F.expr("sum(if(player IS NULL, n_picks, 0)) AS skipped_picks"),
        F.expr("count_if(player IS NOT NULL AND n_picks > 1) AS repeated_players"),
    )
    has_complete_rounds = "if(num_teams > 0, last_pick % num_teams = 0, false)"
    return drafts.withColumn(
        "is_valid",
        F.expr(f"lost_picks = 0 AND repeated_players = 0 AND {has_complete_rounds}"),
    )


def compute_availability(
    picks: DataFrame, num_teams: int = LEAGUE_SIZE, rounds: int = DRAFT_ROUNDS
) -> DataFrame:
    """Compute each player's availability at the start of a round, among drafts that reach it."""
    pick_log = filter_by_league_size(picks, num_teams)
    round_starts = [num_teams * index + 1 for index in range(rounds)]

    def count_per_round(condition: str) -> str:
        return f"array({', '.join(f'count_if({condition.format(p)})' for p in round_starts)})"

    draft_lengths = stored(
        pick_log.groupBy(*DRAFT_KEYS).agg(F.expr("max(pick) AS last_pick"))
    )
    markets = draft_lengths.groupBy("market_id").agg(
        F.expr(count_per_round("last_pick >= {0}")).alias("reach")
    )
    players = (
        first_picks(pick_log)
        .join(draft_lengths, DRAFT_KEYS)
        .groupBy(*MARKET_PLAYER_KEYS)
        .agg(F.expr(count_per_round("pick < {0} AND last_pick >= {0}")).alias("gone"))
    )
    return (
        lookup_join(players, markets, ["market_id"])
        .selectExpr(*MARKET_PLAYER_KEYS, "gone", "posexplode(reach) AS (index, drafts)")
        .filter("drafts > 0")
        .selectExpr(
            *MARKET_PLAYER_KEYS,
            "index + 1 AS round_num",
            "drafts",
            "drafts - gone[index] AS available",
        )
        .withColumn("share", F.expr("available / drafts"))
    )


def compute_position_shares(picks: DataFrame) -> DataFrame:
    """Compute pick count, share and running total by position per market, league size and round."""
    league_keys = ["market_id", "num_teams"]
    valid_picks = picks.filter("player IS NOT NULL AND pick > 0 AND num_teams > 0")
    counts = materialize(
        deduplicate_picks(valid_picks, *league_keys, "position")
        .groupBy(
            *league_keys,
            F.expr("int((pick - 1) div num_teams) + 1 AS round_num"),
            "position",
        )
        .agg(F.expr("count(*) AS picks"))
    )
    round_totals = counts.groupBy(*league_keys, "round_num").agg(
        F.expr("sum(picks) AS all_picks")
    )
    return (
        SkewAwareGroups(counts, [*league_keys, "position"])
        .running(counts, ["round_num"], picks_so_far=("sum", "picks"))
        .join(round_totals, [*league_keys, "round_num"], "left")
        .selectExpr(*counts.columns, "picks / all_picks AS share", "picks_so_far")
    )


def _count_drafts(pick_log: DataFrame, keys: Sequence[str]) -> DataFrame:
    return pick_log.groupBy(*keys).agg(F.expr("count(DISTINCT draft_id) AS drafts"))


def _aggregate_pick_totals(pick_log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate pick totals and the latest listing per player and group, counting each draft once."""
    # max(struct) forces a sort-based aggregate. This key order lets both aggregations share a sort.
    per_draft_totals = (
        pick_log.filter("player IS NOT NULL")
        .groupBy("player", *keys, "draft_id")
        .agg(
            F.expr("min(pick) AS min_pick"),
            F.expr("max(struct(picked_at, draft_id, pick, team, position)) AS latest"),
        )
        .selectExpr("*", "min_pick AS max_pick", "min_pick AS pick_sum", "1 AS picks")
    )
    return _merge_totals(per_draft_totals, keys)


def _merge_totals(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    return totals.groupBy("player", *keys).agg(
        F.expr("min(min_pick) AS min_pick"),
        F.expr("max(max_pick) AS max_pick"),
        F.expr("sum(pick_sum) AS pick_sum"),
        F.expr("sum(picks) AS picks"),
        F.expr("max(latest) AS latest"),
    )


def _build_ranked_boards(
    totals: DataFrame, draft_counts: DataFrame, keys: Sequence[str], undrafted_pick: int
) -> DataFrame:
    players = totals.join(stored(draft_counts), list(keys), "left").select(
        *keys,
        "player",
        "latest.team",
        "latest.position",
        adp_expr(undrafted_pick).alias("adp"),
        "min_pick",
        "max_pick",
        "picks",
        "drafts",
    )
    players = stored(players)
    ranked = SkewAwareGroups(players, keys).number(players, ["adp", "player"], "rk")
    return ranked.selectExpr(*keys, *BOARD_HEADERS, "drafts")
