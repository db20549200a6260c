"""Pick log tests: check boards against hand-computed values and estimates against error bounds."""

import math
from decimal import Decimal

import numpy as np
from pyspark.sql import functions as F
from pytest import approx

from draftlens.functions.dates import covering_blocks
from draftlens.plans import drafts, estimates, squads
from draftlens.queries import drafts as queries
from tests.support import (
    connect_duckdb,
    day,
    run_sql_definition,
    utc_timestamp,
    table,
    collect_sorted_tuples,
)


def make_picks_df(spark, columns, *rows):
    defaults = {
        "market_id": 1,
        "draft_date": day(1),
        "num_teams": 12,
        "picked_at": utc_timestamp(1),
    }
    records = [dict(zip(columns.split(), row)) for row in rows]
    return table(spark, "draft_picks", records, seat=1, **defaults)


def test_adp_counts_player_once_per_draft_and_undrafted_as_pick_281(spark):
    picks_df = make_picks_df(
        spark,
        "draft_id pick player team",
        *((1, 2, "Abe", "Old"), (1, 2, "Abe", "Old"), (1, 9, "Abe", None)),
        *((draft_id, 1, None, None) for draft_id in range(2, 9)),
    )
    board = collect_sorted_tuples(
        drafts.daily_boards(picks_df),
        "player",
        "team",
        "adp",
        "max_pick",
        "picks",
        "drafts",
    )
    assert board == [("Abe", None, Decimal("246.13"), 2, 1, 8)]


def test_range_boards_aggregate_across_block_boundaries(spark):
    picks_df = make_picks_df(
        spark,
        "draft_id pick player draft_date",
        *((n, n, "Abe", day(n)) for n in range(1, 21)),
    )
    ranges = [(first, last) for first in range(1, 21) for last in range(first, 21)]
    rows = [
        {"request_id": request_id, "start_date": day(first), "end_date": day(last)}
        for request_id, (first, last) in enumerate([*ranges, (-30_000, 900_000)])
    ]
    boards = drafts.build_range_boards(
        table(spark, "range_requests", rows, market_id=1), picks_df
    )
    metrics = collect_sorted_tuples(
        boards, "request_id", "adp", "min_pick", "max_pick", "drafts"
    )
    assert [row[1:] for row in metrics] == [
        ((first + last) / 2, first, last, last - first + 1)
        for first, last in [*ranges, (1, 20)]
    ]


def test_covering_block_count_is_logarithmic_in_range_length(spark):
    ranges = spark.range(1, 5000).selectExpr(
        "id AS days",
        "DATE'2020-02-04' AS first",
        "date_add(DATE'2020-02-03', int(id)) AS last",
    )
    assert ranges.where(
        F.size(covering_blocks("first", "last")) > 2 * F.log2("days") + 1
    ).isEmpty()


def test_draft_with_multiple_dates_and_league_sizes_counts_once(spark):
    picks_df = make_picks_df(
        spark,
        "draft_id pick player draft_date num_teams",
        *(
            (1, 3, "Abe", day(1), None),
            (1, 5, "Abe", day(2), 12),
            (2, 7, "Abe", day(2), 12),
        ),
    )
    requests = [
        (1, 2, None),
        (1, 2, None),
        (1, 2, 12),
        (1, 1, None),
        (2, 1, None),
        (1, 2, 10),
    ]
    rows = [
        {
            "request_id": request_id,
            "start_date": day(start),
            "end_date": day(end),
            "num_teams": num_teams,
        }
        for request_id, (start, end, num_teams) in enumerate(requests)
    ]
    boards = drafts.build_range_boards(
        table(spark, "range_requests", rows, market_id=1), picks_df
    )
    assert collect_sorted_tuples(boards, "request_id", "adp", "picks", "drafts") == [
        (0, 5, 2, 2),
        (1, 5, 2, 2),
        (2, 6, 2, 2),
        (3, 3, 1, 1),
    ]


def test_reach_uses_latest_adp_before_draft_date(spark):
    adp_history = [(-400, 50), (-300, 12), (-300, 10), (0, None), (1, 99)]
    rows = [
        {"scrape_date": day(day_number), "adp": adp} for day_number, adp in adp_history
    ]
    snapshots = table(spark, "adp_snapshots", rows, market_id=1, player="Abe")
    picks_df = make_picks_df(
        spark, "draft_id pick player", (1, 4, "Abe"), (1, 4, "Abe"), (1, 5, "Bo")
    )
    assert collect_sorted_tuples(squads.compute_draft_reaches(picks_df, snapshots)) == [
        (1, 1, 1, 2, 1, 6.0, 6.0)
    ]


def test_finds_top_pair_outside_most_drafted_players(spark):
    squad_players = [*"aaaabbbb", "ab", "ab", "xy", "xy", "xy"]
    rows = [
        (n, pick, name)
        for n, squad in enumerate(squad_players)
        for pick, name in enumerate(squad)
    ]
    top_pairs = squads.find_co_drafted_pairs(
        make_picks_df(spark, "draft_id pick player", *rows), top=1
    )
    assert collect_sorted_tuples(top_pairs) == [
        (1, 1, "x", "y", 3, 3, 3, approx(13 / 3))
    ]


def test_pick_quantiles_are_within_rank_error_bounds(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(
        """SELECT market_id, player, list(pick) FROM (SELECT DISTINCT * FROM draft_picks)
           WHERE num_teams = 12 AND player IS NOT NULL GROUP BY ALL"""
    )
    picks_by_player = {
        (market, player): np.array(picks) for market, player, picks in exact.fetchall()
    }
    for market, player, n, *quantiles in queries.approx_pick_quantiles(
        spark, data_dir
    ).collect():
        picks = picks_by_player.pop((market, player))
        assert n == len(picks) and quantiles == sorted(quantiles)
        for q, pick in zip((0.1, 0.5, 0.9), quantiles):
            assert pick in picks
            assert (picks < pick).sum() <= math.ceil((q + 0.01) * n)
            assert (picks <= pick).sum() >= math.floor((q - 0.01) * n)
    assert not picks_by_player


def test_distinct_counts_are_exact_at_low_cardinality(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(
        """SELECT level, coalesce(nullif(left(draft_date::VARCHAR, width), ''), 'all'), count(*),
                  count(DISTINCT draft_id), count(DISTINCT player)
           FROM draft_picks, (VALUES ('day', 10), ('month', 7), ('all', 0)) levels(level, width)
           GROUP BY ALL ORDER BY ALL"""
    )
    assert (
        collect_sorted_tuples(queries.approx_distinct_drafted(spark, data_dir))
        == exact.fetchall()
    )


def test_large_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    date_expr = "DATE'2020-03-31' + int(id % 2) AS draft_date"
    picks_df = spark.range(90_000).selectExpr(
        "id AS draft_id", "string(id % 40000) player", date_expr
    )
    baseline, with_duplicates = (
        collect_sorted_tuples(
            estimates.estimate_distinct_counts(estimates.build_daily_sketches(df)).drop(
                "n_rows"
            )
        )
        for df in (picks_df, picks_df.union(picks_df).repartition(3))
    )
    assert baseline == with_duplicates
    assert baseline[0] == (
        "all",
        "all",
        approx(90_000, rel=0.05),
        approx(40_000, rel=0.05),
    )


def test_sampled_adp_is_exact_for_small_markets_and_close_for_large(spark, data_dir):
    values = (
        run_sql_definition("player_draft_values", data_dir)
        .to_pandas()
        .fillna({"pick": 281})
    )
    player_picks = values.groupby(["market_id", "player"]).pick
    preview = queries.sampled_adp_preview(spark, data_dir).toPandas()
    preview = preview.set_index(["market_id", "player"]).sort_index()
    assert preview.drafts.equals(player_picks.size())
    target_sample_size = np.maximum(np.ceil(preview.drafts / 10), 30)
    assert (preview.sampled == np.minimum(target_sample_size, preview.drafts)).all()
    abs_error = (preview.adp - player_picks.mean()).abs()
    fully_sampled = preview.sampled == preview.drafts
    assert abs_error[fully_sampled].max() < 1e-9
    assert (abs_error <= 3 * player_picks.std(ddof=0) / preview.sampled**0.5)[
        ~fully_sampled
    ].mean() >= 0.95
    assert ((preview.margin == 0) == fully_sampled).all()
    max_margin = (
        6 * player_picks.std(ddof=0) / preview.sampled**0.5 + 900 / preview.sampled
    )
    assert preview.margin.between(abs_error, max_margin)[~fully_sampled].mean() >= 0.95


def test_sample_is_ten_percent_and_deterministic_per_seed(spark):
    picks_df = spark.range(1001).select(
        F.lit(1).alias("market_id"),
        F.col("id").alias("draft_id"),
        F.col("id").alias("pick"),
        F.lit("Abe").alias("player"),
    )
    baseline = estimates.estimate_adp_from_sample(picks_df, seed=1).first()
    assert (baseline.sampled, baseline.adp) == (101, approx(500, abs=90))
    standard_error = np.std(range(1001)) * (1 / 101 - 1 / 1001) ** 0.5
    assert baseline.margin == approx(1.96 * standard_error, rel=0.15)
    assert (
        estimates.estimate_adp_from_sample(picks_df.repartition(3), seed=1).first()
        == baseline
    )
    assert estimates.estimate_adp_from_sample(picks_df, seed=2).first() != baseline
