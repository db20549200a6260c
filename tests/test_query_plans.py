"""Tests for the physical plans of queries that are performance-critical at scale."""

import re

import pytest

from draftlens.plans import box_scores, markets, pages, players, trends
from draftlens.sources.tables import read_table


@pytest.fixture
def plan(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_nodes(plan_text: str, node_type: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_type}", plan_text, re.MULTILINE))


def test_box_scores_scan_plays_once_with_filter_pushdown(spark, data_dir, plan):
    plays = box_scores.DEFAULT_SCOPE.counted(
        read_table(spark, data_dir, "play_by_play")
    )
    plan_text = plan(box_scores.build_player_games(plays))
    assert (
        count_plan_nodes(plan_text, "Scan"),
        count_plan_nodes(plan_text, "Exchange"),
        count_plan_nodes(plan_text, "Window"),
    ) == (1, 2, 0)
    assert (
        "EqualTo(season,2020)" in plan_text and "LessThanOrEqual(week,16)" in plan_text
    )
    assert "play_desc" not in plan_text


def test_rank_slopes_and_board_audit_each_use_one_shuffle(spark, data_dir, plan):
    snapshots = read_table(spark, data_dir, "adp_snapshots")
    for result in (
        trends.rank_slopes(snapshots),
        markets.audit_board_quality(snapshots),
    ):
        assert count_plan_nodes(plan(result), "Exchange") == 1


def test_status_filter_does_not_reparse_pages(spark, data_dir, plan):
    statuses = pages.extract_status(read_table(spark, data_dir, "captured_pages"))
    plan_text = plan(statuses.filter("status = 'ok' AND n_rows > 0"))
    assert plan_text.count("regexp_replace(html") == 1
    assert "Python" not in plan_text


def test_date_window_filter_uses_dynamic_partition_pruning(
    spark, data_root, tmp_path, plan
):
    snapshots = read_table(spark, str(data_root / "sf0.001"), "adp_snapshots")
    snapshots.write.partitionBy("scrape_date").parquet(
        f"{tmp_path}/adp_snapshots.parquet"
    )
    partitioned_snapshots = read_table(spark, str(tmp_path), "adp_snapshots")
    assert "dynamicpruningexpression(scrape_date" in plan(
        trends.filter_to_windows(partitioned_snapshots, ["recent"])
    )


def test_hot_key_triggers_skew_join_when_lookup_is_not_broadcast(spark, setting, plan):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.shuffle.partitions", 32)
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    skewed_df = spark.range(90_000, numPartitions=8).selectExpr(
        "string(id * sign(id % 3)) player", "id"
    )
    flagged_df = players.add_rookie_flag(
        skewed_df, skewed_df.selectExpr("player", "1 AS rookie")
    )
    assert len(flagged_df.toArrow()) == 90_000
    assert "skew=true" in plan(flagged_df)


def test_statuses_and_rows_come_from_one_parse(spark, data_dir, plan):
    plan_text = plan(pages.parse_pages(read_table(spark, data_dir, "captured_pages")))
    assert plan_text.count("regexp_replace(html") == 1
