"""Reports updated incrementally from a stream of board rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from draftlens.plans import history, trends
from draftlens.sources.partitions import UpsertTable
from draftlens.sources.schemas import BOARD_KEYS, MARKET_PLAYER_KEYS
from draftlens.streaming.base import AggregateJob, StreamJob


class LatestListings(AggregateJob):
    """Maintains each player's latest listing. Late-arriving older boards never overwrite it."""

    def __init__(self, spark: SparkSession, output: str):
        schema = """
            market_id bigint, player string, first_date date, last_date date, rk int,
            adp decimal(7,2), picks int, team string, position string"""
        super().__init__(spark, output, schema, MARKET_PLAYER_KEYS)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return history.get_latest_listings(stream_df)


class RankSlopes(AggregateJob):
    """Maintains each player's rank trend from running sums, without rereading earlier boards."""

    def __init__(self, spark: SparkSession, output: str):
        schema = """
            market_id bigint, player string, n bigint, mean_rk double, last_date date,
            estimate double"""
        super().__init__(spark, output, schema, MARKET_PLAYER_KEYS)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return history.compute_running_slopes(stream_df)


class DraftTrend(StreamJob):
    """Maintains each market's draft trend report, recomputing only the markets in each batch.

    The opening window can only move earlier and the recent window only later. Dates outside both
    are never needed again, so state is limited to those two windows per market.
    """

    def __init__(self, spark: SparkSession, output: str, rookies: DataFrame):
        super().__init__(spark, output)
        window_schema = """
            market_id bigint, scrape_date date, player string, position string, team string,
            weight bigint, picks bigint"""
        self.rookies = rookies
        self.windows = UpsertTable(
            spark, f"{output}/windows", window_schema, ["market_id"]
        )
        self.report = UpsertTable(
            spark, f"{output}/draft_trend", trends.TREND_SCHEMA, ["market_id"]
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        existing_df = self.windows.related(batch_df, before=batch_id)
        combined_df = existing_df.unionByName(
            trends.add_pick_weights(batch_df).select(*existing_df.columns)
        )
        in_window_df = combined_df.join(
            trends.build_window_dates(combined_df), BOARD_KEYS, "left_semi"
        )
        totals_df = trends.aggregate_weights(
            in_window_df, [*trends.LISTING_KEYS, "scrape_date"]
        )
        windows_df = self.windows.write(totals_df, batch_id)
        self.report.write(
            trends.build_trend_from_weights(windows_df, self.rookies), batch_id
        )

    def result(self) -> DataFrame:
        return self.report.read()
