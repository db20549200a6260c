"""Tables updated incrementally from a stream of draft picks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlens.functions.dates import utc_hour
from draftlens.operators.joins import null_safe_join
from draftlens.plans.drafts import DRAFT_KEYS, filter_by_league_size, adp_expr
from draftlens.sources.partitions import EventHistory, UpsertTable
from draftlens.sources.schemas import MARKET_PLAYER_KEYS
from draftlens.streaming.base import StreamJob, record_new_events

# Partition drafts into ID ranges of this size so that concurrent drafts span few partitions.
DRAFTS_PER_PERIOD = 1 << 14
_DRAFT_PERIOD = f"pmod(draft_id div {DRAFTS_PER_PERIOD}, 256)"


class RunningAdp(StreamJob):
    """Maintains each market's season-to-date ADP board.

    ``first_picks`` records the lowest pick number per draft and player, and is used to deduplicate
    picks. A late-arriving lower pick retracts the one previously counted. ``pick_counts`` stores
    the number of drafts per player and pick, so a board can be rebuilt without rereading its
    market's drafts. In both tables, a row with a null player represents the draft itself.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        pick_schema = (
            "market_id bigint, draft_id bigint, player string, pick int, withdrawn int"
        )
        counts_schema = "market_id bigint, player string, pick int, drafts bigint"
        board_schema = """
            market_id bigint, player string, adp decimal(7,2), min_pick int, max_pick int,
            picks bigint, drafts bigint"""
        self.first_picks = EventHistory(
            spark, f"{output}/first_picks", pick_schema, DRAFT_KEYS, _DRAFT_PERIOD
        )
        self.counts = UpsertTable(
            spark, f"{output}/pick_counts", counts_schema, ["market_id"]
        )
        self.board = UpsertTable(spark, f"{output}/board", board_schema, ["market_id"])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        stack_expr = (
            "stack(2, player, if(player IS NULL, 0, pick), NULL, 0) AS (player, pick)"
        )
        return filter_by_league_size(stream_df).selectExpr(*DRAFT_KEYS, stack_expr)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        pick_updates_df = self.first_picks.write(
            self._improvements(batch_df, batch_id), batch_id
        )
        counts_df = self.counts.write(
            self._updated_counts(pick_updates_df, batch_id), batch_id
        )
        self.board.write(self._boards(counts_df), batch_id)

    def result(self) -> DataFrame:
        return self.board.read()

    def _improvements(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        draft_player_keys = [*DRAFT_KEYS, "player"]
        history_df = self.first_picks.related(batch_df, before=batch_id)
        existing_df = history_df.groupBy(*draft_player_keys).agg(
            F.expr("min(pick) AS withdrawn")
        )
        incoming_df = batch_df.groupBy(*draft_player_keys).agg(
            F.expr("min(pick) AS pick")
        )
        joined_df = null_safe_join(incoming_df, existing_df, draft_player_keys, "left")
        return joined_df.filter("withdrawn IS NULL OR pick < withdrawn")

    def _updated_counts(self, pick_updates_df: DataFrame, batch_id: int) -> DataFrame:
        deltas_df = pick_updates_df.selectExpr(
            *MARKET_PLAYER_KEYS, "stack(2, pick, 1L, withdrawn, -1L) AS (pick, drafts)"
        ).filter("pick IS NOT NULL")
        existing_df = self.counts.related(pick_updates_df, before=batch_id)
        grouped = existing_df.unionByName(deltas_df).groupBy(
            *MARKET_PLAYER_KEYS, "pick"
        )
        return grouped.agg(F.expr("sum(drafts) AS drafts")).filter("drafts > 0")

    @staticmethod
    def _boards(counts_df: DataFrame) -> DataFrame:
        draft_totals_df = counts_df.filter("player IS NULL").select(
            "market_id", "drafts"
        )
        return (
            counts_df.filter("player IS NOT NULL")
            .groupBy(*MARKET_PLAYER_KEYS)
            .agg(
                F.expr("min(pick) AS min_pick"),
                F.expr("max(pick) AS max_pick"),
                F.expr("sum(drafts) AS picks"),
                F.expr("sum(pick * drafts) AS pick_sum"),
            )
            .join(draft_totals_df, "market_id")
            .withColumn("adp", adp_expr())
        )


class DraftActivity(StreamJob):
    """Maintains counts of picks and active drafts per market and UTC hour."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        pick_schema = (
            "market_id bigint, hour bigint, draft_id bigint, pick int, skipped boolean"
        )
        activity_schema = """
            market_id bigint, hour_start timestamp, picks bigint, skipped_picks bigint,
            active_drafts bigint, drafts_started bigint"""
        self.seen = EventHistory(
            spark, f"{output}/seen_picks", pick_schema, ["hour"], "hour div 86400"
        )
        self.hours = UpsertTable(
            spark, f"{output}/hours", activity_schema, ["market_id", "hour_start"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        hour_col = utc_hour("picked_at").alias("hour")
        return stream_df.select(
            *DRAFT_KEYS, hour_col, "pick", F.expr("player IS NULL AS skipped")
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        picks_df = record_new_events(
            self.seen, batch_df, batch_id, ["hour", "market_id"]
        )
        hourly_df = picks_df.groupBy(
            "market_id", F.expr("timestamp_seconds(hour) AS hour_start")
        ).agg(
            F.expr("count(*) AS picks"),
            F.expr("count_if(skipped) AS skipped_picks"),
            F.expr("count(DISTINCT draft_id) AS active_drafts"),
            F.expr("count_if(pick = 1) AS drafts_started"),
        )
        self.hours.write(hourly_df, batch_id)

    def result(self) -> DataFrame:
        return self.hours.read()
