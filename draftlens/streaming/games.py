"""Fantasy points updated incrementally from a stream of plays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlens.plans.features import explode_play_roles
from draftlens.plans.players import enrich_with_roster
from draftlens.sources.partitions import EventHistory, UpsertTable
from draftlens.streaming.base import StreamJob, record_new_events

# Partition games by season and by the week in the game ID, if present.
_GAME_WEEK = (
    "100L * season + int('0' || regexp_extract(game_id, '^[0-9]+_([0-9]{1,2})_'))"
)


class LivePoints(StreamJob):
    """Maintains each player's points per game, deduplicating plays on all columns."""

    _PLAYER_GAME = ["game_id", "season", "player_id"]

    def __init__(self, spark: SparkSession, output: str, roster: DataFrame):
        super().__init__(spark, output)
        credit_schema = """
            game_id string, season int, player_id string, play binary, role string, points bigint"""
        totals_schema = """
            season int, game_id string, player_id string, full_player_name string, position string,
            credits bigint, points double"""
        self.roster = roster
        self.seen = EventHistory(
            spark, f"{output}/credits", credit_schema, ["season", "game_id"], _GAME_WEEK
        )
        self.totals = UpsertTable(
            spark, f"{output}/points", totals_schema, self._PLAYER_GAME
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        plays_df = stream_df.filter("game_id IS NOT NULL").withColumn(
            "play", _row_hash(stream_df)
        )
        credits_df = explode_play_roles(plays_df).fillna({"points": 0})
        return credits_df.select(*self._PLAYER_GAME, "play", "role", "points")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        credits_df = record_new_events(self.seen, batch_df, batch_id, self._PLAYER_GAME)
        totals_df = credits_df.groupBy(*self._PLAYER_GAME).agg(
            F.expr("count(*) AS credits"), F.expr("sum(points) / 100 AS points")
        )
        self.totals.write(enrich_with_roster(totals_df, self.roster), batch_id)

    def result(self) -> DataFrame:
        return self.totals.read()


def _row_hash(df: DataFrame) -> Column:
    """Return a SHA-256 hash of all columns. Adding 0 to doubles normalizes -0.0 to 0.0."""
    exprs = (
        f"{name} + 0 AS {name}" if dtype == "double" else name
        for name, dtype in df.dtypes
    )
    return F.expr(f"unhex(sha2(to_json(struct({', '.join(exprs)})), 256))")
