"""Batch jobs that derive box scores, season results and draft market accuracy from plays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from draftlens.functions.scoring import MILESTONES
from draftlens.jobs import ingest
from draftlens.plans import accuracy, box_scores, crosswalk, play_log, seasons
from draftlens.plans.box_scores import DEFAULT_SCOPE, MEASURES, PlayScope
from draftlens.sources.partitions import (
    UpsertTable,
    read_partitions,
    replace_partitions,
)
from draftlens.sources.results import replace_table
from draftlens.sources.tables import read_seasons, write_seasons
from draftlens.workspace import stored, tidy_job

_GAME_SCHEMA = ", ".join(
    [
        "player_id string, posteam string, game_id string, season int, week int",
        *(f"{measure} bigint" for measure in MEASURES),
        *(f"{flag} int" for flag in MILESTONES),
        "half_ppr double, full_ppr double",
    ]
)
_TOTAL_SCHEMA = """
    player_id string, games bigint, last_week int, pass_yards bigint, rush_yards bigint,
    rec_yards bigint, half_ppr double, full_ppr double"""


@tidy_job
def screen_plays(plays: DataFrame, roster: DataFrame, output: str) -> DataFrame:
    """Write valid plays to ``<output>/plays`` by season and invalid ones to ``quarantined_plays``.

    Also writes and returns ``play_checks``, a data quality report with per-game row counts. A rerun
    overwrites all three tables. The box-score commands can use ``output`` as their data directory.
    """
    classified = play_log.classify_plays(plays)
    write_seasons(play_log.get_valid_plays(classified), f"{output}/plays", covered=None)
    replace_table(
        play_log.get_quarantined_plays(classified), f"{output}/quarantined_plays"
    )
    return replace_table(
        play_log.build_game_quality_report(classified, roster), f"{output}/play_checks"
    )


@tidy_job
def store_crosswalk(
    snapshots: DataFrame,
    aliases: DataFrame,
    roster: DataFrame,
    plays: DataFrame,
    season: int,
    output: str,
) -> DataFrame:
    """Overwrite and return ``<output>/crosswalk``, which maps drafted player names to roster IDs.

    ``names_to_review`` lists unmatched and ambiguous names with their remaining candidates.
    """
    candidates = stored(crosswalk.build_match_candidates(roster, plays, season))
    resolved = stored(crosswalk.resolve_names(snapshots, aliases, candidates))
    replace_table(
        crosswalk.build_review_list(resolved, candidates), f"{output}/names_to_review"
    )
    return replace_table(resolved.drop(*crosswalk.MATCH_KEYS), f"{output}/crosswalk")


@tidy_job
def store_box_scores(
    plays: DataFrame, roster: DataFrame, output: str, scope: PlayScope = DEFAULT_SCOPE
) -> DataFrame:
    """Overwrite the in-scope season partitions of ``<output>/box_scores`` and return their rows."""
    games = box_scores.build_game_box_score(plays, roster, scope)
    path = f"{output}/box_scores"
    replace_partitions(games, path, "season", covered=scope.seasons)
    return scope.loaded(read_partitions(plays.sparkSession, path, games.schema))


def store_season_results(games: DataFrame, roster: DataFrame, output: str) -> DataFrame:
    """Replace ``<output>/season_results`` with the totals and finish ranks of ``games``."""
    return replace_table(
        seasons.season_results(games, roster), f"{output}/season_results"
    )


@tidy_job
def accuracy_report(
    snapshots: DataFrame,
    aliases: DataFrame,
    plays: DataFrame,
    roster: DataFrame,
    output: str,
    scope: PlayScope = DEFAULT_SCOPE,
) -> DataFrame:
    """Store box scores, season results and ``<output>/rank_accuracy``, which is returned."""
    results = store_season_results(
        store_box_scores(plays, roster, output, scope), roster, output
    )
    accuracy_df = accuracy.rank_accuracy(snapshots, aliases, results)
    return replace_table(accuracy_df, f"{output}/rank_accuracy")


@tidy_job
def accuracy_from_files(
    files: DataFrame,
    aliases: DataFrame,
    plays: DataFrame,
    roster: DataFrame,
    output: str,
    scope: PlayScope = DEFAULT_SCOPE,
) -> DataFrame:
    """Load the snapshot files and plays into ``output``, then run :func:`accuracy_from_store`.

    Empty files, invalid headers and malformed lines are reported in ``output`` without failing
    the job.
    """
    ingest.load_snapshots(files, output, audit=True)
    write_seasons(plays, f"{output}/plays", scope.seasons)
    return accuracy_from_store(aliases, roster, output, output, scope)


@tidy_job
def accuracy_from_store(
    aliases: DataFrame,
    roster: DataFrame,
    store: str,
    output: str,
    scope: PlayScope = DEFAULT_SCOPE,
) -> DataFrame:
    """Compute season results and per-board accuracy from the boards and plays in ``store``.

    Each day's rows are ordered by file name and line number. Writes ``box_scores``,
    ``season_results``, ``accuracy_curves`` and ``rank_accuracy`` to ``output``, and returns
    ``rank_accuracy``.
    """
    spark = roster.sparkSession
    plays = read_seasons(spark, f"{store}/plays", scope.seasons)
    results = store_season_results(
        store_box_scores(plays, roster, output, scope), roster, output
    )
    boards = ingest.loaded_boards(spark, store)
    accuracy_df = accuracy.rank_accuracy(
        boards, aliases, results, order=["file_name", "line_num"]
    )
    accuracy_df = replace_table(accuracy_df, f"{output}/rank_accuracy")
    replace_table(
        accuracy.fit_accuracy_curves(accuracy_df), f"{output}/accuracy_curves"
    )
    return accuracy_df


class SeasonStore:
    """A season's box scores and player totals, updated incrementally from weekly batches."""

    def __init__(self, spark: SparkSession, output: str):
        self.games = UpsertTable(
            spark, f"{output}/games", _GAME_SCHEMA, ["player_id", "game_id"]
        )
        self.totals = UpsertTable(
            spark, f"{output}/totals", _TOTAL_SCHEMA, ["player_id"]
        )

    def merge(self, games: DataFrame) -> None:
        """Upsert player-game rows and update the affected players' totals."""
        self.games.write(games)
        self.update_totals()

    def update_totals(self) -> None:
        """Recompute totals for the players in unprocessed game batches.

        Totals are written with the ID of the latest batch they include, so this also recovers a
        merge that was interrupted between its two writes.
        """
        processed_batch_id = self.totals.last_batch_id()
        latest_batch_id = self.games.last_batch_id()
        if latest_batch_id > processed_batch_id:
            affected_players = (
                self.games.batches()
                .filter(f"batch_id > {processed_batch_id}")
                .select("player_id")
            )
            games = self.games.read().join(affected_players, "player_id", "left_semi")
            self.totals.write(seasons.aggregate_season_totals(games), latest_batch_id)
