"""The command line: one command per scheduled job, and one for any named query."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from draftlens.jobs import drafts, ingest, seasons, trends
from draftlens.plans.box_scores import DEFAULT_SCOPE, PlayScope, build_player_games
from draftlens.plans.deliveries import FIRST_DAY
from draftlens.queries import catalog
from draftlens.session import build_session
from draftlens.sources import csv_files, delivered, filesystem
from draftlens.sources.results import read_result, scan_folders
from draftlens.sources.schemas import BOARD_KEYS, BOARD_HEADERS, TABLE_SCHEMAS
from draftlens.sources.tables import (
    read_table,
    read_seasons,
    write_seasons,
    read_table_stream,
)
from draftlens.streaming.boards import DraftTrend, LatestListings, RankSlopes
from draftlens.streaming.drafts import DraftActivity, RunningAdp
from draftlens.streaming.games import LivePoints
from draftlens.streaming.ingest import FolderIngest, PageIngest, SnapshotIngest
from draftlens.workspace import temporary_stages

logger = logging.getLogger(__name__)

# Each streaming job, with the table that it follows and the static tables that it needs.
STREAMS = {
    "snapshot-ingest": (SnapshotIngest, "snapshot_files"),
    "page-ingest": (PageIngest, "captured_pages"),
    "running-adp": (RunningAdp, "draft_picks"),
    "draft-activity": (DraftActivity, "draft_picks"),
    "draft-trend": (DraftTrend, "adp_snapshots", "rookies"),
    "latest-listings": (LatestListings, "adp_snapshots"),
    "rank-slopes": (RankSlopes, "adp_snapshots"),
    "live-points": (LivePoints, "play_by_play", "roster"),
}


class Commands:
    """What each command does, given a session and the parsed options."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark = spark
        self.options = options
        self.output = options.output

    def backfill(self) -> None:
        """Store a CSV snapshot for every market-day that lacks one."""
        captures = self._table("captured_pages")
        interval = (self.options.start, self.options.end)
        files = self._files(delivered.snapshot_names)
        days = ingest.backfill(captures, files, self.output, *interval)
        days.groupBy("status").count().show()

    def refresh(self) -> None:
        """Backfill the missing days, then rebuild the rise-and-fall report."""
        captures = self._table("captured_pages")
        interval = (self.options.start, self.options.end)
        trends.refresh_markets(
            captures, self._files(), self._rookies(), self.output, *interval
        )

    def trend_report(self) -> None:
        """Build draft counts, slopes, top movers and the trend table from CSV files."""
        trends.trend_report(self._files(), self._rookies(), self.output)

    def export_ranges(self) -> None:
        """Write the board of each date-range capture as CSV."""
        captures = self._table("captured_pages")
        ingest.export_ranges(captures, self.output, self.options.file_per_capture)

    def load_snapshots(self) -> None:
        """Load delivered CSV files as one typed table."""
        ingest.load_snapshots(self._files(), self.output, audit=True)

    def correct_snapshots(self) -> None:
        """Merge delivered daily files into the stored boards."""
        ingest.correct_snapshots(
            self._table("adp_snapshots"), self._files(), self.output
        )

    def publish_snapshots(self) -> None:
        """Publish the boards as CSV, one folder per date."""
        boards = self._table("adp_snapshots")
        dates = self.options.dates
        chosen = boards.filter(boards.scrape_date.isin(dates)) if dates else boards
        csv_files.snapshot_sink(
            chosen, f"{self.output}/published", withdrawn=dates or ()
        )

    def player_lookup(self) -> None:
        """Build one row per player from roster.csv and rookies.csv in the data folder."""
        lists = (f"{self.options.data}/{name}.csv" for name in ("roster", "rookies"))
        ingest.load_player_lookup(self.spark, *lists, self.output)

    def import_roster(self) -> None:
        """Turn a plain roster CSV into the roster table."""
        ingest.import_roster(self.spark, self.options.csv, self.output)

    def store_plays(self) -> None:
        """Store plays in one folder per season."""
        write_seasons(self._table("play_by_play"), f"{self.output}/plays")

    def screen_plays(self) -> None:
        """Store the sound plays by season, and quarantine the others with their reasons."""
        seasons.screen_plays(
            self._table("play_by_play"), self._table("roster"), self.output
        )

    def crosswalk(self) -> None:
        """Resolve drafted names to roster ids, and list the unresolved ones for review."""
        tables = map(
            self._table, ("adp_snapshots", "name_aliases", "roster", "play_by_play")
        )
        seasons.store_crosswalk(*tables, self.options.season, self.output)

    def box_scores(self) -> None:
        """Build the box scores of the given seasons."""
        plays = self._table("play_by_play")
        roster = self._table("roster")
        seasons.store_box_scores(plays, roster, self.output, self._scope())

    def merge_weeks(self) -> None:
        """Merge a delivery of whole games into the stored box scores and season totals."""
        games = build_player_games(self._scope().counted(self._table("play_by_play")))
        seasons.SeasonStore(self.spark, self.output).merge(games)

    def accuracy(self) -> None:
        """Build box scores, season results and the accuracy of every board."""
        tables = map(
            self._table, ("adp_snapshots", "name_aliases", "play_by_play", "roster")
        )
        seasons.accuracy_report(*tables, self.output, self._scope())

    def accuracy_report(self) -> None:
        """Go from CSV files, or from loaded boards and plays, to the accuracy table and curves."""
        aliases = self._table("name_aliases")
        roster = self._table("roster")
        scope = self._scope()
        if not self.options.csv_folder and all(
            map(self._is_stored, ("board_lines", "plays"))
        ):
            seasons.accuracy_from_store(
                aliases, roster, self.options.data, self.output, scope
            )
        else:
            plays = self._table("play_by_play")
            seasons.accuracy_from_files(
                self._files(), aliases, plays, roster, self.output, scope
            )

    def reconcile(self) -> None:
        """Store where the published boards and the pick log disagree."""
        drafts.reconcile(
            self._table("adp_snapshots"), self._table("draft_picks"), self.output
        )

    def daily_boards(self) -> None:
        """Build daily boards from the pick log."""
        drafts.store_daily_boards(
            self._table("draft_picks"), self.output, self.options.dates
        )

    def screen_drafts(self) -> None:
        """Split the pick log into valid and quarantined drafts."""
        drafts.screen_drafts(self._table("draft_picks"), self.output)

    def stream(self) -> None:
        """Run a streaming job, resuming where it last stopped."""
        job_class, followed, *static = STREAMS[self.options.name]
        folder = self.options.csv_folder
        files_per_batch = self.options.files_per_batch
        if followed == "snapshot_files" and folder:
            job = FolderIngest(self.spark, self.output, folder)
            rows = delivered.snapshot_stream(self.spark, folder, files_per_batch)
        else:
            job = job_class(self.spark, self.output, *map(self._table, static))
            rows = read_table_stream(
                self.spark, self.options.data, followed, files_per_batch
            )
        job.start(rows, self.options.every).awaitTermination()

    def query(self) -> None:
        """Write a named query's result as Parquet to a folder that does not exist yet."""
        catalog()[self.options.name](self.spark, self.options.data).write.parquet(
            self.output
        )

    def _table(self, name: str) -> DataFrame:
        """An input table, or else what an earlier command stored for it in the data folder."""
        spark, data = self.spark, self.options.data
        if name == "roster" and getattr(self.options, "roster_csv", None):
            return ingest.import_roster(spark, self.options.roster_csv, self.output)
        if not filesystem.exists(spark, f"{data}/{name}.parquet"):
            if name == "adp_snapshots" and self._is_stored("board_lines"):
                return ingest.loaded_boards(spark, data).select(
                    *BOARD_KEYS, *BOARD_HEADERS
                )
            if name == "play_by_play" and self._is_stored("plays"):
                return read_seasons(spark, f"{data}/plays", None)
            if name == "roster" and self._is_stored("roster"):
                return read_result(spark, f"{data}/roster")
            if name == "name_aliases":
                logger.info(
                    "%s has no name_aliases, so names are matched as they are", data
                )
                return scan_folders(spark, [], TABLE_SCHEMAS[name])
        return read_table(spark, data, name)

    def _is_stored(self, name: str) -> bool:
        finished = (
            f"{self.options.data}/{name}/{sign}" for sign in ("_commits", "batch_id=0")
        )
        return any(filesystem.exists(self.spark, path) for path in finished)

    def _files(self, scan: Callable = delivered.snapshot_scan) -> DataFrame:
        if self.options.csv_folder:
            return scan(self.spark, self.options.csv_folder)
        return self._table("snapshot_files")

    def _rookies(self) -> DataFrame:
        if self.options.rookies_csv:
            return csv_files.lookup_scan(
                self.spark, self.options.rookies_csv, TABLE_SCHEMAS["rookies"]
            )
        return self._table("rookies")

    def _scope(self) -> PlayScope:
        return PlayScope(
            self.options.seasons, self.options.max_week, self.options.excluded_games
        )


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands. It sets ``action`` to the method of :class:`Commands` to call."""
    common, interval, files, rookies, roster, scope = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    common.add_argument(
        "--data", default=".", help="input tables, or an earlier --output"
    )
    common.add_argument(
        "--output", required=True, help="folder for results and saved progress"
    )
    common.add_argument("--master", help="Spark master, unless spark-submit sets it")
    interval.add_argument(
        "--start", type=date.fromisoformat, default=FIRST_DAY, help="first day"
    )
    interval.add_argument(
        "--end", type=date.fromisoformat, help="the day after the last"
    )
    files.add_argument(
        "--csv-folder", help="read snapshots from this folder of CSV files"
    )
    rookies.add_argument(
        "--rookies-csv", help="read the rookie list from this CSV file"
    )
    roster.add_argument(
        "--roster-csv", help="import the roster from this CSV file or folder"
    )
    scope.add_argument("--seasons", type=int, nargs="+", default=DEFAULT_SCOPE.seasons)
    scope.add_argument("--max-week", type=int, default=DEFAULT_SCOPE.max_week)
    scope.add_argument(
        "--excluded-games", nargs="*", default=DEFAULT_SCOPE.excluded_games
    )

    parser = argparse.ArgumentParser(prog="draftlens")
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        action: Callable, *options: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = action.__name__.replace("_", "-")
        command = commands.add_parser(
            name, help=action.__doc__, parents=[common, *options]
        )
        command.set_defaults(action=action)
        return command

    add(Commands.backfill, interval, files)
    add(Commands.refresh, interval, files, rookies)
    add(Commands.trend_report, files, rookies)
    add(Commands.export_ranges).add_argument("--file-per-capture", action="store_true")
    add(Commands.load_snapshots, files)
    add(Commands.correct_snapshots, files)
    publish = add(Commands.publish_snapshots)
    publish.add_argument(
        "--dates", type=date.fromisoformat, nargs="+", help="replace only these"
    )
    add(Commands.player_lookup)
    add(Commands.import_roster).add_argument(
        "csv", help="a CSV file, or a folder of them"
    )
    add(Commands.store_plays)
    add(Commands.screen_plays, roster)
    crosswalk = add(Commands.crosswalk, roster)
    crosswalk.add_argument("--season", type=int, default=DEFAULT_SCOPE.seasons[0])
    add(Commands.box_scores, roster, scope)
    add(Commands.merge_weeks, scope)
    add(Commands.accuracy, roster, scope)
    add(Commands.accuracy_report, files, roster, scope)
    add(Commands.reconcile)
    boards = add(Commands.daily_boards)
    boards.add_argument(
        "--dates", type=date.fromisoformat, nargs="+", help="rebuild only these"
    )
    add(Commands.screen_drafts)
    stream = add(Commands.stream, files)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="the most new files in one batch"
    )
    add(Commands.query).add_argument("name", choices=catalog())
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig()
    logging.getLogger("draftlens").setLevel(logging.INFO)
    spark = build_session(options.master)
    with temporary_stages(spark):
        options.action(Commands(spark, options))
