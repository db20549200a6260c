"""Queries that ingest, validate and publish boards and plays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlens.jobs import ingest, seasons
from draftlens.plans import box_scores, deliveries, pages
from draftlens.plans.box_scores import DEFAULT_SCOPE
from draftlens.sources import csv_files
from draftlens.sources.schemas import BOARD_KEYS, BOARD_HEADERS
from draftlens.sources.tables import read_table, read_seasons, write_seasons
from draftlens.workspace import unique_scratch_path


def daily_snapshot_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing CSV snapshots and return the status of every market-day."""
    captures = read_table(spark, data_dir, "captured_pages")
    files = read_table(spark, data_dir, "snapshot_files")
    return ingest.backfill(captures, files, unique_scratch_path(spark, "backfill"))


def page_extract_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the board extraction status and row count of each captured page."""
    statuses = pages.extract_status(read_table(spark, data_dir, "captured_pages"))
    return statuses.select("capture_id", *BOARD_KEYS, "status", "n_rows")


def daily_page_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract typed board rows from every valid single-day capture."""
    captures = pages.filter_daily_captures(
        read_table(spark, data_dir, "captured_pages")
    )
    board_rows = pages.extract_board_rows(captures)
    return board_rows.select("capture_id", "row_num", *BOARD_KEYS, *BOARD_HEADERS)


def range_snapshot_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each date-range capture's board as an indexed CSV file and return the rows."""
    captures = read_table(spark, data_dir, "captured_pages")
    return ingest.export_ranges(captures, unique_scratch_path(spark, "ranges"))


def snapshot_folder_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all delivered CSV files into one typed table, quarantining invalid lines."""
    files = read_table(spark, data_dir, "snapshot_files")
    return ingest.load_snapshots(files, unique_scratch_path(spark, "load"))


def snapshot_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivered file's load status with its valid and invalid line counts."""
    return deliveries.file_audit(read_table(spark, data_dir, "snapshot_files"))


def snapshot_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all boards as CSV by date, republish the latest date, and read back the output."""
    snapshots = read_table(spark, data_dir, "adp_snapshots")
    path = unique_scratch_path(spark, "published")
    latest_date = snapshots.agg(F.max("scrape_date")).scalar()
    csv_files.snapshot_sink(snapshots, path)
    csv_files.snapshot_sink(snapshots.filter(F.col("scrape_date") == latest_date), path)
    return csv_files.read_published_snapshots(spark, path)


def snapshot_correction_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert whole market-days from delivered daily files and return the updated boards."""
    snapshots = read_table(spark, data_dir, "adp_snapshots")
    files = read_table(spark, data_dir, "snapshot_files")
    return ingest.correct_snapshots(
        snapshots, files, unique_scratch_path(spark, "corrections")
    )


def missing_snapshot_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot dates that still need to be fetched for each market."""
    return deliveries.missing_dates(read_table(spark, data_dir, "snapshot_files"))


def season_play_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write plays partitioned by season, read back the current season, and list its games."""
    path = unique_scratch_path(spark, "plays")
    write_seasons(read_table(spark, data_dir, "play_by_play"), path)
    return box_scores.build_game_inventory(
        read_seasons(spark, path, DEFAULT_SCOPE.seasons)
    )


def play_log_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid plays, quarantine invalid ones, and return row counts per game."""
    plays, roster = (
        read_table(spark, data_dir, name) for name in ("play_by_play", "roster")
    )
    return seasons.screen_plays(
        plays, roster, unique_scratch_path(spark, "screened-plays")
    )
