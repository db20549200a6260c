"""Batch jobs that build trend tables from raw snapshot files and captured pages."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from draftlens.jobs import ingest
from draftlens.operators.joins import union_by_name
from draftlens.plans import history, trends
from draftlens.plans.deliveries import FIRST_DAY
from draftlens.sources.results import replace_table
from draftlens.workspace import stored, tidy_job


@tidy_job
def trend_report(files: DataFrame, rookies: DataFrame, output: str) -> DataFrame:
    """Parse the snapshot files once and overwrite all trend tables under ``output``.

    Writes ``daily_drafts``, ``slopes`` and ``top_movers``, then writes and returns ``draft_trend``.
    """
    snapshots = ingest.validated_rows(files, output)
    replace_table(trends.count_daily_drafts(snapshots), f"{output}/daily_drafts")
    replace_table(trends.rank_slopes(snapshots), f"{output}/slopes")
    replace_table(trends.top_movers(snapshots), f"{output}/top_movers")
    return replace_table(
        trends.draft_trend(snapshots, rookies), f"{output}/draft_trend"
    )


@tidy_job
def refresh_markets(
    captures: DataFrame,
    files: DataFrame,
    rookies: DataFrame,
    output: str,
    start: date = FIRST_DAY,
    end: date | None = None,
) -> DataFrame:
    """Run the scheduled refresh: backfill missing dates and overwrite ``<output>/draft_trend``."""
    daily_status = ingest.backfill(captures, files, output, start, end)
    # A late-arriving snapshot file supersedes the page previously backfilled for that date.
    active_capture_ids = stored(
        daily_status.filter("status = 'ok'").select("capture_id")
    )
    backfilled = ingest.backfilled_rows(files.sparkSession, output)
    snapshots = union_by_name(
        [
            ingest.validated_rows(files, output),
            backfilled.join(active_capture_ids, "capture_id", "left_semi"),
        ]
    )
    return replace_table(
        trends.draft_trend(snapshots, rookies), f"{output}/draft_trend"
    )


def store_team_history(snapshots: DataFrame, output: str) -> DataFrame:
    """Overwrite ``<output>/team_spells`` with each player's team and position history."""
    return replace_table(history.build_team_history(snapshots), f"{output}/team_spells")
