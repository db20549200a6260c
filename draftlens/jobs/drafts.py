"""Batch jobs that write tables derived from the pick log."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftlens.operators.ranking import colocate
from draftlens.plans import drafts, estimates
from draftlens.sources.partitions import (
    UpsertTable,
    read_partitions,
    replace_partitions,
)
from draftlens.sources.results import replace_table
from draftlens.sources.schemas import BOARD_KEYS
from draftlens.workspace import stored, tidy_job


@tidy_job
def store_daily_boards(
    picks: DataFrame, output: str, dates: Sequence[date] | None = None
) -> DataFrame:
    """Overwrite the ``<output>/daily_boards`` partitions for ``dates`` (all dates by default).

    Selected dates that no longer have drafts are cleared, and unselected dates are unchanged.
    Returns the full table.
    """
    selected_picks = (
        picks if dates is None else picks.filter(F.col("draft_date").isin(list(dates)))
    )
    boards = drafts.daily_boards(selected_picks)
    path = f"{output}/daily_boards"
    replace_partitions(
        boards.hint("rebalance", "scrape_date"), path, "scrape_date", covered=dates
    )
    return read_partitions(picks.sparkSession, path, boards.schema)


@tidy_job
def screen_drafts(picks: DataFrame, output: str) -> DataFrame:
    """Split the pick log into deduplicated ``valid_picks`` and unmodified ``quarantined_picks``.

    Writes the per-draft validation results to ``<output>/draft_checks`` and returns them.
    """
    checks = replace_table(drafts.validate_drafts(picks), f"{output}/draft_checks")
    invalid_keys = stored(checks.filter("NOT is_valid").select(*drafts.DRAFT_KEYS))
    valid_picks = (
        colocate(picks, drafts.DRAFT_KEYS)
        .join(invalid_keys, drafts.DRAFT_KEYS, "left_anti")
        .distinct()
    )
    replace_table(valid_picks, f"{output}/valid_picks")
    replace_table(
        picks.join(invalid_keys, drafts.DRAFT_KEYS, "left_semi"),
        f"{output}/quarantined_picks",
    )
    return checks


@tidy_job
def reconcile(snapshots: DataFrame, picks: DataFrame, output: str) -> DataFrame:
    """Reconcile the published boards against the pick log and return ``<output>/reconciliation``.

    Also writes mismatched rows to ``mismatches`` and daily counts by status to ``status_counts``.
    """
    reconciliation = drafts.reconcile_boards(snapshots, drafts.daily_boards(picks))
    reconciliation = replace_table(reconciliation, f"{output}/reconciliation")
    replace_table(reconciliation.filter("status != 'match'"), f"{output}/mismatches")
    status_counts = reconciliation.groupBy(*BOARD_KEYS, "status").agg(
        F.expr("count(*) AS players")
    )
    replace_table(status_counts, f"{output}/status_counts")
    return reconciliation


def count_distinct_drafted(picks: DataFrame, output: str) -> DataFrame:
    """Upsert daily sketches, then estimate distinct counts by day, by month and overall.

    ``picks`` must contain complete days. Estimates include the sketches from previous runs in
    ``<output>/daily_summaries``, so historical picks are not rescanned.
    """
    schema = "draft_date date, n_rows bigint, drafts binary, players binary"
    sketches = UpsertTable(
        picks.sparkSession, f"{output}/daily_summaries", schema, ["draft_date"]
    )
    sketches.write(estimates.build_daily_sketches(picks))
    return estimates.estimate_distinct_counts(sketches.read())
