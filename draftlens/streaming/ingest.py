"""Streaming ingestion of delivered files and captured pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from draftlens.operators.ranking import keep_first
from draftlens.plans import deliveries, pages
from draftlens.plans.deliveries import FILE
from draftlens.sources.delivered import number_lines
from draftlens.sources.partitions import AppendOnlyTable, UpsertTable
from draftlens.sources.schemas import BOARD_KEYS
from draftlens.streaming.base import StreamJob
from draftlens.workspace import stored

# Partition deliveries by the first year-month in the file name (e.g. 202003), or 0 if it has none.
_FILE_NAME_MONTH = """
    '0' || replace(regexp_extract(file_name, '(19|20)[0-9]{2}-(0[1-9]|1[0-2])', 0), '-')"""
_BOARD_MONTH = "100 * year(scrape_date) + month(scrape_date)"


class SnapshotIngest(StreamJob):
    """Ingests snapshot files, keeping each file's earliest delivery even if it arrives late.

    Valid lines are appended to ``rows`` and invalid lines to ``rejected_lines``. The duplicate
    check scans only the ``taken_files`` partitions for the months in the batch's file names.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        delivery_schema = (
            "market_id bigint, file_name string, arrived_at timestamp, file_id bigint"
        )
        self.taken = UpsertTable(
            spark, f"{output}/taken_files", delivery_schema, FILE, _FILE_NAME_MONTH
        )
        self.rows = AppendOnlyTable(spark, f"{output}/rows", deliveries.ROW_SCHEMA)
        self.rejected = AppendOnlyTable(
            spark, f"{output}/rejected_lines", deliveries.REJECT_SCHEMA
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return deliveries.csv_files(stream_df)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = stored(deliveries.listing(batch_df))
        existing_df = self.taken.related(incoming_df, before=batch_id)
        earliest_df = keep_first(
            incoming_df.unionByName(existing_df), FILE, ["arrived_at", "file_id"]
        )
        new_df = self.taken.write(
            earliest_df.join(existing_df, "file_id", "left_anti"), batch_id
        )

        lines_df = stored(
            deliveries.parse_lines(batch_df.join(new_df, "file_id", "left_semi"))
        )
        self.rejected.write(deliveries.rejected_lines(lines_df), batch_id)
        self.rows.write(deliveries.good_rows(lines_df), batch_id)

    def result(self) -> DataFrame:
        # An earlier delivery that arrives in a later batch supersedes the one already loaded.
        return self.rows.read().join(self.taken.read(), "file_id", "left_semi")


class FolderIngest(SnapshotIngest):
    """Ingests files from the :func:`~draftlens.sources.delivered.snapshot_stream` of ``root``."""

    def __init__(self, spark: SparkSession, output: str, root: str):
        super().__init__(spark, output)
        self.root = root

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        super().process(number_lines(batch_df, self.root), batch_id)


class PageIngest(StreamJob):
    """Maintains a status per market and date, and the board from the capture that determined it.

    Each batch parses its pages once and scans existing statuses only for the months it contains.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.status = UpsertTable(
            spark, f"{output}/status", pages.OUTCOME_SCHEMA, BOARD_KEYS, _BOARD_MONTH
        )
        self.rows = AppendOnlyTable(spark, f"{output}/rows", pages.ROW_SCHEMA)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return pages.filter_daily_captures(stream_df)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = stored(pages.parse_pages(batch_df))
        existing_df = self.status.related(parsed_df, before=batch_id)
        outcomes_df = pages.compute_daily_outcomes(
            pages.select_page_statuses(parsed_df)
        )
        merged_df = stored(pages.merge_outcomes(outcomes_df.unionByName(existing_df)))
        self.rows.write(
            pages.select_board_rows(parsed_df).join(
                merged_df, "capture_id", "left_semi"
            ),
            batch_id,
        )
        self.status.write(merged_df, batch_id)

    def result(self) -> DataFrame:
        return self.status.read().drop("captured_at")

    def boards(self) -> DataFrame:
        """Return the board rows from the capture selected for each market and date."""
        return self.rows.read().join(self.status.read(), "capture_id", "left_semi")
