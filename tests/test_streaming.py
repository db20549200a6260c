"""Tests for streaming/batch parity under arbitrary batching, late data, failures and restarts."""

import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from draftlens.cli import STREAMS, main
from draftlens.sources.tables import read_table, read_table_stream
from draftlens.streaming.boards import LatestListings
from draftlens.streaming.drafts import DRAFTS_PER_PERIOD, DraftActivity, RunningAdp
from draftlens.streaming.ingest import PageIngest, SnapshotIngest
from tests.boards import make_daily_csv, make_page
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    day,
    run_sql_definition,
    get_file_mtimes,
    utc_timestamp,
    corrupt_files,
    table,
    collect_sorted_tuples,
)

RESULT_NAMES_BY_JOB = {
    "snapshot-ingest": "stream_snapshot_ingest",
    "page-ingest": "stream_page_ingest",
    "running-adp": "stream_running_adp",
    "draft-activity": "stream_draft_activity",
    "draft-trend": "stream_draft_trend",
    "latest-listings": "stream_latest_rank",
    "rank-slopes": "stream_rank_slopes",
    "live-points": "stream_live_points",
}


class FileSourceTable:
    """A streaming source table populated one Parquet file at a time."""

    def __init__(self, spark, base_dir, name):
        self.folder = base_dir / f"{name}.parquet"
        self.folder.mkdir()
        self.stream = read_table_stream(spark, str(base_dir), name, files_per_batch=1)

    def deliver(self, arrow_table):
        pq.write_table(
            arrow_table,
            self.folder / f"part-{len(list(self.folder.iterdir()))}.parquet",
        )


@pytest.mark.parametrize("name", STREAMS)
def test_out_of_order_batches_with_replay_match_batch_result(
    spark, data_dir, tmp_path, name
):
    job_class, source_name, *static_names = STREAMS[name]
    static_dfs = [
        read_table(spark, data_dir, table_name) for table_name in static_names
    ]
    source = FileSourceTable(spark, tmp_path, source_name)
    arrow_table = pq.read_table(f"{data_dir}/{source_name}.parquet")
    for indices in np.array_split(np.arange(len(arrow_table)), 3):
        source.deliver(arrow_table.take(indices))

    class FailingJob(job_class):
        def process(self, batch_df, batch_id):
            super().process(batch_df, batch_id)
            if batch_id == 1:
                raise InterruptedError("stopped before the progress was saved")

    with pytest.raises(StreamingQueryException, match="stopped before"):
        FailingJob(spark, str(tmp_path / "out"), *static_dfs).catch_up(source.stream)
    result_df = job_class(spark, str(tmp_path / "out"), *static_dfs).catch_up(
        source.stream
    )
    assert_same_rows(result_df, run_sql_definition(RESULT_NAMES_BY_JOB[name], data_dir))


def test_stream_preserves_date_partition_column(spark, tmp_path):
    rows = [{"scrape_date": day(day_num), "rk": day_num} for day_num in (1, 2)]
    snapshots_df = table(spark, "adp_snapshots", rows, market_id=1, player="Abe")
    snapshots_df.write.partitionBy("scrape_date").parquet(
        f"{tmp_path}/adp_snapshots.parquet"
    )
    stream_df = read_table_stream(spark, str(tmp_path), "adp_snapshots")
    latest_df = LatestListings(spark, f"{tmp_path}/out").catch_up(stream_df)
    assert collect_sorted_tuples(
        latest_df, "player", "first_date", "last_date", "rk"
    ) == [("Abe", day(1), day(2), 2)]


def test_redelivered_file_is_ignored_and_idle_run_writes_nothing(spark, tmp_path):
    source = FileSourceTable(spark, tmp_path, "snapshot_files")
    job = SnapshotIngest(spark, f"{tmp_path}/out")
    for i, player in enumerate(["First", "Rewritten"]):
        # Synthetic file with one deliberately truncated line.
        file_row = {
            "file_id": i,
            "content": make_daily_csv("2020-03-01", player) + "2,Cut",
        }
        defaults = {
            "market_id": 1,
            "file_name": "a.csv",
            "arrived_at": utc_timestamp(i),
        }
        source.deliver(make_arrow_table("snapshot_files", [file_row], **defaults))
    job.catch_up(source.stream)
    mtimes_before = get_file_mtimes(tmp_path / "out" / "rows")
    assert collect_sorted_tuples(job.catch_up(source.stream), "player") == [("First",)]
    assert collect_sorted_tuples(job.rejected.read(), "file_id", "line") == [
        (0, "2,Cut")
    ]
    assert get_file_mtimes(tmp_path / "out" / "rows") == mtimes_before


def test_new_csv_files_are_ingested_across_runs_regardless_of_age(spark, tmp_path):
    csv_dir = tmp_path / "boards"
    output_dir = f"{tmp_path}/out"
    csv_dir.mkdir()
    for day_num in (300, 1):
        csv_path = csv_dir / f"ADP_{day(day_num)}.csv"
        csv_path.write_text(make_daily_csv(str(day(day_num)), "Abe"))
        os.utime(csv_path, (0, utc_timestamp(day_num).timestamp()))
        main(
            [
                "stream",
                "snapshot-ingest",
                f"--csv-folder={csv_dir}",
                f"--output={output_dir}",
            ]
        )
    assert collect_sorted_tuples(
        SnapshotIngest(spark, output_dir).result(), "scrape_date"
    ) == [(day(1),), (day(300),)]


def test_late_arriving_earlier_capture_supersedes_same_day_capture(spark, tmp_path):
    source = FileSourceTable(spark, tmp_path, "captured_pages")
    job = PageIngest(spark, f"{tmp_path}/out")
    for hour, html, status, expected_count in (
        (9, make_page(), "ok", 1),
        (8, make_page(header=""), "bad_table", 0),
    ):
        capture = {
            "capture_id": hour,
            "captured_at": utc_timestamp(1, hour),
            "html": html,
        }
        source.deliver(
            make_arrow_table(
                "captured_pages", [capture], market_id=1, scrape_date=day(1)
            )
        )
        assert collect_sorted_tuples(
            job.catch_up(source.stream), "status", "capture_id"
        ) == [(status, hour)]
        assert job.boards().count() == expected_count


def test_late_file_reads_only_matching_month_of_ingestion_log(spark, tmp_path):
    def make_batch(batch_id, *file_names):
        rows = [
            {"file_id": 10 * batch_id + i, "file_name": name}
            for i, name in enumerate(file_names)
        ]
        defaults = {
            "market_id": 1,
            "arrived_at": utc_timestamp(batch_id),
            "content": make_daily_csv(day(1), "Abe"),
        }
        return table(spark, "snapshot_files", rows, **defaults)

    job = SnapshotIngest(spark, str(tmp_path))
    ingestion_log_dir = tmp_path / "taken_files"
    march_file = "ADP_2020-03-01.csv"
    april_file = "range_2020-04-01_2020-05-01.csv"
    job.process(
        make_batch(0, march_file, april_file, "undated.csv", "ADP_2020-13-01.csv"), 0
    )
    partitions = {path.name for path in ingestion_log_dir.glob("*/period=*")}
    assert partitions == {"period=0", "period=202003", "period=202004"}
    corrupt_files(ingestion_log_dir.glob("*/period=202004/*.parquet"))
    job.process(
        make_batch(
            1, march_file, "undated.csv", "ADP_2020-03-02.csv", "ADP_2019-01-01.csv"
        ),
        1,
    )
    assert {row.file_id for row in job.rows.read().collect()} == {0, 1, 2, 3, 12, 13}


def test_late_capture_reads_only_matching_month_of_status_table(spark, tmp_path):
    def make_batch(hour, html, *day_nums):
        rows = [{"capture_id": 100 * hour + n, "scrape_date": day(n)} for n in day_nums]
        defaults = {
            "market_id": 1,
            "captured_at": utc_timestamp(50, hour),
            "html": html,
        }
        return job.prepare(table(spark, "captured_pages", rows, **defaults))

    job = PageIngest(spark, str(tmp_path))
    job.process(make_batch(1, make_page(), 1, 40), 0)
    corrupt_files(tmp_path.glob("status/*/period=202004/*.parquet"))
    job.process(make_batch(2, make_page(), 1, 2), 1)
    assert collect_sorted_tuples(job.rows.read(), "capture_id") == [
        (101,),
        (140,),
        (202,),
    ]


def test_late_arriving_lower_pick_retracts_previously_counted_pick(spark, tmp_path):
    source = FileSourceTable(spark, tmp_path, "draft_picks")
    job = RunningAdp(spark, f"{tmp_path}/out")
    defaults = {"market_id": 1, "draft_id": 1, "num_teams": 12, "player": "Abe"}
    source.deliver(make_arrow_table("draft_picks", [{"pick": 9}], **defaults))
    skipped_pick = {"draft_id": 2, "pick": 1, "player": None}
    source.deliver(
        make_arrow_table(
            "draft_picks", [{"pick": 3}, {"pick": 9}, skipped_pick], **defaults
        )
    )
    assert collect_sorted_tuples(job.catch_up(source.stream)) == [
        (1, "Abe", 142, 3, 3, 1, 2)
    ]


@pytest.mark.parametrize(
    "job_class, history", [(RunningAdp, "first_picks"), (DraftActivity, "seen")]
)
def test_very_late_row_reads_only_matching_period_partition(
    spark, tmp_path, job_class, history
):
    def make_batch(*periods):
        rows = [
            {"draft_id": n * DRAFTS_PER_PERIOD, "picked_at": utc_timestamp(n)}
            for n in periods
        ]
        defaults = {"market_id": 1, "num_teams": 12, "pick": 1, "player": "Abe"}
        return job.prepare(table(spark, "draft_picks", rows, **defaults))

    job, reference_job = (
        job_class(spark, f"{tmp_path}/{name}") for name in ("all", "alone")
    )
    job.process(make_batch(*range(1, 21)), 0)
    reference_job.process(make_batch(2, 20), 0)
    target_partitions = {path.name for path in tmp_path.glob("alone/*/*/period=*")}
    unrelated_files = [
        path
        for path in tmp_path.glob("all/*/*/*/*.parquet")
        if path.parent.name not in target_partitions
    ]
    assert len(unrelated_files) == 18
    corrupt_files(unrelated_files)
    related_df = getattr(job, history).related(make_batch(2, 20, 21), before=1)
    assert_same_rows(related_df, getattr(reference_job, history).read().drop("period"))
    rows_before = collect_sorted_tuples(job.result())
    job.process(make_batch(2, 20), 1)
    assert collect_sorted_tuples(job.result()) == rows_before


def test_retry_after_failure_between_table_writes_does_not_double_count(
    spark, tmp_path, monkeypatch
):
    def make_batch(draft_id):
        defaults = {"market_id": 1, "num_teams": 12, "pick": 1, "player": "Abe"}
        return job.prepare(
            table(spark, "draft_picks", [{"draft_id": draft_id}], **defaults)
        )

    job = RunningAdp(spark, str(tmp_path))
    job.process(make_batch(1), 0)
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(job, "board")
        job.process(make_batch(2), 1)
    assert collect_sorted_tuples(job.result(), "picks", "drafts") == [(1, 1)]
    job.process(make_batch(2), 1)
    assert collect_sorted_tuples(job.result(), "picks", "drafts") == [(2, 2)]
