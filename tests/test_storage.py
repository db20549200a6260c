"""Tests for CSV and Parquet storage: writes are lossless and overwrite only the targeted data."""

import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest

from draftlens import workspace
from draftlens.sources.results import CommitLog, read_result, replace_table
from draftlens.sources.tables import read_seasons, write_seasons
from tests.support import day, get_file_mtimes, table, collect_sorted_tuples

# Synthetic names covering CSV edge cases such as quoting, escaping, whitespace and encoding.
EDGE_CASE_STRINGS = [
    *(
        "plain",
        " padded ",
        " ",
        "a,b",
        'say "hi"',
        '"',
        '""',
        '"quoted"',
        "back\\slash\\",
        '\\"',
    ),
    *(
        "two\nlines",
        "two\r\nlines",
        "return\r",
        "\n",
        "tab\t",
        "#hash",
        "Zoë 🏈",
        "null",
        "Player",
    ),
]


def test_write_seasons_overwrites_only_matching_partitions(spark, tmp_path):
    for week, seasons in ((1, (2018, 2019, 2020)), (2, (2020,))):
        plays_df = table(
            spark, "play_by_play", [{"season": season} for season in seasons], week=week
        )
        write_seasons(plays_df, str(tmp_path))
    plays_df = read_seasons(spark, str(tmp_path), [2019, 2020])
    assert collect_sorted_tuples(plays_df, "season", "week") == [(2019, 1), (2020, 2)]


def test_result_replacement_is_atomic_and_preserves_existing_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    replace_table(spark.range(2), str(tmp_path))
    mtimes_before = get_file_mtimes(tmp_path)
    with pytest.raises(InterruptedError), CommitLog(
        spark, str(tmp_path)
    ).commit() as commit_dir:
        spark.range(9).write.parquet(commit_dir)
        raise InterruptedError
    assert collect_sorted_tuples(read_result(spark, str(tmp_path))) == [(0,), (1,)]
    replace_table(spark.range(1), str(tmp_path))
    assert collect_sorted_tuples(read_result(spark, str(tmp_path))) == [(0,)]
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()


def test_temporary_stages_removes_only_stages_created_in_scope(spark):
    root = Path(workspace.shared_root(spark))
    outer_df = workspace.stored(spark.range(3))
    paths_before = set(root.iterdir())
    with workspace.temporary_stages(spark):
        workspace.stored(outer_df)
        assert set(root.iterdir()) > paths_before
    assert set(root.iterdir()) == paths_before
    assert outer_df.count() == 3


def test_replaced_stage_is_deleted_immediately_unless_created_outside_scope(spark):
    root = Path(workspace.shared_root(spark))
    outer_df = workspace.stored(spark.range(3))
    with workspace.temporary_stages(spark):
        first_df = workspace.stored(outer_df, replacing=[outer_df])
        dir_count = len(list(root.iterdir()))
        second_df = workspace.stored(first_df, replacing=[first_df, spark.range(1)])
        assert len(list(root.iterdir())) == dir_count
        assert outer_df.count() == second_df.count() == 3


def test_large_rows_use_small_arrow_batches_unless_overridden_by_session(
    spark, setting
):
    def get_max_batch_size():
        text_df = spark.range(300, numPartitions=1).selectExpr(
            "repeat('x', 100000) AS text"
        )
        batch_sizes_df = text_df.mapInArrow(
            lambda batches: (pa.record_batch({"n": [len(batch)]}) for batch in batches),
            "n long",
        )
        return max(collect_sorted_tuples(workspace.stored(batch_sizes_df)))

    assert get_max_batch_size() < (70,)
    setting("spark.sql.execution.arrow.maxBytesPerBatch", "40m")
    assert get_max_batch_size() == (300,)


def test_process_removes_only_its_own_stages_on_exit(tmp_path):
    (tmp_path / "stage-of-another-run").mkdir()
    script = f"""
from draftlens import session, workspace
spark = session.build_session("local[1]", {{"spark.checkpoint.dir": {str(tmp_path)!r}}})
assert workspace.stored(spark.range(3)).count() == 3
spark.stop()
"""
    subprocess.run(
        [sys.executable, "-c", script], cwd=Path(__file__).parents[1], check=True
    )
    assert [stage_dir.name for stage_dir in tmp_path.glob("stage-*")] == [
        "stage-of-another-run"
    ]


def test_shared_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_root(SimpleNamespace(sparkContext=spark_context, conf={}))
