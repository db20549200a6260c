"""Tests for batch-partitioned tables: directory layout, partition pruning and atomic writes."""

import shutil

import duckdb
import pytest
from pyspark.sql import functions as F
from draftlens.sources import filesystem, partitions
from draftlens.sources.partitions import AppendOnlyTable, EventHistory, UpsertTable
from tests.support import (
    day,
    get_file_mtimes,
    corrupt_files,
    table,
    collect_sorted_tuples,
)


def stop(*_):
    raise InterruptedError


@pytest.mark.parametrize("period", [None, "ascii(key) % 2"])
def test_upsert_replaces_all_rows_for_a_key(spark, tmp_path, period):
    schema = "key string, batch int"
    upsert_table = UpsertTable(spark, str(tmp_path), schema, ["key"], period)
    batches = [["a", "a", "b", None], ["a"], ["c", "c"], [None, "a"], [], ["c"]]
    for batch_id, keys in enumerate(batches):
        upsert_table.write(
            table(spark, schema, [{"key": key} for key in keys], batch=batch_id)
        )
    assert collect_sorted_tuples(upsert_table.read()) == [
        ("a", 3),
        ("b", 0),
        ("c", 5),
        (None, 3),
    ]
    assert collect_sorted_tuples(upsert_table.read(before=3)) == [
        ("a", 1),
        ("b", 0),
        ("c", 2),
        ("c", 2),
        (None, 0),
    ]
    assert collect_sorted_tuples(upsert_table.read(before=0)) == []
    lookup_keys = table(spark, "key string", [{"key": key} for key in "aabz"])
    assert collect_sorted_tuples(upsert_table.related(lookup_keys, before=3)) == [
        ("a", 1),
        ("b", 0),
    ]


def test_table_is_stored_as_standard_partitioned_parquet(spark, tmp_path):
    append_table = AppendOnlyTable(spark, str(tmp_path), "id long")
    for batch_id in range(12):
        append_table.write(spark.range(batch_id, batch_id + 1, numPartitions=1))
    assert {path.name for path in tmp_path.iterdir()} == {
        f"batch_id={n}" for n in range(12)
    }
    assert collect_sorted_tuples(append_table.read()) == [
        (batch_id,) for batch_id in range(12)
    ]
    duckdb_rows = duckdb.sql(f"FROM '{tmp_path}/*/*.parquet' ORDER BY id").fetchall()
    assert (
        collect_sorted_tuples(spark.read.parquet(str(tmp_path)))
        == collect_sorted_tuples(append_table.batches())
        == duckdb_rows
    )


def test_read_prunes_later_batches(spark, tmp_path):
    upsert_table = UpsertTable(spark, str(tmp_path), "id long", ["id"])
    for size in (1, 2, 3):
        upsert_table.write(spark.range(size))
    corrupt_files(tmp_path.glob("batch_id=2/*.parquet"))
    assert collect_sorted_tuples(upsert_table.read(before=2)) == [(0,), (1,)]


def test_full_row_scan_prunes_superseded_batches(spark, tmp_path):
    upsert_table = UpsertTable(spark, str(tmp_path), "id long, version int", ["id"])
    for version, size in enumerate([3, 2, 1, 1, 1]):
        upsert_table.write(spark.range(size).withColumn("version", F.lit(version)))
    current = upsert_table.read()
    corrupt_files(tmp_path.glob("batch_id=[23]/*.parquet"))
    assert collect_sorted_tuples(current) == [(0, 4), (1, 1), (2, 0)]


def test_history_lookup_spans_batches_and_prunes_other_periods(spark, tmp_path):
    history = EventHistory(
        spark, str(tmp_path), "key long, value long", ["key"], "key div 2"
    )
    for batch_id in range(4):
        df = spark.range(4 * (batch_id != 2)).selectExpr(
            "id AS key", f"{batch_id}L AS value"
        )
        assert collect_sorted_tuples(
            history.write(df, batch_id)
        ) == collect_sorted_tuples(df)
    corrupt_files(tmp_path.glob("*/period=1/*.parquet"))
    lookup_keys = spark.range(1, 2).toDF("key")
    assert collect_sorted_tuples(history.related(lookup_keys, before=4)) == [
        (1, 0),
        (1, 1),
        (1, 3),
    ]
    assert collect_sorted_tuples(history.related(lookup_keys, before=3)) == [
        (1, 0),
        (1, 1),
    ]
    assert collect_sorted_tuples(history.related(lookup_keys.limit(0), before=4)) == []


def test_uncommitted_batch_is_invisible_and_committed_batch_is_immutable(
    spark, tmp_path, monkeypatch
):
    append_table = AppendOnlyTable(spark, str(tmp_path), "id long")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(filesystem, "rename", stop)
        append_table.write(spark.range(5), 0)
    assert collect_sorted_tuples(append_table.read()) == []
    append_table.write(spark.range(1), 0)
    mtimes_before = get_file_mtimes(tmp_path)
    assert (
        collect_sorted_tuples(append_table.write(spark.range(9), 0))
        == collect_sorted_tuples(append_table.read())
        == [(0,)]
    )
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_write_rejects_directory_with_non_batch_files(spark, tmp_path):
    (tmp_path / "notes.txt").touch()
    with pytest.raises(ValueError, match="is no batch"):
        AppendOnlyTable(spark, str(tmp_path), "id long").write(spark.range(1))


def test_full_partition_overwrite_handles_new_and_existing_tables(spark, tmp_path):
    path = str(tmp_path / "new")
    schema = "part long, value long"
    assert collect_sorted_tuples(partitions.read_partitions(spark, path, schema)) == []
    for size in (3, 1):
        df = spark.range(size).selectExpr("id AS part", f"{size}L AS value")
        partitions.replace_partitions(df, path, "part", covered=None)
        assert collect_sorted_tuples(
            partitions.read_partitions(spark, path, schema)
        ) == collect_sorted_tuples(df)
