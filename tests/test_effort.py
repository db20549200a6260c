"""Test that small inputs are repartitioned across all cores and large inputs are not shuffled."""

import pytest

from draftlens.operators.effort import estimate_source_bytes, repartition_if_needed
from tests.support import collect_sorted_tuples


@pytest.fixture
def one_file(spark, tmp_path):
    spark.range(0, 20_000, 1, 1).selectExpr("xxhash64(id) AS id").write.parquet(
        f"{tmp_path}/rows"
    )
    return spark.read.parquet(f"{tmp_path}/rows")


def test_source_size_estimate_sums_all_scanned_files(one_file, tmp_path):
    (size,) = (file.stat().st_size for file in tmp_path.rglob("*.parquet"))
    assert estimate_source_bytes(one_file.filter("id > 0")) == pytest.approx(
        size, rel=0.01
    )
    joined = one_file.join(one_file.selectExpr("id + 1 AS id"), "id")
    assert estimate_source_bytes(joined) == pytest.approx(2 * size, rel=0.01)


@pytest.mark.parametrize("task_bytes", ["134217728b", "128m", "1GB"])
def test_small_file_is_repartitioned_to_default_parallelism(
    spark, one_file, setting, task_bytes
):
    setting("spark.sql.files.maxPartitionBytes", task_bytes)
    assert (
        repartition_if_needed(one_file).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )
    assert collect_sorted_tuples(
        repartition_if_needed(one_file, "id")
    ) == collect_sorted_tuples(one_file)


@pytest.mark.parametrize("task_bytes", ["500", "1k"])
def test_large_input_skips_file_listing_and_shuffle(
    one_file, setting, monkeypatch, task_bytes
):
    setting("spark.sql.files.maxPartitionBytes", task_bytes)
    monkeypatch.setattr(
        type(one_file), "inputFiles", lambda _: pytest.fail("Files were listed.")
    )
    assert repartition_if_needed(one_file) is one_file


def test_cached_input_stays_cached(one_file):
    repartition_if_needed(one_file.cache())
    assert one_file.storageLevel.useMemory
    one_file.unpersist()
