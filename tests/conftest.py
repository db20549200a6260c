"""Shared fixtures. ``TEST_DATA_DIR`` names the folder that holds sf0.001, sf0.01 and sf0.1."""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from draftlens.operators.ranking import MAX_GROUP_ROWS_KEY
from draftlens.session import build_session
from draftlens.sources.schemas import TABLE_SCHEMAS

pytest.register_assert_rewrite("tests.support")

# Tables that get extra nulls and duplicate rows injected, mapped to their non-nullable columns.
NON_NULL_COLUMNS = {
    "adp_snapshots": {"market_id", "scrape_date"},
    "draft_picks": {"draft_id", "market_id", "draft_date", "pick", "seat", "picked_at"},
    "play_by_play": {"season"},
    "rookies": {"player"},
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # Use a large, fractional-hour UTC offset to expose any time zone dependence.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def setting(spark):
    """Yield a function that overrides a Spark config value for the duration of a test."""
    original_conf = {}

    def set_conf(key: str, value) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(params=["whole groups", "split groups"])
def any_group_size(request, setting):
    """Run a test twice, the second time treating every multi-row group as oversized."""
    if request.param == "split groups":
        setting(MAX_GROUP_ROWS_KEY, 1)


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root, tmp_path_factory) -> str:
    """Return a directory of sf0.01 tables with extra nulls, duplicates and random row order."""
    output_dir = tmp_path_factory.mktemp("tables")
    rng = np.random.default_rng(7)
    for name in TABLE_SCHEMAS:
        rows = pq.read_table(data_root / "sf0.01" / f"{name}.parquet")
        if name == "draft_picks":
            # Deduplicate before injecting nulls so that duplicates of a pick stay identical.
            rows = rows.filter(
                ~rows.select(["draft_id", "pick"]).to_pandas().duplicated().values
            )
        row_order = rng.permutation(len(rows))
        if name in NON_NULL_COLUMNS:
            for index, column in enumerate(rows.column_names):
                is_null = rng.random(len(rows)) < (
                    0 if column in NON_NULL_COLUMNS[name] else 0.01
                )
                masked_indices = pa.array(np.arange(len(rows)), mask=is_null)
                rows = rows.set_column(index, column, rows[column].take(masked_indices))
            row_order = np.concatenate([row_order, row_order[: len(row_order) // 20]])
        pq.write_table(rows.take(row_order), output_dir / f"{name}.parquet")
    return str(output_dir)
