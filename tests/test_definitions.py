"""Verify that each query with a SQL definition returns the same rows as that definition."""

import pytest

from draftlens.operators.ranking import MAX_GROUP_ROWS_KEY
from draftlens.queries import catalog
from draftlens.queries.definitions import has_sql_definition
from tests.support import assert_same_rows, run_sql_definition, run_queries_concurrently

QUERIES = catalog()


@pytest.fixture(scope="module")
def results(spark, data_dir, request):
    def run_query(name):
        return QUERIES[name](spark, data_dir).toArrow()

    return run_queries_concurrently(
        request, test_query_matches_its_definition, run_query
    )


@pytest.mark.parametrize("name", [name for name in QUERIES if has_sql_definition(name)])
def test_query_matches_its_definition(results, data_dir, name):
    expected = run_sql_definition(name, data_dir)
    assert len(expected) > 0
    assert_same_rows(results[name].result(), expected)


@pytest.mark.parametrize(
    "name",
    [
        "draft_trend",
        "daily_draft_ranks",
        "rank_order_accuracy",
        "snapshot_quality_audit",
    ],
)
def test_split_groups_and_shuffle_joins_preserve_results(
    spark, data_dir, setting, name
):
    setting(MAX_GROUP_ROWS_KEY, 10)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    assert_same_rows(QUERIES[name](spark, data_dir), run_sql_definition(name, data_dir))
