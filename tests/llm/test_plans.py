"""Tests for each operator's physical plans, including materialized intermediate steps."""

import re

import pytest

from draftlens import workspace
from draftlens.llm import queries

NATIVE_QUERIES = [
    queries.texts_without_boilerplate,
    queries.host_rule_verdicts,
    queries.document_shards,
    queries.archived_pages,
]
PYTHON_UDF_QUERIES = [
    queries.embedding_groups,
    queries.simhash_groups,
    queries.texts_without_repeats,
    queries.packed_pieces,
    queries.token_round_trips,
    queries.perplexity_verdicts,
    queries.filter_interactions,
    queries.compressed_vectors,
]


@pytest.mark.parametrize("query", NATIVE_QUERIES + PYTHON_UDF_QUERIES)
def test_plans_use_equi_joins_and_only_expected_python_udfs(
    spark, data_root, monkeypatch, capsys, query
):
    def explain_and_store(df, created, store=workspace._store, **options):
        df.explain()
        return store(df, created, **options)

    monkeypatch.setattr(workspace, "_store", explain_and_store)
    query(spark, str(data_root / "sf0.001")).explain()
    plans = capsys.readouterr().out
    assert not re.search("Cartesian|NestedLoop|BatchEvalPython", plans)
    assert bool(re.search("InArrow|ArrowEvalPython|InPandas", plans)) == (
        query in PYTHON_UDF_QUERIES
    )
