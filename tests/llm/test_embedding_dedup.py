"""Tests for cosine-similarity deduplication against a brute-force all-pairs reference."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from draftlens.llm import queries
from draftlens.llm.embedding_dedup import link_vectors, iter_candidate_pairs, quantise
from draftlens.llm.tables import read_corpus
from tests.llm.corpus import connected_components, smallest, with_conflicting_columns
from tests.support import table, collect_sorted_tuples

SCHEMA = "vec_id long, embedding array<float>, label int"


def make_vectors_df(spark, rows, schema=SCHEMA):
    return table(
        spark,
        schema,
        [dict(zip(["vec_id", "embedding", "label"], row)) for row in rows],
    )


def brute_force_dedup(df):
    rows = df.collect()
    vectors = [np.array(row.embedding or [], float) for row in rows]
    valid_indices = [
        n
        for n, vector in enumerate(vectors)
        if rows[n].label is not None and np.isfinite(vector).all() and vector.any()
    ]
    norms = [np.linalg.norm(vector) for vector in vectors]
    edges = [
        (a, b)
        for a, b in combinations(valid_indices, 2)
        if (rows[a].label, len(vectors[a])) == (rows[b].label, len(vectors[b]))
        and vectors[a] @ vectors[b] / (norms[a] * norms[b]) >= 0.98
    ]
    degree = Counter(node for edge in edges for node in edge)
    components = connected_components(range(len(rows)), edges)
    roots = [
        smallest(rows[member].vec_id for member in components[n])
        for n in range(len(rows))
    ]
    return Counter(
        (row.vec_id, degree[n], roots[n], row.vec_id == roots[n])
        for n, row in enumerate(rows)
    )


@pytest.mark.parametrize("block_rows", [4096, 25])
def test_near_threshold_pairs_and_edge_cases_match_brute_force(spark, block_rows):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(4, 32))
    rows = [
        (n, list(centroids[n % 4] + 0.16 * rng.normal(size=32)), n % 2)
        for n in range(300)
    ]
    chain = [(400 - n, [np.cos(0.19 * n), np.sin(0.19 * n)], 5) for n in range(20)]
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [np.inf, 1.0],
        [-np.inf, 1.0],
    ]
    edge_cases = [(500 + n, vector, 5) for n, vector in enumerate(invalid * 2)]
    edge_cases += [
        (600, [1.0], None),
        (601, [1.0], None),
        (None, [1.0], 6),
        (602, [2.0], 6),
    ]
    edge_cases += [
        (None, [1.0], 7),
        (603, [1.0, 0.0, 0.0], 5),
        (604, *rows[0][1:]),
        rows[1],
        (2, [1.0], 8),
    ]
    df = make_vectors_df(spark, rows + chain + edge_cases)
    actual = Counter(
        collect_sorted_tuples(
            link_vectors(with_conflicting_columns(df), block_rows=block_rows)
        )
    )
    assert actual == brute_force_dedup(df)
    assert (400, 1, 381, False) in actual


def test_candidate_pairs_have_full_recall_and_few_false_positives():
    rng = np.random.default_rng(2)
    vectors = np.repeat(rng.standard_cauchy((40, 64)), 20, axis=0)
    vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True) + rng.normal(
        0, 0.018, vectors.shape
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    candidates = {
        pair
        for a, b in iter_candidate_pairs(quantise(vectors), 0, 0.98)
        for pair in zip(a, b)
    }
    true_pairs = set(zip(*np.nonzero(np.triu(vectors @ vectors.T >= 0.98, 1))))
    assert (
        true_pairs
        and true_pairs <= candidates
        and len(candidates) < 0.05 * len(vectors) ** 2 / 2
    )


def test_links_vectors_with_extreme_magnitudes(spark):
    rows = [(1, [1e200, 1e200], 0), (2, [1e-200, 1e-200], 0)]
    df = make_vectors_df(spark, rows, SCHEMA.replace("float", "double"))
    assert collect_sorted_tuples(link_vectors(df)) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
    ]


def test_empty_input_returns_no_rows(spark):
    assert link_vectors(make_vectors_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, corpus_dir):
    expected = brute_force_dedup(read_corpus(spark, corpus_dir, "embeddings"))
    assert (
        Counter(collect_sorted_tuples(queries.embedding_groups(spark, corpus_dir)))
        == expected
    )
