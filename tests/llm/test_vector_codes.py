"""Compare ball k-means with brute-force k-means, which checks every subvector-centroid pair."""

import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from draftlens.llm import queries
from draftlens.llm.tables import read_corpus
from draftlens.llm.vector_codes import (
    Codebooks,
    compress_vectors,
    find_nearest_entries,
    reassign,
)
from tests.llm.corpus import with_conflicting_columns
from tests.support import table, collect_sorted_tuples

VECTORS_SCHEMA = "vec_id long, embedding array<float>, label int"


def make_vectors_df(spark, values, extra_rows=()):
    rows = [
        {
            "vec_id": 1000 - n,
            "embedding": list(map(float, row)),
            "label": [0, 1, None][n % 3],
        }
        for n, row in enumerate(values)
    ]
    return table(spark, VECTORS_SCHEMA, [*rows, *extra_rows])


def to_long_or_none(number):
    return number if number < 2**63 else None


def reference_kmeans(rows, parts=16, entries=64, rounds=2):
    """Compute the expected query rows using only Python lists and integer arithmetic."""
    quantized = sorted(
        (
            row.vec_id is None,
            row.vec_id or 0,
            [math.floor(256 * x) for x in row.embedding],
            n,
        )
        for n, row in enumerate(rows)
    )
    width = len(quantized[0][2]) // parts
    codes = [""] * len(quantized)
    errors = [0] * len(quantized)
    components = []
    for part in range(parts):
        points = [
            values[part * width : (part + 1) * width] for _, _, values, _ in quantized
        ]
        codebook = points[:entries]
        for step in range(rounds + 1):
            assignments = [
                min(
                    (sum((a - b) ** 2 for a, b in zip(point, e)), n)
                    for n, e in enumerate(codebook)
                )
                for point in points
            ]
            for n in range(len(codebook) if step < rounds else 0):
                if cluster := [
                    point
                    for point, (_, index) in zip(points, assignments)
                    if index == n
                ]:
                    codebook[n] = [
                        sum(column) // len(cluster) for column in zip(*cluster)
                    ]
        components += [value for entry in codebook for value in entry]
        for n, (error, index) in enumerate(assignments):
            codes[n], errors[n] = f"{codes[n]}{index:02x}", errors[n] + error
    rows, error_by_label = [rows[n] for *_, n in quantized], Counter()
    for row, error in zip(rows, errors):
        error_by_label[row.label] += error
    digest = hashlib.sha256(",".join(map(str, components)).encode()).hexdigest()
    return Counter(
        (
            row.vec_id,
            code,
            to_long_or_none(error),
            to_long_or_none(error_by_label[row.label]),
            digest,
        )
        for row, code, error in zip(rows, codes, errors)
    )


@settings(max_examples=300, deadline=None, database=None)
@given(st.integers(0, 10**6), st.integers(1, 12), st.integers(1, 3), st.integers(1, 6))
def test_reassign_finds_nearest_entry_from_any_cluster_including_ties(
    seed, n_entries, width, span
):
    rng = np.random.default_rng(seed)
    points, entries = (rng.integers(-span, span, (n, width)) for n in (50, n_entries))
    nearest, min_distances, _ = reassign(
        points, entries, rng.integers(n_entries, size=50)
    )
    distances = ((points[:, None] - entries) ** 2).sum(axis=2)
    assert (nearest == distances.argmin(axis=1)).all() and (
        min_distances == distances.min(axis=1)
    ).all()


def test_reassign_prunes_most_distance_computations():
    rng = np.random.default_rng(0)
    entries = rng.integers(-100, 100, (64, 4))
    assignments = rng.integers(64, size=5000)
    assert (
        reassign(
            entries[assignments] + rng.integers(-1, 2, (5000, 4)), entries, assignments
        )[2]
        == 0
    )
    points = rng.integers(-100, 100, (5000, 4))
    assignments, _ = find_nearest_entries(points, entries)
    assert reassign(points, entries, assignments)[2] < 0.2 * 64 * len(points)


@pytest.mark.parametrize("count", [5, 200])
def test_edge_case_rows_match_reference_kmeans(spark, tmp_path, count):
    values = np.random.default_rng(1).integers(-3, 3, (count, 32)) / 100
    valid_rows = [
        {"vec_id": None, "embedding": [0.5] * 32},
        {"vec_id": 3, "embedding": [-1e-9] * 32, "label": 1},
        *[{"vec_id": 3, "embedding": [0.0] * 32, "label": 1}] * 40,
    ]
    invalid_vectors = [
        [value] + [0.0] * 31 for value in (None, math.nan, math.inf, -math.inf)
    ]
    invalid_vectors += [None, [], [1.0] * 31, [1.0] * 48]
    invalid_rows = [
        {"vec_id": 1, "embedding": vector, "label": 0} for vector in invalid_vectors
    ]
    vectors_df = with_conflicting_columns(
        make_vectors_df(spark, values, valid_rows + invalid_rows)
    )
    vectors_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    expected = reference_kmeans(make_vectors_df(spark, values, valid_rows).collect())
    assert (
        Counter(collect_sorted_tuples(queries.compressed_vectors(spark, str(tmp_path))))
        == expected
    )


def test_encoding_is_reproducible_and_reports_reconstruction_error(spark):
    vectors_df = make_vectors_df(spark, np.random.default_rng(2).normal(size=(300, 12)))
    codes, codebooks = compress_vectors(vectors_df, parts=4, entries=200, rounds=3)
    assert collect_sorted_tuples(
        codebooks.encode(vectors_df.repartition(5))
    ) == collect_sorted_tuples(codes)
    decoded = codes.withColumn("decoded", codebooks.decode(F.col("code")))
    for row in decoded.join(vectors_df, "vec_id").collect():
        quantized = np.floor(256 * np.array([row.embedding, row.decoded]))
        assert ((quantized[0] - quantized[1]) ** 2).sum() == row.error


def test_saved_codebooks_round_trip_and_reject_digest_mismatch(spark, tmp_path):
    vectors_df = make_vectors_df(spark, np.random.default_rng(3).normal(size=(40, 6)))
    codes, codebooks = compress_vectors(vectors_df, parts=3, entries=5, scale=100)
    codebooks.save(spark, f"{tmp_path}/books")
    assert collect_sorted_tuples(
        Codebooks.load(spark, f"{tmp_path}/books").encode(vectors_df)
    ) == collect_sorted_tuples(codes)
    saved = spark.read.parquet(f"{tmp_path}/books")
    saved.withColumn("entries", F.reverse("entries")).write.parquet(
        f"{tmp_path}/altered"
    )
    with pytest.raises(ValueError, match="digest"):
        Codebooks.load(spark, f"{tmp_path}/altered")


@pytest.mark.parametrize("sizes", [[1e6, 2e6], [8e5, 1e9, 1e17, 3e38]])
def test_large_components_match_reference_kmeans(spark, tmp_path, sizes):
    rng = np.random.default_rng(4)
    values = rng.normal(size=(150, 64))
    outlier_mask = rng.random(values.shape) < 0.01
    values[outlier_mask] = rng.choice(sizes, outlier_mask.sum()) * rng.choice(
        [-1, 1], outlier_mask.sum()
    )
    make_vectors_df(spark, values).write.parquet(f"{tmp_path}/embeddings.parquet")
    expected = reference_kmeans(make_vectors_df(spark, values).collect())
    assert any(error is None for _, _, error, *_ in expected) == (3e38 in sizes)
    assert (
        Counter(collect_sorted_tuples(queries.compressed_vectors(spark, str(tmp_path))))
        == expected
    )


def test_encode_selects_nearest_entry_when_distances_exceed_int64(spark):
    codebooks = Codebooks(np.array([[[10**30], [0]]], object), scale=1)
    codes = codebooks.encode(make_vectors_df(spark, [[2.0**30], [1e30]]))
    assert collect_sorted_tuples(codes, "code", "error") == [
        (b"\x00", None),
        (b"\x01", 2**60),
    ]


@pytest.mark.parametrize("rows", [[], [{"vec_id": 1}]])
def test_input_without_vectors_returns_no_rows(spark, rows):
    codes, codebooks = compress_vectors(table(spark, VECTORS_SCHEMA, rows))
    assert codes.collect() == [] and codebooks.entries.size == 0


def test_query_matches_reference_kmeans(spark, corpus_dir):
    expected = reference_kmeans(read_corpus(spark, corpus_dir, "embeddings").collect())
    assert (
        Counter(collect_sorted_tuples(queries.compressed_vectors(spark, corpus_dir)))
        == expected
    )
