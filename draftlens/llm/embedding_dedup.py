"""Cosine near-duplicate detection: int8 candidate filtering per tile, verified in float64."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftlens.llm.frames import NULL_ID_SENTINEL, sortable_id
from draftlens.llm.linking import (
    LINK_SCHEMA,
    UnionFind,
    find_component_roots,
    assign_tiles,
)
from draftlens.operators.effort import repartition_by_keys
from draftlens.workspace import stored, temporary_stages

# Maximum number of array elements per chunk when processing a tile.
_STEP_CELLS = 1 << 20
# Well above the error that float64 rounding can add to a similarity estimate.
_ROUNDING_TOLERANCE = 1e-9


def link_vectors(
    vectors: DataFrame,
    threshold: float = 0.98,
    label: str = "label",
    block_rows: int = 4096,
) -> DataFrame:
    """Link rows with the same ``label`` and ``embedding`` cosine similarity >= ``threshold``.

    Returns one row per input row: ``vec_id``, ``n_links`` (links to other rows), ``component_id``
    (the smallest id in its connected component) and ``kept`` (whether the two ids are equal). There
    are no false negatives. Cost is quadratic in the distinct vectors per label. Each task compares
    two blocks of ``block_rows`` and emits a row per vector, never a row per pair.

    A row has no links if its label is null, or its vector is null, empty, zero or has a null or
    non-finite element. Vectors of different dimensions never link. Duplicate rows link to each
    other. A null id links as usual but is never the id of a component that has a non-null id. Other
    columns are not read, and empty input returns no rows.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must be a cosine, from -1 to 1")
    max_value = F.array_max("embedding")
    min_value = F.array_min("embedding")
    is_valid = (
        F.col(label).isNotNull()
        & (F.size(F.array_compact("embedding")) == F.size("embedding"))
        & (max_value < float("inf"))
        & (min_value > float("-inf"))
        & ((max_value != 0) | (min_value != 0))
    )
    # Identify each (label, vector) pair by two independent hashes.
    hashed_df = vectors.select(
        "vec_id",
        "embedding",
        F.col(label).alias("label"),
        F.when(is_valid, F.xxhash64(label, "embedding")).alias("key"),
        F.when(is_valid, F.xxhash64(F.lit(1), "embedding", label)).alias("check"),
    )
    with temporary_stages(vectors.sparkSession) as persist:
        distinct_df = stored(
            hashed_df.filter("key IS NOT NULL")
            .groupBy("key", "check", "label", F.size("embedding").alias("width"))
            .agg(
                F.min(sortable_id("vec_id")).alias("id"),
                F.count("*").alias("copies"),
                F.first("embedding").alias("embedding"),
            )
        )
        tile_keys = ["label", "width", "low", "high"]
        links_df = stored(
            repartition_by_keys(
                assign_tiles(distinct_df, tile_keys[:2], block_rows), tile_keys
            )
            .groupBy(*tile_keys)
            .applyInArrow(
                lambda tile: _link_tile(tile, threshold), f"{LINK_SCHEMA}, near long"
            )
        )
        neighbour_counts_df = links_df.groupBy("id", "key").agg(
            F.sum("near").alias("near")
        )
        components_df = persist(
            distinct_df.join(neighbour_counts_df, ["id", "key"], "left")
            .join(find_component_roots(links_df), ["id", "key"], "left")
            .selectExpr(
                "key",
                "check",
                "copies - 1 + coalesce(near, 0) AS n_links",
                f"nullif(coalesce(root_id, id), {NULL_ID_SENTINEL}) AS component_id",
            )
            .filter("n_links > 0")
        )
    return hashed_df.join(components_df, ["key", "check"], "left").selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
        "vec_id <=> coalesce(component_id, vec_id) AS kept",
    )


class QuantisedVectors(NamedTuple):
    """Unit vectors approximated as ``scale * codes``, with the L2 ``error`` of each."""

    codes: np.ndarray
    scale: np.ndarray
    error: np.ndarray


def quantise(vectors: np.ndarray) -> QuantisedVectors:
    """Quantise unit vectors to int8 with a per-vector scale."""
    scale = np.abs(vectors).max(axis=1) / 127
    codes = np.rint(vectors / scale[:, None]).astype(np.int8)
    return QuantisedVectors(
        codes, scale, np.linalg.norm(vectors - codes * scale[:, None], axis=1)
    )


def iter_candidate_pairs(
    vectors: QuantisedVectors, split: int, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs whose cosine similarity may reach ``threshold``.

    Compares the rows before ``split`` with the remaining rows, or all pairs if ``split`` is 0.
    With ``u = u_hat + e`` and ``v = v_hat + f``, Cauchy-Schwarz gives the upper bound
    ``dot(u, v) <= dot(u_hat, v_hat) + |e| + |f| + |e||f|``.
    """
    count, dim = vectors.codes.shape
    # Float multiplication is faster than integer here, and exact while sums fit the mantissa.
    codes = vectors.codes.astype(np.float32 if dim * 127**2 < 2**24 else np.float64)
    step = max(1, _STEP_CELLS // count)
    for start in range(0, split or count, step):
        rows = slice(start, min(start + step, split or count))
        cols = slice(split or start, count)
        estimate = (
            (codes[rows] @ codes[cols].T)
            * vectors.scale[rows, None]
            * vectors.scale[cols]
        )
        error_bound = np.outer(1 + vectors.error[rows], 1 + vectors.error[cols]) - 1
        a, b = np.nonzero(estimate + error_bound >= threshold - _ROUNDING_TOLERANCE)
        a, b = a + rows.start, b + cols.start
        yield a[a < b], b[a < b]


def _link_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return each linked vector's neighbour row count and smallest component member in a tile."""
    tile = tile.sort_by("second")
    copies = tile["copies"].to_numpy()
    split = int((~tile["second"].to_numpy()).sum())
    values = tile["embedding"].combine_chunks().flatten().to_numpy().astype(np.float64)
    values = values.reshape(len(tile), -1)
    # Scaling by a power of two preserves cosine similarity and prevents overflow when squaring.
    values = np.ldexp(values, -np.frexp(np.abs(values).max(axis=1))[1][:, None])
    norms = np.linalg.norm(values, axis=1)
    union_find = UnionFind(len(tile))
    neighbour_counts = np.zeros(len(tile), np.int64)
    is_diagonal = tile["low"][0] == tile["high"][0]
    if is_diagonal or 0 < split < len(tile):
        quantised = quantise(values / norms[:, None])
        step = max(1, _STEP_CELLS // values.shape[1])
        for left, right in iter_candidate_pairs(
            quantised, 0 if is_diagonal else split, threshold
        ):
            for start in range(0, len(left), step):
                a = left[start : start + step]
                b = right[start : start + step]
                cosine = np.einsum("ij,ij->i", values[a], values[b]) / (
                    norms[a] * norms[b]
                )
                a = a[cosine >= threshold]
                b = b[cosine >= threshold]
                np.add.at(neighbour_counts, a, copies[b])
                np.add.at(neighbour_counts, b, copies[a])
                union_find.link(a, b)
    star_edges = union_find.stars(tile["id"].to_numpy(), tile["key"].to_numpy())
    return pa.table({**star_edges, "near": neighbour_counts}).filter(
        neighbour_counts > 0
    )
