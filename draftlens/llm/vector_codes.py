"""Product quantization to one byte per subvector, with codebooks trained by ball k-means.

Follows Xia et al. (2020). The subvectors assigned to a centroid (codebook entry) form a ball, whose
neighbours are the centroids within twice its radius. A subvector closer than half the distance to
the nearest neighbour is in the stable region and keeps its assignment. Any other lies in a ring
and is compared only with neighbours whose half distance it reaches. The result is identical to an
exhaustive search.

All arithmetic uses integers, so results do not depend on row order or partitioning. Subvectors
large enough to overflow 64 bits fall back to arbitrary-precision integers.
"""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlens.llm.batches import to_binary_array, flatten_to_bytes
from draftlens.workspace import stored, temporary_stages

MAX_ENTRIES = 256
_MAX_LONG = 2**63 - 1
# Arbitrary-precision sums are shuffled as digits of this many bits, which Spark sums by position.
_DIGIT_BITS = 32


class Codebooks(NamedTuple):
    """Centroids stored as Python integers in units of 1 / ``scale``.

    ``entries`` is indexed by subvector, centroid and component.
    """

    entries: np.ndarray
    scale: int

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Codebooks:
        """Load codebooks written by :meth:`save`. Raises ``ValueError`` on a digest mismatch."""
        row = spark.read.parquet(path).first()
        entries = _to_python_ints(np.array(row["entries"], object)).reshape(
            row["shape"]
        )
        codebooks = cls(entries, row["scale"])
        if codebooks.sha256() != row["sha256"]:
            raise ValueError(f"The codebooks in {path} do not match their digest")
        return codebooks

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the codebooks as one Parquet row to a new ``path`` for use by later jobs."""
        row = (
            self.entries.shape,
            list(map(str, self.entries.flat)),
            self.scale,
            self.sha256(),
        )
        schema = "shape array<int>, entries array<string>, scale long, sha256 string"
        spark.createDataFrame([row], schema).coalesce(1).write.parquet(path)

    @property
    def dimensions(self) -> int:
        """The length of the vectors that these codebooks encode."""
        return self.entries.shape[0] * self.entries.shape[2]

    def sha256(self) -> str:
        """Return a digest of all components in decimal form, identifying the codebook version."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel())).encode()
        ).hexdigest()

    def encode(self, vectors: DataFrame) -> DataFrame:
        """Encode new vectors, returning the same columns as :func:`compress_vectors`."""
        return _assign_codes(
            _filter_valid_vectors(vectors, self.scale, self.dimensions), self
        ).drop("embedding")

    def decode(self, code: Column) -> Column:
        """Reconstruct a vector from its code, using the midpoint of each quantization step."""
        _, n_entries, width = self.entries.shape
        table = F.lit((self.entries.ravel().astype(float) + 0.5) / self.scale)

        def get_centroid(part: Column) -> Column:
            index = F.conv(F.hex(F.substring(code, part + 1, 1)), 16, 10).cast("int")
            return F.slice(table, (part * n_entries + index) * width + 1, width)

        return F.flatten(
            F.transform(F.sequence(F.lit(0), F.length(code) - 1), get_centroid)
        )


def compress_vectors(
    vectors: DataFrame,
    parts: int = 16,
    entries: int = 64,
    rounds: int = 2,
    scale: int = 256,
) -> tuple[DataFrame, Codebooks]:
    """Split ``embedding`` into ``parts`` subvectors, train a codebook for each and encode all rows.

    Each component x is quantized to floor(``scale`` * x). Centroids are initialized from the
    ``entries`` vectors with the smallest ids. Each of the ``rounds`` iterations assigns every
    subvector to its nearest centroid, then sets each centroid to the floor of its cluster mean.
    Centroids of empty clusters are unchanged, and ties go to the lower index. Only per-centroid
    sums are shuffled, so duplicates and frequent labels cause no skew.

    Returns the encoded rows and the codebooks. Each row has ``vec_id``, ``label``, a ``code`` of
    one byte per subvector, and ``error``, the squared reconstruction error in quantized units.
    Codes and codebooks are exact for components of any magnitude. ``error`` is null if it would
    overflow a long.

    Drops vectors that are null or empty, have a null or non-finite scaled component, or differ from
    the most common length divisible by ``parts``. Duplicate rows count individually, equal ids are
    ordered by vector, and null ids sort last. Fewer rows than ``entries`` produce smaller
    codebooks, and empty input returns no rows. Other columns are ignored.
    """
    if not 1 <= entries <= MAX_ENTRIES:
        raise ValueError(f"A codebook has 1 to {MAX_ENTRIES} entries")
    dimensions = _most_common_length(_filter_valid_vectors(vectors, scale), parts)
    with temporary_stages(vectors.sparkSession) as keep:
        df = _filter_valid_vectors(vectors, scale, dimensions)
        seed_rows = (
            df.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries).collect()
        )
        centroids = _to_python_ints(
            np.floor(scale * np.array([row["embedding"] for row in seed_rows], float))
        )
        centroids = centroids.reshape(len(seed_rows), parts, dimensions // parts)
        codebooks = Codebooks(centroids.swapaxes(0, 1), scale)
        for _ in range(rounds):
            df = stored(_assign_codes(df, codebooks), replacing=[df])
            codebooks = _update_centroids(df, codebooks)
        return keep(_assign_codes(df, codebooks).drop("embedding")), codebooks


def find_nearest_entries(
    points: np.ndarray, entries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest centroid index and squared distance by exhaustive search."""
    distances = np.stack([_squared_norms(points - entry) for entry in entries])
    return distances.argmin(axis=0), distances.min(axis=0)


def reassign(
    points: np.ndarray, entries: np.ndarray, balls: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Like :func:`find_nearest_entries`, but pruned using the current assignments in ``balls``.

    Also returns the number of comparisons with neighbouring centroids.
    """
    assigned_dist = _squared_norms(points - entries[balls])
    radii = np.zeros(len(entries), np.int64)
    np.maximum.at(radii, balls, assigned_dist)

    # Round squared half distances down so that a point exactly halfway is checked for a tie.
    half_dist = _squared_norms(entries[:, None] - entries) // 4
    np.fill_diagonal(half_dist, np.iinfo(np.int64).max)
    neighbours = np.argsort(half_dist, axis=1, kind="stable")
    ring_starts = np.take_along_axis(half_dist, neighbours, axis=1)
    n_neighbours = (ring_starts <= radii[:, None]).sum(axis=1)

    nearest = balls.copy()
    min_dist = assigned_dist.copy()
    n_comparisons = 0
    active = np.flatnonzero(n_neighbours[balls])
    for ring in range(n_neighbours.max()):
        active = active[ring_starts[balls[active], ring] <= assigned_dist[active]]
        candidates = neighbours[balls[active], ring]
        dist = _squared_norms(points[active] - entries[candidates])
        best_dist = min_dist[active]
        is_better = (dist < best_dist) | (
            (dist == best_dist) & (candidates < nearest[active])
        )
        nearest[active[is_better]], min_dist[active[is_better]] = (
            candidates[is_better],
            dist[is_better],
        )
        n_comparisons += len(active)
    return nearest, min_dist, n_comparisons


def _filter_valid_vectors(
    vectors: DataFrame, scale: int, dimensions: int | None = None
) -> DataFrame:
    df = vectors.select("vec_id", "label", "embedding")
    if dimensions is not None:
        df = df.filter(F.size("embedding") == dimensions)
    # Spark orders NaN above infinity.
    return df.filter(
        F.forall("embedding", lambda x: F.abs(x.cast("double") * scale) < math.inf)
    )


def _most_common_length(df: DataFrame, parts: int) -> int:
    length_counts = df.groupBy(F.size("embedding").alias("length")).count()
    divisible = length_counts.filter(f"length > 0 AND length % {parts} = 0")
    most_common = divisible.orderBy(F.desc("count"), "length").first()
    return most_common["length"] if most_common else parts


def _assign_codes(df: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Compute each row's ``code`` and ``error``. Radii are per batch, which tightens the bounds."""
    centroids = codebooks.entries
    has_codes = "code" in df.columns
    base_schema = df.select("vec_id", "label", "embedding").schema
    base_columns = base_schema.names
    search = partial(_search, dimensions=codebooks.dimensions)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            balls = _extract_codes(batch) if has_codes else repeat(None)
            nearest, min_dist = zip(
                *map(search, _points(batch, codebooks), centroids, balls)
            )
            codes = np.stack(nearest, axis=1).astype(np.uint8)
            code = to_binary_array(
                codes.ravel(), np.arange(len(batch) + 1) * len(centroids)
            )
            total = sum(min_dist)
            error = pa.array(
                np.minimum(total, _MAX_LONG).astype(np.int64), mask=total > _MAX_LONG
            )
            yield (
                batch.select(base_columns)
                .append_column("code", code.cast(pa.binary()))
                .append_column("error", error)
            )

    return df.mapInArrow(
        encode_batches, f"{base_schema.toDDL()}, code binary, error long"
    )


def _search(
    points: np.ndarray, entries: np.ndarray, balls: np.ndarray | None, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest centroid index and squared distance without overflow.

    Clipping points and centroids to a box never increases distances, so a match is exact unless
    the point or its centroid was clipped. Only those points are recomputed in arbitrary precision.
    """
    (clipped_points, is_point_clipped), (clipped_entries, is_entry_clipped) = (
        _clip_points(x, dimensions) for x in (points, entries)
    )
    result = (
        find_nearest_entries(clipped_points, clipped_entries)
        if balls is None
        else reassign(clipped_points, clipped_entries, balls)
    )
    nearest, min_dist, *_ = result
    if (inexact := is_point_clipped | is_entry_clipped[nearest]).any():
        min_dist = min_dist.astype(object)
        nearest[inexact], min_dist[inexact] = find_nearest_entries(
            _to_python_ints(points[inexact]), entries
        )
    return nearest, min_dist


def _clip_points(points: np.ndarray, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Clip points so squared distances fit in a long. Also return a mask of the changed points."""
    limit = math.isqrt(_MAX_LONG // dimensions) // 2
    clipped = points.clip(-limit, limit)
    return clipped.astype(np.int64), (clipped != points).any(axis=1)


def _update_centroids(df: DataFrame, codebooks: Codebooks) -> Codebooks:
    """Recompute the centroids. Map-side aggregation shuffles only one set of sums per task."""
    centroids = codebooks.entries

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(centroids.shape, object)
        counts = np.zeros(centroids.shape, np.int64)
        for batch in batches:
            for part, (points, balls) in enumerate(
                zip(_points(batch, codebooks), _extract_codes(batch))
            ):
                clipped, is_clipped = _clip_points(points, codebooks.dimensions)
                clipped_sums = np.zeros(centroids.shape[1:], np.int64)
                np.add.at(clipped_sums, balls, clipped)
                sums[part] += clipped_sums
                np.add.at(
                    sums[part],
                    balls[is_clipped],
                    _to_python_ints(points[is_clipped]) - clipped[is_clipped],
                )
                counts[part] += np.bincount(balls, minlength=centroids.shape[1])[
                    :, None
                ]
        used_cells = np.flatnonzero(counts)
        digits = pa.array(map(_to_digits, sums.take(used_cells)), pa.list_(pa.int64()))
        yield pa.record_batch(
            {"cell": used_cells, "n": counts.take(used_cells), "digits": digits}
        )

    schema = "cell long, n long, digits array<long>"
    partial_sums = df.select("embedding", "code").mapInArrow(
        compute_partial_sums, schema
    )
    digits_df = partial_sums.selectExpr(
        "cell", "n", "posexplode(digits) AS (place, digit)"
    )
    totals, counts = Counter(), {}
    for cell, place, digit, n in (
        digits_df.groupBy("cell", "place").sum("digit", "n").collect()
    ):
        totals[cell] += digit << _DIGIT_BITS * place
        if place == 0:
            counts[cell] = n
    new_centroids = centroids.copy()
    for cell, n in counts.items():
        new_centroids.flat[cell] = totals[cell] // n
    return codebooks._replace(entries=new_centroids)


def _to_digits(number: int) -> list[int]:
    """Split an integer into digits, least significant first. The last digit carries the sign."""
    quotient, remainder = divmod(number, 1 << _DIGIT_BITS)
    return [number] if quotient in (0, -1) else [remainder, *_to_digits(quotient)]


def _points(batch: pa.RecordBatch, codebooks: Codebooks) -> np.ndarray:
    """Return quantized values as exact doubles, indexed by subvector, row and component."""
    values = batch["embedding"].flatten().cast(pa.float64()).to_numpy()
    subvectors = values.reshape(len(batch), len(codebooks.entries), -1).swapaxes(0, 1)
    return np.floor(np.multiply(subvectors, codebooks.scale, order="C"))


def _extract_codes(batch: pa.RecordBatch) -> np.ndarray:
    """Return the batch's centroid assignments, indexed by subvector and row."""
    return flatten_to_bytes(batch["code"])[0].reshape(len(batch), -1).T.astype(np.intp)


def _to_python_ints(values: np.ndarray) -> np.ndarray:
    """Convert integral values to Python integers, which cannot overflow."""
    return np.frompyfunc(int, 1, 1)(values)


def _squared_norms(differences: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", differences, differences)
