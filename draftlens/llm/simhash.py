"""Near-duplicate detection using SimHash and the pigeonring filter (Qin and Xiao, 2018).

Treat the eight bytes of a fingerprint as a ring. If two fingerprints are within Hamming distance
``d``, there is a start byte from which every chain of ``n`` consecutive bytes differs in at most
``n * d / 8`` bits. Such a chain starts with a matching byte and must contain further matches within
bounded offsets, so those bytes serve as blocking keys for candidate generation. Candidates are then
pruned by the chain's prefix thresholds before the full Hamming distance is computed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftlens.llm.batches import (
    concat_ranges,
    run_starts,
    slice_batches_by_bytes,
    iter_complete_groups,
)
from draftlens.llm.frames import (
    NULL_ID_SENTINEL,
    document_key,
    semi_join_distinct,
    alias_columns,
)
from draftlens.llm.linking import (
    LINK_SCHEMA,
    UnionFind,
    find_component_roots,
    assign_tiles,
)
from draftlens.llm.words import LOWER_CASE, Words
from draftlens.workspace import stored, temporary_stages

SEGMENTS = 8
SEED = 42
MAX_CHAIN_LENGTH = 6
# Blocking keys are sized so that random collisions put at most this many rows in a bucket.
_RANDOM_COLLISION_ROWS = 64
_PAIRS_PER_BATCH = 1 << 20
_BYTE_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_BIT_COUNTS = _BYTE_BITS.sum(axis=1, dtype=np.uint8)


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    block_rows: int = 2048,
) -> DataFrame:
    """Find connected components of documents, linking fingerprints within ``max_distance`` bits.

    Returns one row per input row: ``doc_id``, ``fingerprint`` as a signed long, and
    ``component_id``, the smallest id in the component. The search is exact. Fingerprints are
    deduplicated first, and buckets larger than ``block_rows`` are split across tasks.

    Texts that are null or have no words get fingerprint zero, which is matched like any other.
    ``component_id`` is null only if every id in the component is null. Each text is held in a
    single task, regardless of length. Other columns are not read. Empty input returns no rows.
    """
    fingerprints = stored(compute_fingerprints(docs, shingle_words))
    groups = _group_fingerprints(fingerprints, max_distance, block_rows)
    return fingerprints.join(
        groups.select("key", "component_id"), "key", "left"
    ).selectExpr(
        f"nullif(id, {NULL_ID_SENTINEL}) AS doc_id",
        "key AS fingerprint",
        f"nullif(component_id, {NULL_ID_SENTINEL}) AS component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    block_rows: int = 2048,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per :func:`group_near_duplicates` group.

    The row with the smallest id is kept. Ties on id are broken using the text.
    """
    groups = _group_fingerprints(
        compute_fingerprints(docs, shingle_words), max_distance, block_rows
    )
    return semi_join_distinct(docs, document_key(), groups.filter("leads"))


def compute_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return each document's ``id``, ``version`` and SimHash ``key``.

    A-Z are lower-cased, and a shingle is ``shingle_words`` words joined by spaces, or all the words
    of a shorter text. A bit is set if it is set in the XXH64 of more than half of the shingles.
    """

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_bytes(batches):
            keys = _simhash(Words(batch["text"], LOWER_CASE), shingle_words)
            yield pa.record_batch(
                {"id": batch["id"], "version": batch["version"], "key": keys}
            )

    keyed = docs.select(*alias_columns(document_key()), "text")
    return keyed.mapInArrow(fingerprint_batches, "id long, version long, key long")


def _simhash(words: Words, shingle_words: int) -> np.ndarray:
    shingle_counts = np.maximum(
        words.counts - shingle_words + 1, np.minimum(words.counts, 1)
    )
    shingle_starts = concat_ranges(words.first[:-1], shingle_counts)
    shingle_ends = np.minimum(
        shingle_starts + shingle_words, np.repeat(words.first[1:], shingle_counts)
    )
    data = words.data.tobytes()
    digest = xxhash.xxh64_intdigest
    spans = zip(
        memoryview(words.starts[shingle_starts]),
        memoryview(words.starts[shingle_ends] - 1),
    )
    hashes = np.fromiter(
        (digest(data[a:b], SEED) for a, b in spans), "<u8", len(shingle_starts)
    )
    bin_offsets = 256 * np.repeat(np.arange(len(shingle_counts)), shingle_counts)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(shingle_counts))
        .reshape(-1, 256)
        .astype(float)
        @ _BYTE_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


def _group_fingerprints(
    fingerprints: DataFrame, max_distance: int, block_rows: int
) -> DataFrame:
    """Return each fingerprint's first document, ``component_id`` and root flag (``leads``)."""
    with temporary_stages(fingerprints.sparkSession) as keep:
        first_doc = F.min(F.struct("id", "version")).alias("first")
        nodes = stored(
            fingerprints.groupBy("key").agg(first_doc).select("key", "first.*")
        )
        num_buckets = nodes.count() // _RANDOM_COLLISION_ROWS
        key_bytes = max(
            1, min((num_buckets.bit_length() + 7) // 8, SEGMENTS - max_distance)
        )
        links = find_hamming_links(
            nodes.select("id", "key"), max_distance, key_bytes, block_rows
        )
        return keep(
            nodes.join(find_component_roots(links), ["id", "key"], "left").selectExpr(
                *nodes.columns,
                "coalesce(root_id, id) AS component_id",
                "root_id IS NULL AS leads",
            )
        )


def chain_keys(max_distance: int, key_bytes: int) -> list[tuple[int, int]]:
    """Return every ``(start, mask)`` for the first ``key_bytes`` matching bytes of a viable chain.

    If the chain's n-th matching byte (zero-based) is at offset ``o``, then ``o - n`` earlier bytes
    differ, which must be within the distance threshold for a prefix of ``o`` bytes.
    """
    if not 0 <= max_distance <= SEGMENTS - key_bytes:
        raise ValueError(f"max_distance must be from 0 to {SEGMENTS - key_bytes}")
    patterns = [
        (0, *offsets)
        for offsets in combinations(range(1, SEGMENTS), key_bytes - 1)
        if all(o - n <= o * max_distance // SEGMENTS for n, o in enumerate(offsets, 1))
    ]

    def build_mask(start: int, pattern: tuple[int, ...]) -> int:
        mask_bytes = bytes(
            255 * ((byte - start) % SEGMENTS in pattern) for byte in range(SEGMENTS)
        )
        return int.from_bytes(mask_bytes, "little", signed=True)

    return [
        (start, build_mask(start, pattern))
        for start in range(SEGMENTS)
        for pattern in patterns
    ]


def find_hamming_links(
    nodes: DataFrame, max_distance: int, key_bytes: int, block_rows: int
) -> DataFrame:
    """Return links with the same connectivity as all ``key`` pairs within ``max_distance`` bits.

    A larger ``key_bytes`` replicates each node more and gives fewer candidates, with the same result.
    """
    starts, masks = zip(*chain_keys(max_distance, key_bytes))
    buckets = F.array(
        *(F.col("key").bitwiseAND(F.lit(mask).cast("long")) for mask in masks)
    )
    keyed = nodes.select("id", "key", F.posexplode(buckets).alias("chain", "bucket"))
    tile_cols = ["chain", "bucket", "low", "high"]

    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in iter_complete_groups(batches, tile_cols):
            keys = table["key"].to_numpy()
            union_find = UnionFind(len(table))
            rotated = _rotate_keys(keys, np.take(starts, table["chain"].to_numpy()))
            for left, right in _tile_pairs(table, tile_cols):
                matches = within_distance(rotated[left] ^ rotated[right], max_distance)
                union_find.link(left[matches], right[matches])
            root_links = union_find.stars(table["id"].to_numpy(), keys)
            yield pa.record_batch(root_links).filter(root_links["root_key"] != keys)

    partitioned = assign_tiles(keyed, tile_cols[:2], block_rows).repartition(*tile_cols)
    return partitioned.sortWithinPartitions(*tile_cols, "second").mapInArrow(
        search_tiles, LINK_SCHEMA
    )


def within_distance(xor_values: np.ndarray, max_distance: int) -> np.ndarray:
    """Return indices within ``max_distance`` and the prefix thresholds from the lowest byte."""
    segments = xor_values.view(np.uint8).reshape(-1, SEGMENTS)
    candidates = np.arange(len(segments))
    distances = np.zeros(len(segments), np.uint8)
    for length in range(1, MAX_CHAIN_LENGTH + 1):
        distances += _BIT_COUNTS[segments[candidates, length - 1]]
        is_viable = distances <= length * max_distance // SEGMENTS
        candidates = candidates[is_viable]
        distances = distances[is_viable]
    return candidates[_BIT_COUNTS[segments[candidates]].sum(axis=1) <= max_distance]


def _rotate_keys(keys: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Rotate each key right so that its chain starts at the least significant byte."""
    bits = keys.view(np.uint64)
    shift = (8 * starts).astype(np.uint64)
    return (bits >> shift) | (bits << ((64 - shift) % 64))


def _tile_pairs(
    table: pa.Table, tile_cols: list[str]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield candidate pairs of row indices from sorted tiles, in batches of bounded size."""
    columns = {name: table[name].to_numpy() for name in tile_cols}
    in_second_block = table["second"].to_numpy()
    row_idx = np.arange(len(table))
    tile_starts = run_starts(*columns.values())
    sizes = np.diff(tile_starts, append=len(table))
    tile_ends = np.repeat(tile_starts + sizes, sizes)
    second_block_starts = tile_ends - np.repeat(
        np.add.reduceat(in_second_block, tile_starts, dtype=np.int64), sizes
    )
    candidate_starts = np.where(
        columns["low"] == columns["high"], row_idx + 1, second_block_starts
    )
    pair_counts = np.where(in_second_block, 0, tile_ends - candidate_starts)
    for batch in np.split(
        row_idx, run_starts(np.cumsum(pair_counts) // _PAIRS_PER_BATCH)[1:]
    ):
        yield np.repeat(batch, pair_counts[batch]), concat_ranges(
            candidate_starts[batch], pair_counts[batch]
        )
