"""Byte-level BPE as a tree reduction over a monoid of encoded byte ranges.

A text is recursively split into leaves, which are encoded independently. Adjacent ranges are joined
by re-encoding a window around their boundary. A token sequence is the encoding of its bytes if and
only if every adjacent token pair is the encoding of its own bytes. So once each side of the window
either keeps its outermost token or reaches the end of its pre-tokenized piece, nothing outside the
window can change. The join therefore yields the encoding of the concatenated bytes, which makes it
associative.

This allows the subtrees of a long text to be encoded in separate tasks and joined afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftlens.llm.batches import (
    to_binary_array,
    flatten_to_bytes,
    slice_batches_by_bytes,
)
from draftlens.llm.merges import Vocabulary
from draftlens.llm.pieces import find_piece_boundaries

# Longer texts are split into subtrees of at most this size and distributed across tasks.
SEGMENT_BYTES = 1 << 16

_SEGMENT_SCHEMA = "doc_id long, version long, copies long, start long"


class _SplitNode(NamedTuple):
    """Two subtrees, with the byte counts on each side of the piece at their split point."""

    left: _SplitNode | None
    right: _SplitNode | None
    before: int
    after: int


class TreeCodec:
    """Encodes each piece of a text independently, using the merge ranks in a ``.tiktoken`` file.

    Special tokens are not supported. The file is read when the codec is constructed, so executors
    do not need access to it.
    """

    def __init__(self, path: str, leaf_bytes: int = 1024):
        self.vocabulary = Vocabulary(path)
        self._leaf_bytes = leaf_bytes

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text, encoding all leaves in a single batch."""
        data, offsets = flatten_to_bytes(texts)
        return self.encode_ranges(data, offsets, find_piece_boundaries(data, offsets))

    def encode_ranges(
        self, data: np.ndarray, offsets: np.ndarray, boundaries: np.ndarray
    ) -> list[np.ndarray]:
        """Encode each byte range between consecutive ``offsets``, given the piece ``boundaries``."""
        content, leaf_offsets = data.tobytes(), [0]
        spans = pairwise(offsets.tolist())
        trees = [
            self._halve(content, boundaries, span, self._leaf_bytes, leaf_offsets)
            for span in spans
        ]
        leaves = self._encode_leaves(data, boundaries, leaf_offsets)
        return [self._reduce(tree, leaves) for tree in trees]

    def segments(
        self, text: pa.Array, max_bytes: int
    ) -> Iterator[tuple[int, bytes, np.ndarray]]:
        """Yield each segment's start offset, bytes and relative boundaries of overlapping pieces."""
        data, offsets = flatten_to_bytes(text)
        content = data.tobytes()
        boundaries = find_piece_boundaries(data, offsets)
        segment_offsets = [0]
        self._halve(content, boundaries, (0, len(content)), max_bytes, segment_offsets)
        for start, stop in pairwise(segment_offsets):
            first, last = boundaries.searchsorted([start + 1, stop])
            yield start, content[start:stop], boundaries[first - 1 : last + 1] - start

    def decode(self, ids: np.ndarray) -> bytes:
        """Decode token ids to bytes, raising an error if an id is not in the vocabulary."""
        if len(ids) > self._leaf_bytes:
            return self.decode(ids[: len(ids) // 2]) + self.decode(ids[len(ids) // 2 :])
        return _concat_token_bytes(self.vocabulary.token_array, ids)

    def join(
        self, left: np.ndarray, right: np.ndarray, bytes_before: int, bytes_after: int
    ) -> np.ndarray:
        """Join two encodings whose last ``bytes_before`` and first ``bytes_after`` share a piece."""
        if not bytes_before or not bytes_after:
            return np.concatenate([left, right])
        lookbehind = lookahead = 2
        while True:
            tail, tail_bytes = self._within(left[: -lookbehind - 1 : -1], bytes_before)
            head, head_bytes = self._within(right[:lookahead], bytes_after)
            window = self.vocabulary.merge(b"".join([*reversed(tail), *head]))
            left_stable = tail_bytes == bytes_before or window[0] == left[-len(tail)]
            right_stable = (
                head_bytes == bytes_after or window[-1] == right[len(head) - 1]
            )
            if left_stable and right_stable:
                parts = [
                    left[: -len(tail)],
                    np.array(window, np.int32),
                    right[len(head) :],
                ]
                return np.concatenate(parts)
            lookbehind *= 1 if left_stable else 4
            lookahead *= 1 if right_stable else 4

    def _within(self, ids: np.ndarray, max_bytes: int) -> tuple[list[bytes], int]:
        tokens, n_bytes = [], 0
        for rank in ids.tolist():
            if n_bytes == max_bytes:
                break
            tokens.append(self.vocabulary.tokens[rank])
            n_bytes += len(tokens[-1])
        return tokens, n_bytes

    def _halve(
        self,
        data: bytes,
        boundaries: np.ndarray,
        span: tuple[int, int],
        max_bytes: int,
        leaf_offsets: list[int],
    ) -> _SplitNode | None:
        """Recursively split a byte range into a tree.

        Each leaf is represented by ``None``, and its end offset is appended to ``leaf_offsets``.
        """
        start, stop = span
        if stop - start > max_bytes:
            middle = (start + stop) // 2
            piece_idx = boundaries.searchsorted(middle, side="right")
            piece_start, piece_end = boundaries[piece_idx - 1 : piece_idx + 1].tolist()
            piece_start = max(piece_start, start)
            piece_end = min(piece_end, stop)
            # Never split a piece that is in the vocabulary: it is one token regardless of merges.
            if data[piece_start:piece_end] in self.vocabulary.ranks:
                middle = piece_start = piece_start if piece_start > start else piece_end
            if middle < stop:
                left = self._halve(
                    data, boundaries, (start, middle), max_bytes, leaf_offsets
                )
                right = self._halve(
                    data, boundaries, (middle, stop), max_bytes, leaf_offsets
                )
                return _SplitNode(left, right, middle - piece_start, piece_end - middle)
        leaf_offsets.append(stop)
        return None

    def _encode_leaves(
        self, data: np.ndarray, boundaries: np.ndarray, leaf_offsets: list[int]
    ) -> Iterator[np.ndarray]:
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[boundaries[(boundaries >= 0) & (boundaries <= len(data))]] = True
        is_end = is_boundary.copy()
        is_end[leaf_offsets] = True
        ends = np.flatnonzero(is_end)
        fragments = to_binary_array(data, ends).dictionary_encode()
        codes = fragments.indices.to_numpy()
        unique_fragments = fragments.dictionary
        vocab_ids = (
            pc.index_in(unique_fragments, self.vocabulary.token_array)
            .fill_null(-1)
            .to_numpy()
        )
        single_tokens = pa.LargeListArray.from_arrays(
            np.arange(len(unique_fragments) + 1), vocab_ids
        )
        is_token = (
            is_boundary[ends[:-1]] & is_boundary[ends[1:]] & (vocab_ids[codes] >= 0)
        )
        encodings = pa.concat_arrays(
            [self.vocabulary.merge_all(unique_fragments), single_tokens]
        )
        encoded = encodings.take(codes + is_token * len(unique_fragments))
        ids = encoded.values.to_numpy()
        token_offsets = encoded.offsets.to_numpy()
        return (
            ids[start:stop]
            for start, stop in pairwise(
                token_offsets[np.searchsorted(ends, leaf_offsets)].tolist()
            )
        )

    def _reduce(
        self, tree: _SplitNode | None, leaves: Iterator[np.ndarray]
    ) -> np.ndarray:
        if tree is None:
            return next(leaves)
        left = self._reduce(tree.left, leaves)
        right = self._reduce(tree.right, leaves)
        return self.join(left, right, tree.before, tree.after)


def encode_documents(
    docs: DataFrame, codec: TreeCodec, segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of each full ``text``. Only long texts are shuffled.

    Produces one row per input row, regardless of its ``doc_id``. Null or empty text yields an empty
    array. Other columns are not read, and empty input returns no rows.
    """

    def build_columns(encoded: list[np.ndarray]) -> dict:
        return {"ids": pa.array(encoded, pa.list_(pa.int32()))}

    return _map_encoded(docs, codec, build_columns, "ids array<int>", segment_bytes)


def decode_documents(encoded: DataFrame, codec: TreeCodec) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and ``bytes`` (empty for null ``ids``)."""

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                codec.decode(ids.values.to_numpy()) if ids.is_valid else b""
                for ids in batch["ids"]
            ]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "bytes": pa.array(rows, pa.binary())}
            )

    rows = encoded.select(F.col("doc_id").cast("long"), "ids")
    return rows.mapInArrow(decode_batches, "doc_id long, bytes binary")


def round_trip_digests(
    docs: DataFrame, codec: TreeCodec, segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Encode as in :func:`encode_documents`, then decode immediately and keep only digests.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (the digest of the comma-separated decimal ids)
    and ``decoded_sha256``, which matches the digest of the text if the round trip is lossless.
    """
    vocab_size = len(codec.vocabulary.tokens)
    id_strings = pa.array(
        [b"%d," % rank for rank in range(vocab_size)], pa.large_binary()
    )

    def build_columns(encoded: list[np.ndarray]) -> dict:
        return {
            "n_tokens": [len(ids) for ids in encoded],
            "ids_sha256": [
                _sha256(_concat_token_bytes(id_strings, ids)[:-1]) for ids in encoded
            ],
            "decoded_sha256": [_sha256(codec.decode(ids)) for ids in encoded],
        }

    schema = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    return _map_encoded(docs, codec, build_columns, schema, segment_bytes)


def _map_encoded(
    docs: DataFrame,
    codec: TreeCodec,
    build_columns: Callable[[list[np.ndarray]], dict],
    schema: str,
    segment_bytes: int,
) -> DataFrame:
    """Encode each document and return ``doc_id`` with the columns derived from its token ids.

    ``build_columns`` runs in the task that assembles the document's full token sequence.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_bytes(batches):
            encoded = codec.encode(batch["text"])
            yield pa.record_batch({"doc_id": batch["doc_id"], **build_columns(encoded)})

    def assemble_document(segments: pa.Table) -> pa.Table:
        ids = _join_segments(codec, segments.sort_by("start"))
        row = pa.table({"doc_id": segments["doc_id"][:1], **build_columns([ids])})
        return row.append_column("copies", segments["copies"][:1])

    texts = docs.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )
    is_long = F.octet_length("text") > segment_bytes
    schema = f"doc_id long, {schema}"
    encoded_long_docs = (
        _encode_segments(texts.filter(is_long), codec, segment_bytes)
        .groupBy("doc_id", "version")
        .applyInArrow(assemble_document, f"{schema}, copies long")
        .withColumn("copies", F.expr("explode(sequence(1, copies))"))
    )
    return (
        texts.filter(~is_long)
        .mapInArrow(encode_batches, schema)
        .unionByName(encoded_long_docs.drop("copies"))
    )


def _encode_segments(
    texts: DataFrame, codec: TreeCodec, segment_bytes: int
) -> DataFrame:
    """Split texts into segments and encode them in parallel.

    Each row has the ``ids`` of bytes ``[start, stop)``, which start in the piece ``[begin, end)``.
    """

    def split_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _iter_single_rows(batches):
            doc_columns = {name: row[name] for name in row.column_names[:-1]}
            for start, data, boundaries in codec.segments(row["text"], segment_bytes):
                segment = {"start": [start], "data": [data], "borders": [boundaries]}
                yield pa.record_batch(doc_columns | segment)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _iter_single_rows(batches):
            start, boundaries = (
                row["start"][0].as_py(),
                row["borders"][0].values.to_numpy(),
            )
            data, offsets = flatten_to_bytes(row["data"])
            relative_offsets = {
                "stop": len(data),
                "begin": boundaries[0],
                "end": boundaries[1],
            }
            yield pa.record_batch(
                {name: row[name] for name in row.column_names[:-2]}
                | {name: [start + offset] for name, offset in relative_offsets.items()}
                | {"ids": codec.encode_ranges(data, offsets, boundaries)}
            )

    distinct_texts = texts.groupBy("doc_id", "text").agg(F.count("*").alias("copies"))
    keyed_texts = distinct_texts.select(
        "doc_id", F.xxhash64("text").alias("version"), "copies", "text"
    )
    segments = keyed_texts.mapInArrow(
        split_texts, f"{_SEGMENT_SCHEMA}, data binary, borders array<long>"
    )
    repartitioned = segments.repartition("doc_id", "version", "start")
    return repartitioned.mapInArrow(
        encode_batches,
        f"{_SEGMENT_SCHEMA}, stop long, begin long, end long, ids array<int>",
    )


def _iter_single_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(row, 1) for batch in batches for row in range(len(batch)))


def _join_segments(codec: TreeCodec, segments: pa.Table) -> np.ndarray:
    if len(segments) == 1:
        return segments["ids"][0].values.to_numpy()
    left = segments[: len(segments) // 2]
    right = segments[len(segments) // 2 :]
    middle, piece_start, piece_end = (
        right[name][0].as_py() for name in ("start", "begin", "end")
    )
    bytes_before = middle - max(piece_start, left["start"][0].as_py())
    bytes_after = min(piece_end, right["stop"][-1].as_py()) - middle
    return codec.join(
        _join_segments(codec, left),
        _join_segments(codec, right),
        bytes_before,
        bytes_after,
    )


def _concat_token_bytes(lookup_table: pa.Array, ids: np.ndarray) -> bytes:
    tokens = lookup_table.take(ids)
    if tokens.null_count:
        raise ValueError("An id is not in the vocabulary")
    return (
        tokens.buffers()[2][: tokens.total_values_length].to_pybytes()
        if len(ids)
        else b""
    )


def _sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()
