"""Exact duplicate detection using radix tries over range-partitioned texts.

Range boundaries are the shortest prefixes that separate adjacent samples, as in a prefix B-tree
(Bayer and Unterauer, 1977). A boundary takes only a few bytes where texts differ early, and grows
where many share a prefix. Equality is always checked on the full text.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator
from itertools import islice, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftlens.llm.frames import document_key, alias_columns

# Texts that share a prefix of this length are ordered by hash instead. With at most _MAX_RANGES
# ranges, the broadcast boundaries stay under 18 MB.
_HEAD_BYTES = 1024
_MAX_RANGES = 1 << 14
_SAMPLES_PER_RANGE = 24
# Sampled ranges vary in size, so each task gets several to balance the load.
_TRIES_PER_TASK = 4
# Memory overhead per text in a trie, excluding the text itself.
_NODE_BYTES = 400
_HASH_BUCKETS = 1 << 40
_ROUTED_SCHEMA = pa.schema(
    {"trie": pa.int32(), "id": pa.int64(), "version": pa.int64(), "text": pa.binary()}
)
_DUPLICATES_SCHEMA = pa.schema({"id": pa.int64(), "version": pa.int64()})

DocumentKey = tuple[int, int]


class RadixTrie:
    """A compressed trie of byte strings. Terminal nodes store their document keys and minimum id.

    A node represents the first ``depth`` bytes of ``text``, which can be any text in its subtree.
    This avoids copying edge labels.
    """

    __slots__ = ("children", "depth", "documents", "smallest", "text")

    def __init__(self, text: bytes = b"", depth: int = 0):
        self.text, self.depth = text, depth
        self.children: dict[int, RadixTrie] = {}
        self.documents: set[DocumentKey] = set()
        self.smallest: int | None = None

    def insert(self, text: bytes, key: DocumentKey) -> None:
        """Insert a document. The first element of ``key`` is its id."""
        node = self
        while node.depth < len(text):
            node = node._towards(text)
        node.text = text
        node.documents.add(key)
        if node.smallest is None or key[0] < node.smallest:
            node.smallest = key[0]

    def traverse(self) -> Iterator[tuple[bytes, DocumentKey, bool]]:
        """Yield each document once: its text, key and whether a smaller id has the same text."""
        stack = [self]
        while stack:
            node = stack.pop()
            stack.extend(node.children.values())
            for key in node.documents:
                yield node.text, key, key[0] > node.smallest

    def _towards(self, text: bytes) -> RadixTrie:
        """Return the next node on the path to ``text``, adding or splitting an edge if needed."""
        next_byte = text[self.depth]
        child = self.children.get(next_byte)
        if child is None:
            self.children[next_byte] = RadixTrie(text, len(text))
        elif (
            prefix_len := common_prefix_length(
                text, child.text, self.depth, child.depth
            )
        ) < child.depth:
            self.children[next_byte] = RadixTrie(text, prefix_len)
            self.children[next_byte].children[child.text[prefix_len]] = child
        return self.children[next_byte]


def common_prefix_length(text: bytes, other: bytes, start: int, stop: int) -> int:
    """Return the common prefix length, capped at ``stop``. Bytes before ``start`` must match."""
    stop = min(stop, len(text), len(other))
    stride = 16
    while start < stop:
        end = min(start + stride, stop)
        chunk = text[start:end]
        other_chunk = other[start:end]
        if chunk != other_chunk:
            diff_bits = int.from_bytes(chunk, "big") ^ int.from_bytes(
                other_chunk, "big"
            )
            return end - (diff_bits.bit_length() + 7) // 8
        start, stride = end, 4 * stride
    return stop


def find_exact_duplicates(docs: DataFrame, trie_bytes: int = 32 << 20) -> DataFrame:
    """Return the ``id`` and ``version`` of documents with the same text as a smaller ``doc_id``.

    The result has distinct rows with the columns of :func:`~draftlens.llm.frames.document_key`.
    Each task holds one trie of about ``trie_bytes`` at a time; the size does not affect the result.
    Duplicates within a map-side trie are resolved before the shuffle, so a text is shuffled once
    per trie regardless of its frequency.

    Null text is treated as empty. Null ids sort last, and rows with the same id are not duplicates
    of each other. Other columns are ignored, and empty input returns no rows.
    """

    def find_group_duplicates(rows: pa.Table) -> pa.Table:
        trie = RadixTrie()
        known_duplicates = rows.filter(rows["text"].is_null())
        for text, key in _iter_documents(rows.drop_null()):
            trie.insert(text, key)
        duplicates = _as_table(
            [key for _, key, is_duplicate in trie.traverse() if is_duplicate],
            _DUPLICATES_SCHEMA,
        )
        return pa.concat_tables(
            [
                duplicates,
                known_duplicates.select(_DUPLICATES_SCHEMA.names).cast(
                    _DUPLICATES_SCHEMA
                ),
            ]
        )

    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    routed = route_to_tries(docs, _TRIES_PER_TASK * n_partitions, trie_bytes)
    by_trie = routed.repartitionById(n_partitions, "trie").groupBy("trie")
    return by_trie.applyInArrow(
        find_group_duplicates, "id long, version long"
    ).distinct()


def route_to_tries(docs: DataFrame, min_tries: int, trie_bytes: int) -> DataFrame:
    """Assign each document a ``trie``, targeting at least ``min_tries`` tries of similar size.

    Duplicates identified on the map side have a null ``text`` and may be assigned to any trie.
    """
    content = F.coalesce("text", F.lit("")).cast("binary")
    texts = docs.select(*alias_columns(document_key()), content.alias("text"))
    total_bytes = texts.agg(F.sum(F.length("text") + _NODE_BYTES)).first()[0] or 1
    n_tries = max(min_tries, math.ceil(total_bytes / trie_bytes))
    # Above _MAX_RANGES tries, each range is split across several tries.
    tries_per_range = math.ceil(n_tries / _MAX_RANGES)
    boundaries_bc = docs.sparkSession.sparkContext.broadcast(
        _sample_range_boundaries(texts, total_bytes, n_tries // tries_per_range)
    )

    def route_documents(trie: RadixTrie) -> list[pa.RecordBatch]:
        boundaries, rows = boundaries_bc.value, []
        for text, key, is_duplicate in trie.traverse():
            if is_duplicate:
                rows.append(
                    (hash(key) % (tries_per_range * (len(boundaries) + 1)), *key, None)
                )
            else:
                sort_key = (
                    text
                    if len(text) <= _HEAD_BYTES
                    else b"%s%d" % (text[:_HEAD_BYTES], key[1])
                )
                bucket = key[1] % tries_per_range if text else 0
                rows.append(
                    (
                        bisect_right(boundaries, sort_key) * tries_per_range + bucket,
                        *key,
                        text,
                    )
                )
        return _as_table(rows, _ROUTED_SCHEMA).to_batches()

    def combine_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        trie, buffered_bytes = RadixTrie(), 0
        for text, key in (
            document for batch in batches for document in _iter_documents(batch)
        ):
            trie.insert(text, key)
            buffered_bytes += len(text) + _NODE_BYTES
            if buffered_bytes >= trie_bytes:
                yield from route_documents(trie)
                trie, buffered_bytes = RadixTrie(), 0
        yield from route_documents(trie)

    # Sort so that a retried task marks the same rows as duplicates regardless of input order.
    sorted_texts = texts.sortWithinPartitions("id", "version")
    return sorted_texts.mapInArrow(
        combine_partition, "trie int, id long, version long, text binary"
    )


def _sample_range_boundaries(
    texts: DataFrame, total: int, n_ranges: int
) -> list[bytes]:
    """Return sorted range-start prefixes from a size-weighted sample of distinct texts."""

    def extract_boundaries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sort_keys = (
            sort_key for batch in batches for sort_key in batch["head"].to_pylist()
        )
        pairs = islice(
            pairwise(sort_keys), _SAMPLES_PER_RANGE // 2, None, _SAMPLES_PER_RANGE
        )
        prefixes = [
            high[: common_prefix_length(low, high, 0, len(high)) + 1]
            for low, high in pairs
        ]
        yield pa.record_batch({"prefix": pa.array(prefixes, pa.binary())})

    size = F.length("text")
    probability = (size + _NODE_BYTES) * (n_ranges * _SAMPLES_PER_RANGE / total)
    truncated_key = F.concat(
        F.substring("text", 1, _HEAD_BYTES), F.expr("binary(string(version))")
    )
    sampled = texts.filter(
        F.pmod("version", F.lit(_HASH_BUCKETS)) < probability * _HASH_BUCKETS
    )
    sort_keys = sampled.select(
        F.when(size <= _HEAD_BYTES, F.col("text"))
        .otherwise(truncated_key)
        .alias("head")
    )
    boundaries = (
        sort_keys.distinct()
        .orderBy("head")
        .mapInArrow(extract_boundaries, "prefix binary")
    )
    return sorted(boundaries.toArrow()["prefix"].to_pylist())


def _iter_documents(
    rows: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[bytes, DocumentKey]]:
    keys = zip(rows["id"].to_pylist(), rows["version"].to_pylist())
    return zip((text.as_py() for text in rows["text"]), keys)


def _as_table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return pa.table(list(zip(*rows)), schema=schema) if rows else schema.empty_table()
