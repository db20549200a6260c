"""A byte-level BPE vocabulary and its merge rule: lowest rank first, leftmost on ties."""

from __future__ import annotations

import base64
import heapq
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

from draftlens.llm.batches import flatten_to_bytes

_NO_MERGE = 2**31 - 1
# Maximum fragment length for the vectorised merge, whose cost is quadratic in that length.
_SHORT_BYTES = 48


class Vocabulary:
    """Tokens indexed by rank, loaded from a file with one base64 token and its rank per line."""

    def __init__(self, path: str):
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        self.ranks = {
            base64.b64decode(token): int(rank) for token, rank in filter(None, lines)
        }
        by_rank = {rank: token for token, rank in self.ranks.items()}
        self.tokens = [by_rank.get(rank) for rank in range(max(by_rank) + 1)]
        self.token_array = pa.array(self.tokens, pa.large_binary())
        self._byte_ids = np.array([self.ranks[bytes([byte])] for byte in range(256)])
        pairs = {
            self.ranks[token[:split]] * len(self.tokens)
            + self.ranks[token[split:]]: rank
            for token, rank in self.ranks.items()
            for split in range(1, len(token))
            if token[:split] in self.ranks and token[split:] in self.ranks
        }
        self._pairs = pd.Index(list(pairs), dtype="int64")
        self._pair_ranks = np.array([*pairs.values(), _NO_MERGE])

    def merge(self, data: bytes) -> list[int]:
        """Encode one fragment as token ids in ``O(n log n)`` time."""
        size, get_rank = len(data), self.ranks.get
        # A token starting at byte i ends at ends[i]. A token ending at byte i starts at starts[i].
        ends = [*range(1, size + 1), 0]
        starts = list(range(-1, size))
        candidates = [
            (get_rank(data[i : i + 2]), i, i + 1, i + 2) for i in range(size - 1)
        ]
        heap = sorted(candidate for candidate in candidates if candidate[0] is not None)
        while heap:
            _, start, middle, stop = heapq.heappop(heap)
            if ends[start] != middle or ends[middle] != stop:
                continue
            ends[start], ends[middle], starts[stop] = stop, 0, start
            if start and (rank := get_rank(data[starts[start] : stop])) is not None:
                heapq.heappush(heap, (rank, starts[start], start, stop))
            if stop < size and (rank := get_rank(data[start : ends[stop]])) is not None:
                heapq.heappush(heap, (rank, start, stop, ends[stop]))
        return [self.ranks[data[start:stop]] for start, stop in enumerate(ends) if stop]

    def merge_all(self, fragments: pa.Array) -> pa.Array:
        """Encode a batch of fragments, vectorising merges across short ones of equal width."""
        data, offsets = flatten_to_bytes(fragments)
        starts, sizes = offsets[:-1], np.diff(offsets)
        tokens = np.full(len(data), -1, np.int32)
        for row in np.flatnonzero(sizes > _SHORT_BYTES):
            merged = self.merge(fragments[row].as_py())
            tokens[starts[row] : starts[row] + len(merged)] = merged
        active_starts = np.empty(0, np.int64)
        ids = np.empty((0, _SHORT_BYTES), np.int64)
        for width in range(_SHORT_BYTES, 0, -1):
            new_starts = starts[sizes == width]
            active_starts = np.concatenate([active_starts, new_starts])
            ids = np.vstack(
                [ids, self._byte_ids[data[new_starts[:, None] + np.arange(width)]]]
            )
            pairs = ids[:, :-1] * len(self.tokens) + ids[:, 1:]
            ranks = np.full(ids.shape, _NO_MERGE)
            pair_idx = self._pairs.get_indexer(pairs.ravel()).reshape(pairs.shape)
            ranks[:, :-1] = self._pair_ranks[pair_idx]
            merge_pos = ranks.argmin(axis=1)
            rank = ranks.min(axis=1)
            done = rank == _NO_MERGE
            tokens[active_starts[done, None] + np.arange(width)] = ids[done]
            ids[np.arange(len(ids)), merge_pos] = rank
            ids = np.where(
                np.arange(width - 1) <= merge_pos[:, None], ids[:, :-1], ids[:, 1:]
            )
            active_starts = active_starts[~done]
            ids = ids[~done]
        used = np.flatnonzero(tokens >= 0)
        return pa.LargeListArray.from_arrays(
            np.searchsorted(used, offsets), tokens[used]
        )
