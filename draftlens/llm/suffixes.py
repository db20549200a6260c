"""Executor-side steps of the sparse suffix array: suffix sampling and comparison."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash

from draftlens.llm.batches import concat_ranges, run_starts, splitmix64
from draftlens.llm.words import Words

_POSITION_MASK = np.uint64(2**32 - 1)


def find_minimisers(
    words: Words, min_words: int
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Return the source row index and metadata columns of each minimiser.

    A seed is the hash of an n-gram one third the length of ``min_words``. A window's minimiser is
    the word offset ``at`` where its lowest-ranked seed starts, leftmost on ties. Each minimiser
    covers ``windows`` consecutive windows, starting at word offset ``first``.
    """
    seed_words = max(1, min_words // 3)
    seeds = _sliding_reduce(words.hashes(), seed_words, lambda a, b: splitmix64(a) + b)
    sort_keys = splitmix64(seeds) & ~_POSITION_MASK | np.arange(
        len(seeds), dtype=np.uint64
    )
    window_minima = _sliding_reduce(sort_keys, min_words - seed_words + 1, np.minimum)
    window_starts = concat_ranges(
        words.first[:-1], np.maximum(words.counts - min_words + 1, 0)
    )
    minimisers = (window_minima[window_starts] & _POSITION_MASK).view(np.int64)
    run_offsets = run_starts(minimisers)
    positions = minimisers[run_offsets]
    row_idx = np.searchsorted(words.first, positions, side="right") - 1
    return row_idx, {
        "at": (positions - words.first[row_idx]).astype(np.int32),
        "first": (window_starts[run_offsets] - words.first[row_idx]).astype(np.int32),
        "windows": np.diff(run_offsets, append=len(minimisers)).astype(np.int32),
        "seed": seeds[positions].view(np.int64),
    }


def repeats(suffixes: pa.Table, min_words: int) -> pa.Table:
    """Find word spans that duplicate an earlier window within a slice of the sorted suffix array.

    Suffixes that match for ``r`` words to the right form a contiguous run, as do those that match
    for ``l`` words to the left when sorted by reversed left context. Suffixes in the same two runs,
    with ``l + r = min_words``, share a window even if they are not adjacent.

    When a seed is split into blocks, a window's first occurrence in one block may duplicate one in
    another. These windows are also returned, with a digest of their words in ``window``.
    """
    right = Words(suffixes["suffix"])
    left = Words(suffixes["left"])
    right_lcp = _adjacent_lcp(_word_matrix(right, min_words, backwards=False))
    left_reversed = _word_matrix(left, min_words, backwards=True)
    left_order = np.argsort(left_reversed.view(f"V{left_reversed.strides[0]}").ravel())
    left_lcp = _adjacent_lcp(left_reversed[left_order])
    left_rank = np.argsort(left_order)

    ids, versions, positions = (
        suffixes[name].to_numpy() for name in ("id", "version", "at")
    )
    corpus_order = np.lexsort((positions, versions, ids))
    # Duplicate input rows produce the same suffix, which must not count as a second occurrence.
    distinct = run_starts(
        ids[corpus_order], versions[corpus_order], positions[corpus_order]
    )
    corpus_order = corpus_order[distinct]
    is_first = np.zeros((len(suffixes), min_words), bool)
    is_duplicate = is_first.copy()
    for left_len in range(left.counts.max() + 1):
        covers_window = (left.counts >= left_len) & (
            right.counts >= min_words - left_len
        )
        candidates = corpus_order[covers_window[corpus_order]]
        right_run = np.cumsum(right_lcp < min_words - left_len)[candidates]
        left_run = np.cumsum(left_lcp < left_len)[left_rank[candidates]]
        _, first_idx = np.unique(
            right_run * (len(suffixes) + 1) + left_run, return_index=True
        )
        is_first[candidates[first_idx], left_len] = True
        is_duplicate[candidates, left_len] = ~is_first[candidates, left_len]

    def build_spans(
        row_idx: np.ndarray,
        max_left_len: np.ndarray,
        min_left_len: np.ndarray,
        window_digests: list,
    ) -> pa.Table:
        return pa.table(
            {
                "id": ids[row_idx],
                "version": versions[row_idx],
                "start": positions[row_idx] - max_left_len,
                "stop": positions[row_idx] - min_left_len + min_words,
                "window": pa.array(window_digests, pa.binary()),
            }
        )

    row_idx = np.flatnonzero(is_duplicate.any(axis=1))
    max_left_len = min_words - 1 - is_duplicate[row_idx, ::-1].argmax(axis=1)
    confirmed_spans = build_spans(
        row_idx,
        max_left_len,
        is_duplicate[row_idx].argmax(axis=1),
        [None] * len(row_idx),
    )

    row_idx, left_len = np.nonzero(
        is_first & (suffixes["block"].to_numpy() > 0)[:, None]
    )
    heads = left.runs(left.first[row_idx + 1] - left_len, left.first[row_idx + 1])
    tails = right.runs(
        right.first[row_idx], right.first[row_idx] + min_words - left_len
    )
    digests = [xxhash.xxh3_128_digest(head + tail) for head, tail in zip(heads, tails)]
    return pa.concat_tables(
        [confirmed_spans, build_spans(row_idx, left_len, left_len, digests)]
    )


def _sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by doubling. Combined ranges may overlap."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _word_matrix(words: Words, width: int, backwards: bool) -> np.ndarray:
    """Dictionary-encode words into a matrix with one row per text, padded with -1."""
    matrix = np.full((len(words.counts), width), -1, np.int32)
    row_idx = words.owners()
    col_idx = np.arange(len(row_idx)) - words.first[row_idx]
    if backwards:
        col_idx = words.counts[row_idx] - 1 - col_idx
    matrix[row_idx, col_idx] = words.strings().dictionary_encode().indices
    return matrix


def _adjacent_lcp(matrix: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each row and the previous row."""
    prefix_matches = np.logical_and.accumulate(matrix[1:] == matrix[:-1], axis=1)
    return np.concatenate([[0], prefix_matches.sum(axis=1)])
