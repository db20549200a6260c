"""Words, the runs of characters between ASCII white space: as a column and as arrays in a task."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from draftlens.llm.batches import (
    to_binary_array,
    flatten_to_bytes,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
)

WHITE_SPACE = " \t\n\x0b\x0c\r"
SPACE = ord(" ")


def _build_translation_table(separators: str, lower: bool) -> bytes:
    table = bytes.maketrans(separators.encode(), b" " * len(separators))
    return table.lower() if lower else table


PRESERVE_CASE = _build_translation_table(WHITE_SPACE, lower=False)
LOWER_CASE = _build_translation_table(WHITE_SPACE, lower=True)
SEARCH_TERMS = _build_translation_table(WHITE_SPACE + string.punctuation, lower=True)


def split_words(text: Column) -> Column:
    """The words of a text. A null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]"), "")


class Words:
    """The words of a batch of texts, after their bytes have gone through ``alphabet``.

    ``data`` holds every word followed by one space, so any run of words is one slice of it. Word
    ``i`` begins at ``starts[i]``. Text ``t`` has ``counts[t]`` words, from word ``first[t]`` on.
    """

    def __init__(
        self, texts: pa.Array | pa.ChunkedArray, alphabet: bytes = PRESERVE_CASE
    ):
        nothing, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
        closed = pc.binary_join_element_wise(
            texts.cast(pa.large_binary()), nothing, space
        )
        data, offsets = flatten_to_bytes(closed)
        data = np.frombuffer(data.tobytes().translate(alphabet), np.uint8)
        blank = data == SPACE
        surplus = blank.copy()
        surplus[1:] &= blank[:-1]
        offsets -= np.searchsorted(np.flatnonzero(surplus), offsets)
        self.data = data[~surplus]
        self.starts = np.concatenate([[0], np.flatnonzero(self.data == SPACE) + 1])
        self.first = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.first)

    def owners(self) -> np.ndarray:
        """The text that each word is in."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def strings(self) -> pa.Array:
        """Each word with its space."""
        return to_binary_array(self.data, self.starts)

    def runs(self, start: np.ndarray, stop: np.ndarray) -> list[bytes]:
        """The words ``[start, stop)`` of each run, every one followed by a space."""
        data = self.data.tobytes()
        return [
            data[a:b]
            for a, b in zip(self.starts[start].tolist(), self.starts[stop].tolist())
        ]

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, taken eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        eights = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        masks = np.array([256**size - 1 for size in range(9)], np.uint64)
        begins = self.starts[:-1]
        sizes = np.diff(self.starts) - 1
        hashes = eights[begins] & masks.take(sizes, mode="clip")
        long = np.flatnonzero(sizes > 8)
        further = (sizes[long] - 1) // 8
        word = np.repeat(long, further)
        skip = 8 * concat_ranges(np.ones_like(long), further)
        parts = eights[begins[word] + skip] & masks.take(
            sizes[word] - skip, mode="clip"
        )
        parts = splitmix64(parts) * (skip + 1).astype(np.uint64)
        hashes[long] += np.add.reduceat(parts, lengths_to_offsets(further)[:-1])
        return splitmix64(hashes)
