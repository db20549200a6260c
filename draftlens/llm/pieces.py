"""Vectorised pre-tokenisation: split texts into pieces that byte-level BPE encodes separately."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from draftlens.llm.batches import to_binary_array
from draftlens.llm.words import SPACE

# Standard byte-level BPE split pattern: contractions, words, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = [b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d"]
_UNICODE_WHITE_SPACE = r"[\t-\r\x{85}\p{Z}]"
_SYMBOL, _LETTER, _NUMBER, _BLANK = range(4)


def find_piece_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of ``SPLIT_PATTERN`` match boundaries in concatenated UTF-8 texts."""
    classes = _classify_bytes(data)
    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_text_boundary[offsets] = True
    is_piece_boundary = is_text_boundary.copy()
    is_piece_boundary[1:-1] |= classes[1:] != classes[:-1]

    # The last whitespace character before a piece is split off, or prefixes it if it is a space.
    last_whitespace = np.flatnonzero(
        (classes == _BLANK) & is_piece_boundary[1:] & ~is_text_boundary[1:]
    )
    is_piece_boundary[last_whitespace + 1] = data[last_whitespace] != SPACE
    while (is_continuation := data[last_whitespace] >> 6 == 0b10).any():
        last_whitespace -= is_continuation
    is_piece_boundary[last_whitespace] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_piece_boundary[:-1])
    for contraction in _CONTRACTIONS:
        matches = apostrophes
        for i, byte in enumerate(contraction[1:], 1):
            matches = matches[~is_text_boundary[matches + i]]
            matches = matches[data[matches + i] == byte]
        (
            is_piece_boundary[matches + 1],
            is_piece_boundary[matches + len(contraction)],
        ) = (False, True)
    return np.flatnonzero(is_piece_boundary)


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return the class of the UTF-8 character that each byte belongs to."""
    classes = _classify_characters(pa.array(map(chr, range(128)))).take(
        data, mode="clip"
    )
    non_ascii = np.flatnonzero(data >= 0x80)
    starts = np.append(np.flatnonzero(data[non_ascii] >= 0xC0), len(non_ascii))
    characters = to_binary_array(data[non_ascii], starts).dictionary_encode()
    class_lookup = _classify_characters(characters.dictionary.cast(pa.large_string()))
    classes[non_ascii] = np.repeat(
        class_lookup[characters.indices.to_numpy()], np.diff(starts)
    )
    return classes


def _classify_characters(characters: pa.Array) -> np.ndarray:
    class_masks = {
        _LETTER: pc.utf8_is_alpha(characters),
        _NUMBER: pc.utf8_is_numeric(characters),
        _BLANK: pc.match_substring_regex(characters, _UNICODE_WHITE_SPACE),
    }
    conditions = [mask.to_numpy(zero_copy_only=False) for mask in class_masks.values()]
    return np.select(conditions, list(class_masks), _SYMBOL).astype(np.uint8)
