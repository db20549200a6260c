"""Tokenization from a ``tokenizers`` file, with a cache to avoid re-encoding repeated words."""

from __future__ import annotations

import json
import os
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from draftlens.llm.batches import (
    to_binary_array,
    flatten_to_bytes,
    lengths_to_offsets,
    concat_ranges,
)
from draftlens.llm.pieces import SPLIT_PATTERN
from draftlens.llm.words import SPACE

# Cache for words under 16 bytes: the hash table size and the memory budget for their token ids.
_SLOT_BITS = 21
_REMEMBERED_BYTES = 32 << 20
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_PREFIX_MASKS = np.array([256**size - 1 for size in range(9)], np.uint64)
# These characters have the same character classes in every Unicode version.
_LATIN_WORD = r"^ [!-~¡-ɏ]+$"
# UTF-8 lead bytes of all non-ASCII whitespace.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
_BEGINS_WORD = (np.arange(256) > SPACE) & ~np.isin(
    np.arange(256), _UNICODE_SPACE_LEAD_BYTES
)
# A byte-level vocabulary maps these bytes to themselves, and the rest to code points 256 and up.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODE_POINT_TO_BYTE = dict(enumerate(sorted(set(range(256)) - set(_PRINTABLE)), 256))


def tokenizer_file(name: str) -> str:
    """Return the path of a vocabulary file in the ``TOKENIZER_DIR`` directory."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class WordCachingTokenizer:
    """Tokenizer that caches ids per word and treats special tokens as plain text.

    A byte-level pre-tokenizer always splits at the space before a word and at the end of its
    letters, and each piece is encoded independently. Splitting at those boundaries and caching
    the results therefore gives the same ids as encoding the full text.
    """

    def __init__(self, definition: str):
        config = json.loads(definition)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        preserves_text = not config.get("normalizer") and not pre_tokenizer.get(
            "add_prefix_space"
        )
        preserves_text &= all(token["special"] for token in config["added_tokens"])
        if (
            pre_tokenizer.get("type") != "ByteLevel"
            or not pre_tokenizer.get("use_regex", True)
            or not preserves_text
        ):
            raise ValueError(
                "Only byte-level tokenizers that leave the text as it is are supported"
            )
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = config["model"]["vocab"]
        self._token_bytes = np.zeros(self._tokenizer.get_vocab_size(), np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        token_chars = "".join(sorted(vocabulary, key=vocabulary.get)).translate(
            _CODE_POINT_TO_BYTE
        )
        self._token_data = np.frombuffer(
            token_chars.encode("latin-1", "replace"), np.uint8
        )
        self._by_rank = self._rank_encoding(config)
        # Each slot holds a word's two-part key and its id span, packed as (start << 32) | count.
        self._low, self._high = np.zeros((2, 1 << _SLOT_BITS), np.uint64)
        self._spans = np.zeros(1 << _SLOT_BITS, np.int64)
        self._ids, self._used = np.empty(0, np.uint32), 0

    def encode(
        self, texts: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. A null text has no ids."""
        data, offsets = flatten_to_bytes(texts)
        is_boundary = _safe_split_mask(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        spans = self._look_up(data, boundaries)
        starts, sizes = spans >> 32, spans & 0xFFFFFFFF
        return (
            self._ids[concat_ranges(starts, sizes)],
            lengths_to_offsets(sizes)[np.searchsorted(boundaries, offsets)],
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each slice of ``ids`` delimited by ``offsets`` to bytes, skipping unknown ids."""
        sizes = np.append(self._token_bytes, 0).take(ids, mode="clip")
        data = self._token_data[
            concat_ranges(
                lengths_to_offsets(self._token_bytes).take(ids, mode="clip"), sizes
            )
        ]
        return to_binary_array(data, lengths_to_offsets(sizes)[offsets])

    def _look_up(self, data: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
        """Return each word's id span. Spans of uncached words are valid until the next call."""
        low, high = _word_cache_keys(data, boundaries)
        slots = ((high * _GOLDEN_RATIO + low) * _GOLDEN_RATIO >> 64 - _SLOT_BITS).view(
            np.int64
        )
        spans = self._spans[slots]
        misses = np.flatnonzero((self._low[slots] != low) | (self._high[slots] != high))
        new_words = to_binary_array(data, boundaries).take(misses).dictionary_encode()
        ids, new_spans = self._encode_new(new_words.dictionary)
        self._ids = _write_at(self._ids, self._used, ids)
        spans[misses] = new_spans.take(new_words.indices) + (self._used << 32)
        # Frequent words tend to appear first, so entries are never evicted.
        if self._used * self._ids.itemsize < _REMEMBERED_BYTES:
            cacheable = misses[
                (self._spans[slots[misses]] == 0)
                & (boundaries[misses + 1] - boundaries[misses] < 16)
            ]
            free_slots, first_idx = np.unique(slots[cacheable], return_index=True)
            for table, values in (
                (self._low, low),
                (self._high, high),
                (self._spans, spans),
            ):
                table[free_slots] = values[cacheable[first_idx]]
            self._used += len(ids)
        return spans

    def _encode_new(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode uncached words, returning the token ids and each word's span.

        Latin words all start with a space, so they can be concatenated and encoded in one call.
        """
        is_latin = pc.match_substring_regex(words.cast(pa.large_string()), _LATIN_WORD)
        is_latin = is_latin.to_numpy(zero_copy_only=False) & (self._by_rank is not None)
        latin_text = flatten_to_bytes(words.filter(is_latin))[0].tobytes().decode()
        ids = self._by_rank.encode_ordinary(latin_text) if latin_text else []
        other_words = words.filter(~is_latin).cast(pa.large_string()).to_pylist()
        for encoding in self._tokenizer.encode_batch_fast(
            other_words, add_special_tokens=False
        ):
            ids += encoding.ids
        ids = np.array(ids, np.uint32)
        order = np.argsort(~is_latin, kind="stable")
        byte_offsets = lengths_to_offsets(pc.binary_length(words).to_numpy()[order])
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), byte_offsets
        )
        spans = np.empty(len(words), np.int64)
        spans[order] = token_offsets[:-1] << 32 | np.diff(token_offsets)
        return ids, spans

    def _rank_encoding(self, config: dict) -> tiktoken.Encoding | None:
        """Build a faster encoder that uses ids as merge ranks, or return None if it could differ.

        The two are equivalent if merges produce strictly increasing ids and each merged token's
        text encodes to that single token.
        """
        vocabulary = config["model"]["vocab"]
        merges = config["model"]["merges"]
        merged_tokens = ["".join(merge).replace(" ", "") for merge in merges]
        ids_increase = all(
            vocabulary[a] < vocabulary[b] for a, b in pairwise(merged_tokens)
        )
        round_trips = all(
            len(self._tokenizer.model.tokenize(token)) == 1 for token in merged_tokens
        )
        if not ids_increase or not round_trips or config["model"].get("ignore_merges"):
            return None
        tokens = [*map(chr, [*_PRINTABLE, *_CODE_POINT_TO_BYTE]), *merged_tokens]
        ranks = {
            token.translate(_CODE_POINT_TO_BYTE).encode("latin-1"): vocabulary[token]
            for token in tokens
        }
        return tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )


def _word_cache_keys(
    data: np.ndarray, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pack each word's first 15 bytes and its length, capped at 16, into two uint64 values."""
    padded = np.concatenate([data, np.zeros(16, np.uint8)])
    windows = np.ndarray(len(data) + 8, "<u8", padded, strides=(1,))
    starts = boundaries[:-1]
    sizes = np.minimum(np.diff(boundaries), 16)
    low = windows[starts] & _PREFIX_MASKS.take(sizes, mode="clip")
    high = sizes.astype(np.uint64)
    long_idx = np.flatnonzero(sizes > 8)
    high[long_idx] |= (
        windows[starts[long_idx] + 8] & _PREFIX_MASKS[sizes[long_idx] - 8]
    ) << 8
    return low, high


def _write_at(array: np.ndarray, start: int, values: np.ndarray) -> np.ndarray:
    if start + len(values) > len(array):
        array = np.resize(array, 2 * start + len(values))
    array[start : start + len(values)] = values
    return array


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of positions where the pre-tokenizer splits regardless of wider context."""
    is_letter = (data | 0x20) - ord("a") < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    spaces = np.flatnonzero((data[:-1] == SPACE) & ~is_boundary[:-2])
    is_boundary[spaces] = _BEGINS_WORD[data[spaces + 1]]
    return is_boundary
