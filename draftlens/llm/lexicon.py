"""Vocabulary, token encoding and n-gram hashing for the n-gram language model."""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftlens.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
    slice_batches_by_bytes,
)
from draftlens.llm.words import Words
from draftlens.workspace import stored

# Smooth over at least this many tokens, so unseen tokens get low probability even in a small model.
MAX_VOCAB_SIZE = 1 << 15
BEGIN, END, FIRST_SHAPE = 1, 2, 3
# Out-of-vocabulary words map to a shape: the character classes of their first and last two bytes.
_CHAR_CLASSES = [string.ascii_uppercase, string.digits, string.punctuation, ".", ","]
_N_CHAR_CLASSES = len(_CHAR_CLASSES) + 1
_CHAR_TO_CLASS = {
    ord(char): class_id
    for class_id, chars in enumerate(_CHAR_CLASSES, 1)
    for char in chars
}
_BYTE_TO_CLASS = np.array(
    [_CHAR_TO_CLASS.get(byte, 0) for byte in range(256)], np.uint16
)
FIRST_WORD = FIRST_SHAPE + _N_CHAR_CLASSES**3


class Lexicon(NamedTuple):
    """Hashes of in-vocabulary words, and the log-probability of a rare word given its shape."""

    words: pd.Index
    rare_log_share: float

    @property
    def size(self) -> int:
        """The number of tokens to which the model assigns a probability."""
        return max(MAX_VOCAB_SIZE, FIRST_WORD + len(self.words))

    def grams(self, texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-grams of length ``order`` starting at ``BEGIN`` and each word, as columns.

        Also returns the n-gram count per text, which equals its number of predicted tokens.
        """
        words = Words(texts)
        word_starts = words.starts[:-1]
        word_ends = words.starts[1:] - 2
        shape = np.zeros(len(word_starts), np.uint16)
        for byte_idx in (
            word_starts,
            np.maximum(word_ends - 1, word_starts),
            word_ends,
        ):
            shape = shape * _N_CHAR_CLASSES + _BYTE_TO_CLASS[words.data[byte_idx]]
        vocab_idx = self.words.get_indexer(words.hashes())
        *starts, total = lengths_to_offsets(words.counts + order)
        starts = np.array(starts)
        tokens = np.zeros(total, np.uint32)
        tokens[starts], tokens[starts + words.counts + 1] = BEGIN, END
        word_tokens = np.where(
            vocab_idx < 0, FIRST_SHAPE + shape, FIRST_WORD + vocab_idx
        )
        tokens[concat_ranges(starts + 1, words.counts)] = word_tokens
        ngram_starts = concat_ranges(starts, words.counts + 1)
        return (
            np.stack([tokens[ngram_starts + i] for i in range(order)]),
            words.counts + 1,
        )


def fit_lexicon(texts: DataFrame) -> tuple[Lexicon, np.ndarray, int]:
    """Build the vocabulary from ``text``, ordered by descending frequency.

    Words seen only once are excluded so that they train the word-shape tokens. Also returns an
    upper bound on each token's count, and the total number of predicted tokens.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_bytes(batches):
            words, counts = np.unique(Words(batch["text"]).hashes(), return_counts=True)
            yield pa.record_batch({"word": words.view(np.int64), "c": counts})

    partial_df = texts.select("text").mapInArrow(count_words, "word long, c long")
    totals_df = stored(partial_df.groupBy("word").agg(F.sum("c").alias("c")))
    vocab = (
        totals_df.where("c > 1")
        .toArrow()
        .sort_by([("c", "descending"), ("word", "ascending")])
    )
    words = pd.Index(vocab["word"].to_numpy().view(np.uint64))
    counts = vocab["c"].to_numpy()
    n_rare = totals_df.count() - len(words)
    n_texts = texts.count()
    max_counts = np.append(
        np.repeat([n_texts, n_rare], [FIRST_SHAPE, FIRST_WORD - FIRST_SHAPE]), counts
    )
    return (
        Lexicon(words, -math.log(1 + n_rare)),
        max_counts,
        int(counts.sum()) + n_rare + n_texts,
    )


def hash_ngrams(tokens: np.ndarray, length: int) -> np.ndarray:
    """Return non-negative hashes of the n-grams in the first ``length`` rows of ``tokens``."""
    hashes = np.full(tokens.shape[1], 1 << 32, np.uint64)
    for i in range(length):
        hashes = splitmix64(hashes + tokens[i])
    return (hashes >> np.uint64(1)).view(np.int64)
