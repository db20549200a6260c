"""Deduplicate passages with a sparse suffix array.

Every window of ``min_words`` words has one minimiser that depends only on its content, so equal
windows have their minimiser at the same offset. Only suffixes starting at a minimiser are kept,
about one in eighteen. Spark sorts them, adjacent suffixes are compared, and matches are extended
to the left and right.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from draftlens.llm import suffixes
from draftlens.llm.batches import slice_batches_by_bytes, iter_complete_groups
from draftlens.llm.frames import join_lookup, document_key, alias_columns
from draftlens.llm.words import WHITE_SPACE, Words
from draftlens.operators.joins import lookup_join
from draftlens.workspace import stored, temporary_stages

_DOCUMENT_KEY = ["id", "version"]
_ANCHOR_FIELDS = "at int, first int, windows int, seed long"
_CUT_SCHEMA = "text string, starts array<int>, stops array<int>, words long"


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, block_rows: int = 2048
) -> DataFrame:
    """Remove from ``text`` every word in a run of ``min_words`` words that occurred earlier.

    Earlier means in a document with a smaller id or earlier in the same document, so the first
    occurrence is kept. Words must match exactly, ignoring the whitespace between them. There are no
    false negatives. A passage with more than ``block_rows`` occurrences is split across tasks.

    Returns every row with the updated ``text``, ``removed_words`` and ``removed_spans`` (the
    removed code point ranges ``[start, stop)``). Existing columns with these names are overwritten.

    Null text stays null, and a duplicate of an earlier text becomes blank. Rows with the same id
    and text count as one document and get the same result. Null ids sort last, and different texts
    with the same id are ordered by hash. A long text is processed in one task. Empty input returns
    no rows.
    """
    remove_spans_udf = F.pandas_udf(_remove_spans_batch, _CUT_SCHEMA)

    def build_outputs(match: Column) -> Column:
        # Only send texts with spans to remove to the Python worker.
        result = remove_spans_udf(
            F.when(match.isNotNull(), F.col("text")), match["spans"]
        )
        spans = F.arrays_zip(
            result["starts"].alias("start"), result["stops"].alias("stop")
        )
        return F.struct(
            F.coalesce(result["text"], "text").alias("text"),
            result["words"].alias("removed_words"),
            spans.alias("removed_spans"),
        )

    return join_lookup(
        docs,
        document_key(),
        find_repeated_spans(docs, min_words, block_rows),
        build_outputs,
    )


def find_repeated_spans(docs: DataFrame, min_words: int, block_rows: int) -> DataFrame:
    """Return word ``spans`` ``[start, stop)`` for each document with repeats. Spans may overlap."""
    texts = docs.select(*alias_columns(document_key()), "text")
    partition_cols = ["seed", "block"]

    def find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in iter_complete_groups(batches, partition_cols):
            yield from suffixes.repeats(rows, min_words).to_batches()

    with temporary_stages(docs.sparkSession) as persist:
        anchors = _find_shared_anchors(texts, min_words, block_rows)
        matches = stored(
            _extract_suffixes(texts.join(anchors, _DOCUMENT_KEY), min_words)
            .repartition(*partition_cols)
            .sortWithinPartitions(*partition_cols, "suffix")
            .mapInArrow(
                find_repeats,
                "id long, version long, start long, stop long, window binary",
            )
        )
        # Each block of a salted seed reports its first occurrence of every window. All but the
        # earliest across blocks are repeats.
        candidates = matches.where("window IS NOT NULL")
        pos = F.struct(*_DOCUMENT_KEY, "start")
        earliest = candidates.groupBy("window").agg(F.min(pos).alias("earliest"))
        later = lookup_join(candidates, earliest, ["window"]).where(
            pos > F.col("earliest")
        )
        repeats = matches.where("window IS NULL").unionByName(later.drop("earliest"))
        spans = F.collect_set(F.array("start", "stop")).alias("spans")
        return persist(repeats.groupBy(*_DOCUMENT_KEY).agg(spans))


def _find_shared_anchors(
    texts: DataFrame, min_words: int, block_rows: int
) -> DataFrame:
    """Return each document's minimisers whose seed (hash of the suffix's first words) is repeated.

    Minimisers with a unique seed cannot match anything, so their text never needs to be shuffled.
    """

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_bytes(batches):
            row, columns = suffixes.find_minimisers(Words(batch["text"]), min_words)
            yield pa.record_batch(
                {name: batch[name].take(row) for name in _DOCUMENT_KEY} | columns
            )

    with temporary_stages(texts.sparkSession) as persist:
        anchors = stored(
            texts.mapInArrow(
                extract_anchors, f"id long, version long, {_ANCHOR_FIELDS}"
            )
        )
        shared_seeds = stored(anchors.groupBy("seed").count().where("count > 1"))
        n_blocks = F.ceil(F.col("count") / block_rows)
        # Unsalted seeds use block 0. Skewed seeds are salted across blocks numbered from 1.
        salt = F.when(
            n_blocks > 1, 1 + F.pmod(F.xxhash64(*_DOCUMENT_KEY, "at"), n_blocks)
        ).otherwise(0)
        anchor = F.struct("at", "first", "windows", "seed", salt.alias("block"))
        by_document = anchors.join(shared_seeds, "seed").groupBy(*_DOCUMENT_KEY)
        return persist(by_document.agg(F.collect_set(anchor).alias("anchors")))


def _extract_suffixes(texts_with_anchors: DataFrame, min_words: int) -> DataFrame:
    """Extract each anchor's ``suffix`` and ``left`` context, limited to the range of its windows."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_bytes(batches):
            batch = batch.filter(
                ~batch.select(_DOCUMENT_KEY).to_pandas().duplicated().to_numpy()
            )
            words, anchors = Words(batch["text"]), batch["anchors"].flatten()
            row = np.repeat(np.arange(len(batch)), batch["anchors"].value_lengths())
            anchor_pos, start = (
                words.first[row] + anchors.field(name).to_numpy()
                for name in ("at", "first")
            )
            stop = start + anchors.field("windows").to_numpy() - 1 + min_words
            yield pa.record_batch(
                {
                    **{name: batch[name].take(row) for name in _DOCUMENT_KEY},
                    **{name: anchors.field(name) for name in ("at", "seed", "block")},
                    "left": pa.array(words.runs(start, anchor_pos), pa.binary()),
                    "suffix": pa.array(words.runs(anchor_pos, stop), pa.binary()),
                }
            )

    schema = "id long, version long, at int, seed long, block long, left binary, suffix binary"
    return texts_with_anchors.mapInArrow(extract, schema)


def _remove_spans_batch(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
    rows = [
        (
            (None, [], [], 0)
            if doc_spans is None
            else _remove_spans(text, np.stack(doc_spans))
        )
        for text, doc_spans in zip(texts, spans)
    ]
    return pd.DataFrame(rows, columns=["text", "starts", "stops", "words"])


def _remove_spans(
    text: str, spans: np.ndarray
) -> tuple[str, list[int], list[int], int]:
    """Remove the words in ``spans`` and the whitespace between them, but not around them."""
    in_word = ~np.isin(
        np.frombuffer(text.encode("utf-32-le"), "<u4"), list(WHITE_SPACE.encode())
    )
    word_starts, word_ends = _true_run_bounds(in_word)
    n_opened, n_closed = (
        np.bincount(bounds, minlength=len(word_starts) + 1) for bounds in spans.T
    )
    is_removed = np.cumsum(n_opened - n_closed) > 0
    run_starts, run_stops = _true_run_bounds(is_removed)
    starts = word_starts[run_starts].tolist()
    stops = word_ends[run_stops - 1].tolist()
    cleaned_text = "".join(text[a:b] for a, b in zip([0, *stops], [*starts, len(text)]))
    return cleaned_text, starts, stops, int(is_removed.sum())


def _true_run_bounds(mask: np.ndarray) -> np.ndarray:
    """Return the start and exclusive stop indices of each run of true values."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2).T
