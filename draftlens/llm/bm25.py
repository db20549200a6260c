"""BM25 similarity search over an inverted index that is built once and stored in blocks.

Each block holds the complete posting lists for a few MB of text, and blocks are distributed across
one partition per core. A document's query consists of its rarest terms that also occur in another
row. These terms have the highest BM25 weight and usually have short posting lists. Each query is
routed to the partitions containing any of its terms and retrieves their top matching documents.
The search is therefore exact, and its cost is bounded by the total length of the queried lists.

Terms are words with ASCII punctuation and case normalized away, identified by a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftlens.llm.batches import (
    to_binary_array,
    flatten_to_bytes,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    slice_batches_by_bytes,
    iter_complete_groups,
)
from draftlens.llm.words import SEARCH_TERMS, Words
from draftlens.operators.joins import union_by_name
from draftlens.operators.ranking import keep_first
from draftlens.workspace import stored, temporary_stages

K1, B = 1.2, 0.75
# Maximum number of terms whose frequencies are broadcast (16 MB). The rest are looked up by join.
_COMMON_TERMS = 1 << 20
# Bytes of text that a task indexes at a time, and corpus words per term-count shard.
_BLOCK_BYTES = 6 << 20
_SHARD_WORDS = 1 << 23
# Queries per pass over the index, and postings that a task scores per step.
_PASS_QUERIES = 1 << 20
_STEP_ENTRIES = 1 << 16
# Size of the table used to group a step's postings, with one cell per (query, document) pair.
_STEP_CELLS = 1 << 21
# A posting list is long if it contains more than this fraction of a block's documents.
_LONG_POSTINGS_RATIO = 1 / 32
_TERM_STATS_DTYPE = np.dtype([("term", "<i8"), ("frequency", "<i4")])
_HIT_DTYPE = np.dtype([("key", "<i8"), ("score", "<f4")])
_BLOCK_SCHEMA = """
    number long, n_rows long, n_words long, headings binary, keys binary, lengths binary,
    sizes binary, owner binary, repeats binary"""
_QUERY_SCHEMA = (
    "key long, term long, parts long, terms array<long>, rarities array<double>"
)
_TOP_HITS_SCHEMA = "query long, hits array<struct<key: long, score: float>>"


class Postings(NamedTuple):
    """Concatenated posting lists for ``terms``, with list ``sizes`` and document ``lengths``.

    Posting ``i`` records that its term occurs ``repeats[i]`` times in document ``owner[i]``.
    """

    terms: np.ndarray
    lengths: np.ndarray
    sizes: np.ndarray
    owner: np.ndarray
    repeats: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Postings:
        """Build the posting lists for ``texts``."""
        words = Words(texts, SEARCH_TERMS)
        codes, terms = pd.factorize(words.hashes().view(np.int64), size_hint=1 << 16)
        doc_bits = len(texts).bit_length()
        pair_dtype = np.min_scalar_type((len(terms) + 1) << doc_bits)
        pairs = codes.astype(pair_dtype) << doc_bits
        pairs |= np.arange(len(texts), dtype=pair_dtype).repeat(words.counts)
        pairs.sort()
        starts = run_starts(pairs)
        term_freqs = np.diff(starts, append=len(pairs))
        pairs = pairs[starts]
        sizes = np.diff(run_starts(pairs >> doc_bits), append=len(pairs))
        doc_idx = (pairs & (1 << doc_bits) - 1).astype(np.min_scalar_type(len(texts)))
        return cls(terms, words.counts, sizes, doc_idx, term_freqs)

    def impacts(self, avg_doc_length: float | None = None) -> np.ndarray:
        """Return BM25 posting weights without IDF, using these documents' mean length by default."""
        saturation = K1 * (
            1 - B + B * self.lengths / (avg_doc_length or self.lengths.mean() or 1)
        )
        impact = (K1 + 1) * self.repeats / (self.repeats + saturation.take(self.owner))
        return impact.astype(np.float32)


class SmallIndex:
    """Exact search over a few documents in one task, using all of a document's terms as its query."""

    def __init__(self, texts: pa.Array):
        postings = Postings.of(texts)
        self._frequency = postings.sizes
        self._owner = postings.owner.astype(np.int64)
        term_idx = np.arange(len(postings.terms)).repeat(postings.sizes)
        self._weight = (
            _rarity(self._frequency, len(texts))[term_idx] * postings.impacts()
        )
        self._list_starts = lengths_to_offsets(self._frequency)
        self._queries = term_idx[np.argsort(self._owner)]
        self._query_starts = lengths_to_offsets(
            np.bincount(self._owner, minlength=len(texts))
        )

    def scores(self, seed: int) -> np.ndarray:
        """Score every document, using the document at index ``seed`` as the query."""
        query = np.sort(
            self._queries[self._query_starts[seed] : self._query_starts[seed + 1]]
        )
        posting_idx = concat_ranges(self._list_starts[query], self._frequency[query])
        scores = np.bincount(
            self._owner[posting_idx],
            self._weight[posting_idx],
            len(self._query_starts) - 1,
        )
        return scores.astype(float)


class _QueryTerms(NamedTuple):
    """Pairs of query ``seed[i]`` and block-local ``term[i]``, sorted by query and descending IDF."""

    seed: np.ndarray
    term: np.ndarray
    rarity: np.ndarray

    def only(self, places: np.ndarray | slice) -> _QueryTerms:
        """Return the entries selected by the indices, mask or slice in ``places``."""
        return _QueryTerms(*(column[places] for column in self))


class _BlockScorer:
    """Computes exact scores for one block with MaxScore pruning (Turtle and Flood, 1995).

    The long posting lists of a query's most common terms are non-essential if their combined upper
    bound is below the query's score threshold. They are not scanned, only probed for candidates
    whose partial score from the essential lists is close enough to the threshold.
    """

    def __init__(self, postings: Postings, avg_doc_length: float):
        self._sizes = postings.sizes
        self._owner = postings.owner
        self._texts = len(postings.lengths)
        self._starts = lengths_to_offsets(self._sizes)[:-1]
        self._impact = postings.impacts(avg_doc_length)
        long_lists = np.flatnonzero(
            self._sizes > max(1, _LONG_POSTINGS_RATIO * self._texts)
        )
        self._line = np.full(len(self._sizes), -1)
        self._line[long_lists] = np.arange(len(long_lists))
        posting_idx = concat_ranges(self._starts[long_lists], self._sizes[long_lists])
        row_idx = self._line[long_lists].repeat(self._sizes[long_lists])
        self._lines = np.zeros((len(long_lists), self._texts), np.float32)
        self._lines[row_idx, self._owner[posting_idx]] = self._impact[posting_idx]
        # Short posting lists have an infinite upper bound, so they are always scanned.
        self._most = np.append(self._lines.max(axis=1), np.inf)[self._line]
        self._cells = np.empty(_STEP_CELLS + self._texts, np.int32)

    def hits(
        self, query_terms: _QueryTerms, thresholds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield query indices, document indices and scores of hits meeting their query's threshold."""
        starts = run_starts(query_terms.seed)
        term_thresholds = thresholds[query_terms.seed].astype(float)
        n_terms = np.diff(starts, append=len(query_terms.seed))
        query_ids = query_terms.seed[starts]
        query_terms = query_terms._replace(
            seed=np.arange(len(query_ids)).repeat(n_terms)
        )
        # Upper bound per term, in integer thousandths of the threshold, plus one for rounding error.
        bound_ratio = np.minimum(
            query_terms.rarity * self._most[query_terms.term] / term_thresholds, 1
        )
        upper_bounds = (1000 * bound_ratio).astype(np.int64) + 2
        prefix_sums = lengths_to_offsets(upper_bounds)
        is_essential = (
            prefix_sums[starts + n_terms][query_terms.seed] - prefix_sums[:-1] >= 1000
        )
        essential = query_terms.only(is_essential)
        nonessential = query_terms.only(~is_essential)
        # A sum just below the threshold may round up to it and then win the tie-break on key.
        nonessential_bound = (
            np.bincount(nonessential.seed, upper_bounds[~is_essential], len(query_ids))
            + 0.5
        )
        min_scores = term_thresholds[starts] * (1 - nonessential_bound / 1000)
        n_nonessential = np.bincount(nonessential.seed, minlength=len(query_ids))
        nonessential_offsets = lengths_to_offsets(n_nonessential)
        for query_idx, doc_idx, score in self._sums(essential, min_scores):
            counts = n_nonessential[query_idx]
            probe_terms = nonessential.only(
                concat_ranges(nonessential_offsets[query_idx], counts)
            )
            impact = self._lines[self._line[probe_terms.term], doc_idx.repeat(counts)]
            np.add.at(
                score,
                np.arange(len(query_idx)).repeat(counts),
                probe_terms.rarity * impact,
            )
            query_idx = query_ids[query_idx]
            score = score.astype(np.float32)
            hit_idx = np.flatnonzero(score >= thresholds[query_idx])
            yield query_idx[hit_idx], doc_idx[hit_idx], score[hit_idx]

    def _sums(
        self, query_terms: _QueryTerms, min_scores: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Sum weights per query and document, dropping sums below the positive ``min_scores``."""
        starts = run_starts(query_terms.seed)
        all_sizes = self._sizes[query_terms.term]
        row_offsets = query_terms.seed * self._texts
        posting_offsets = lengths_to_offsets(all_sizes)
        step_starts = starts[
            run_starts(
                posting_offsets[starts] // _STEP_ENTRIES,
                row_offsets[starts] // _STEP_CELLS,
            )
        ]
        for start, stop in pairwise([*step_starts, len(row_offsets)]):
            (query_idx, term_idx, idf), sizes = (
                query_terms.only(slice(start, stop)),
                all_sizes[start:stop],
            )
            posting_idx = concat_ranges(self._starts[term_idx], sizes)
            pair_idx = np.arange(stop - start).repeat(sizes)
            doc_idx = self._owner.take(posting_idx)
            cells = (row_offsets[start:stop] - row_offsets[start]).take(
                pair_idx
            ) + doc_idx
            # One posting per cell accumulates the full sum, and the others get 0.
            self._cells[cells] = np.arange(len(cells), dtype=np.int32)
            weights = idf.take(pair_idx) * self._impact.take(posting_idx)
            sums = np.bincount(self._cells.take(cells), weights, len(cells))
            candidates = np.flatnonzero(sums >= min_scores[query_idx].take(pair_idx))
            yield query_idx[pair_idx[candidates]], doc_idx[candidates], sums[candidates]


class _TopKSearch:
    """Tracks the top ``count`` documents for each ``query`` as blocks are added.

    Each query has ``terms`` and their IDF weights (``rarities``). Once it has ``count`` hits, the
    lowest score becomes its threshold, and hits below it are discarded.
    """

    def __init__(self, queries: pa.Table, count: int | None):
        self._queries = queries["query"].to_numpy()
        self._count = count
        self._floor = np.full(len(queries), np.finfo(np.float32).tiny)
        self._seed = pc.list_parent_indices(
            queries["terms"].combine_chunks()
        ).to_numpy()
        self._rarity = pc.list_flatten(queries["rarities"]).to_numpy()
        self._term, unique_terms = pd.factorize(
            pc.list_flatten(queries["terms"]).to_numpy()
        )
        self._wanted = pd.Index(unique_terms)
        self._hits = [
            (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.float32))
        ]
        self._unsorted = 0

    def add(self, keys: np.ndarray, postings: Postings, avg_doc_length: float) -> None:
        """Score a block of documents, identified by ``keys``, against all queries."""
        scorer = _BlockScorer(postings, avg_doc_length)
        # The extra last slot absorbs terms that are not in any query (index -1).
        block_term_idx = np.full(len(self._wanted) + 1, -1, np.int32)
        block_term_idx[self._wanted.get_indexer(postings.terms)] = np.arange(
            len(postings.terms)
        )
        present = np.flatnonzero((block_term_idx >= 0).take(self._term))
        query_terms = _QueryTerms(
            self._seed[present],
            block_term_idx.take(self._term[present]),
            self._rarity[present],
        )
        for query_idx, doc_idx, score in scorer.hits(query_terms, self._floor):
            self._hits.append((query_idx, keys.take(doc_idx), score))
            self._unsorted += len(query_idx)
            if self._unsorted > max(len(self._hits[0][0]), _STEP_ENTRIES):
                self._keep_best()

    def best(self) -> pa.RecordBatch:
        """Return the current top ``hits`` for each ``query`` that has at least one."""
        self._keep_best()
        query_idx, key, score = self._hits[0]
        starts = run_starts(query_idx)
        hits = np.rec.fromarrays([key, score], _HIT_DTYPE)
        packed = _pack_records(hits, np.append(starts, len(query_idx)))
        return pa.record_batch(
            {"query": self._queries[query_idx[starts]], "hits": packed}
        )

    def _keep_best(self) -> None:
        query_idx, key, score = _best(
            *map(np.concatenate, zip(*self._hits)), self._count
        )
        if self._count:
            starts = run_starts(query_idx)
            kth_idx = (
                starts[np.diff(starts, append=len(query_idx)) == self._count]
                + self._count
                - 1
            )
            self._floor[query_idx[kth_idx]] = score[kth_idx]
        self._hits, self._unsorted = [(query_idx, key, score)], 0


def find_similar_texts(
    docs: DataFrame, query_terms: int = 4, top_k: int | None = 12
) -> DataFrame:
    """Search the whole corpus for each ``text``, using exact document frequencies over all rows.

    Returns one row per distinct text that shares a term with another row: its hash ``key``, its
    rarest shared ``term``, and its ``top_k`` best ``neighbours`` as ``key`` and ``score``, in
    descending score order. Duplicate texts all count towards the frequencies, but are queried and
    retrieved only once. Ties in frequency or score are broken by hash.

    Each query has up to ``query_terms`` terms, and every text containing any of them is a
    candidate. If ``top_k`` is ``None``, all candidates are returned. The input is scanned once.
    """
    # Texts with identical query terms share a query. Fetch one extra hit to allow for a self-match.
    count = None if top_k is None else top_k + 1
    other_hits = F.filter("hits", lambda hit: hit["key"] != F.col("key"))
    neighbours = other_hits if top_k is None else F.slice(other_hits, 1, top_k)
    with temporary_stages(docs.sparkSession) as persist_result:
        index = stored(_build_index(docs))
        # Read the parallelism after indexing, once an autoscaling cluster has acquired its executors.
        n_partitions = docs.sparkSession.sparkContext.defaultParallelism
        index = index.withColumn("part", F.expr(f"int(number % {n_partitions})")).drop(
            "number"
        )
        n_rows, n_words = (
            n or 1 for n in index.selectExpr("sum(n_rows)", "sum(n_words)").first()
        )
        terms = stored(_count_shared_terms(index, n_words))
        doc_queries = stored(
            _build_queries(index, terms, n_rows, query_terms), replacing=[terms]
        )
        n_passes = 1 + doc_queries.count() // _PASS_QUERIES
        queries = keep_first(doc_queries.drop("key", "term"), ["query"], ["parts"])
        query_buckets = (
            queries.where(f"pmod(query, {n_passes}) = {bucket}")
            for bucket in range(n_passes)
        )
        top_hits = union_by_name(
            stored(_search(bucket, index, n_partitions, n_words / n_rows, count))
            for bucket in query_buckets
        )
        doc_hits = doc_queries.select("key", "term", "query").join(top_hits, "query")
        return persist_result(
            doc_hits.select("key", "term", neighbours.alias("neighbours"))
        )


def _build_index(docs: DataFrame) -> DataFrame:
    """Build one row per block, with postings for its distinct texts and counts over all its rows."""

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for block_number, batch in enumerate(
            slice_batches_by_bytes(batches, size=_BLOCK_BYTES), partition_id
        ):
            keys = batch["key"].to_numpy()
            keys, first_idx, row_counts = np.unique(
                keys, return_index=True, return_counts=True
            )
            postings = Postings.of(batch["text"].take(first_idx))
            starts = lengths_to_offsets(postings.sizes)[:-1]
            frequency = np.add.reduceat(row_counts.take(postings.owner), starts)
            block = {
                "number": block_number,
                "n_rows": len(batch),
                "n_words": row_counts @ postings.lengths,
                "headings": np.rec.fromarrays(
                    [postings.terms, frequency], _TERM_STATS_DTYPE
                ).tobytes(),
                "keys": keys.tobytes(),
                **{
                    name: _pack_ints(getattr(postings, name))
                    for name in Postings._fields[1:]
                },
            }
            yield pa.RecordBatch.from_pylist([block])

    return docs.selectExpr("xxhash64(text) AS key", "text").mapInArrow(
        build_blocks, _BLOCK_SCHEMA
    )


def _iter_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, Postings]]:
    """Yield the document keys and postings of each index block that has any terms."""
    for block in _iter_single_rows(batches):
        keys = _unpack_records(block["keys"], np.int64)
        terms = _unpack_records(block["headings"], _TERM_STATS_DTYPE)
        if len(terms):
            lengths = _unpack_ints(block["lengths"], len(keys)).astype(np.int64)
            sizes = _unpack_ints(block["sizes"], len(terms)).astype(np.int64)
            posting_arrays = (
                _unpack_ints(block[name], sizes.sum()) for name in ("owner", "repeats")
            )
            yield keys, Postings(terms["term"], lengths, sizes, *posting_arrays)


def _count_shared_terms(index: DataFrame, n_words: int) -> DataFrame:
    """Compute the document ``frequency`` of each term that occurs in at least two rows.

    Partial counts are packed by shard for the shuffle. ``parts`` is a bitmask of the index
    partitions containing the term. Partition ids that are equal modulo 64 share a bit.
    """
    shuffle_partitions = int(
        index.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_shards = max(shuffle_partitions, n_words // _SHARD_WORDS)

    def shard_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_single_rows(batches):
            term_stats = _unpack_records(block["headings"], _TERM_STATS_DTYPE)
            shard = (term_stats["term"] % n_shards).astype(np.min_scalar_type(n_shards))
            order = np.argsort(shard, kind="stable")
            starts = run_starts(shard[order])
            yield pa.record_batch(
                {
                    "shard": shard[order[starts]].astype(np.int32),
                    "bit": block["bit"].to_numpy().repeat(len(starts)),
                    "headings": _pack_records(
                        term_stats.take(order), np.append(starts, len(order))
                    ),
                }
            )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            partial_counts = pa.Table.from_batches(batches)
            term_stats = _unpack_records(partial_counts["headings"], _TERM_STATS_DTYPE)
            bits = (
                partial_counts["bit"]
                .to_numpy()
                .repeat(_record_counts(partial_counts["headings"], _TERM_STATS_DTYPE))
            )
            codes, terms = pd.factorize(term_stats["term"])
            frequency = np.bincount(codes, term_stats["frequency"])
            partition_masks = np.zeros_like(terms)
            np.bitwise_or.at(partition_masks, codes, bits)
            totals = {
                "term": terms,
                "frequency": frequency.astype(np.int64),
                "parts": partition_masks,
            }
            yield pa.record_batch(totals).filter(frequency > 1)

    blocks = index.selectExpr("shiftleft(1L, part % 64) AS bit", "headings")
    partial_counts = blocks.mapInArrow(
        shard_counts, "shard int, bit long, headings binary"
    )
    by_term = partial_counts.repartitionById(n_shards, "shard")
    return by_term.mapInArrow(merge_counts, "term long, frequency long, parts long")


def _build_queries(
    index: DataFrame, terms: DataFrame, n_rows: int, count: int
) -> DataFrame:
    """Return each text's ``count`` rarest shared ``terms``, their partition bitmask and their hash."""

    def select_query_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in map(
            _deduplicate_results,
            iter_complete_groups(map(_deduplicate_results, batches), ["key"]),
        ):
            rows = rows.take(_top_k_indices(rows["key"].to_numpy(), count))
            term, key, frequency, partition_masks = (
                column.to_numpy() for column in rows.columns
            )
            starts = run_starts(key)
            offsets = np.append(starts, len(key))
            yield pa.record_batch(
                {
                    "key": key[starts],
                    "term": term[starts],
                    "parts": np.bitwise_or.reduceat(partition_masks, starts),
                    "terms": pa.ListArray.from_arrays(offsets, term),
                    "rarities": pa.ListArray.from_arrays(
                        offsets, _rarity(frequency, n_rows)
                    ),
                }
            )

    candidate_terms = _select_rare_terms(index, terms, count).join(terms, "term")
    by_key = candidate_terms.repartition("key").sortWithinPartitions(
        "key", "frequency", "term"
    )
    return by_key.mapInArrow(select_query_terms, _QUERY_SCHEMA).withColumn(
        "query", F.xxhash64("terms")
    )


def _search(
    queries: DataFrame,
    index: DataFrame,
    parts: int,
    avg_doc_length: float,
    count: int | None,
) -> DataFrame:
    """Return the top ``count`` ``hits`` per query. Each task scans one partition, block by block.

    The partition count ``parts`` does not grow with the corpus, so neither does query fan-out.
    """

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_batches, search = [], None
        for batch in batches:
            n_queries = batch["keys"].null_count
            if n_queries:
                query_batches.append(
                    batch.select(["query", "terms", "rarities"]).slice(0, n_queries)
                )
            for keys, postings in _iter_blocks(
                [batch.slice(n_queries)] if query_batches else []
            ):
                search = search or _TopKSearch(
                    pa.Table.from_batches(query_batches), count
                )
                search.add(keys, postings, avg_doc_length)
        if search:
            yield from slice_batches_by_bytes([search.best()], "hits")

    def merge_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for partial_hits in iter_complete_groups(batches, ["query"]):
            query_idx, query = pd.factorize(partial_hits["query"].to_numpy())
            hits = _unpack_records(partial_hits["hits"], _HIT_DTYPE)
            query_idx = query_idx.repeat(
                _record_counts(partial_hits["hits"], _HIT_DTYPE)
            )
            query_idx, *top_hits = _best(
                query_idx, hits["key"].copy(), hits["score"].copy(), count
            )
            hits = pa.StructArray.from_arrays(top_hits, _HIT_DTYPE.names)
            hits = pa.ListArray.from_arrays(
                lengths_to_offsets(np.bincount(query_idx)), hits
            )
            yield pa.record_batch({"query": query, "hits": hits})

    target_partitions = (
        f"filter(sequence(0, {parts - 1}), part -> getbit(parts, part % 64) = 1)"
    )
    routed_queries = queries.selectExpr(
        "query", "terms", "rarities", f"explode({target_partitions}) AS part"
    )
    rows = union_by_name(
        [routed_queries, index.drop("n_rows", "n_words")]
    ).repartitionById(parts, "part")
    queries_first = rows.sortWithinPartitions(F.col("query").isNull())
    partial_hits = queries_first.mapInArrow(score_partition, "query long, hits binary")
    return (
        partial_hits.repartition("query")
        .sortWithinPartitions("query")
        .mapInArrow(merge_hits, _TOP_HITS_SCHEMA)
    )


def _best(
    seed: np.ndarray, key: np.ndarray, score: np.ndarray, count: int | None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the top ``count`` distinct hits for each query in ``seed``, in rank order."""
    order = _rank_order(seed, score, key)
    seed, key = seed[order], key[order]
    distinct_idx = run_starts(seed, key)
    top_idx = distinct_idx[_top_k_indices(seed[distinct_idx], count)]
    return seed[top_idx], key[top_idx], score[order[top_idx]]


def _deduplicate_results(
    answers: pa.RecordBatch | pa.Table,
) -> pa.RecordBatch | pa.Table:
    """Drop adjacent duplicate (key, term) rows, emitted when several tasks hold the same text."""
    return answers.take(
        run_starts(answers["key"].to_numpy(), answers["term"].to_numpy())
    )


def _rarity(frequency: np.ndarray, n_rows: int) -> np.ndarray:
    return np.log1p((n_rows - frequency + 0.5) / (frequency + 0.5))


def _rank_order(group: np.ndarray, value: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Argsort by ``group``, descending ``value`` and ``key``.

    Two integer sorts are faster than one multi-column sort.
    """
    # Positive floats sort in the same order as their bit patterns.
    by_value = np.argsort((-value.view(np.int32).astype(np.int64) << 32) + (key >> 32))
    return by_value[np.sort(group[by_value] << 32 | np.arange(len(group))) & 0xFFFFFFFF]


def _top_k_indices(group: np.ndarray, count: int | None) -> np.ndarray:
    """Return the indices of the first ``count`` elements in each run of equal values."""
    starts = run_starts(group)
    return concat_ranges(starts, np.diff(starts, append=len(group)).clip(0, count))


def _pack_records(records: np.ndarray, borders: np.ndarray) -> pa.Array:
    return to_binary_array(records.view(np.uint8), borders * records.itemsize).cast(
        pa.binary()
    )


def _unpack_records(packed: pa.Array | pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    return flatten_to_bytes(packed)[0].view(dtype)


def _record_counts(packed: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    return pc.binary_length(packed).to_numpy() // dtype.itemsize


def _pack_ints(values: np.ndarray) -> bytes:
    """Serialize integers using the smallest dtype that fits the maximum value."""
    return values.astype(np.min_scalar_type(values.max(initial=0))).tobytes()


def _unpack_ints(packed: pa.Array, count: int) -> np.ndarray:
    """Deserialize the ``count`` integers written by :func:`_pack_ints`."""
    data = flatten_to_bytes(packed)[0]
    return data.view(f"u{len(data) // count}")


def _iter_single_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(row, 1) for batch in batches for row in range(len(batch)))


def _select_rare_terms(index: DataFrame, terms: DataFrame, count: int) -> DataFrame:
    """Return (key, term) rows for each text's uncommon terms and ``count`` rarest common terms."""
    broadcast_terms = index.sparkSession.sparkContext.broadcast(
        _collect_common_terms(terms)
    )

    def select_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        seen = set()
        for keys, postings in _iter_blocks(batches):
            is_new = np.array([key not in seen for key in keys.tolist()])
            seen.update(keys.tolist())
            rank = broadcast_terms.value.get_indexer(postings.terms)
            by_rank = np.argsort(rank)
            sizes = postings.sizes[by_rank]
            doc_idx = postings.owner[
                concat_ranges(lengths_to_offsets(postings.sizes)[by_rank], sizes)
            ]
            n_uncommon = postings.sizes[rank < 0].sum()
            common_idx = n_uncommon + np.argsort(doc_idx[n_uncommon:], kind="stable")
            selected_idx = np.append(
                np.arange(n_uncommon),
                common_idx[_top_k_indices(doc_idx[common_idx], count)],
            )
            selected_idx = selected_idx[is_new[doc_idx[selected_idx]]]
            term = postings.terms[
                by_rank[np.searchsorted(sizes.cumsum(), selected_idx, "right")]
            ]
            yield pa.record_batch({"key": keys[doc_idx[selected_idx]], "term": term})

    return index.mapInArrow(select_candidates, "key long, term long")


def _collect_common_terms(terms: DataFrame) -> pd.Index:
    """Collect all terms above a frequency cutoff, rarest first.

    The cutoff is chosen so that at most ``_COMMON_TERMS`` terms reach it.
    """
    magnitude = F.floor(F.log2("frequency")).alias("magnitude")
    capacity, min_magnitude = _COMMON_TERMS, 0
    for level, n_terms in sorted(
        terms.groupBy(magnitude).count().collect(), reverse=True
    ):
        capacity -= n_terms
        if capacity < 0:
            min_magnitude = level + 1
            break
    common_terms = (
        terms.where(magnitude >= min_magnitude).select("frequency", "term").toArrow()
    )
    frequency, term = (column.to_numpy() for column in common_terms.columns)
    return pd.Index(term[np.lexsort([term, frequency])])
