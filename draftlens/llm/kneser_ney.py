"""A sharded, interpolated modified Kneser-Ney language model (Chen and Goodman, 1998).

N-grams are sharded by the last token of their context. This co-locates each n-gram with the
lower-order n-grams it backs off to, so a shard computes probabilities from local counts alone. A
frequent token's n-grams are split across several shards by the preceding token, and its bigrams are
replicated to each of them.

Within a task, n-grams are the columns of an array: the context in reverse order, zero-padded before
the start of a text, followed by the predicted token. For shuffles and storage they are encoded as
compressed packets of a few bytes per n-gram. A scoring request identifies texts by their index in
the source batch, and its partial sums are routed back to that batch. Each text's key is therefore
sent once and produces one row, however many shards score its n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftlens.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    slice_batches_by_bytes,
)
from draftlens.llm.lexicon import (
    END,
    FIRST_SHAPE,
    FIRST_WORD,
    Lexicon,
    fit_lexicon,
    hash_ngrams,
)
from draftlens.operators.effort import repartition_by_keys
from draftlens.operators.joins import union_by_name
from draftlens.workspace import stored, temporary_stages

# Discounts for counts of 1, 2 and 3+, used when there is too little data to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
_COPIES_PER_TASK = 64
_TOKEN, _COUNT = np.dtype("<u4"), np.dtype("<i8")
# A task scores this many bytes of packets at a time.
_STEP_BYTES = 1 << 20
_COUNT_SCHEMA = "shard int, n long, tokens binary, counts binary"
_REQUEST_SCHEMA = "shard int, lane long, grams long, origin long, keys array<long>, runs binary, tokens binary"
_RESPONSE_SCHEMA = (
    "shard int, origin long, keys array<long>, runs binary, logs array<double>"
)


class LanguageModel(NamedTuple):
    """Unigram probabilities, plus higher-order n-gram ``counts`` partitioned into ``shards``.

    ``reach`` is the number of shards that each token's n-grams are split across. Everything except
    ``counts`` is broadcast, so the vocabulary must fit in one task. Higher-order n-grams need not.
    """

    lexicon: Lexicon
    order: int
    shards: int
    reach: np.ndarray
    token_probabilities: np.ndarray | None = None
    discounts: Mapping[int, Sequence[float]] | None = None
    counts: DataFrame | None = None


class _NgramLevel:
    """A shard's n-grams of a single order. N-grams that share a context must be contiguous."""

    def __init__(
        self, tokens: np.ndarray, counts: np.ndarray, discount: Sequence[float]
    ):
        self._context = len(tokens) - 1
        starts = run_starts(*tokens[:-1])
        discount_mass = _discounts_for_counts(counts, discount)
        totals = np.add.reduceat(counts, starts)
        probs = (counts - discount_mass) / totals.repeat(
            np.diff(starts, append=len(counts))
        )
        self._grams = pd.Index(hash_ngrams(tokens, len(tokens)))
        self._contexts = pd.Index(hash_ngrams(tokens[:, starts], self._context))
        # The last entries are the defaults for unseen n-grams and contexts.
        self._own = np.append(probs, 0.0)
        self._backoff = np.append(np.add.reduceat(discount_mass, starts) / totals, 1.0)

    def probabilities(self, tokens: np.ndarray, lower: np.ndarray) -> np.ndarray:
        """Return the predicted tokens' probabilities, interpolated with the ``lower`` order."""
        tokens = tokens[[*range(self._context), -1]]
        ngram_idx = self._grams.get_indexer(hash_ngrams(tokens, len(tokens)))
        context_idx = self._contexts.get_indexer(hash_ngrams(tokens, self._context))
        return self._own[ngram_idx] + self._backoff[context_idx] * lower


def train(texts: DataFrame, order: int = 3, shard_rows: int = 1 << 20) -> LanguageModel:
    """Train a model of ``order`` 2 to 4 on ``text``, with one shard per ``shard_rows`` tokens."""
    if not 2 <= order <= 4:
        raise ValueError("order must be from 2 to 4")
    with temporary_stages(texts.sparkSession) as persist:
        texts = stored(texts.select("text"), compression="zstd")
        lexicon, max_counts, n_tokens = fit_lexicon(texts)
        shards = 1 + n_tokens // shard_rows
        fanout = np.minimum(
            1 + 2 * max_counts // shard_rows, shards if order > 2 else 1
        )
        model = LanguageModel(lexicon, order, shards, fanout.astype(np.int32))
        model_bc = texts.sparkSession.sparkContext.broadcast(model)
        partial_df, count_dfs = _count_ngrams(texts, model_bc), []
        if order > 2:
            count_dfs.append(persist(_merge_shard_counts(partial_df, order, shards)))
            partial_df = _count_bigrams(count_dfs[0], shards)
        bigrams_df = stored(
            _merge_shard_counts(partial_df, 2, shards), replacing=[texts]
        )
        unigram_probs, order_discounts = _estimate_global_params(
            union_by_name([*count_dfs, bigrams_df]), order, lexicon.size
        )
        counts = union_by_name(
            [*count_dfs, persist(_distribute_bigrams(bigrams_df, model_bc))]
        )
    return model._replace(
        token_probabilities=unigram_probs, discounts=order_discounts, counts=counts
    )


def estimate_shard_replicas(
    texts: DataFrame, model: LanguageModel, fraction: float, lane_grams: int = 4 << 20
) -> list[int]:
    """Estimate the replicas each shard needs to limit a task to ``lane_grams`` n-grams.

    Load is measured on a sampled ``fraction`` of rows. A hot bigram, such as one that makes up a
    third of the corpus, gives its shard proportionally more replicas. Replica counts affect only
    how work is distributed, never the scores.
    """
    requests_df = _build_requests(
        texts.sample(fraction, seed=0),
        _broadcast_model(model),
        np.ones(model.shards, int),
    )
    loads = dict(requests_df.groupBy("shard").sum("grams").collect())
    return [
        1 + int(loads.get(shard, 0) / fraction / lane_grams)
        for shard in range(model.shards)
    ]


def log_perplexities(
    texts: DataFrame,
    model: LanguageModel,
    replicas: Sequence[int] | None = None,
    passes: int = 1,
) -> DataFrame:
    """Return each full ``text``'s ``log_perplexity`` and number of ``tokens``, by ``key``.

    Both include the end-of-text token. N-grams are shuffled to their shards and scored there.
    ``replicas`` gives the number of copies of each shard, across which its requests are split. The
    texts are split across ``passes`` sequential passes, so only one pass's packets are on disk at
    a time.
    """
    model_bc, replicas = _broadcast_model(model), -(
        -np.array(replicas or [1] * model.shards) // passes
    )

    def score_requests(requests: pa.Table, shard: pa.Table) -> pa.Table:
        local_model, log_probs = model_bc.value, []
        ngrams = _counts_by_order(shard) if len(requests) else {}
        levels = [
            _NgramLevel(*ngrams[n], local_model.discounts[n]) for n in sorted(ngrams)
        ]
        for batch in slice_batches_by_bytes(
            requests.to_batches(), "tokens", _STEP_BYTES
        ):
            tokens = _unpack(batch["tokens"], _TOKEN, local_model.order)
            predicted = tokens[-1]
            p = local_model.token_probabilities[predicted]
            for level in levels:
                p = level.probabilities(tokens, p)
            is_rare = (predicted >= FIRST_SHAPE) & (predicted < FIRST_WORD)
            run_offsets = lengths_to_offsets(_unpack(batch["runs"], _TOKEN, 2)[1])
            sums = np.add.reduceat(
                np.log(p) + is_rare * local_model.lexicon.rare_log_share,
                run_offsets[:-1],
            )
            packet_offsets = np.searchsorted(
                run_offsets, lengths_to_offsets(batch["grams"].to_numpy())
            )
            log_probs.append(pa.ListArray.from_arrays(packet_offsets, sums))
        responses = requests.select(["shard", "origin", "keys", "runs"])
        return responses.append_column(
            "logs", pa.chunked_array(log_probs, pa.list_(pa.float64()))
        )

    def score_pass(pass_idx: int) -> DataFrame:
        pass_df = texts.where(f"pmod(xxhash64(key), {passes}) = {pass_idx}")
        return stored(
            _build_requests(pass_df, model_bc, replicas)
            .groupBy("shard", "lane")
            .cogroup(_replicate_shards(model.counts, replicas).groupBy("shard", "lane"))
            .applyInArrow(score_requests, _RESPONSE_SCHEMA)
            .groupBy("origin")
            .applyInArrow(_sum_text_scores, "key long, tokens long, log double")
            .groupBy("key")
            .agg(
                F.expr("-sum(log) / sum(tokens) AS log_perplexity"),
                F.expr("sum(tokens) div count(*) AS tokens"),
            )
        )

    return union_by_name(map(score_pass, range(passes)))


def discounts(frequency: Mapping[int, int]) -> tuple[float, ...]:
    """Estimate the three discounts for one order from its counts of counts 1 to 4."""
    if all(frequency.get(count) for count in range(1, 5)):
        ratio = frequency[1] / (frequency[1] + 2 * frequency[2])
        estimates = tuple(
            k - (k + 1) * ratio * frequency[k + 1] / frequency[k] for k in (1, 2, 3)
        )
        if min(estimates) > 0:
            return estimates
    return _FALLBACK_DISCOUNTS


def _discounts_for_counts(counts: np.ndarray, discount: Sequence[float]) -> np.ndarray:
    return np.array([0.0, *discount]).take(counts, mode="clip")


def _broadcast_model(model: LanguageModel) -> Broadcast:
    return model.counts.sparkSession.sparkContext.broadcast(model._replace(counts=None))


def _count_ngrams(texts: DataFrame, model_bc: Broadcast) -> DataFrame:
    """Count the highest-order n-grams in each batch of texts and pack them by shard."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_bytes(batches):
            tokens, _ = _grams(batch["text"], model_bc.value)
            tokens, counts = _sum_ngram_counts(tokens, np.ones(tokens.shape[1], _COUNT))
            yield _pack_counts(tokens, counts, _shard_of(tokens, model_bc.value))

    return texts.mapInArrow(count_partition, _COUNT_SCHEMA)


def _merge_shard_counts(partial_df: DataFrame, length: int, shards: int) -> DataFrame:
    """Merge partial counts into one sorted packet per shard."""

    def merge_packets(packets: pa.Table) -> pa.Table:
        tokens, counts = _sum_ngram_counts(*_unpack_counts(packets, length))
        shard = np.full(len(counts), packets["shard"][0].as_py())
        return pa.Table.from_batches([_pack_counts(tokens, counts, shard)])

    by_shard = partial_df.repartitionById(shards, "shard").groupBy("shard")
    return by_shard.applyInArrow(merge_packets, _COUNT_SCHEMA)


def _count_bigrams(highest_order_df: DataFrame, shards: int) -> DataFrame:
    """Derive each shard's partial bigram counts, keyed by the first shard of their context."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for packet in slice_batches_by_bytes(batches, "tokens", 1):
            tokens, counts = _unpack_counts(packet, packet["n"][0].as_py())
            while len(tokens) > 2:
                tokens, counts = _lower_order_counts(tokens, counts)
            yield _pack_counts(tokens, counts, hash_ngrams(tokens, 1) % shards)

    return highest_order_df.mapInArrow(count_partition, _COUNT_SCHEMA)


def _distribute_bigrams(bigrams_df: DataFrame, model_bc: Broadcast) -> DataFrame:
    """Replicate each bigram count to every shard that its context is split across."""

    def replicate_bigrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        model = model_bc.value
        for packet in slice_batches_by_bytes(batches, "tokens", 1):
            tokens, counts = _unpack_counts(packet, 2)
            for offset in range(model.reach[tokens[0]].max()):
                needs_replica = model.reach[tokens[0]] > offset
                tokens = tokens[:, needs_replica]
                counts = counts[needs_replica]
                shard = (packet["shard"][0].as_py() + offset) % model.shards
                yield _pack_counts(tokens, counts, np.full(len(counts), shard))

    return bigrams_df.mapInArrow(replicate_bigrams, _COUNT_SCHEMA)


def _estimate_global_params(
    packets_df: DataFrame, order: int, size: int
) -> tuple[np.ndarray, dict[int, tuple[float, ...]]]:
    """Estimate ``size`` unigram probabilities and the per-order discounts across all shards."""

    def compute_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Yield continuation counts for unigrams and counts of counts for higher orders."""
        for packet in slice_batches_by_bytes(batches, "tokens", 1):
            levels = _counts_by_order(packet)
            by_order = {
                length: counts[counts <= 4] for length, (_, counts) in levels.items()
            }
            if 2 in levels:
                by_order[1] = levels[2][0][-1].astype(np.int64)
            for length, values in by_order.items():
                value, frequency = np.unique(values, return_counts=True)
                n = np.full(len(value), length)
                yield pa.record_batch({"n": n, "value": value, "grams": frequency})

    partial_df = packets_df.mapInArrow(
        compute_histograms, "n long, value long, grams long"
    )
    totals = stored(
        partial_df.groupBy("n", "value").agg(F.sum("grams").alias("grams"))
    ).toArrow()
    n, value, frequency = (column.to_numpy() for column in totals.columns)
    counts = np.zeros(size, np.int64)
    counts[value[n == 1]] = frequency[n == 1]
    order_discounts = {1: discounts(dict(enumerate(np.bincount(counts[counts <= 4]))))}
    for length in range(2, order + 1):
        order_discounts[length] = discounts(
            dict(zip(value[n == length], frequency[n == length]))
        )
    if not counts.any():
        return np.full(size, 1 / size), order_discounts
    discount_mass = _discounts_for_counts(counts, order_discounts[1])
    return (
        counts - discount_mass + discount_mass.sum() / size
    ) / counts.sum(), order_discounts


def _replicate_shards(shards: DataFrame, replicas: np.ndarray) -> DataFrame:
    """Copy each row once per replica (``lane``), recursively to limit the fan-out per task."""
    source_df = shards.withColumn("lane", F.lit(0).cast("long"))
    source_replicas = -(-replicas // _COPIES_PER_TASK)
    if source_replicas.max() > 1:
        source_df = repartition_by_keys(
            _replicate_shards(shards, source_replicas), ["shard", "lane"]
        )
    stop, step = (
        F.lit(counts)[F.col("shard")] for counts in (replicas, source_replicas)
    )
    return source_df.withColumn("lane", F.explode(F.sequence("lane", stop - 1, step)))


def _build_requests(
    texts: DataFrame, model_bc: Broadcast, replicas: np.ndarray
) -> DataFrame:
    """Build one request packet of ``grams`` n-grams per shard and source batch (``origin``).

    A run is one text's n-grams within a packet. ``runs`` holds each run's delta-encoded text index
    and its length. A batch's ``keys`` are sent with only one of its packets.
    """

    def build_packets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for batch_idx, batch in enumerate(slice_batches_by_bytes(batches)):
            tokens, counts = _grams(batch["text"], model_bc.value)
            shard, sort_idx = _sort_by_shard(_shard_of(tokens, model_bc.value))
            text_idx = np.arange(len(batch)).repeat(counts)[sort_idx]
            runs = run_starts(shard, text_idx)
            starts = run_starts(shard)
            first_runs = np.searchsorted(runs, starts)
            deltas = np.diff(text_idx[runs], prepend=0)
            sizes = np.diff(runs, append=len(text_idx))
            deltas[first_runs] = text_idx[starts]
            n_keys = len(batch) * (
                np.arange(len(starts)) == (partition_id + batch_idx) % len(starts)
            )
            yield pa.record_batch(
                {
                    "shard": shard[starts],
                    "lane": partition_id % replicas[shard[starts]],
                    "grams": np.diff(starts, append=len(text_idx)),
                    "origin": np.full(len(starts), partition_id << 32 | batch_idx),
                    "keys": pa.ListArray.from_arrays(
                        lengths_to_offsets(n_keys), batch["key"]
                    ),
                    "runs": _pack(np.stack([deltas, sizes]).astype(_TOKEN), first_runs),
                    "tokens": _pack(tokens.take(sort_idx, axis=1), starts),
                }
            )

    # Sort so that a retried task produces the same batches regardless of input row order.
    sorted_df = texts.select("key", "text").sortWithinPartitions("key")
    return sorted_df.mapInArrow(build_packets, _REQUEST_SCHEMA)


def _sum_text_scores(answers: pa.Table) -> pa.Table:
    """Sum one batch's shard responses into the ``tokens`` and ``log`` probability of each text."""
    (batch,) = answers.sort_by("shard").combine_chunks().to_batches()
    keys = batch["keys"].flatten()
    log_probs = batch["logs"].flatten().to_numpy()
    deltas, sizes = _unpack(batch["runs"], _TOKEN, 2)
    prefix_sums = lengths_to_offsets(deltas)
    n_runs = batch["logs"].value_lengths().to_numpy()
    text_idx = prefix_sums[1:] - prefix_sums[lengths_to_offsets(n_runs)[:-1]].repeat(
        n_runs
    )
    tokens = np.bincount(text_idx, sizes).astype(np.int64)
    return pa.table(
        {"key": keys, "tokens": tokens, "log": np.bincount(text_idx, log_probs)}
    )


def _grams(texts: pa.Array, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each predicted token, and the n-gram count per text."""
    (previous, predicted), counts = model.lexicon.grams(texts, 2)
    context = [previous]
    while len(context) < model.order - 1:
        context.append(np.roll(context[-1], 1))
        context[-1][lengths_to_offsets(counts)[:-1]] = 0
    return np.stack([*context, predicted]), counts


def _shard_of(tokens: np.ndarray, model: LanguageModel) -> np.ndarray:
    offset = hash_ngrams(tokens, 2) % model.reach[tokens[0]]
    return (hash_ngrams(tokens, 1) % model.shards + offset) % model.shards


def _sort_by_shard(shard: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted shard ids and their stable sort indices, downcasting for a faster sort."""
    sort_idx = np.argsort(shard.astype(np.min_scalar_type(shard.max())), kind="stable")
    return shard[sort_idx].astype(np.int32), sort_idx


def _sum_ngram_counts(
    tokens: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams in sorted order, with their summed counts."""
    sort_key = np.zeros(len(counts), np.int64)
    for row in tokens:
        bits = int(row.max()).bit_length()
        if int(sort_key.max()).bit_length() + bits > 63:
            sort_key = np.unique(sort_key, return_inverse=True)[1]
        sort_key = sort_key << bits | row
    sort_idx = np.argsort(sort_key)
    starts = run_starts(sort_key[sort_idx])
    return tokens.take(sort_idx[starts], axis=1), np.add.reduceat(
        counts[sort_idx], starts
    )


def _lower_order_counts(
    tokens: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop the earliest token. Use raw counts at a text's start, continuation counts elsewhere."""
    return _sum_ngram_counts(
        np.delete(tokens, -2, axis=0), np.where(tokens[-2] == 0, counts, 1)
    )


def _counts_by_order(
    packets: pa.Table | pa.RecordBatch,
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Return a shard's n-grams and counts by order, deriving those between 2 and the highest."""
    levels, lengths = {}, packets["n"].to_numpy()
    for length in np.unique(lengths).tolist():
        tokens, counts = _unpack_counts(packets.filter(lengths == length), length)
        while True:
            is_unpadded = tokens[-2] > 0
            levels[len(tokens)] = (
                tokens.compress(is_unpadded, axis=1),
                counts[is_unpadded],
            )
            if len(tokens) <= 3:
                break
            tokens, counts = _lower_order_counts(tokens, counts)
    return levels


def _pack_counts(
    tokens: np.ndarray, counts: np.ndarray, shard: np.ndarray
) -> pa.RecordBatch:
    shard, sort_idx = _sort_by_shard(shard)
    starts = run_starts(shard)
    return pa.record_batch(
        {
            "shard": shard[starts],
            "n": np.full(len(starts), len(tokens)),
            "tokens": _pack(tokens.take(sort_idx, axis=1), starts),
            "counts": _pack(counts[sort_idx], starts),
        }
    )


def _unpack_counts(
    packets: pa.Table | pa.RecordBatch, length: int
) -> tuple[np.ndarray, np.ndarray]:
    return (
        _unpack(packets["tokens"], _TOKEN, length),
        _unpack(packets["counts"], _COUNT, 1)[0],
    )


def _pack(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Compress ``values`` into one packet per start offset.

    Most values are small, so splitting them into byte planes lets the high bytes compress well.
    """
    params = zstandard.ZstdCompressionParameters.from_level(1, min_match=7)
    compressor = zstandard.ZstdCompressor(compression_params=params)
    packets = []
    planes = [(values >> 8 * byte).astype(np.uint8) for byte in range(values.itemsize)]
    for start, end in pairwise([*starts, values.shape[-1]]):
        stream = compressor.compressobj(values[..., start:end].nbytes)
        blocks = (
            stream.compress(plane[..., start:end].tobytes())
            + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
            for plane in planes
        )
        packets.append(b"".join(blocks) + stream.flush())
    return pa.array(packets, pa.binary())


def _unpack(
    packets: pa.Array | pa.ChunkedArray, dtype: np.dtype, rows: int
) -> np.ndarray:
    decompress = zstandard.ZstdDecompressor().decompress
    chunks = [
        np.frombuffer(decompress(packet), np.uint8).reshape(dtype.itemsize, rows, -1)
        for packet in packets.to_pylist()
    ]
    return (
        np.stack(np.concatenate(chunks, axis=2), axis=2).view(dtype).reshape(rows, -1)
    )
