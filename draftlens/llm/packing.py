"""Pack documents into training sequences together with their BM25 nearest neighbours.

The layout is planned from token counts alone, as *spans*. A span places ``length`` tokens of
document ``row`` at an ``offset``, starting ``left`` tokens before the end of that document. Token
ids are shuffled only in the final step.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import count, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from draftlens.llm.batches import (
    to_binary_array,
    flatten_to_bytes,
    lengths_to_offsets,
    concat_ranges,
    slice_batches_by_bytes,
)
from draftlens.llm.bm25 import SmallIndex, find_similar_texts
from draftlens.llm.tokens import WordCachingTokenizer
from draftlens.operators.joins import lookup_join, union_by_name
from draftlens.operators.ranking import SkewAwareGroups, keep_first
from draftlens.workspace import stored, temporary_stages

PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,"
    " ids binary"
)
# Later rounds fill few windows each. After _DISTRIBUTED_ROUNDS, the rest run in a single task once
# there are at most _CLAIMS_PER_TASK claims. This saves a Spark job per round with the same result.
_DISTRIBUTED_ROUNDS = 2
_CLAIMS_PER_TASK = 200_000
_SPAN = pa.struct([(name, pa.int64()) for name in ("row", "left", "length", "offset")])
_WINDOW_SCHEMA = (
    "lot long, spans array<struct<row: long, left: long, length: long, offset: long>>"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    window: int = 1024,
    end_id: int = 0,
    query_terms: int = 4,
    top_k: int | None = 12,
    rounds: int | None = None,
    shard_windows: int = 256,
) -> DataFrame:
    """Pack all documents, each followed by ``end_id``, into sequences of ``window`` tokens.

    Each document first fills as many whole windows as it can, and its remainder shares a window
    with others. :func:`~draftlens.llm.bm25.find_similar_texts` retrieves each text's exact
    ``top_k`` neighbours from the whole corpus, using its ``query_terms`` rarest terms. In each
    round, every unpacked remainder is a seed that claims its best unpacked neighbours until its
    window is full, splitting the last one. Conflicting claims go to the seed with the
    highest-scoring neighbour, and the other seeds retry. Rounds continue until no window is filled
    or the ``rounds`` limit is reached.

    The leftovers, including duplicate texts, are sorted by rarest term into shards of
    ``shard_windows`` windows. Within a shard, each seed in turn queries with all its terms and
    takes the best unpacked matches. Sequence ids are consecutive from 0, and only the last sequence
    can be partial.

    Returns one row per piece: ``doc_id``, its ``start`` and ``length`` within the document's
    ``doc_tokens``, its ``sequence_id`` and ``offset`` in that sequence, and its ``ids`` as
    little-endian unsigned 32-bit integers.

    Null or empty text encodes to just ``end_id``. A long text is encoded in one task and spans
    multiple sequences. Every row is packed, including duplicates and rows with a null id. Ties are
    broken by a hash of id and text, so the result is independent of partitioning. Other columns are
    not read, and empty input returns no rows.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    id_type = np.min_scalar_type(
        max(end_id, *json.loads(definition)["model"]["vocab"].values())
    )
    broadcast = docs.sparkSession.sparkContext.broadcast({"definition": definition})
    tail_size = F.col("size") % window
    with temporary_stages(docs.sparkSession) as persist:
        similar = find_similar_texts(docs, query_terms, top_k)
        # Persist the token ids only after the BM25 index has been removed from disk.
        encoded = persist(_encode(docs, broadcast, id_type, end_id), compression="zstd")
        tails = encoded.select("key", "lot", "row", tail_size.alias("left")).where(
            "left > 0"
        )
        seeds = stored(
            keep_first(tails, ["key"], ["lot", "row"]).join(similar, "key"), [similar]
        )
        windows, remaining_seeds = fill_windows(seeds, window, rounds)
        full_spans = _single_document_spans(F.col("size"), F.col("size") - tail_size)
        windows.append(encoded.where(F.col("size") >= window).select("lot", full_spans))
        unused = union_by_name([remaining_seeds, tails.join(seeds, "row", "left_anti")])
        unused = unused.select(
            "lot", "term", _single_document_spans(F.col("left"), F.col("left"))
        )
        spans = persist(_assign_positions(union_by_name(windows), unused))

    def split_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_bytes(batches, "ids"):
            yield _split_at_windows(batch, id_type, window)

    def pack_shard(shard: pa.Table) -> pa.Table:
        (batch,) = shard.sort_by("position").combine_chunks().to_batches()
        return pa.Table.from_batches(
            [_fill_shard(batch, _tokenizer(broadcast), id_type, window)]
        )

    packed_spans = _with_token_ids(spans.where("settled"), encoded, id_type)
    pending_spans = _assign_shards(spans.where("NOT settled"), shard_windows * window)
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards = _with_token_ids(pending_spans, encoded, id_type).repartitionById(
        n_partitions, "shard"
    )
    shard_pieces = shards.groupBy("shard").applyInArrow(pack_shard, PIECE_SCHEMA)
    return packed_spans.mapInArrow(split_spans, PIECE_SCHEMA).union(shard_pieces)


def fill_windows(
    seeds: DataFrame, window: int, rounds: int | None
) -> tuple[list[DataFrame], DataFrame]:
    """Return each round's full windows as ``lot`` and ``spans``, and the remaining ``seeds``.

    A seed has a ``row`` id, a remaining token count ``left``, a tie-breaker ``lot``, a ``key`` and
    ``neighbours`` ordered best first. Remainders only shrink, so each round carries forward only
    the links that can still fill a window.
    """
    windows = []
    links = _build_links(seeds)
    previous_stages = []
    for round_idx in islice(count(), rounds):
        proposals = stored(_propose_claims(links, window), replacing=previous_stages)
        claims = proposals.where("length > 0")
        is_last = (
            rounds is None
            and round_idx >= _DISTRIBUTED_ROUNDS
            and claims.count() <= _CLAIMS_PER_TASK
        )
        filled = stored(
            _run_final_rounds(proposals, window)
            if is_last
            else _resolve_claims(claims, window)
        )
        if filled.isEmpty():
            break
        windows.append(filled)
        if is_last:
            break
        links = _remaining_rows(proposals.select(links.columns), filled)
        previous_stages = [proposals]
    return windows, _remaining_rows(seeds, union_by_name(windows)) if windows else seeds


def fill_windows_sequentially(
    index: SmallIndex, sizes: np.ndarray, window: int
) -> Iterator[tuple[int, int, int]]:
    """Fill windows greedily, one at a time, yielding pieces as (text index, start, length).

    A split text seeds the next window. Otherwise the longest does, as it has the most query terms.
    Ties favour the shorter text, so small fragments fill the gaps once a seed has no neighbours.
    """
    remaining, seed = sizes.copy(), sizes.argmax()
    while len(unused := np.flatnonzero(remaining)):
        seed = seed if remaining[seed] else remaining.argmax()
        scores, capacity = index.scores(seed), window
        scores[seed] = np.inf
        for text_idx in unused[
            np.lexsort([remaining[unused], -scores[unused]])[:window]
        ].tolist():
            length = min(remaining[text_idx], capacity)
            yield text_idx, sizes[text_idx] - remaining[text_idx], length
            remaining[text_idx] -= length
            seed, capacity = text_idx, capacity - length
            if not capacity:
                break


def _build_links(seeds: DataFrame) -> DataFrame:
    """Link each ``seed`` to every neighbour's ``row``, and to its own row at ``place`` 0."""
    exploded = seeds.selectExpr("row AS seed", "posexplode(neighbours)")
    exploded = exploded.selectExpr("seed", "pos + 1 AS place", "col.*")
    neighbour_links = exploded.join(seeds.select("key", "row", "left"), "key").drop(
        "key"
    )
    self_links = seeds.selectExpr("row AS seed", "0 AS place", "row", "left", "lot")
    return union_by_name([neighbour_links, self_links])


def _propose_claims(links: DataFrame, window: int) -> DataFrame:
    """Return the links of unpacked seeds that can fill a window. Claims have ``length > 0``."""
    by_seed = Window.partitionBy("seed").orderBy("place")
    running, full = (
        by_seed.rowsBetween(Window.unboundedPreceding, end)
        for end in (0, Window.unboundedFollowing)
    )
    with_offsets = links.withColumns(
        {
            "offset": F.sum("left").over(running) - F.col("left"),
            "seed_lot": F.max("lot").over(full),
            "best": F.max("score").over(full),
            "fills": (F.min("place").over(full) == 0)
            & (F.sum("left").over(full) >= window),
        }
    )
    length = F.expr(f"greatest(least(left, {window} - offset), 0)")
    return with_offsets.where("fills").drop("fills").withColumn("length", length)


def _resolve_claims(claims: DataFrame, window: int) -> DataFrame:
    """Assign each document to its best claim and return the windows whose claims all won."""
    winners = keep_first(claims, ["row"], ["-best", "seed_lot", "seed"])
    windows = winners.groupBy("seed", "seed_lot").agg(
        F.sum("length").alias("won"), _collect_spans()
    )
    return windows.where(F.col("won") == window).selectExpr("seed_lot AS lot", "spans")


def _remaining_rows(df: DataFrame, windows: DataFrame) -> DataFrame:
    """Subtract the tokens packed into ``windows`` from ``left`` and drop fully packed rows."""
    used = (
        windows.select(F.inline("spans"))
        .groupBy("row")
        .agg(F.sum("length").alias("taken"))
    )
    updated = lookup_join(df, used, ["row"]).withColumn(
        "left", F.expr("left - coalesce(taken, 0)")
    )
    return updated.where("left > 0").select(df.columns)


def _run_final_rounds(links: DataFrame, window: int) -> DataFrame:
    """Run all remaining rounds in a single task and return the filled windows."""

    def run_rounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        remaining, neighbours = {}, {}
        for batch in batches:
            for tiebreak, seed, row, size, score in zip(
                *batch.to_pandas().to_dict("list").values()
            ):
                remaining[row] = size
                if row != seed:
                    neighbours.setdefault((tiebreak, seed), {})[row] = score
        if filled := list(_run_local_rounds(neighbours, remaining, window)):
            tiebreaks, spans = zip(*filled)
            yield pa.record_batch(
                {"lot": tiebreaks, "spans": pa.array(spans, pa.list_(_SPAN))}
            )

    sorted_links = links.repartition(1).sortWithinPartitions("seed", "place")
    sorted_links = sorted_links.select("seed_lot", "seed", "row", "left", "score")
    return sorted_links.mapInArrow(run_rounds, _WINDOW_SCHEMA)


def _run_local_rounds(
    neighbours: dict[tuple[int, int], dict[int, float]],
    remaining: dict[int, int],
    window: int,
) -> Iterator[tuple[int, list[tuple[int, int, int, int]]]]:
    """Repeat the logic of :func:`_propose_claims` and :func:`_resolve_claims` in memory.

    ``neighbours`` is keyed by each seed's ``(lot, row)``.
    """
    while neighbours:
        claims, claimed = [], set()
        for (tiebreak, seed), scores in neighbours.items():
            spans, offset = [], 0
            for row in (seed, *scores):
                if length := min(remaining[row], window - offset):
                    spans.append((row, remaining[row], length, offset))
                    offset += length
            if remaining[seed] and offset == window:
                claims.append((-scores[spans[1][0]], tiebreak, seed, spans))
        for _, tiebreak, _, spans in sorted(claims):
            lengths = {row: length for row, _, length, _ in spans}
            if claimed.isdisjoint(lengths):
                remaining.update(
                    {row: remaining[row] - length for row, length in lengths.items()}
                )
                yield tiebreak, spans
            claimed.update(lengths)
        neighbours = {
            (tiebreak, seed): neighbours[tiebreak, seed]
            for _, tiebreak, seed, _ in claims
        }


def _collect_spans() -> Column:
    return F.collect_list(F.struct("row", "left", "length", "offset")).alias("spans")


def _single_document_spans(
    remaining: Column, length: Column, row_col: str = "row"
) -> Column:
    """Build a ``spans`` array holding one contiguous token range from a single document."""
    fields = {
        "row": F.col(row_col),
        "left": remaining,
        "length": length,
        "offset": F.lit(0).cast("long"),
    }
    span = F.struct(*(value.alias(name) for name, value in fields.items()))
    return F.array(span).alias("spans")


def _assign_positions(filled: DataFrame, unused: DataFrame) -> DataFrame:
    """Assign each span a global token ``position``, with full windows (``settled``) first."""
    runs = union_by_name(
        [
            filled.withColumn("settled", F.lit(True)),
            unused.withColumn("settled", F.lit(False)),
        ]
    ).withColumn("tokens", F.expr("aggregate(spans.length, 0L, (a, b) -> a + b)"))
    sort_keys = ["-settled", "term", "lot", "members"]
    runs = stored(runs.withColumn("members", F.size("spans")))
    with_totals = SkewAwareGroups(runs, []).running(
        runs, sort_keys, stop=("sum", "tokens")
    )
    spans = with_totals.select(
        "settled", F.expr("stop - tokens AS first"), F.inline("spans")
    )
    return spans.selectExpr(
        "settled", "row", "left", "length", "first + offset AS position"
    )


def _assign_shards(spans: DataFrame, shard_size: int) -> DataFrame:
    """Assign each span a ``shard`` of ``shard_size`` tokens, splitting it at shard boundaries."""
    shard_ids = (
        f"sequence(position div {shard_size}, (position + length - 1) div {shard_size})"
    )
    start = F.greatest("position", F.col("shard") * shard_size)
    stop = F.least(F.expr("position + length"), (F.col("shard") + 1) * shard_size)
    parts = spans.withColumn("shard", F.explode(F.expr(shard_ids))).withColumns(
        {
            "left": F.expr("left + position") - start,
            "length": stop - start,
            "position": start,
        }
    )
    return parts.withColumn("shard", F.col("shard").cast("int"))


def _with_token_ids(
    spans: DataFrame, encoded: DataFrame, id_type: np.dtype
) -> DataFrame:
    start = F.expr("size - left")
    id_bytes = id_type.itemsize
    return spans.join(encoded, "row").select(
        *spans.drop("settled", "row", "left").columns,
        "doc_id",
        start.alias("start"),
        F.col("size").alias("doc_tokens"),
        F.substring("ids", id_bytes * start + 1, id_bytes * F.col("length")).alias(
            "ids"
        ),
    )


def _encode(
    docs: DataFrame, broadcast: Broadcast, id_type: np.dtype, end_id: int
) -> DataFrame:
    """Encode each document as token ``ids``, with a token count ``size`` and a unique ``row``."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_bytes(batches):
            ids, offsets = _tokenizer(broadcast).encode(batch["text"])
            ids = np.insert(ids.astype(id_type), offsets[1:], end_id)
            sizes = np.diff(offsets) + 1
            packed = to_binary_array(
                ids, id_type.itemsize * lengths_to_offsets(sizes)
            ).cast(pa.binary())
            metadata = batch.drop_columns("text").append_column("size", pa.array(sizes))
            yield metadata.append_column("ids", packed)

    encoded = docs.selectExpr(
        "bigint(doc_id) AS doc_id",
        "xxhash64(text) AS key",
        "xxhash64(text, doc_id) AS lot",
        "text",
    ).mapInArrow(
        encode_batches, "doc_id long, key long, lot long, size long, ids binary"
    )
    return encoded.withColumn("row", F.monotonically_increasing_id())


def _tokenizer(broadcast: Broadcast) -> WordCachingTokenizer:
    # Workers reuse broadcast values across tasks, so the tokenizer's word cache is reused too.
    state = broadcast.value
    if "tokenizer" not in state:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        state["tokenizer"] = WordCachingTokenizer(state["definition"])
    return state["tokenizer"]


def _split_at_windows(
    spans: pa.RecordBatch, id_type: np.dtype, window: int
) -> pa.RecordBatch:
    start, length = (spans[name].to_numpy() for name in ("position", "length"))
    n_windows = (start + length - 1) // window - start // window + 1
    span_idx = np.repeat(np.arange(len(spans)), n_windows)
    seq_id = concat_ranges(start // window, n_windows)
    position = np.maximum(start[span_idx], seq_id * window)
    stop = np.minimum((start + length)[span_idx], (seq_id + 1) * window)
    ids = flatten_to_bytes(spans["ids"])[0].view(id_type)
    return _build_pieces(
        spans,
        span_idx,
        position - start[span_idx],
        stop - position,
        position,
        ids,
        window,
    )


def _fill_shard(
    spans: pa.RecordBatch,
    tokenizer: WordCachingTokenizer,
    id_type: np.dtype,
    window: int,
) -> pa.RecordBatch:
    """Pack a shard's spans into windows, using a BM25 index over their decoded text."""
    ids = flatten_to_bytes(spans["ids"])[0].view(id_type)
    sizes = spans["length"].to_numpy()
    offsets = lengths_to_offsets(sizes)
    index = SmallIndex(tokenizer.decode(ids, offsets))
    span_idx, span_offset, length = np.array(
        list(fill_windows_sequentially(index, sizes, window))
    ).T
    position = spans["position"][0].as_py() + lengths_to_offsets(length)[:-1]
    ids = ids[concat_ranges(offsets[span_idx] + span_offset, length)]
    return _build_pieces(spans, span_idx, span_offset, length, position, ids, window)


def _build_pieces(
    spans: pa.RecordBatch,
    span_idx: np.ndarray,
    span_offset: np.ndarray,
    length: np.ndarray,
    position: np.ndarray,
    ids: np.ndarray,
    window: int,
) -> pa.RecordBatch:
    """Build a ``PIECE_SCHEMA`` batch.

    Piece ``i`` holds ``length[i]`` ids, starting at ``span_offset[i]`` within span ``span_idx[i]``.
    """
    return pa.record_batch(
        {
            "doc_id": spans["doc_id"].take(span_idx),
            "start": spans["start"].to_numpy()[span_idx] + span_offset,
            "length": length,
            "doc_tokens": spans["doc_tokens"].take(span_idx),
            "sequence_id": position // window,
            "offset": position % window,
            "ids": to_binary_array(
                ids.astype("<u4"), 4 * lengths_to_offsets(length)
            ).cast(pa.binary()),
        }
    )
