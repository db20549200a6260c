"""Partition documents into evenly sized shards, co-locating linked documents.

Uses balanced label propagation (Ugander and Backstrom, 2013): each node proposes a move to the
shard with most of its neighbours, and moves are accepted subject to quotas on the flows between
shards. Nodes move individually and never with a negative gain, so full shards cannot free capacity
for a group. Nodes are therefore initially grouped with their smallest-id neighbour, and shards are
filled one group at a time.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from itertools import accumulate, count
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from draftlens.operators.joins import lookup_join
from draftlens.operators.ranking import SkewAwareGroups
from draftlens.workspace import stored, temporary_stages

logger = logging.getLogger(__name__)

_GAIN_CLASSES = 8
# Hash bits used to bucket running totals, which bounds the size of the broadcast offsets table.
_BUCKET_BITS = 13


class Quotas(NamedTuple):
    """Shard size bounds in bytes (``least``, ``most``) and freely assignable bytes (``spare``)."""

    least: float
    most: float
    spare: int


def shard_documents(
    docs: DataFrame,
    links: DataFrame | None = None,
    shards: int = 8,
    tolerance: float = 0.01,
    max_passes: int = 10,
) -> DataFrame:
    """Partition documents into ``shards`` of similar byte size, minimising cross-shard ``links``.

    ``links`` has document id columns ``a`` and ``b``. By default, exact duplicates are linked.
    Linked documents are distributed evenly, then moved as long as every shard can stay within
    ``tolerance`` of its target size, so a group too large for one shard is split. Unlinked
    documents fill the remaining capacity. No shard ends outside that range by more than one
    document. The number of cut links is logged, as a warning if ``max_passes`` stopped the moves.

    Returns one row per input row: ``doc_id``, ``size`` (text bytes plus one for a separator),
    ``text_crc32``, ``shard`` and ``slot``, a contiguous index within the shard in hashed order.

    Null texts are treated as empty, and long texts are never split. Linked rows with the same id
    move together. Moves with zero gain are skipped, and ties between target shards are broken by
    hash. Rows with a null id have no links, and links to unknown ids are ignored. Other columns
    are not read. Empty input returns no rows.
    """
    content = F.coalesce("text", F.lit("")).cast("binary")
    with temporary_stages(docs.sparkSession) as keep:
        metadata = stored(
            docs.select(
                "doc_id",
                (F.length(content).cast("long") + 1).alias("size"),
                F.crc32(content).alias("text_crc32"),
                F.xxhash64(content).alias("text_hash"),
            )
        )
        total_bytes = metadata.agg(F.sum("size")).first()[0] or 0
        links = link_exact_duplicates(metadata) if links is None else links
        symmetric_links = links.filter("a != b").selectExpr(
            "stack(2, a, b, b, a) AS (doc_id, other)"
        )
        edges = stored(symmetric_links.distinct())
        hubs = edges.groupBy("doc_id").agg(
            F.least("doc_id", F.min("other")).alias("hub")
        )
        nodes = lookup_join(metadata, hubs, ["doc_id"], "inner").groupBy(
            "doc_id", "hub"
        )
        initial_assignments = stored(
            _assign_initial_shards(
                stored(nodes.agg(F.sum("size").alias("size"))), shards
            )
        )
        unlinked_bytes = total_bytes - sum(
            _collect_shard_loads(initial_assignments, shards)
        )
        quotas = Quotas(
            total_bytes / shards * (1 - tolerance),
            total_bytes / shards * (1 + tolerance),
            unlinked_bytes,
        )
        assignments, loads = propagate_labels(
            initial_assignments, edges, shards, quotas, max_passes
        )

        metadata = stored(
            metadata.join(assignments.select("doc_id", "shard"), "doc_id", "left")
        )
        unlinked = _running_total(
            metadata.filter("shard IS NULL"), "size", [], _BUCKET_BITS
        )
        unlinked_assignments = _assign_by_capacity(
            unlinked, _balancing_capacities(loads, total_bytes)
        ).select(metadata.columns)
        sharded = stored(
            metadata.filter("shard IS NOT NULL").unionByName(unlinked_assignments)
        )
        bucket_bits = max(1, _BUCKET_BITS - (shards - 1).bit_length())
        numbered = _running_total(
            sharded.withColumn("one", F.lit(1)), "one", ["shard"], bucket_bits
        )
        return keep(
            numbered.selectExpr(
                "doc_id", "size", "text_crc32", "shard", "before AS slot"
            )
        )


def link_exact_duplicates(df: DataFrame) -> DataFrame:
    """Link each exact duplicate to the smallest id in its group, giving one link per member."""
    join_keys = ["text_hash", "text_crc32", "size"]
    groups = df.groupBy(*join_keys).agg(
        F.min("doc_id").alias("b"), F.max("doc_id").alias("last")
    )
    return lookup_join(df, groups.filter("b < last"), join_keys, "inner").selectExpr(
        "doc_id AS a", "b"
    )


def propagate_labels(
    assignments: DataFrame,
    edges: DataFrame,
    shards: int,
    quotas: Quotas,
    max_passes: int,
) -> tuple[DataFrame, list[int]]:
    """Refine the shard ``assignments`` and return them with each shard's resulting size in bytes.

    Stops when no node gains by moving, when two consecutive passes accept no moves, or after
    ``max_passes``. Only aggregates per shard pair and priority are collected to the driver.
    """
    loads = _collect_shard_loads(assignments, shards)
    idle_passes = 0
    for step in count():
        proposals = stored(
            _propose_moves(assignments, edges, shards, follow_smaller=step % 2 == 0)
        )
        sums = (F.sum(name).alias(name) for name in ("size", "cut", "restless"))
        flows = proposals.groupBy("shard", "target", "priority").agg(*sums).collect()
        cutoffs, new_loads = admit_moves(
            [flow for flow in flows if flow.target is not None], loads, quotas
        )
        idle_passes = 0 if cutoffs else idle_passes + 1
        converged = idle_passes == 2 or not any(flow.restless for flow in flows)
        if converged or step == max_passes:
            level = logging.INFO if converged else logging.WARNING
            cut_edges = sum(f.cut for f in flows)
            logger.log(
                level,
                "%d links are cut after %d of %d passes",
                cut_edges // 2,
                step,
                max_passes,
            )
            return assignments, loads
        if cutoffs:
            pair_keys = [shard * shards + target for shard, target in cutoffs]
            cutoff_by_pair = F.map_from_arrays(
                F.lit(pair_keys), F.lit(list(cutoffs.values()))
            )
            cutoff = cutoff_by_pair[F.col("shard") * shards + F.col("target")]
            moves = proposals.filter(F.col("priority") >= cutoff)
            updated = assignments.join(
                moves.select("doc_id", "target"), "doc_id", "left"
            )
            updated = updated.selectExpr(
                "doc_id", "size", "coalesce(target, shard) AS shard"
            )
            assignments = stored(updated, replacing=[proposals])
            loads = new_loads


def admit_moves(
    flows: Sequence[Row], loads: Sequence[int], quotas: Quotas
) -> tuple[dict[tuple[int, int], int], list[int]]:
    """Return the minimum accepted priority for each shard pair, and the resulting shard loads.

    All flows are accepted initially, so full shards can still swap nodes. A shard that exceeds its
    quota then rejects its lowest-priority inflow. If the spare bytes cannot cover the underfilled
    shards, the least loaded cancels its lowest-priority outflow. This repeats until neither applies.
    """
    new_loads = list(loads)
    accepted = set(range(len(flows)))
    flows = sorted(flows, key=lambda flow: (-flow.priority, flow.shard, flow.target))
    inflows = [[] for _ in loads]
    outflows = [[] for _ in loads]
    for flow_idx, flow in enumerate(flows):
        inflows[flow.target].append(flow_idx)
        outflows[flow.shard].append(flow_idx)
        new_loads[flow.shard] -= flow.size
        new_loads[flow.target] += flow.size

    def find_violating_flows() -> list[int] | None:
        for shard, load in enumerate(new_loads):
            if load > max(quotas.most, loads[shard]):
                return inflows[shard]
        underfilled = [
            (load, n)
            for n, load in enumerate(new_loads)
            if load < min(quotas.least, loads[n])
        ]
        deficit = sum(max(0.0, quotas.least - load) for load in new_loads)
        return (
            outflows[min(underfilled)[1]]
            if underfilled and deficit > quotas.spare
            else None
        )

    while violating_flows := find_violating_flows():
        if (flow_idx := violating_flows.pop()) in accepted:
            accepted.remove(flow_idx)
            new_loads[flows[flow_idx].shard] += flows[flow_idx].size
            new_loads[flows[flow_idx].target] -= flows[flow_idx].size
    return {
        (flows[n].shard, flows[n].target): flows[n].priority for n in sorted(accepted)
    }, new_loads


def _assign_initial_shards(nodes: DataFrame, shards: int) -> DataFrame:
    """Fill shards evenly by group, sorting each hub mid-group in case the group is split."""
    total_bytes = nodes.agg(F.sum("size")).first()[0] or 0
    sort_key = F.when(F.col("doc_id") != F.col("hub"), F.xxhash64("doc_id")).otherwise(
        0
    )
    keyed = nodes.withColumns({"lot": F.xxhash64("hub"), "seat": sort_key})
    running_totals = SkewAwareGroups(keyed, []).running(
        keyed, ["lot", "seat", "doc_id"], upto=("sum", "size")
    )
    assignments = _assign_by_capacity(
        running_totals.withColumn("before", F.expr("upto - size")),
        [total_bytes / shards] * shards,
    )
    return assignments.select("doc_id", "size", "shard")


def _collect_shard_loads(assignments: DataFrame, shards: int) -> list[int]:
    bytes_by_shard = dict(assignments.groupBy("shard").sum("size").collect())
    return [bytes_by_shard.get(shard, 0) for shard in range(shards)]


def _propose_moves(
    assignments: DataFrame, edges: DataFrame, shards: int, follow_smaller: bool
) -> DataFrame:
    """Propose a ``target`` shard and a ``priority`` for each node with ``cut`` links.

    ``restless`` flags nodes with more neighbours in another shard. ``target`` is null if the node
    cannot move in this pass. Passes alternate between following smaller and larger ids, which
    prevents two neighbours from swapping shards indefinitely.
    """
    can_follow = (F.col("other") < F.col("doc_id")) == follow_smaller
    neighbour_counts = (
        edges.join(
            assignments.selectExpr("doc_id AS other", "shard AS target"), "other"
        )
        .groupBy("doc_id", "target")
        .agg(F.count("*").alias("pull"), F.bool_or(can_follow).alias("led"))
    )
    boundary_nodes = (
        neighbour_counts.join(assignments, "doc_id")
        .groupBy("doc_id", "size", "shard")
        .agg(
            F.expr("max(if(target = shard, pull, 0)) AS own"),
            F.expr("sum(if(target = shard, 0, pull)) AS cut"),
            F.expr("max(pull) AS most"),
            F.expr(
                "max(if(led, struct(pull, hash(doc_id, target) AS lot, target), NULL)) AS best"
            ),
        )
        .filter("cut > 0")
    )
    # Split each flow into hash buckets so that it can be partially accepted under a quota.
    num_buckets = max(1, min(256, (1 << 14) // shards**2))
    gain = F.col("best.pull") - F.col("own")
    gain_class = F.least(F.floor(F.log2(gain)), F.lit(_GAIN_CLASSES - 1))
    priority = gain_class * num_buckets + F.pmod(F.hash("doc_id"), num_buckets)
    return boundary_nodes.select(
        "doc_id",
        "size",
        "shard",
        "cut",
        F.expr("int(most > own) AS restless"),
        F.when(gain > 0, F.col("best.target")).alias("target"),
        F.when(gain > 0, priority).alias("priority"),
    )


def _balancing_capacities(loads: Sequence[int], total_bytes: int) -> list[float]:
    """Return the bytes to add per shard to equalise the least loaded and reach ``total_bytes``."""
    remaining_bytes, target_load = total_bytes, 0.0
    for num_overloaded, load in enumerate(sorted(loads, reverse=True)):
        target_load = remaining_bytes / (len(loads) - num_overloaded)
        if load <= target_load:
            break
        remaining_bytes -= load
    return [max(0.0, target_load - load) for load in loads]


def _assign_by_capacity(df: DataFrame, capacities: Sequence[float]) -> DataFrame:
    """Range-partition rows by byte offset (``before``) into shards of the given ``capacities``."""
    midpoint = F.col("before") + F.col("size") / 2
    upper_bounds = F.array(*map(F.lit, accumulate(capacities)))
    shard = F.least(
        F.size(F.filter(upper_bounds, lambda bound: bound <= midpoint)),
        F.lit(len(capacities) - 1),
    )
    return df.withColumn("shard", shard)


def _running_total(
    df: DataFrame, value_col: str, keys: list[str], bucket_bits: int
) -> DataFrame:
    """Add ``before``, the exclusive running sum of ``value_col`` per key, in hashed order."""
    df = df.withColumn("lot", F.xxhash64(*df.columns))
    df = df.withColumn("bucket", F.shiftright("lot", 64 - bucket_bits))
    offset_window = Window.partitionBy(*keys).orderBy("bucket")
    offsets = (
        df.groupBy(*keys, "bucket")
        .agg(F.sum(value_col).alias("own"))
        .select(
            *keys,
            "bucket",
            (F.sum("own").over(offset_window) - F.col("own")).alias("offset"),
        )
    )
    bucket_window = Window.partitionBy(*keys, "bucket").orderBy("lot", "doc_id")
    running_sum = F.sum(value_col).over(
        bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    joined = df.join(F.broadcast(offsets), [*keys, "bucket"])
    return joined.withColumn("before", F.col("offset") + running_sum - F.col(value_col))
