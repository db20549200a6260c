"""Shared helpers for near-duplicate detection: bounded tiling of groups, and union-find."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftlens.operators.components import connected_components
from draftlens.workspace import stored

# A node represents a set of exact duplicates: its smallest id, plus a key to distinguish equal ids.
LINK_SCHEMA = "id long, key long, root_id long, root_key long"


def assign_tiles(
    nodes: DataFrame, group_cols: Sequence[str], block_rows: int
) -> DataFrame:
    """Assign nodes to tiles ``(low, high)`` so that every pair within a group shares a tile.

    Each group is hash-partitioned into blocks of about ``block_rows`` rows. A tile holds two
    blocks, or one if ``low = high``, and ``second`` flags the rows of the higher block. Most groups
    fit in a single tile.
    """
    large_groups = (
        nodes.groupBy(*group_cols).count().filter(F.col("count") > block_rows)
    )
    num_blocks = F.coalesce(F.ceil(F.col("count") / block_rows), F.lit(1)).cast("int")
    replicated = nodes.join(stored(large_groups), list(group_cols), "left").select(
        *nodes.columns,
        F.pmod(F.xxhash64("id", "key"), num_blocks).cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0), num_blocks - 1)).alias("other"),
    )
    return replicated.select(
        *nodes.columns,
        F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"),
        (F.col("block") > F.col("other")).alias("second"),
    )


class UnionFind:
    """Disjoint sets over a task's rows. Memory is linear in rows, regardless of the link count."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        """Connect row ``a[i]`` with row ``b[i]``."""
        while (disjoint := self.root[a] != self.root[b]).any():
            a = self.root[a[disjoint]]
            b = self.root[b[disjoint]]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(grandparents := self.root[self.root], self.root):
                self.root = grandparents

    def stars(self, ids: np.ndarray, keys: np.ndarray) -> dict[str, np.ndarray]:
        """Return ``LINK_SCHEMA`` columns linking each node to the smallest in its component."""
        order = np.lexsort((keys, ids))
        min_rank = np.full(len(order), len(order))
        np.minimum.at(min_rank, self.root[order], np.arange(len(order)))
        root_idx = order[min_rank[self.root]]
        return {
            "id": ids,
            "key": keys,
            "root_id": ids[root_idx],
            "root_key": keys[root_idx],
        }


def find_component_roots(links: DataFrame) -> DataFrame:
    """Return ``id``, ``key`` and ``root_id`` for every node connected to a smaller node."""
    edges = links.selectExpr(
        "struct(id, key) AS a", "struct(root_id AS id, root_key AS key) AS b"
    )
    return connected_components(edges).selectExpr(
        "node.id", "node.key", "root.id AS root_id"
    )
