"""Hash bucketing of the pick log into task-sized groups of complete drafts from one market.

Drafts in a market mostly pick the same players, so a bucket has many picks but few distinct names.
Per-name lookup data can therefore be sent to each bucket without reshuffling the picks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftlens.operators.ranking import (
    DEFAULT_MAX_GROUP_ROWS,
    MAX_GROUP_ROWS_KEY,
    SkewAwareGroups,
)
from draftlens.workspace import stored

BUCKET_KEYS = ["market_id", "bundle"]


class DraftBuckets(SkewAwareGroups):
    """Hash buckets of ``picks``, sized to average at most half the group row limit."""

    def __init__(self, picks: DataFrame, fan_out: int = 1):
        max_rows = int(
            picks.sparkSession.conf.get(MAX_GROUP_ROWS_KEY, str(DEFAULT_MAX_GROUP_ROWS))
        )
        bucket_count = F.expr(f"ceil(2 * count(*) / {max_rows}) AS _bundles")
        split_markets = stored(
            picks.groupBy("market_id").agg(bucket_count).filter("_bundles > 1")
        )
        self._divided = None if split_markets.isEmpty() else split_markets
        super().__init__(self.label(picks), BUCKET_KEYS, fan_out)

    def label(self, df: DataFrame) -> DataFrame:
        """Add a ``bundle`` column with the bucket id of each row's draft."""
        if self._divided is None:
            # Avoid a literal: Spark would drop it from downstream keys, causing an extra shuffle.
            return df.withColumn("bundle", F.expr("pmod(xxhash64(draft_id), 1)"))
        bucket_id = F.expr("pmod(xxhash64(draft_id), coalesce(_bundles, 1)) AS bundle")
        return df.join(self._divided, "market_id", "left").select(
            *df.columns, bucket_id
        )
