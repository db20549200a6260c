"""Fuzzy string matching within an edit distance of one, without a cross join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def find_pairs_within_one_edit(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return all string pairs at edit ``distance`` 0 or 1 between two single-column DataFrames.

    The two columns must have different names. Strings are joined on blocking keys of the form
    (position, string with that character deleted), where position 0 deletes nothing. Two strings
    share a key only if they match, so a common first name does not skew the join.
    """
    (left_col,), (right_col,) = left.columns, right.columns
    same_length = "place, rest"
    left_longer = "0, rest"
    left_shorter = f"place + 1, {left_col}"
    probe_keys = ", ".join(
        f"xxhash64({key})" for key in (same_length, left_longer, left_shorter)
    )
    probes = _generate_deletion_variants(left, left_col).selectExpr(
        left_col, f"stack(3, {probe_keys}) AS key"
    )
    index = _generate_deletion_variants(right, right_col).selectExpr(
        right_col, "xxhash64(place, rest) AS key"
    )
    # Force a sort-merge join: Spark cannot estimate the exploded size, so a broadcast is unsafe.
    pairs = (
        probes.join(index.hint("merge"), "key").select(left_col, right_col).distinct()
    )
    # levenshtein returns -1 above its threshold, so this filter drops rare hash collisions.
    return pairs.withColumn("distance", F.levenshtein(left_col, right_col, 1)).filter(
        "distance >= 0"
    )


def _generate_deletion_variants(df: DataFrame, text_col: str) -> DataFrame:
    """Explode distinct strings by position (``place``), with that character deleted in ``rest``."""
    variant_sql = f"concat(left({text_col}, place - 1), substr({text_col}, place + 1))"
    exploded = df.distinct().withColumn(
        "place", F.expr(f"explode(sequence(0, length({text_col})))")
    )
    return exploded.withColumn("rest", F.expr(variant_sql))
