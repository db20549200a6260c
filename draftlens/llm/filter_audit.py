"""Audit the overlap between cleaning filters and what each removes in every possible order.

Each document is evaluated once, producing a bitmask of the filters it fails. All filter orders are
then evaluated from the counts per bitmask, without rescanning the documents.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from draftlens.llm.frames import document_key, let, alias_columns
from draftlens.llm.tries import find_exact_duplicates
from draftlens.llm.words import split_words
from draftlens.operators.joins import lookup_join

# Seven filters have 5,040 permutations.
MAX_FILTERS = 7


def standard_filters() -> dict[str, Column]:
    """Return ``text`` failure conditions: A short, B repetitive, C excess uppercase, D symbols."""
    text = F.coalesce("text", F.lit(""))
    words = split_words(text)
    return {
        "A": ~text.rlike(r"\A(?:[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++){200}"),
        "B": let(
            words,
            lambda arr: 2 * F.size(F.array_distinct(arr)).cast("long") < F.size(arr),
        ),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")).cast("long")
        > 3 * F.length(text).cast("long"),
        "D": text.rlike("[#$%&*|]"),
    }


def audit_filters(
    docs: DataFrame,
    labels: DataFrame,
    filters: Mapping[str, Column] | None = None,
    duplicates: str = "E",
    part: str = "lang",
) -> DataFrame:
    """Count the documents kept and removed at each step of every filter order, per ``part``.

    ``filters`` maps a letter to a failure condition; a null result passes. ``duplicates`` names an
    additional filter that fails a document if its text occurs under a smaller ``doc_id`` anywhere
    in the table, whether or not that other document is removed.

    Returns one row per ``part``, ``filter_order`` and ``step``, with these document counts:

    - ``kept`` after the step, and ``removed`` by it;
    - ``redundant``: fail this filter but were removed by an earlier step;
    - ``unique_fails``: fail only this filter;
    - ``good_lost`` and ``toxic_lost``: removed here, with ``quality`` or ``toxic`` 1 in ``labels``;
    - ``shapley``: this filter's ``removed`` summed over all orders.

    A null text or part is treated as an empty string. A long text is read in full by one task.
    Every row is counted, including repeats, but rows that share an id are not duplicates of each
    other, and a null id sorts last. A document has a label if any of its rows in ``labels`` has it.
    Other columns are read only by the filters, and empty input returns no rows.
    """
    filters = standard_filters() if filters is None else filters
    filter_codes = [*filters, duplicates]
    if (
        len(set("".join(filter_codes))) != len(filter_codes)
        or len(filter_codes) > MAX_FILTERS
    ):
        raise ValueError(
            f"Give up to {MAX_FILTERS} filters, each under a letter of its own"
        )
    doc_labels_df = labels.groupBy("doc_id").agg(
        F.expr("bool_or(quality = 1) AS good"), F.expr("bool_or(toxic = 1) AS toxic")
    )
    mask_counts_df = (
        lookup_join(
            compute_failure_masks(docs, list(filters.values()), part),
            doc_labels_df,
            ["doc_id"],
        )
        .groupBy("part", "mask")
        .agg(
            F.expr("count(*) AS documents"),
            F.expr("count_if(good) AS good"),
            F.expr("count_if(toxic) AS toxic"),
        )
    )
    return _evaluate_filter_orders(mask_counts_df, "".join(filter_codes))


def compute_failure_masks(
    docs: DataFrame, conditions: Sequence[Column], part: str = "lang"
) -> DataFrame:
    """Return ``doc_id``, ``part`` and ``mask`` (one bit per condition, then a duplicate bit)."""
    bits = (
        F.when(condition, 1 << i).otherwise(0) for i, condition in enumerate(conditions)
    )
    masks_df = docs.select(
        "doc_id",
        *alias_columns(document_key()),
        F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        sum(bits, F.lit(0)).alias("mask"),
    )
    duplicates_df = find_exact_duplicates(docs).withColumn(
        "copy_bit", F.lit(1 << len(conditions))
    )
    flagged_df = lookup_join(masks_df, duplicates_df, ["id", "version"])
    return flagged_df.selectExpr(
        "doc_id", "part", "mask + coalesce(copy_bit, 0) AS mask"
    )


def _evaluate_filter_orders(mask_counts_df: DataFrame, filter_codes: str) -> DataFrame:
    """Evaluate every permutation of ``filter_codes`` on each part's small set of bitmasks."""
    orders = F.split(F.lit(" ".join(map("".join, permutations(filter_codes)))), " ")
    steps = F.sequence(F.lit(1), F.lit(len(filter_codes)))

    def fails_at(step: Column) -> Column:
        position = F.instr(F.lit(filter_codes), F.substring("filter_order", step, 1))
        return F.getbit("mask", position - 1) == 1

    exploded_df = (
        mask_counts_df.withColumn("filter_order", F.explode(orders))
        .withColumn("failed_steps", F.filter(steps, fails_at))
        .withColumn("step", F.explode(steps))
    )
    n_failures = F.size("failed_steps")
    first_failure = F.array_min("failed_steps")
    fails = F.array_contains("failed_steps", F.col("step"))
    removed = first_failure == F.col("step")

    def sum_if(condition: Column, value: Column = F.col("documents")) -> Column:
        return F.sum(F.when(condition, value).otherwise(0))

    # Each filter that a document fails is its first failure in an equal share of the permutations.
    shapley_weight = F.try_divide(
        F.lit(math.factorial(len(filter_codes))), n_failures
    ).cast("long")
    return exploded_df.groupBy("part", "filter_order", "step").agg(
        sum_if(first_failure.isNull() | (first_failure > F.col("step"))).alias("kept"),
        sum_if(removed).alias("removed"),
        sum_if(fails & ~removed).alias("redundant"),
        sum_if(fails & (n_failures == 1)).alias("unique_fails"),
        sum_if(removed, F.col("good")).alias("good_lost"),
        sum_if(removed, F.col("toxic")).alias("toxic_lost"),
        sum_if(fails, F.col("documents") * shapley_weight).alias("shapley"),
    )
