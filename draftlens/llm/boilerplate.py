"""Remove boilerplate lines that repeat across a host's pages, such as menus and footers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from draftlens.llm.frames import join_lookup
from draftlens.llm.words import WHITE_SPACE
from draftlens.operators.joins import lookup_join
from draftlens.workspace import stored


def drop_boilerplate(
    docs: DataFrame,
    host_col: str = "source",
    max_ratio: float = 0.02,
    min_pages: int = 3,
) -> DataFrame:
    """Remove lines from ``text`` that appear on more than ``max_ratio`` of their host's pages.

    A line must also appear on at least ``min_pages`` pages, so small hosts do not lose all their
    text. Lines are split on ``\\n`` and compared after trimming whitespace. Blank lines and lines
    exactly at the ratio are kept.

    Returns every row with the cleaned ``text`` and a ``dropped_lines`` count, overwriting any
    column of that name. Null text stays null, and a page containing only boilerplate becomes empty.
    Every row counts as a page, including duplicates and rows without text. Rows with a null host
    are grouped as one host. Long texts are not split across tasks. Empty input returns no rows.
    """
    # A host has at most (mean lines per page) / max_ratio boilerplate lines, regardless of page count.
    lines_by_host = (
        find_boilerplate_lines(docs, host_col, max_ratio, min_pages)
        .groupBy("site")
        .agg(F.sort_array(F.collect_list("line")).alias("lines"))
    )

    def clean_text(match: Column) -> Column:
        lines = F.split("text", "\n")
        content_lines = F.filter(
            lines, lambda line: ~_sorted_contains(match["lines"], _line_key(line))
        )
        # Bind the filtered lines with a single-element transform so they are evaluated only once.
        result = F.transform(
            F.array(content_lines),
            lambda arr: _result_struct(
                F.array_join(arr, "\n"), F.size(lines) - F.size(arr)
            ),
        )[0]
        skip_cleaning = match.isNull() | F.col("text").isNull()
        return F.when(skip_cleaning, _result_struct(F.col("text"), F.lit(0))).otherwise(
            result
        )

    return join_lookup(
        docs, {"site": F.xxhash64(host_col)}, stored(lines_by_host), clean_text
    )


def find_boilerplate_lines(
    docs: DataFrame, host_col: str, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return each host's boilerplate lines as ``site`` and ``line`` hashes.

    ``pages`` counts the pages containing the line, and ``site_pages`` is the host's total.
    """
    site = F.xxhash64(host_col).alias("site")
    line_hashes = F.array_distinct(F.transform(F.split("text", "\n"), _line_key))
    frequent_lines = (
        docs.select(site, F.explode_outer(line_hashes).alias("line"))
        .dropna()
        .groupBy("site", "line")
        .agg(F.count("*").alias("pages"))
        .filter(F.col("pages") >= min_pages)
    )
    site_totals = docs.groupBy(site).agg(F.count("*").alias("site_pages"))
    line_stats = lookup_join(frequent_lines, site_totals, ["site"], "inner")
    return line_stats.filter(F.col("pages") / F.col("site_pages") > max_ratio)


def _result_struct(text: Column, n_dropped: Column) -> Column:
    return F.struct(text.alias("text"), n_dropped.cast("long").alias("dropped_lines"))


def _line_key(line: Column) -> Column:
    trimmed = F.btrim(line, F.lit(WHITE_SPACE))
    return F.when(trimmed != "", F.xxhash64(trimmed))


def _sorted_contains(sorted_array: Column, value: Column) -> Column:
    """Check whether ``sorted_array`` contains ``value``.

    Binary search keeps the cost near linear for long pages on hosts with many boilerplate lines.
    """

    def binary_search(target: Column) -> Column:
        def advance(idx: Column, exponent: Column) -> Column:
            next_idx = idx + F.pow(F.lit(2), exponent).cast("int")
            return F.when(F.get(sorted_array, next_idx) <= target, next_idx).otherwise(
                idx
            )

        exponents = F.sequence(
            F.ceil(F.log2(F.size(sorted_array))), F.lit(0), F.lit(-1)
        )
        return F.get(
            sorted_array, F.aggregate(exponents, F.lit(0), advance)
        ).eqNullSafe(target)

    return F.exists(F.array(value), binary_search)
