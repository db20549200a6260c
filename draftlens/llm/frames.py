"""Helpers for document keys and for joining results back to DataFrames with arbitrary schemas."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Replaces null ids so that they sort last.
NULL_ID_SENTINEL = 2**63 - 1


def sortable_id(column: str) -> Column:
    """Cast an id column to long, replacing nulls with ``NULL_ID_SENTINEL``."""
    return F.coalesce(F.col(column).cast("long"), F.lit(NULL_ID_SENTINEL))


def document_key() -> dict[str, Column]:
    """Return a composite key of id and text hash, since ids may be null or duplicated."""
    return {"id": sortable_id("doc_id"), "version": F.xxhash64("text")}


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column to its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even with repeated or nested references."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def temp_column_name() -> str:
    """Generate a unique column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def join_lookup(
    df: DataFrame,
    keys: Mapping[str, Column],
    lookup_df: DataFrame,
    build_outputs: Callable[[Column], Column],
) -> DataFrame:
    """Left join ``df`` to ``lookup_df`` and add columns derived from the matching row.

    ``keys`` maps each join key of ``lookup_df`` to an expression over ``df``. ``build_outputs``
    takes the matching row as a struct, or null, and returns a struct of new columns. These replace
    columns with the same names; no other column in ``df`` can collide. Materialise ``lookup_df``
    with ``stored`` so that Spark broadcasts it only if it is small and otherwise splits skewed keys.
    """
    match = temp_column_name()
    result = temp_column_name()
    joined_df = df.join(
        lookup_df.select(F.struct("*").alias(match)),
        _join_condition(keys, match),
        "left",
    )
    joined_df = joined_df.withColumn(result, build_outputs(F.col(match)))
    fields = joined_df.schema[result].dataType.names
    return joined_df.withColumns({name: F.col(result)[name] for name in fields}).drop(
        match, result
    )


def anti_join(
    df: DataFrame, keys: Mapping[str, Column], lookup_df: DataFrame
) -> DataFrame:
    """Return the rows with no match in ``lookup_df``. See :func:`join_lookup` for ``keys``."""
    match = temp_column_name()
    return df.join(
        lookup_df.select(F.struct(*keys).alias(match)),
        _join_condition(keys, match),
        "left_anti",
    )


def semi_join_distinct(
    df: DataFrame, keys: Mapping[str, Column], lookup_df: DataFrame
) -> DataFrame:
    """Return one row of ``df`` per key found in ``lookup_df``, deduplicating before the shuffle."""
    keyed_df = df.select(*alias_columns(keys), F.struct("*").alias("row"))
    order_cols = [f"row.`{name}`" for name in ("lang", "source") if name in df.columns]
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*order_cols, *keys)
    )
    deduplicated_df = keyed_df.withColumn("nth", row_number).filter("nth = 1")
    return deduplicated_df.join(
        lookup_df.select(*keys), list(keys), "left_semi"
    ).select("row.*")


def _join_condition(keys: Mapping[str, Column], match: str) -> Column:
    return reduce(and_, (value == F.col(match)[name] for name, value in keys.items()))
