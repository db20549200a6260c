"""Apply a table-valued Python model to each group."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import draftlens
from draftlens.operators.effort import repartition_by_keys

GroupModel = Callable[[dict[str, np.ndarray]], Mapping[str, ArrayLike]]

_GROUP_START_COLUMN = "_opens_group"


def ship_library() -> None:
    """Register the library for pickling by value, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(draftlens)


def group_apply(
    df: DataFrame,
    keys: Sequence[str],
    model: GroupModel,
    schema: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Call ``model`` once per group and return its output rows, prefixed with the group keys.

    The model receives the group's non-key columns as NumPy arrays, with the rows sorted by those
    columns. It returns the columns declared in ``schema`` as a dict or a pandas DataFrame, with
    any number of rows. NaN is converted to null.

    Each group must fit in one task, so pre-aggregate to a bounded size, such as one row per day.
    Many groups share one Arrow batch, which is much cheaper than ``applyInPandas`` for small
    groups. ``num_partitions`` defaults to the number of shuffle partitions.
    """
    input_cols = [name for name in df.columns if name not in keys]
    model_schema = StructType.fromDDL(schema)
    output_schema = StructType(
        [*(df.schema[key] for key in keys), *model_schema]
    ).toNullable()
    fields = list(to_arrow_schema(model_schema))

    def apply_model(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for input_table, offsets in _iter_complete_groups(batches):
            columns = {name: input_table[name].to_numpy() for name in input_cols}
            results = [
                model({name: values[start:end] for name, values in columns.items()})
                for start, end in pairwise(offsets)
            ]
            sizes = [len(result[fields[0].name]) for result in results]
            if any(sizes):
                output_table = input_table.select(keys).take(
                    np.repeat(offsets[:-1], sizes)
                )
                for field in fields:
                    chunks = [
                        result[field.name]
                        for result, size in zip(results, sizes)
                        if size
                    ]
                    values = pa.array(np.concatenate(chunks), from_pandas=True).cast(
                        field.type
                    )
                    output_table = output_table.append_column(field, values)
                yield from output_table.to_batches()

    ship_library()
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*input_cols))
    flagged = repartition_by_keys(df, keys, num_partitions).withColumn(
        _GROUP_START_COLUMN, row_number == 1
    )
    return flagged.sortWithinPartitions(*keys, *input_cols).mapInArrow(
        apply_model, output_schema
    )


def _iter_complete_groups(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield tables with the boundary offsets of their complete groups.

    The last group of each batch is buffered, because it may continue in the next batch.
    """
    pending = None
    for batch in filter(len, batches):
        table = pa.Table.from_batches([batch])
        if pending is not None:
            table = pa.concat_tables([pending, table])
        offsets = np.flatnonzero(table[_GROUP_START_COLUMN].to_numpy())
        yield table, offsets
        pending = table.slice(offsets[-1])
    if pending is not None:
        yield pending, np.array([0, len(pending)])
