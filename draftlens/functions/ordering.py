"""Sort expressions. Nulls always sort last and strings are compared bytewise."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def sort_order(sort_keys: Sequence[str]) -> list[Column]:
    """Build sort columns from names. A leading minus means descending: ``["-fp", "player"]``."""
    return [
        F.desc_nulls_last(name[1:]) if name.startswith("-") else F.asc_nulls_last(name)
        for name in sort_keys
    ]


def sortable_struct(columns: Sequence[str]) -> Column:
    """Build a struct of ``columns`` that sorts nulls last in ``min`` and ``sort_array``."""
    fields = ", ".join(f"{name} IS NULL AS no_{name}, {name}" for name in columns)
    return F.expr(f"struct({fields})")
