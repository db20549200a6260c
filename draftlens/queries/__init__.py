"""Named queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that write tables run their job in a new directory under ``spark.checkpoint.dir``. To keep
the output or resume a run, call the job directly with your own output directory.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from draftlens.queries import (
    accuracy,
    drafts,
    forecasts,
    games,
    ingest,
    markets,
    streams,
    trends,
)

Query = Callable[[SparkSession, str], DataFrame]


def catalog() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    return {
        name: function
        for module in (
            ingest,
            trends,
            markets,
            games,
            accuracy,
            drafts,
            forecasts,
            streams,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
