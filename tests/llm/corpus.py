"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = "ka lo mi ren tu sa vé nor ip el ush 世".split()
# Column names that the operators use internally.
CONFLICTING_COLUMNS = """id version key row site line lines words size shard weight count kept host
    component_id nth spans anchors lot trusted limit payload header digest check a.b""".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, num_words: int) -> str:
    """Generate a deterministic sequence of random words specific to the seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def documents(spark: SparkSession, rows: Iterable[tuple | dict]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` pairs or dicts, with a default lang and source."""
    rows = [
        row if isinstance(row, dict) else {"doc_id": row[0], "text": row[1]}
        for row in rows
    ]
    return table(spark, DOCUMENTS_SCHEMA, rows, lang="en", source="site")


def make_edge_case_rows(first_id: int = 9000) -> list[dict]:
    """Return rows with nulls in every column, empty and long texts, and duplicate rows and IDs."""
    texts = [
        None,
        "",
        " \t\n\r ",
        "one",
        "Two WORDS",
        "a b c \x00 🙂\x0bd\x0c",
        generate_text(9000, 60_000),
    ]
    rows = [{"doc_id": first_id + n, "text": text} for n, text in enumerate(texts)]
    return rows + [
        {"doc_id": None, "text": generate_text(9001, 70)},
        {"doc_id": None, "text": None, "lang": None, "source": None},
        {
            "doc_id": first_id + 20,
            "text": generate_text(9002, 70),
            "lang": None,
            "source": None,
        },
        *[{"doc_id": first_id + 21, "text": generate_text(9003, 70)}] * 2,
        {"doc_id": first_id + 21, "text": generate_text(9004, 70)},
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return components


def smallest(ids: Iterable[int | None]) -> int | None:
    return min((value for value in ids if value is not None), default=None)


def run_duckdb_query(sql: str, **tables: DataFrame):
    """Run a DuckDB query over the named DataFrames and return an Arrow table."""
    connection = duckdb.connect()
    for name, df in tables.items():
        connection.register(name, df.toArrow())
    return connection.sql(sql).to_arrow_table()
