"""What the queries return, stated a second time in plain DuckDB SQL for the tests to compare with.

Each result has a file in ``sql/``. A first line such as ``-- uses: a, b as c`` names the other
results that it reads. With ``as``, one stands in for an input table in all that follows.
"""

from __future__ import annotations

from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_DEPENDENCY_PREFIX = "-- uses: "


def has_sql_definition(name: str) -> bool:
    """Whether SQL states the result exactly. Fits, samples and sketches have no definition."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def build_sql_definition(name: str) -> str:
    """One statement that computes a result from the input tables."""
    steps = (
        f"{step} AS MATERIALIZED (\n{text})"
        for step, text in _resolve_sql_steps(name).items()
    )
    return "WITH " + ",\n".join(steps) + f"\nSELECT * FROM {name}"


def _resolve_sql_steps(name: str) -> dict[str, str]:
    text = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    steps = {}
    if text.startswith(_DEPENDENCY_PREFIX):
        for entry in text.splitlines()[0].removeprefix(_DEPENDENCY_PREFIX).split(", "):
            used, _, table = entry.partition(" as ")
            steps |= _resolve_sql_steps(used)
            if table:
                steps[table] = f"SELECT * FROM {used}\n"
    return steps | {name: text}
