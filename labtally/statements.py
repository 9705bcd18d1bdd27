"""Reference SQL implementations of the jobs, used to cross-check their results in tests.

Each ``.sql`` file sits next to the code it describes and is written for DuckDB, with the tables as
views under their stored names. The statements favour clarity over performance and share no logic
with the Spark jobs. ``${name}`` expands to the statement in ``name.sql``.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path
from string import Template


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def list_statement_names() -> frozenset[str]:
    """Return all statement names, including fragments only used within other statements."""
    return frozenset(_find_sql_files())


def load_statement(name: str) -> str:
    """Return a statement's SQL with its placeholders expanded recursively."""
    template = Template(_find_sql_files()[name].read_text(encoding="utf-8"))
    return template.substitute(
        {key: load_statement(key) for key in template.get_identifiers()}
    )
