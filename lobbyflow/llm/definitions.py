"""DuckDB reference queries used by the tests to validate the corpus jobs."""

from __future__ import annotations

from importlib import resources


def definition(name: str) -> str:
    """Load the query in ``sql/NAME.sql``, which runs against views of the input tables."""
    return (resources.files("lobbyflow.llm") / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
