"""Reference SQL definitions of the jobs, in the DuckDB dialect.

The files are in the ``sql`` folders next to the jobs. They favour clarity over scalability, and
the tests compare job output against them. A first line of ``-- uses: a, b`` declares the other
files that a statement reads as tables.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ("lobbyflow.sources", "lobbyflow.plans", "lobbyflow.streaming")
_DEPENDENCY_PREFIX = "-- uses:"


def _load_sql_statements() -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in _PACKAGES
        for file in (resources.files(package) / "sql").iterdir()
    }


def list_definition_names() -> set[str]:
    return set(_load_sql_statements())


def definition(name: str) -> str:
    """Return the query ``name`` with its dependencies as CTEs. It expects views of the input tables."""
    statements = _load_sql_statements()
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        first_line = statements[cte_name].partition("\n")[0]
        if first_line.startswith(_DEPENDENCY_PREFIX):
            for dependency in first_line.removeprefix(_DEPENDENCY_PREFIX).split(","):
                add_cte(dependency.strip())
        ctes.setdefault(cte_name, f"{cte_name} AS (\n{statements[cte_name]})")

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
