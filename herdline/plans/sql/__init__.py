"""DuckDB statements that state what some jobs return, over the input tables.

Each ``<job>.sql`` computes, in plain SQL over views named after the input
tables, the same rows as the job of that name. The test suite runs both and
compares them; the jobs themselves never use these statements.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
