"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``sql/<job>.sql`` file computes the rows of the job of that name from the
tables registered as views under their own names.  The tests run both and
compare; the SQL is a specification, not an execution path.
"""

from __future__ import annotations

from importlib import resources


def load() -> dict[str, str]:
    """{job name: SQL text} for every reference query shipped with the package."""
    folder = resources.files("tessera.plans").joinpath("sql")
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in sorted(folder.iterdir(), key=lambda e: e.name)
        if entry.name.endswith(".sql")
    }


QUERIES: dict[str, str] = load()
