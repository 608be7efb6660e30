"""Reference SQL (DuckDB dialect) stating what each job returns.

Each ``<query>.sql`` file reads the source tables as views named after them
and computes the same rows as the Spark job of that name.  The test suite
runs both and compares the results; the Spark jobs never use this SQL.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def load_all() -> dict[str, str]:
    out = {}
    for entry in sorted(resources.files(__package__).iterdir(), key=lambda e: e.name):
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return out
