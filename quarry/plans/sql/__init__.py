"""Reference SQL (DuckDB dialect) stating what several queries return.

Each file is named after the query it states and reads the raw tables as
views named after them; the test suite runs it beside the Spark job.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
