"""Reference SQL of the jobs, kept as ``.sql`` files beside their code.

Each file states, in DuckDB's dialect over the input tables registered as
views under their names, what one job returns. The test suite runs both
and compares them.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL text of the job ``name``."""
    return resources.files("recordflow.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    """Names of all jobs that have reference SQL."""
    folder = resources.files("recordflow.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
