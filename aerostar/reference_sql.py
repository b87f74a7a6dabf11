"""Reference SQL kept beside the jobs it describes.

Some jobs have a plain-SQL statement of what they return, written for an
embedded SQL engine over the same tables registered as views under their
names. The statements live in ``<name>.sql`` files next to the code that
implements each job; tests run them and compare the results with the Spark
jobs.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def reference_sql_files() -> dict[str, Path]:
    """Every SQL statement in the package, by job name."""
    return {p.stem: p for p in sorted(_ROOT.rglob("*.sql")) if "." not in p.stem}


def rows_sql_files() -> dict[str, Path]:
    """Statements of the rows of jobs whose ids are not fixed (``<job>.rows.sql``), by job name.

    Each returns the job's rows with ``id`` NULL where the job is free to
    choose it and the kept id where it must not change.
    """
    return {p.name[: -len(".rows.sql")]: p for p in sorted(_ROOT.rglob("*.rows.sql"))}


def reference_sql(name: str) -> str:
    """The SQL statement of job ``name``."""
    return reference_sql_files()[name].read_text()
