"""Reference SQL for the jobs that return exact results, in DuckDB's dialect.

Each statement is named after its job and stored in the ``sql`` directory next to the job's code.
It queries the raw tables through views of the same names. The statements serve as a specification
and cross-check; no job runs them.
"""

from pathlib import Path


def get_sql_statements() -> dict[str, str]:
    """Return all SQL statements, keyed by job name."""
    files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}
