"""Reference SQL for reports, one file per report, for DuckDB over the same tables.

Each file states what its report returns in plain SQL over views named like the
tables; the test suite runs it with DuckDB and compares the rows with Spark's.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Report name to its reference SQL text."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    return out
