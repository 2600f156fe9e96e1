"""Reference SQL for the reports whose result is fully determined by their input.

Each ``sql/<report>.sql`` file states, in plain SQL over the lake tables (one view
per table name), what the report of the same name returns.  The tests run them with
DuckDB on the same files and compare the results with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Report name -> SQL text."""
    folder = resources.files("sensorlake.plans").joinpath("sql")
    return {entry.name[:-4]: entry.read_text(encoding="utf-8")
            for entry in sorted(folder.iterdir(), key=lambda e: e.name) if entry.name.endswith(".sql")}
