"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``<query>.sql`` file beside this module computes that query's result over the trip
tables registered as views under their own names. Tests compare the Spark queries with it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name to reference SQL text, for every ``.sql`` file in this package."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return out
