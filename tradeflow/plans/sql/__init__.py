"""Reference SQL (DuckDB dialect) stating what some jobs return, one file per job.

Tables are referenced by their stored names (``trade_ticks``, ``cross_routes``
and so on). Tests run each file against the same tables and compare.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Job name to reference SQL text, for every ``.sql`` file in this package."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    return out
