"""DuckDB statements of what the queries return, over views named after the tables.

Each statement sits in its own ``.sql`` file beside this module, named after
the query it states. They are used to check the Spark jobs on real tables.
"""

from __future__ import annotations

from importlib import resources


def statements() -> dict[str, str]:
    """Query name -> DuckDB SQL text."""
    folder = resources.files("pitwall.plans") / "sql"
    out = {}
    for entry in sorted(folder.iterdir(), key=lambda e: e.name):
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return out
