"""Reference SQL (DuckDB dialect) for queries whose result SQL states exactly.

Each ``{name}.sql`` file computes the result of the library query ``name`` from the raw input
tables, registered as views under their table names. The tests run both and compare them.
Fixed parameters are the library defaults: as_of 2026-01-01 00:00:00, the dated dump-file
pattern, blocks of 1,000 lines with n = 1.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """``{query name: SQL text}`` for every bundled file."""
    out = {}
    for f in resources.files(__name__).iterdir():
        if f.name.endswith(".sql"):
            out[f.name[: -len(".sql")]] = f.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
