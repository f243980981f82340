"""Reference SQL for jobs whose result plain SQL can state.

Each ``NAME.sql`` file computes what the job ``NAME`` returns, in DuckDB's
dialect, over views named after the tables (``engine_runs``,
``service_cycles``, ``rul_truth``, ``raw_lines``). Tests run both and compare.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name to its reference SQL text."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text()
    return dict(sorted(out.items()))
