"""DuckDB statements that state what the jobs return, used to test them.

Each ``<job>.sql`` file computes a job's result from the input tables,
registered as views under their own names, in a form deliberately different
from the Spark plan (calendar spines and ASOF joins where the jobs use running
sums and exploded stretches). Lines of the form ``--@ <fragment>`` are replaced
by the common table expressions in ``_<fragment>.sql``, and ``{as_of}`` by the
valuation date.
"""

from __future__ import annotations

import datetime as dt
from pathlib import Path

_HERE = Path(__file__).parent


def _expand(text: str, seen: set[str]) -> str:
    lines = []
    for line in text.splitlines():
        stripped = line.strip()
        if stripped.startswith("--! "):
            seen.add(stripped[4:].strip())
            continue
        if stripped.startswith("--@ "):
            name = stripped[4:].strip()
            if name in seen:
                continue
            seen.add(name)
            fragment = (_HERE / f"_{name}.sql").read_text()
            lines.append(_expand(fragment, seen))
        else:
            lines.append(line)
    return "\n".join(lines)


def statement(name: str, as_of: dt.date | str = "2026-12-31") -> str:
    """The DuckDB statement for job ``name`` at valuation date ``as_of``."""
    source = (_HERE / f"{name}.sql").read_text()
    first = source.splitlines()[0] if source else ""
    if first.startswith("--as_of:"):
        expression = first[len("--as_of:"):].strip()
    else:
        expression = f"DATE '{as_of}'"
    return _expand(source, set()).replace("{as_of}", expression)


def available() -> list[str]:
    """Names of the jobs that have a statement."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.startswith("_"))
