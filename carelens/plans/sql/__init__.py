"""Reference SQL (DuckDB dialect) stating what some reports return.

Each file computes one report over views named after the source tables, with
the default ``as_of`` of 2026-07-01 12:00:00 written in. The test suite runs
them in DuckDB and compares with the Spark jobs; they are written in a
different form from the Spark code (windows where Spark uses aggregates, raw
pair joins where Spark aggregates days first).
"""

from __future__ import annotations

import re
from importlib import resources


def load(name: str) -> str:
    """The SQL of one report; ``{other}`` in a file stands for another report's SQL."""
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    return re.sub(r"\{([a-z]\w+)\}", lambda other: load(other[1]), text)


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
