"""DuckDB SQL that states what a query returns. The tests compare the two.

A file may begin with a line ``-- uses: a, b``, which names common table expressions in ``shared/``.
"""

from __future__ import annotations

import re
from importlib.resources import files


def build_sql(query: str) -> str:
    """The complete statement for the named query."""
    folder = files(__package__)
    statement = (folder / f"{query}.sql").read_text(encoding="utf-8")
    uses = re.match(r"-- uses: (.*)", statement)
    if not uses:
        return statement
    shared = (
        (folder / "shared" / f"{name}.sql").read_text(encoding="utf-8")
        for name in uses[1].split(", ")
    )
    return f"WITH {', '.join(shared)} SELECT * FROM ({statement})"
