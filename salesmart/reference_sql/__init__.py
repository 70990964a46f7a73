"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``<job>.sql`` file computes the job's result straight from the delivered
tables, registered as views under their table names. Tests run it next to the
Spark job and compare the rows. ``{name}`` in a file stands for the query of
another file, so that what several jobs build on is written once.
"""

from __future__ import annotations

import re
from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name to SQL text, for every ``.sql`` file in this package."""
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return composed(dict(sorted(out.items())))


def composed(texts: dict[str, str]) -> dict[str, str]:
    """The queries with every ``{name}`` of another one replaced by its text, in the given order."""
    done: dict[str, str] = dict(texts)
    for name, sql in texts.items():
        done[name] = re.sub(r"\{(\w+)\}", lambda m: f"({texts[m[1]]})" if m[1] in texts else m[0], sql)
    return done
