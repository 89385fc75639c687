"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``sql/<name>.sql`` file is an independent statement of one job's
result over the same tables registered as views under their names.
Queries over typed clicks share the CTEs of ``sql/_clicks.sql``.  The
test suite runs both engines on the same data and compares the rows.
"""

from __future__ import annotations

import re
from importlib import resources

_SHARED = "_clicks.sql"
_USES_SHARED = re.compile(r"\b(clicks|searches|search_rows|search_raw)\b")


def _read(name: str) -> str:
    return resources.files("clickweave.plans").joinpath("sql", name).read_text(encoding="utf-8")


def names() -> list[str]:
    """Jobs that have reference SQL."""
    folder = resources.files("clickweave.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql") and not p.name.startswith("_"))


def reference_sql(name: str) -> str:
    """The complete reference SQL of job ``name``."""
    body = _read(f"{name}.sql").strip()
    if not _USES_SHARED.search(body):
        return body
    shared = "\n".join(l for l in _read(_SHARED).splitlines() if not l.startswith("--")).strip()
    if body.upper().startswith("WITH"):
        return shared + ",\n" + body[4:].lstrip()
    return shared + "\n" + body


def all_sql() -> dict[str, str]:
    return {n: reference_sql(n) for n in names()}
