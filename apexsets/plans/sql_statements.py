"""Plain-SQL statements of what the queries return, for DuckDB.

Each ``<query>.sql`` file in this folder states one query's result over the
raw tables (registered as views under their table names).  Files that start
with ``-- uses: feed`` are prefixed with ``feed_views.sql``, which states the
current baskets and the line rule once.  They are slow, brute-force
definitions kept only to test the Spark plans against.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent / "sql"
PRELUDES = {"feed": "feed_views.sql"}


def _load(name: str) -> str:
    text = (HERE / f"{name}.sql").read_text()
    first = text.splitlines()[0] if text else ""
    if first.startswith("-- uses:"):
        parts = [p.strip() for p in first[len("-- uses:"):].split(",")]
        prelude = "".join((HERE / PRELUDES[p]).read_text() for p in parts)
        return prelude + text
    return text


def sql_statements() -> dict[str, str]:
    """Query name → DuckDB SQL, for every query that has a stated result."""
    out = {}
    for f in sorted(HERE.glob("*.sql")):
        if f.name in PRELUDES.values():
            continue
        out[f.stem] = _load(f.stem)
    return out
