"""SQL statements of the queries whose result SQL can state exactly.

Each ``sql/<query>.sql`` file holds the body of one query; the shared
``sql/curated_trips.sql`` defines the conformed, enriched and curated rows
as common table expressions in front of it.  The statements run in DuckDB
over the raw tables registered as views under their own names, and serve as
an independent statement of what each Spark query returns.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
BASE = "curated_trips"
# Shared expressions used by other statements, not queries themselves.
PARTS = {BASE, "linear_fit"}


def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def with_curated_trips(body: str) -> str:
    """A statement that can read the ``conformed``, ``enriched`` and ``curated`` trips.

    A body that adds its own expressions starts with a comma and continues the WITH list;
    otherwise it is the final SELECT.
    """
    return f"WITH {_read(BASE).strip()}\n{body}"


def query_sql(name: str) -> str:
    """The complete SQL statement of query ``name``.

    A body whose first line is ``-- with: <part>`` continues the WITH list
    with the expressions of ``sql/<part>.sql`` first.
    """
    body = _read(name).strip()
    first, _, rest = body.partition("\n")
    if first.startswith("-- with:"):
        body = _read(first.split(":", 1)[1].strip()).strip() + "\n" + rest
    return with_curated_trips(body)


def oracle_queries() -> dict[str, str]:
    """Every query that has an SQL statement, by name."""
    return {
        p.stem: query_sql(p.stem)
        for p in sorted(SQL_DIR.glob("*.sql"))
        if p.stem not in PARTS
    }
