"""Reference SQL (DuckDB dialect) for the queries whose result SQL states exactly.

Each query has its own file in ``chanlytics/plans/sql``; queries over the
scraped snapshots share the ``stats`` and ``daily`` common table expressions
of ``_stats.sql``.  The input tables are expected as views named after them.
Tests compare each Spark query with its SQL.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "plans" / "sql"


def _load() -> dict[str, str]:
    shared = (SQL_DIR / "_stats.sql").read_text(encoding="utf-8")
    out = {}
    for path in sorted(SQL_DIR.glob("*.sql")):
        if path.name.startswith("_"):
            continue
        body = path.read_text(encoding="utf-8")
        uses_stats = any(w in body for w in ("FROM stats", "FROM daily", "FROM (SELECT DISTINCT video_id"))
        out[path.stem] = ("WITH " + shared + "\n" + body) if uses_stats else body
    return out


ORACLE_SQL = _load()


REPORT_DIR = SQL_DIR / "reports"


def report_sql() -> dict[str, str]:
    """Reference SQL of the reports over loaded orders.

    These read tables named ``orders`` (all normalised orders, unknown ones
    included) and ``targets`` (the loaded target rows) beside
    ``video_snapshots``, so they test the reports given their loaded inputs.
    """
    stats = (SQL_DIR / "_stats.sql").read_text(encoding="utf-8")
    sales = (REPORT_DIR / "_sales.sql").read_text(encoding="utf-8")
    out = {}
    for path in sorted(REPORT_DIR.glob("*.sql")):
        if path.name.startswith("_"):
            continue
        out[path.stem] = "WITH " + stats + ",\n" + sales + "\n" + path.read_text(encoding="utf-8")
    return out
