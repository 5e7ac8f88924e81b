"""Reference SQL (DuckDB dialect) stating what each job returns, used to test the Spark jobs.

Each ``sql/<job>.sql`` holds the query's own part; ``sql/_shared.sql`` holds
the common definitions (sales lines, bounded ancestors, nearest plan group)
and is prepended, so every statement runs against views named after the
tables.  The SQL is written independently of the DataFrame code (recursive
CTEs and correlated subqueries instead of joins and windows), so the two do
not share a mistake.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def shared_sql() -> str:
    return (SQL_DIR / "_shared.sql").read_text()


def job_queries() -> dict[str, str]:
    shared = shared_sql()
    out = {}
    for path in sorted(SQL_DIR.glob("*.sql")):
        if path.name.startswith("_"):
            continue
        out[path.stem] = shared + "\n" + path.read_text()
    return out


def unstamped_queries() -> dict[str, str]:
    """SQL for jobs whose rows carry run stamps (run time, fresh sequence numbers).

    ``sql/unstamped/<job>.sql`` states every other column; the tests compare
    those columns and check the stamps separately.
    """
    shared = shared_sql()
    return {path.stem: shared + "\n" + path.read_text() for path in sorted((SQL_DIR / "unstamped").glob("*.sql"))}
