"""Shared test helpers: locating test tables, DuckDB views and result comparison."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb
import pandas as pd

from salesplan.jobs import facts, masterdata, planning, portfolios, streams, targets

JOB_MODULES = (facts, planning, targets, masterdata, portfolios, streams)

TABLES = (
    "invoices", "invoice_items", "operation_types", "products", "product_groups", "sellers", "users",
    "plans", "plan_groups", "plan_sellers", "sessions", "partner_changes",
    "records", "requests", "portfolios", "transfer_log",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


def job(name: str):
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)


def duck(tables: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (Decimal, float)):
        return round(float(v), 4)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def rows_of(records, columns) -> list[tuple]:
    out = [tuple(_norm(r[c]) for c in columns) for r in records]
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))


def spark_rows(df, columns=None):
    columns = columns or df.columns
    return rows_of([r.asDict() for r in df.select(*columns).collect()], columns)


def duck_rows(con, sql, columns):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    records = [dict(zip(names, r)) for r in res.fetchall()]
    return rows_of(records, columns)


def assert_same_rows(got, want, rel=1e-6):
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel, abs_tol=1e-4), (g, w)
            else:
                if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
                    a, b = str(a), str(b)
                assert a == b, (g, w)
