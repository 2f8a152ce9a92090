"""Helpers shared by the tests: row normalisation and DuckDB runs of reference SQL."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

RAW_TABLES = ("invoice_lines", "countries", "lookups")


def data_dir(scale: str) -> str:
    """Folder of the test tables at ``scale`` (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def norm(value, digits: int = 9):
    """Comparable form of a value from Spark or DuckDB: rows and lists as tuples, floats rounded."""
    if value is None:
        return None
    if hasattr(value, "asDict"):
        value = value.asDict(recursive=True)
    if isinstance(value, dict):
        return tuple(norm(v, digits) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(norm(v, digits) for v in value)
    if isinstance(value, bool):
        return value
    if isinstance(value, (float, decimal.Decimal)):
        f = float(value)
        if math.isnan(f):
            return "nan"
        return float(f"{f:.{digits}g}")
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def _sort_key(row):
    return tuple((v is None, str(type(v)), str(v) if isinstance(v, tuple) else v) for v in row)


def as_multiset(rows, digits: int = 9):
    return sorted((norm(r, digits) for r in rows), key=_sort_key)


def _exact_values_first(row):
    """Order rows by the values that must be equal, and only then by rounded floats."""
    return (_sort_key(tuple(v for v in row if not isinstance(v, (float, tuple)))), _sort_key(norm(row, 5)))


def close_rows(a, b, rel: float = 1e-9) -> bool:
    """Equal multisets of rows, floats compared with relative tolerance ``rel``."""
    if len(a) != len(b):
        return False
    full_a, full_b = (sorted((norm(r, 17) for r in rows), key=_exact_values_first) for rows in (a, b))
    return all(_close(ra, rb, rel) for ra, rb in zip(full_a, full_b))


def _close(x, y, rel):
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(p, q, rel) for p, q in zip(x, y))
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=rel, abs_tol=1e-9)
    return x == y


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with the raw tables of ``tables_dir`` registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in RAW_TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con
