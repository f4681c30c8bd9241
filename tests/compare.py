"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

RAW_TABLES = ("sessions", "users", "flights", "hotels", "campaign")


def data_dir(scale: str) -> str:
    """Folder of one scale's tables, under the folder named by TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(base: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in RAW_TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return round(float(v), places)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, f"{v:.4g}" if isinstance(v, float) else str(v)) for v in row)


def normalised(rows, places: int = 6) -> list[tuple]:
    return sorted((tuple(_norm(v, places) for v in r) for r in rows), key=_key)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=2 * 10 ** -6)
    return a == b


def assert_same(df, base: str, sql: str, places: int = 9) -> None:
    """Same columns (by name) and the same multiset of rows; floats agree to ~1e-9."""
    cols, expected = duckdb_rows(base, sql)
    assert df.columns == cols, (df.columns, cols)
    actual = [tuple(r) for r in df.collect()]
    a, e = normalised(actual, places), normalised(expected, places)
    assert len(a) == len(e), (len(a), len(e))
    diffs = [(x, y) for x, y in zip(a, e) if not all(_close(p, q) for p, q in zip(x, y))]
    assert not diffs, diffs[:3]
