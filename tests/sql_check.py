"""Compare a Spark result with a DuckDB reference statement over the same landing tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

LANDING_TABLES = ["sites", "energy_readings", "power_readings", "forecast_payloads", "fetch_log"]


def duck_rows(sql: str, base_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LANDING_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalise(cols: list[str], rows, order: list[str]) -> Counter:
    idx = [cols.index(c) for c in order]
    return Counter(tuple(_norm(r[i]) for i in idx) for r in rows)


def compare(df, sql: str, base_dir: str) -> tuple[bool, str]:
    """Multiset equality of a DataFrame and a DuckDB statement, columns matched by name."""
    d_cols, d_rows = duck_rows(sql, base_dir)
    s_cols = df.columns
    missing = [c for c in s_cols if c not in d_cols]
    if missing:
        return False, f"reference lacks columns {missing}"
    s = normalise(s_cols, [tuple(r) for r in df.collect()], s_cols)
    d = normalise(d_cols, d_rows, s_cols)
    if s == d:
        return True, f"{sum(s.values())} rows equal"
    only_s, only_d = s - d, d - s
    return False, (f"spark {sum(s.values())} rows, reference {sum(d.values())}; "
                   f"only in spark {sum(only_s.values())} e.g. {list(only_s)[:2]}; "
                   f"only in reference {sum(only_d.values())} e.g. {list(only_d)[:2]}")
