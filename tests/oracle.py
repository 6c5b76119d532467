"""Compare a Spark result with a DuckDB statement over the same Parquet tables.

Rows are compared as multisets; doubles within a relative tolerance (sums may
be added in another order), NULL and NaN kept apart.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "emission_readings", "asset", "site_info", "alert_history", "maintenance_record", "calibration_records",
    "asset_config_changes", "valve_compliance_changes", "gas_production", "daily_weather", "shift_schedule",
    "compliance_regulations", "inspectors",
]


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(base, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _canon(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    def k(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (2, "nan") if math.isnan(v) else (1, f"{v:+.5e}")
        return (1, str(v))
    return tuple(k(v) for v in row)


def _close(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    return a == b


def fetch(con, sql):
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same(df, con, sql, ignore=(), rel=1e-9, key_cols=None):
    """Same column names in order (minus ``ignore``) and the same multiset of rows."""
    cols, exp_rows = fetch(con, sql)
    columns = [c for c in df.columns if c not in ignore]
    assert [c for c in cols if c not in ignore] == columns, f"columns differ: duckdb {cols} vs spark {df.columns}"
    idx = [cols.index(c) for c in columns]
    got = [tuple(_canon(r[c]) for c in columns) for r in df.select(*columns).collect()]
    exp = [tuple(_canon(r[i]) for i in idx) for r in exp_rows]
    assert len(got) == len(exp), f"row counts differ: spark {len(got)} vs duckdb {len(exp)}"
    kc = [columns.index(c) for c in key_cols] if key_cols else None
    sort = (lambda r: _key(tuple(r[i] for i in kc))) if kc else _key
    got.sort(key=sort)
    exp.sort(key=sort)
    bad = [(g, e) for g, e in zip(got, exp) if not all(_close(x, y, rel) for x, y in zip(g, e))]
    assert not bad, f"{len(bad)} of {len(got)} rows differ, first: spark={bad[0][0]} duckdb={bad[0][1]}"
