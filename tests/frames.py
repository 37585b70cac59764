"""Helpers that compare a Spark result with a DuckDB statement as multisets of rows."""

import datetime
import math

import duckdb

FEEDS = ("complaint_feed", "weather_feed", "risk_requests")


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    for name in FEEDS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, datetime.datetime):
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if hasattr(v, "as_tuple"):  # Decimal
        return round(float(v), digits)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0) for x in row)


def normalise(columns, rows, order, digits=6):
    idx = [columns.index(c) for c in order]
    out = [tuple(_norm(r[i], digits) for i in idx) for r in rows]
    return sorted(out, key=_key)


def compare(spark_df, folder: str, sql: str, digits=6):
    """Return (ok, message). Columns are matched by name; rows as a multiset."""
    cols = spark_df.columns
    got = normalise(cols, [tuple(r) for r in spark_df.collect()], cols, digits)
    dcols, drows = duckdb_rows(folder, sql)
    missing = [c for c in cols if c not in dcols]
    if missing:
        return False, f"columns {missing} missing from the SQL result {dcols}"
    want = normalise(dcols, drows, cols, digits)
    if got == want:
        return True, f"{len(got)} rows equal"
    gs, ws = set(got), set(want)
    return False, (f"{len(got)} vs {len(want)} rows; only in Spark: {sorted(gs - ws, key=_key)[:5]}; "
                   f"only in SQL: {sorted(ws - gs, key=_key)[:5]}")
