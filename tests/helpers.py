"""Comparison helpers: Spark results against DuckDB statements or expected rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb
import pandas as pd

TABLES = ["std_feed", "kv_feed", "landing_files", "placements", "page_action_map",
          "snapshot_lines", "agencies", "optin_lines", "shop_requests", "shop_responses",
          "carrier_config", "shop_lookups"]


def norm(v):
    """Normalise one value so Spark and DuckDB results compare equal."""
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, Decimal):
        return int(v) if v == v.to_integral_value() else round(float(v), 9)
    if hasattr(v, "item"):
        return norm(v.item())
    return v


def rows_of_pandas(pdf: pd.DataFrame) -> Counter:
    out = Counter()
    for rec in pdf.astype(object).itertuples(index=False, name=None):
        out[tuple(norm(x) if not (x is pd.NaT) else None for x in rec)] += 1
    return out


def spark_rows(df) -> Counter:
    out = Counter()
    for r in df.collect():
        out[tuple(norm(x) for x in r)] += 1
    return out


def duck_connection(root: str):
    con = duckdb.connect()
    con.execute(f"SET TimeZone='{os.environ.get('DUCKDB_TZ', 'UTC')}'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def duck_rows(sql: str, root: str, columns: list[str]) -> Counter:
    con = duck_connection(root)
    cols = ", ".join(f'"{c}"' for c in columns)
    out = Counter()
    for rec in con.execute(f"SELECT {cols} FROM ({sql}) AS q").fetchall():
        out[tuple(norm(x) for x in rec)] += 1
    return out


def assert_same_rows(df, sql: str, root: str) -> None:
    got = spark_rows(df)
    want = duck_rows(sql, root, df.columns)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}")
