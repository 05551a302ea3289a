"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import pandas as pd

TABLES = ("feed_lines", "feed_cycles", "feeds", "route_rules", "sink_lines", "hourly_totals")


def data_dir(scale: str) -> str:
    """Folder of one scale (``sf0.001``, ``sf0.01``, ``sf0.1``, ``odd``) under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_frame(sql: str, base_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        if v.tzinfo is None:
            v = v.tz_localize("UTC")
        return int(v.value // 1000)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return int(v.timestamp() * 1_000_000)
    if isinstance(v, dt.date):
        return int(dt.datetime(v.year, v.month, v.day, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
    if hasattr(v, "item"):
        return _norm(v.item())
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows(df: pd.DataFrame, columns) -> Counter:
    out = Counter()
    cols = list(columns)
    for rec in df[cols].itertuples(index=False, name=None):
        out[tuple(_norm(x) for x in rec)] += 1
    return out


def spark_rows(sdf) -> tuple[list[str], Counter]:
    collected = sdf.collect()
    cols = sdf.columns
    out = Counter()
    for r in collected:
        out[tuple(_norm(r[c]) for c in cols)] += 1
    return cols, out


def compare(sdf, sql: str, base_dir: str) -> tuple[bool, str]:
    """Multiset equality of a Spark DataFrame and the DuckDB result, columns matched by name."""
    cols, got = spark_rows(sdf)
    ref = duckdb_frame(sql, base_dir)
    missing = [c for c in cols if c not in ref.columns]
    if missing:
        return False, f"reference lacks columns {missing}"
    want = rows(ref, cols)
    if got == want:
        return True, f"{sum(got.values())} rows match"
    extra = got - want
    lack = want - got
    sample_extra = list(extra.items())[:3]
    sample_lack = list(lack.items())[:3]
    return False, (
        f"spark {sum(got.values())} rows vs reference {sum(want.values())}; "
        f"only in spark {sum(extra.values())}: {sample_extra}; only in reference {sum(lack.values())}: {sample_lack}"
    )
