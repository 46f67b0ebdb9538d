"""Helpers that run reference SQL in DuckDB and compare its rows with a Spark job's."""

from __future__ import annotations

import math
import os
from datetime import date, datetime

import duckdb
import pandas as pd

EXPORTS = ["contracts", "customers", "cancellations", "visits", "activities", "recent_contracts",
           "price_index", "scorecard"]


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in EXPORTS:
        path = os.path.join(data_dir, f"{t}.parquet")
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
        return None if pd.isna(v) else v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, date):
        return datetime(v.year, v.month, v.day)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def spark_rows(sdf) -> pd.DataFrame:
    return pd.DataFrame([r.asDict() for r in sdf.collect()], columns=sdf.columns)


def assert_same_rows(spark_df, duck_df: pd.DataFrame, tol: float = 1e-6) -> None:
    cols = list(spark_df.columns)
    left = rows_of(spark_rows(spark_df), cols)
    right = rows_of(duck_df, cols)
    assert len(left) == len(right), f"row count {len(left)} != {len(right)}"
    bad = []
    for a, b in zip(left, right):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, (float, int)):
                if abs(x - y) > tol * max(1.0, abs(x)):
                    bad.append((a, b))
                    break
            elif isinstance(x, datetime) and isinstance(y, datetime):
                # Repaired exits add a mean stay rounded to the microsecond;
                # the two engines may round a float at .5 us differently.
                if abs((x - y).total_seconds()) > 1e-6:
                    bad.append((a, b))
                    break
            elif x != y:
                bad.append((a, b))
                break
    assert not bad, f"{len(bad)} differing rows, first: {bad[:3]}"
