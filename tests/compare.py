"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb
import pandas as pd

TABLES = (
    "yellow_tripdata_2023_01",
    "yellow_tripdata_2023_02",
    "yellow_tripdata_2023_03",
    "yellow_tripdata_2023_02_redelivery",
    "taxi_zone_lookup",
)


def duck(sql: str, root: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in TABLES:
        path = Path(root) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return pd.DataFrame(cur.fetchall(), columns=names, dtype=object)


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    if hasattr(v, "as_tuple"):
        return round(float(v), digits)
    return v


def rows_of(df: pd.DataFrame, columns: list[str], digits: int) -> Counter:
    out = Counter()
    for rec in df[columns].itertuples(index=False, name=None):
        out[tuple(_norm(v, digits) for v in rec)] += 1
    return out


def spark_rows(sdf) -> pd.DataFrame:
    return pd.DataFrame([tuple(r) for r in sdf.collect()], columns=sdf.columns, dtype=object)


def assert_same(sdf, expected: pd.DataFrame, digits: int = 6) -> None:
    got = spark_rows(sdf)
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a, b = rows_of(got, list(got.columns), digits), rows_of(expected, list(got.columns), digits)
    assert sum(a.values()) == sum(b.values()), f"row counts {sum(a.values())} != {sum(b.values())}"
    missing, extra = b - a, a - b
    assert not missing and not extra, (
        f"{len(missing)} expected rows missing, e.g. {list(missing)[:3]}; "
        f"{len(extra)} unexpected, e.g. {list(extra)[:3]}"
    )
