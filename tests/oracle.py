"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime
import math

import numpy as np

import duckdb
import pandas as pd

TABLES = ["catalog_dbs", "catalog_colls", "catalog_fields", "catalog_parts", "catalog_aliases",
          "catalog_indexes", "entity_rows", "target_rows", "target_colls"]


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).df()


def _canon(v):
    if isinstance(v, np.generic):
        v = v.item()
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, (bytes, bytearray, str, bool, int)):
        return bytes(v) if isinstance(v, bytearray) else v
    if isinstance(v, dict):
        return tuple(sorted((k, _canon(x)) for k, x in v.items()))
    if isinstance(v, np.ndarray):
        v = v.tolist()
    if isinstance(v, list):
        if v and isinstance(v[0], tuple) and len(v[0]) == 2:
            return tuple(sorted((k, _canon(x)) for k, x in v))
        if v and isinstance(v[0], dict) and set(v[0]) == {"key", "value"}:
            return tuple(sorted((d["key"], _canon(d["value"])) for d in v))
        return tuple(_canon(x) for x in v)
    if isinstance(v, tuple):
        return tuple(_canon(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, datetime.date):
        return v
    return v


def duck_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def canon_rows(rows) -> list[tuple]:
    return sorted((tuple(_canon(x) for x in r) for r in rows), key=repr)


def assert_matches(spark_df, root: str, sql: str, rel: float = 1e-6):
    got = canon_rows(spark_df.collect())
    cols, want = duck_rows(root, sql)
    want = canon_rows(want)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for a, b in zip(got, want):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-6), (a, b)
            else:
                assert x == y, (a, b)
