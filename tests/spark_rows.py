"""Helpers to bring small Spark results and test tables into plain Python."""

from __future__ import annotations

import datetime as dt
import math

import pyarrow.parquet as pq


def table_rows(lake_dir: str, name: str):
    rows = pq.read_table(f"{lake_dir}/{name}.parquet").to_pylist()
    for r in rows:
        for k, v in list(r.items()):
            if isinstance(v, dt.datetime) and v.tzinfo is not None:
                r[k] = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return rows


def key(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def as_tuples(df, columns=None):
    columns = columns or df.columns
    return sorted((tuple(key(r[c]) for c in columns) for r in df.collect()), key=repr)


def same_multiset(spark_tuples, python_tuples, tol=1e-6):
    a = sorted((tuple(key(v) for v in t) for t in spark_tuples), key=repr)
    b = sorted((tuple(key(v) for v in t) for t in python_tuples), key=repr)
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                if not math.isclose(u, v, rel_tol=tol, abs_tol=tol):
                    return False
            elif u != v:
                return False
    return True
