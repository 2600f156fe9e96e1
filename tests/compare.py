"""Multiset comparison of Spark results with DuckDB results, with float tolerance."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

# The SQL must not depend on the session time zone: run it away from UTC.
TIME_ZONE = "Asia/Kolkata"
TABLES = ["landing_lines", "topic_messages", "bronze_readings", "narrow_lines", "replay_starts"]


def duckdb_rows(lake_dir: str, sql: str):
    con = duckdb.connect()
    con.execute(f"SET TimeZone = '{TIME_ZONE}'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{lake_dir}/{name}.parquet')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def normalize(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    return value


def _sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, f"{round(v, 6):.6f}"))
        else:
            key.append((2, repr(v)))
    return key


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(float(a), float(b), rel_tol=1e-6, abs_tol=1e-6)
    return a == b


def assert_same_rows(spark_rows, spark_columns, sql_rows, sql_columns, label: str = "") -> None:
    assert [c.lower() for c in spark_columns] == [c.lower() for c in sql_columns], (label, spark_columns, sql_columns)
    left = sorted([tuple(normalize(v) for v in r) for r in spark_rows], key=_sort_key)
    right = sorted([tuple(normalize(v) for v in r) for r in sql_rows], key=_sort_key)
    assert len(left) == len(right), f"{label}: {len(left)} rows from Spark, {len(right)} from SQL"
    for i, (a, b) in enumerate(zip(left, right)):
        same = len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
        assert same, f"{label}: row {i} differs\n spark: {a}\n   sql: {b}"


def assert_same_rows_large(df, lake_dir: str, sql: str, workdir: str, label: str = "") -> None:
    """Compare a large Spark result with SQL inside DuckDB: both sides are written
    or read as Parquet, floats rounded to 6 decimals, and diffed with EXCEPT ALL."""
    out = f"{workdir}/spark_result"
    df.write.mode("overwrite").parquet(out)
    con = duckdb.connect()
    con.execute(f"SET TimeZone = '{TIME_ZONE}'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{lake_dir}/{name}.parquet')")
    con.execute(f"CREATE TABLE expected AS {sql}")
    con.execute(f"CREATE TABLE actual AS SELECT * FROM read_parquet('{out}/*.parquet')")
    def column_types(table):
        return dict(con.execute("SELECT column_name, data_type FROM information_schema.columns "
                                f"WHERE table_name = '{table}'").fetchall())

    cols = [c for c, _ in con.execute("SELECT column_name, data_type FROM information_schema.columns "
                                      "WHERE table_name = 'expected' ORDER BY ordinal_position").fetchall()]
    assert [c.lower() for c in cols] == [c.lower() for c in df.columns], (label, cols, df.columns)

    def proj(table):
        types = column_types(table)
        parts = []
        for c in cols:
            t = types[c]
            if t in ("DOUBLE", "FLOAT"):
                parts.append(f'CASE WHEN isnan("{c}") THEN NULL ELSE round("{c}", 6) END AS "{c}", '
                             f'isnan("{c}") AS "{c}_nan"')
            elif t == "TIMESTAMP":
                parts.append(f'timezone(\'UTC\', "{c}") AS "{c}"')
            elif t.startswith("TIMESTAMP"):
                parts.append(f'CAST("{c}" AS TIMESTAMPTZ) AS "{c}"')
            else:
                parts.append(f'"{c}"')
        return f"SELECT {', '.join(parts)} FROM {table}"

    n_expected = con.execute("SELECT count(*) FROM expected").fetchone()[0]
    n_actual = con.execute("SELECT count(*) FROM actual").fetchone()[0]
    assert n_expected == n_actual, f"{label}: {n_actual} rows from Spark, {n_expected} from SQL"
    missing = con.execute(f"SELECT count(*) FROM ({proj('expected')} EXCEPT ALL {proj('actual')})").fetchone()[0]
    extra = con.execute(f"SELECT count(*) FROM ({proj('actual')} EXCEPT ALL {proj('expected')})").fetchone()[0]
    assert missing == 0 and extra == 0, f"{label}: {missing} rows missing, {extra} rows extra"
