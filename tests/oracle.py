"""Compare a Spark result with DuckDB running reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "yellow_trips", "green_trips", "fhv_trips", "taxi_zones", "zone_revisions",
    "payment_descriptions", "payment_names", "ride_messages", "api_pages",
]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (1, round(v, 6))
    if isinstance(v, decimal.Decimal):
        return (1, round(float(v), 6))
    if isinstance(v, bool):
        return (2, int(v))
    if isinstance(v, int):
        return (1, float(v))
    if isinstance(v, dt.datetime):
        return (3, v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return (3, v.isoformat())
    if isinstance(v, dt.timedelta):
        return (1, round(v.total_seconds(), 6))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return (4, bytes(v).hex())
    return (5, str(v))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def same_rows(left: list[tuple], right: list[tuple]) -> tuple[bool, str]:
    a = sorted(tuple(_norm(v) for v in r) for r in left)
    b = sorted(tuple(_norm(v) for v in r) for r in right)
    if a == b:
        return True, ""
    extra = [r for r in a if r not in set(b)][:3]
    missing = [r for r in b if r not in set(a)][:3]
    return False, f"{len(a)} vs {len(b)} rows; spark-only {extra}; duckdb-only {missing}"


def compare(df, con, sql: str) -> tuple[bool, str]:
    scols, srows = spark_rows(df)
    dcols, drows = duck_rows(con, sql)
    if [c.lower() for c in scols] != [c.lower() for c in dcols]:
        return False, f"columns differ: {scols} vs {dcols}"
    return same_rows(srows, drows)
