"""Raw trip tables and their monthly files.

A trip table holds the rows of many monthly files; ``source_file`` names the file a
row came in (``yellow_tripdata_2024-01.parquet``).  Selecting months filters on that
column, which the Parquet reader pushes down to row-group statistics.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.schemas import COMMON_NAMES, INGESTED

SERVICES = ("yellow", "green")


def read_table(spark: SparkSession, root: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Scan one Parquet table of a data folder, optionally a column subset."""
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def trips(spark: SparkSession, root: str, service: str) -> DataFrame:
    """Raw trips of one service (``yellow``, ``green`` or ``fhv``)."""
    return read_table(spark, root, f"{service}_trips")


def month_key(month: str | dt.date) -> str:
    """``YYYY-MM`` text of a month given as text or a date."""
    if isinstance(month, (dt.date, dt.datetime)):
        return f"{month.year:04d}-{month.month:02d}"
    return str(month)[:7]


def file_name(service: str, month: str | dt.date) -> str:
    return f"{service}_tripdata_{month_key(month)}.parquet"


def file_month(source_file: str | Column = "source_file") -> Column:
    """First day of the month a file name stands for."""
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    return F.to_date(F.regexp_extract(c, r"_(\d{4}-\d{2})\.", 1), "yyyy-MM")


def months_between(start: str | dt.date, end: str | dt.date) -> list[str]:
    """Months from start's month while the month's first day is before ``end``."""
    s = _as_datetime(start)
    e = _as_datetime(end)
    y, m = s.year, s.month
    out = []
    while dt.datetime(y, m, 1) < e:
        out.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def month_range(first: str, last: str) -> list[str]:
    """Months from ``first`` to ``last``, both included, as ``YYYY-MM``."""
    y, m = int(first[:4]), int(first[5:7])
    out = []
    while f"{y:04d}-{m:02d}" <= last[:7]:
        out.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def _as_datetime(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def of_files(df: DataFrame, service: str, months: Iterable[str]) -> DataFrame:
    """Rows of the named monthly files of a service."""
    names = [file_name(service, m) for m in months]
    return df.where(F.col("source_file").isin(names))


def of_file(df: DataFrame, service: str, month: str) -> DataFrame:
    return df.where(F.col("source_file") == F.lit(file_name(service, month)))


def before_month(df: DataFrame, service: str, month: str) -> DataFrame:
    """Rows of a service's files whose month precedes ``month``.

    File names sort by month, so they are compared as text, which the scan can push down.
    """
    return df.where(F.col("source_file") < file_name(service, month))


def from_month(df: DataFrame, service: str, month: str) -> DataFrame:
    """Rows of a service's files of ``month`` and later."""
    return df.where(F.col("source_file") >= file_name(service, month))


def require_files(df: DataFrame, service: str, months: Sequence[str]) -> None:
    """Fail when a requested monthly file has no rows.

    One aggregate over the pushed-down file filter; it returns at most one row per
    requested month, so collecting it is bounded.
    """
    if not months:
        return
    found = {
        r[0]
        for r in of_files(df.select("source_file"), service, months)
        .groupBy("source_file").count().select("source_file").collect()
    }
    missing = [m for m in months if file_name(service, m) not in found]
    if missing:
        raise FileNotFoundError(f"{service} files missing for months {missing}")


def normalize_names(df: DataFrame, mapping: dict[str, str] = COMMON_NAMES) -> DataFrame:
    """Rename columns by ``mapping``; names the frame lacks are skipped."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present)


def add_lineage(df: DataFrame, service: str, run_ts: str | dt.datetime) -> DataFrame:
    """Stamp rows with the service and one extraction time for the whole run."""
    return df.withColumns(
        {
            "taxi_type": F.lit(service.lower()),
            "extracted_at": F.lit(str(run_ts)).cast("timestamp_ntz"),
        }
    )


def conform(df: DataFrame, schema=INGESTED) -> DataFrame:
    """Select ``schema``'s columns in order, casting, with typed NULLs for absent ones."""
    cols = []
    for f in schema.fields:
        src = F.col(f.name) if f.name in df.columns else F.lit(None)
        cols.append(src.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def ingest_months(
    spark: SparkSession,
    root: str,
    services: Sequence[str],
    start,
    end,
    run_ts,
) -> DataFrame:
    """Whole monthly files of each service whose month runs from start's month while
    the month starts before ``end``, renamed to common names, stamped with service and
    run time, and aligned by column name.  A missing file fails; no month, no rows."""
    months = months_between(start, end)
    picked = {}
    for service in services:
        raw = trips(spark, root, service)
        require_files(raw, service, months)
        picked[service] = of_files(raw, service, months)
    return _ingested(picked, run_ts)


def ingest_all(spark: SparkSession, root: str, services: Sequence[str], run_ts) -> DataFrame:
    """Every delivered row of each service, whichever monthly file it came in.

    Trips often arrive in the file of a neighbouring month, so a run window is staged from
    this; its bounds on the pickup time are pushed down to the scan.
    """
    return _ingested({service: trips(spark, root, service) for service in services}, run_ts)


def _ingested(raw: dict[str, DataFrame], run_ts) -> DataFrame:
    """Common names, service and run time for the rows of several services, in one frame."""
    frames = [conform(add_lineage(normalize_names(rows), service, run_ts))
              for service, rows in raw.items()]
    out = frames[0]
    for other in frames[1:]:
        out = out.unionByName(other, allowMissingColumns=True)
    return out
