"""Jobs over run windows: ingestion, interval staging, the daily payment report,
their checks, and the end-to-end window refresh."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators import quality
from farebox.operators.lookups import join_payment_name as attach_payment_name
from farebox.operators.tables import Warehouse
from farebox.operators.transforms import filter_interval
from farebox.plans import interval
from farebox.session import configure, new_run_dir
from farebox.sources import trips as src

# Default run window of the registered jobs: January 2024, run the next morning.
START = "2024-01-01"
END = "2024-02-01"
RUN_TS = "2024-02-01 06:00:00"
SERVICES = ("yellow", "green")


def _names(spark: SparkSession, root: str) -> DataFrame:
    return src.read_table(spark, root, "payment_names")


def read_months(spark: SparkSession, root: str, services: Sequence[str] = SERVICES,
                start=START, end=END, run_ts=RUN_TS) -> DataFrame:
    configure(spark)
    return src.ingest_months(spark, root, services, start, end, run_ts)


def _staged(spark, root, start=START, end=END, run_ts=RUN_TS, services=SERVICES) -> DataFrame:
    ingested = src.ingest_all(spark, root, services, run_ts)
    return interval.stage_interval(ingested, _names(spark, root), start, end)


def _dates(start, end) -> list[str]:
    """Dates overlapping ``[start, end)``: the partitions a window touches."""
    s = dt.datetime.fromisoformat(str(start))
    e = dt.datetime.fromisoformat(str(end))
    d, out = s.date(), []
    while dt.datetime(d.year, d.month, d.day) < e:
        out.append(d.isoformat())
        d += dt.timedelta(days=1)
    return out


def _require_midnight(*bounds) -> None:
    for b in bounds:
        if dt.datetime.fromisoformat(str(b)).time() != dt.time(0):
            raise ValueError(f"date-grain bound {b} is not a midnight")


def replace_window(wh: Warehouse, table: str, staged: DataFrame, start, end) -> None:
    """Delete the staging rows picked up in ``[start, end)`` and insert ``staged``.

    The table is partitioned by pickup date, so only dates overlapping the window
    are rewritten; their rows outside the window are carried over.  A date left
    without rows is dropped.
    """
    rows = staged.withColumn("pickup_date", F.to_date("pickup_datetime"))
    wh.create(table, rows.schema, partition_by=["pickup_date"])
    touched = _dates(start, end)
    c = F.col("pickup_datetime")
    kept = wh.table(table).where(
        F.col("pickup_date").isin([F.lit(d).cast("date") for d in touched])
        & ~((c >= F.lit(str(start)).cast("timestamp_ntz")) & (c < F.lit(str(end)).cast("timestamp_ntz")))
    )
    wh.replace_partitions(table, kept.unionByName(rows), touched)


def replace_dates(wh: Warehouse, table: str, report: DataFrame, start, end) -> None:
    """Replace the report's whole dates in ``[start, end)``; bounds must be midnights."""
    _require_midnight(start, end)
    wh.create(table, report.schema, partition_by=["pickup_date"])
    wh.replace_partitions(table, report, _dates(start, end))


def stage_interval(spark: SparkSession, root: str, start=START, end=END, run_ts=RUN_TS) -> DataFrame:
    """Stage the window into a staging table and return the window's staged rows."""
    configure(spark)
    wh = Warehouse.for_run(spark, "staging")
    replace_window(wh, "trips_staging", _staged(spark, root, start, end, run_ts), start, end)
    return filter_interval(wh.table("trips_staging"), "pickup_datetime", start, end).drop("pickup_date")


def daily_payment_report(spark: SparkSession, root: str, start=START, end=END, run_ts=RUN_TS) -> DataFrame:
    """Write the window's report dates into a report table, check them, and return
    the window's report rows.  The check report is kept beside the table."""
    configure(spark)
    wh = Warehouse.for_run(spark, "report")
    report = interval.daily_payment_report(_staged(spark, root, start, end, run_ts))
    replace_dates(wh, "trips_report", report, start, end)
    out = wh.table("trips_report").where(
        F.col("pickup_date").between(F.lit(str(start)[:10]).cast("date"), F.date_sub(F.lit(str(end)[:10]).cast("date"), 1))
    )
    wh.replace("trips_report_checks", quality.run_checks(out, interval.REPORT_CHECKS))
    return out.select("pickup_date", "taxi_type", "payment_type_name", *interval.REPORT_MEASURES)


def join_payment_name(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    ingested = src.ingest_all(spark, root, SERVICES, RUN_TS)
    latest = interval.latest_versions(ingested, START, END)
    return attach_payment_name(latest, _names(spark, root)).select(
        "pickup_datetime", "dropoff_datetime", "pu_location_id", "do_location_id", "fare_amount",
        "payment_type", "payment_type_name",
    )


def top_payment_types(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    configure(spark)
    return interval.top_payment_types(interval.daily_payment_report(_staged(spark, root)), k)


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return quality.run_checks(read_months(spark, root), interval.INGESTED_CHECKS)


def check_non_negative(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return quality.run_checks(_staged(spark, root), [quality.non_negative("fare_amount")])


def check_no_duplicates(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    staged = filter_interval(_staged(spark, root), "pickup_datetime", START, END)
    return quality.run_checks(staged, [quality.no_duplicates(interval.INTERVAL_KEY)])


def check_custom(spark: SparkSession, root: str) -> DataFrame:
    """The duplicate-key check written as a query over the published staging view.

    Like the two suites below, it fails once its report is stored if the check did not pass.
    """
    configure(spark)
    view = f"trips_staging_{uuid.uuid4().hex[:8]}"
    _staged(spark, root).createOrReplaceTempView(view)
    keys = ", ".join(interval.INTERVAL_KEY)
    query = f"SELECT count(*) - count(DISTINCT struct({keys})) FROM {view}"
    report = quality.check_custom(spark, "no_duplicate_trips", query, expected=0)
    return quality.publish_report(report, new_run_dir(spark, "checks"))


def run_checks_staging(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    checked = interval.staging_checks(_staged(spark, root), START, END)
    return quality.publish_report(checked, new_run_dir(spark, "checks"))


def run_checks_report(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    report = interval.daily_payment_report(_staged(spark, root))
    return quality.publish_report(quality.run_checks(report, interval.REPORT_CHECKS), new_run_dir(spark, "checks"))


# ---------------------------------------------------------------------------
# Writes across runs
# ---------------------------------------------------------------------------

PRIOR_START, PRIOR_END, PRIOR_RUN = "2024-01-01", "2024-03-01", "2024-03-01 06:00:00"
NEW_START, NEW_END, NEW_RUN = "2024-02-10", "2024-02-20", "2024-03-02 06:00:00"


def replace_interval(spark: SparkSession, root: str) -> DataFrame:
    """Stage a two-month window, then restage ten days of it from a later run."""
    configure(spark)
    wh = Warehouse.for_run(spark, "replace")
    replace_window(wh, "trips_staging", _staged(spark, root, PRIOR_START, PRIOR_END, PRIOR_RUN), PRIOR_START, PRIOR_END)
    replace_window(wh, "trips_staging", _staged(spark, root, NEW_START, NEW_END, NEW_RUN), NEW_START, NEW_END)
    return wh.table("trips_staging").drop("pickup_date")


def refresh_window(wh: Warehouse, spark: SparkSession, root: str, services: Sequence[str], start, end, run_ts,
                   enforce: bool = True) -> DataFrame:
    """One run end to end: append ingested rows, restage the window from everything
    ingested so far, replace the window's report dates, then check staging and report.

    The ingestion table is partitioned by pickup date, so restaging a window reads
    only the window's dates however many runs the table holds.
    """
    _require_midnight(start, end)
    ingested = src.ingest_months(spark, root, services, start, end, run_ts).withColumn(
        "pickup_date", F.to_date("pickup_datetime")
    )
    wh.create("trips_ingested", ingested.schema, partition_by=["pickup_date"])
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    wh.append("trips_ingested", ingested.repartitionByRange(tasks, "pickup_date", "pickup_datetime"))
    dates = [F.lit(d).cast("date") for d in _dates(start, end)]
    window = wh.table("trips_ingested").where(F.col("pickup_date").isin(dates)).drop("pickup_date")
    staged = interval.stage_interval(window, _names(spark, root), start, end)
    replace_window(wh, "trips_staging", staged, start, end)
    window_rows = filter_interval(wh.table("trips_staging"), "pickup_datetime", start, end).drop("pickup_date")
    report = interval.daily_payment_report(window_rows)
    replace_dates(wh, "trips_report", report, start, end)
    out = wh.table("trips_report").where(
        F.col("pickup_date").between(F.lit(str(start)[:10]).cast("date"), F.date_sub(F.lit(str(end)[:10]).cast("date"), 1))
    ).select("pickup_date", "taxi_type", "payment_type_name", *interval.REPORT_MEASURES)
    checks = quality.run_checks(window_rows, interval.STAGING_CHECKS).unionByName(
        quality.run_checks(out, interval.REPORT_CHECKS)
    )
    wh.replace("run_checks", checks)
    if enforce:
        quality.enforce(wh.table("run_checks"))
    return out


def refresh_interval(spark: SparkSession, root: str) -> DataFrame:
    """Refresh January 2024 twice; the second run must give the same report."""
    configure(spark)
    wh = Warehouse.for_run(spark, "refresh")
    refresh_window(wh, spark, root, SERVICES, START, END, RUN_TS)
    return refresh_window(wh, spark, root, SERVICES, START, END, "2024-02-02 06:00:00")


def add_lineage(spark: SparkSession, root: str, run_ts=RUN_TS) -> DataFrame:
    """Stamp every yellow and green row, then summarise the stamps per file."""
    configure(spark)
    frames = []
    for service in SERVICES:
        raw = src.trips(spark, root, service)
        stamped = src.add_lineage(raw, service, run_ts).withColumn("filename", F.col("source_file"))
        frames.append(stamped.select("source_file", "taxi_type", "extracted_at"))
    return frames[0].unionByName(frames[1]).groupBy("source_file", "taxi_type", "extracted_at").agg(
        F.count(F.lit(1)).alias("row_count")
    )


def normalize_names(spark: SparkSession, root: str, service: str = "yellow") -> DataFrame:
    """Common snake_case names for the trips of one service."""
    configure(spark)
    return src.normalize_names(src.trips(spark, root, service))


def append_rows(spark: SparkSession, root: str, month: str = "2024-01",
                runs: Sequence[str] = ("2024-02-01 06:00:00", "2024-02-02 06:00:00")) -> DataFrame:
    """Append one month's ingested yellow rows twice, once per run time."""
    configure(spark)
    wh = Warehouse.for_run(spark, "append")
    for run_ts in runs:
        batch = src.conform(src.add_lineage(src.normalize_names(src.of_file(src.trips(spark, root, "yellow"), "yellow", month)), "yellow", run_ts))
        wh.create("trips_ingested", batch.schema)
        wh.append("trips_ingested", batch)
    return wh.table("trips_ingested")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, raw tables registered as views under their
# names) for the default window.
# ---------------------------------------------------------------------------

def ingested_sql(service: str, months: Sequence[str] | None, run_ts: str) -> str:
    """Ingested rows of the files of ``months``, or of all files."""
    files = ", ".join(f"'{src.file_name(service, m)}'" for m in months or ())
    chosen = "true" if months is None else f"source_file IN ({files})"
    p = "tpep" if service == "yellow" else "lpep"
    ehail = "ehail_fee" if service == "green" else "CAST(NULL AS DOUBLE)"
    trip_type = "trip_type" if service == "green" else "CAST(NULL AS INTEGER)"
    airport = "Airport_fee" if service == "yellow" else "CAST(NULL AS DOUBLE)"
    return f"""
SELECT CAST(VendorID AS INTEGER) AS vendor_id, {p}_pickup_datetime AS pickup_datetime,
       {p}_dropoff_datetime AS dropoff_datetime, CAST(passenger_count AS DOUBLE) AS passenger_count,
       trip_distance, CAST(RatecodeID AS DOUBLE) AS ratecode_id, store_and_fwd_flag,
       PULocationID AS pu_location_id, DOLocationID AS do_location_id, payment_type, fare_amount, extra,
       mta_tax, tip_amount, tolls_amount, {ehail} AS ehail_fee, improvement_surcharge, total_amount,
       {trip_type} AS trip_type, congestion_surcharge, {airport} AS airport_fee, '{service}' AS taxi_type,
       TIMESTAMP '{run_ts}' AS extracted_at
FROM {service}_trips WHERE {chosen}"""


def read_months_sql(services: Sequence[str], start, end, run_ts) -> str:
    months = src.months_between(start, end)
    return "\nUNION ALL\n".join(ingested_sql(s, months, run_ts) for s in services)


def read_all_sql(services: Sequence[str], run_ts) -> str:
    return "\nUNION ALL\n".join(ingested_sql(s, None, run_ts) for s in services)


_OTHER_ORDER = (
    "vendor_id NULLS FIRST, passenger_count NULLS FIRST, trip_distance NULLS FIRST, ratecode_id NULLS FIRST, "
    "store_and_fwd_flag NULLS FIRST, payment_type NULLS FIRST, extra NULLS FIRST, mta_tax NULLS FIRST, "
    "tip_amount NULLS FIRST, tolls_amount NULLS FIRST, ehail_fee NULLS FIRST, improvement_surcharge NULLS FIRST, "
    "total_amount NULLS FIRST, trip_type NULLS FIRST, congestion_surcharge NULLS FIRST, airport_fee NULLS FIRST, "
    "taxi_type NULLS FIRST"
)


def latest_versions_sql(ingested_sql: str, start, end) -> str:
    return f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY pickup_datetime, dropoff_datetime, pu_location_id, do_location_id, fare_amount
    ORDER BY extracted_at DESC NULLS LAST, {_OTHER_ORDER}) AS rn
  FROM ({ingested_sql})
  WHERE pickup_datetime >= TIMESTAMP '{start}' AND pickup_datetime < TIMESTAMP '{end}' AND fare_amount >= 0
) WHERE rn = 1"""


def stage_interval_sql(ingested_sql: str, start, end) -> str:
    return f"""
SELECT s.vendor_id, s.pickup_datetime, s.dropoff_datetime, s.passenger_count, s.trip_distance, s.ratecode_id,
       s.store_and_fwd_flag, s.pu_location_id, s.do_location_id, s.payment_type, n.payment_type_name,
       s.fare_amount, s.extra, s.mta_tax, s.tip_amount, s.tolls_amount, s.improvement_surcharge,
       s.total_amount, s.congestion_surcharge, s.airport_fee, s.taxi_type, s.extracted_at
FROM ({latest_versions_sql(ingested_sql, start, end)}) s
LEFT JOIN payment_names n ON s.payment_type = n.payment_type_id"""


def daily_report_sql(staged_sql: str) -> str:
    return f"""
SELECT CAST(pickup_datetime AS DATE) AS pickup_date, taxi_type,
       coalesce(payment_type_name, 'unknown') AS payment_type_name, count(*) AS total_trips,
       CAST(sum(CAST(passenger_count AS DECIMAL(38,9))) AS DOUBLE) AS total_passengers,
       CAST(sum(CAST(trip_distance AS DECIMAL(38,9))) AS DOUBLE) AS total_distance,
       CAST(sum(CAST(fare_amount AS DECIMAL(38,9))) AS DOUBLE) AS total_fare_amount,
       CAST(sum(CAST(total_amount AS DECIMAL(38,9))) AS DOUBLE) AS total_amount
FROM ({staged_sql}) GROUP BY 1, 2, 3"""


def checks_sql(source_sql: str, checks: Sequence[tuple[str, str, str]]) -> str:
    """One row per (check, column, violation count expression)."""
    parts = [
        f"SELECT '{c}' AS \"check\", '{col}' AS \"column\", CAST({expr} AS BIGINT) AS violations, "
        f"CAST({expr} AS BIGINT) = 0 AS passed FROM ({source_sql})"
        for c, col, expr in checks
    ]
    return "\nUNION ALL\n".join(parts)


def _nn(col: str) -> tuple[str, str, str]:
    return ("not_null", col, f"count(*) FILTER (WHERE {col} IS NULL)")


def _neg(col: str) -> tuple[str, str, str]:
    return ("non_negative", col, f"count(*) FILTER (WHERE {col} < 0)")


_KEY_TEXT = "pickup_datetime, dropoff_datetime, pu_location_id, do_location_id, fare_amount"
_DUP = ("no_duplicate_trips", _KEY_TEXT,
        f"count(*) - count(DISTINCT struct_pack(pickup_datetime, dropoff_datetime, pu_location_id, do_location_id, fare_amount))")

READ_MONTHS_SQL = read_months_sql(SERVICES, START, END, RUN_TS)
READ_ALL_SQL = read_all_sql(SERVICES, RUN_TS)
STAGE_INTERVAL_SQL = stage_interval_sql(READ_ALL_SQL, START, END)
DAILY_PAYMENT_REPORT_SQL = daily_report_sql(STAGE_INTERVAL_SQL)
JOIN_PAYMENT_NAME_SQL = f"""
SELECT s.pickup_datetime, s.dropoff_datetime, s.pu_location_id, s.do_location_id, s.fare_amount, s.payment_type,
       n.payment_type_name
FROM ({latest_versions_sql(READ_ALL_SQL, START, END)}) s
LEFT JOIN payment_names n ON s.payment_type = n.payment_type_id"""
TOP_PAYMENT_TYPES_SQL = f"""
SELECT payment_type_name, CAST(sum(total_trips) AS BIGINT) AS trips FROM ({DAILY_PAYMENT_REPORT_SQL})
GROUP BY 1 ORDER BY trips DESC, payment_type_name LIMIT 10"""
CHECK_NOT_NULL_SQL = checks_sql(
    READ_MONTHS_SQL,
    [_nn(c) for c in ["pickup_datetime", "dropoff_datetime", "pu_location_id", "do_location_id", "fare_amount", "taxi_type"]],
)
CHECK_NON_NEGATIVE_SQL = checks_sql(STAGE_INTERVAL_SQL, [_neg("fare_amount")])
CHECK_NO_DUPLICATES_SQL = checks_sql(STAGE_INTERVAL_SQL, [_DUP])
CHECK_CUSTOM_SQL = f"""
SELECT 'no_duplicate_trips' AS "check", CAST({_DUP[2]} AS BIGINT) AS value, CAST(0 AS BIGINT) AS expected,
       CAST({_DUP[2]} AS BIGINT) = 0 AS passed
FROM ({STAGE_INTERVAL_SQL})"""
RUN_CHECKS_STAGING_SQL = checks_sql(
    STAGE_INTERVAL_SQL,
    [_nn(c) for c in ["pickup_datetime", "dropoff_datetime", "pu_location_id", "do_location_id", "taxi_type"]]
    + [_neg("fare_amount"), _DUP],
)
RUN_CHECKS_REPORT_SQL = checks_sql(
    DAILY_PAYMENT_REPORT_SQL,
    [_nn("pickup_date"), _nn("taxi_type")] + [_neg(m) for m in interval.REPORT_MEASURES],
)
REPLACE_INTERVAL_SQL = f"""
SELECT * FROM ({stage_interval_sql(read_all_sql(SERVICES, PRIOR_RUN), PRIOR_START, PRIOR_END)})
WHERE NOT (pickup_datetime >= TIMESTAMP '{NEW_START}' AND pickup_datetime < TIMESTAMP '{NEW_END}')
UNION ALL
SELECT * FROM ({stage_interval_sql(read_all_sql(SERVICES, NEW_RUN), NEW_START, NEW_END)})"""
REFRESH_INTERVAL_SQL = daily_report_sql(
    stage_interval_sql(read_months_sql(SERVICES, START, END, "2024-02-02 06:00:00"), START, END)
)
ADD_LINEAGE_SQL = f"""
SELECT source_file, 'yellow' AS taxi_type, TIMESTAMP '{RUN_TS}' AS extracted_at, count(*) AS row_count
FROM yellow_trips GROUP BY 1
UNION ALL
SELECT source_file, 'green', TIMESTAMP '{RUN_TS}', count(*) FROM green_trips GROUP BY 1"""
NORMALIZE_NAMES_SQL = """
SELECT VendorID AS vendor_id, tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
       passenger_count, trip_distance, RatecodeID AS ratecode_id, store_and_fwd_flag,
       PULocationID AS pu_location_id, DOLocationID AS do_location_id, payment_type, fare_amount, extra, mta_tax,
       tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
       Airport_fee AS airport_fee, source_file
FROM yellow_trips"""
APPEND_ROWS_SQL = (
    ingested_sql("yellow", ["2024-01"], "2024-02-01 06:00:00")
    + "\nUNION ALL\n"
    + ingested_sql("yellow", ["2024-01"], "2024-02-02 06:00:00")
)
