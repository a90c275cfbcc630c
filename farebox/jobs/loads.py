"""Jobs that maintain trip tables across loads: insert-only monthly loads, year
backfills, keyed merges, key and window replacement, schema growth, and the
zone history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.jobs import models as models_sql
from farebox.operators.tables import Warehouse
from farebox.operators.transforms import after_high_water_mark as keep_newer
from farebox.operators.transforms import anti_join_new_rows
from farebox.plans import history, loads, models, totals
from farebox.schemas import FACT_COLUMNS, LATER_FEES
from farebox.session import configure
from farebox.sources.trips import (before_month, file_month, from_month, month_range, of_file, of_files, read_table,
                                   trips)

DEFAULT_BUCKETS = 8


def _buckets(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", str(DEFAULT_BUCKETS)))


def row_fingerprint(spark: SparkSession, root: str, separator: str = "") -> DataFrame:
    """Every raw yellow row with its fingerprint."""
    configure(spark)
    raw = trips(spark, root, "yellow")
    out = loads.with_fingerprint(raw, "yellow", separator)
    cols = [c for c in raw.columns if c not in ("Airport_fee", "source_file")]
    return out.select(*cols, "unique_row_id", "source_file")


def load_month_insert_only(spark: SparkSession, root: str, service: str = "yellow",
                           months=("2024-01", "2024-02", "2024-02")) -> DataFrame:
    """Load monthly files one after another into an insert-only table; the repeated
    last month shows that a rerun adds nothing."""
    configure(spark)
    wh = Warehouse.for_run(spark, "merge")
    raw = trips(spark, root, service)
    for month in months:
        loads.load_month(wh, f"{service}_tripdata", raw, service, month, _buckets(spark))
    return wh.table(f"{service}_tripdata")


def backfill_year(spark: SparkSession, root: str, service: str = "yellow", year: int = 2024) -> DataFrame:
    """Load the twelve months of a year in calendar order, one at a time."""
    configure(spark)
    wh = Warehouse.for_run(spark, "backfill")
    raw = trips(spark, root, service)
    for month in month_range(f"{year}-01", f"{year}-12"):
        loads.load_month(wh, f"{service}_tripdata", raw, service, month, _buckets(spark))
    return wh.table(f"{service}_tripdata")


def new_rows_anti_join(spark: SparkSession, root: str, month: str = "2024-01") -> DataFrame:
    """Rows of a monthly yellow file whose fingerprint the target lacks.  The target
    after loading every earlier month holds exactly the fingerprints of those files,
    so it is read as their fingerprints."""
    configure(spark)
    raw = trips(spark, root, "yellow")
    source = loads.merge_layout(of_file(raw, "yellow", month), "yellow")
    target = loads.merge_layout(before_month(raw, "yellow", month), "yellow")
    return anti_join_new_rows(source, target, "unique_row_id")


def after_high_water_mark(spark: SparkSession, root: str, month: str = "2024-01") -> DataFrame:
    configure(spark)
    raw = trips(spark, root, "yellow")
    return keep_newer(from_month(raw, "yellow", month), before_month(raw, "yellow", month), "tpep_pickup_datetime")


def _clean(spark, root, pick, month: str, extra=()) -> DataFrame:
    """Clean trips of the files that ``pick`` chooses by ``month``, in order of time."""
    payments = read_table(spark, root, "payment_descriptions")
    green, yellow = (pick(trips(spark, root, service), service, month) for service in ("green", "yellow"))
    return models.clean_trips(green, yellow, payments, extra, by_time=True)


def merge_upsert(spark: SparkSession, root: str, month: str = "2024-03") -> DataFrame:
    """Merge the clean trips of one month's files into clean trips of earlier files."""
    configure(spark)
    wh = Warehouse.for_run(spark, "upsert")
    loads.merge_upsert(wh, "clean_trips", _clean(spark, root, before_month, month), gathered=True)
    loads.merge_upsert(wh, "clean_trips", _clean(spark, root, of_file, month), gathered=True)
    return wh.table("clean_trips").drop("pickup_month")


def fact_trips_incremental(spark: SparkSession, root: str, month: str = "2024-01") -> DataFrame:
    """Build the fact from files before ``month``, then extend it with trips of later
    files picked up after its latest pickup, merged by ``trip_id``."""
    configure(spark)
    wh = Warehouse.for_run(spark, "fact_incremental")
    zones = read_table(spark, root, "taxi_zones")
    target = models.fact_trips(_clean(spark, root, before_month, month), zones)
    loads.merge_upsert(wh, "fact_trips", target, gathered=True)
    batch = models.fact_trips(_clean(spark, root, from_month, month), zones)
    newer = loads.incremental_batch(batch, wh.table("fact_trips"))
    loads.merge_upsert(wh, "fact_trips", newer, gathered=True)
    return wh.table("fact_trips").select(*FACT_COLUMNS)


def widen_trip_fact(spark: SparkSession, root: str, month: str = "2025-01") -> DataFrame:
    """Merge the trips of files from ``month`` on, with two further fees, into a fact built from
    earlier files.  Trips that only the earlier files hold have no value in the new columns."""
    configure(spark)
    wh = Warehouse.for_run(spark, "fact_widened")
    zones = read_table(spark, root, "taxi_zones")
    loads.merge_upsert(wh, "fact_trips", models.fact_trips(_clean(spark, root, before_month, month), zones),
                       gathered=True)
    newer = _clean(spark, root, from_month, month, LATER_FEES)
    loads.merge_upsert(wh, "fact_trips", models.fact_trips(newer, zones, LATER_FEES), gathered=True)
    return wh.table("fact_trips").select(*FACT_COLUMNS, *LATER_FEES)


def maintained_zone_revenue(spark: SparkSession, root: str,
                            months=("2024-01", "2024-02", "2024-03")) -> DataFrame:
    """Build the fact and its monthly revenue from the files before ``months``, then merge one
    month's files after another, correcting the revenue only by what each merge changed."""
    configure(spark)
    wh = Warehouse.for_run(spark, "revenue")
    zones = read_table(spark, root, "taxi_zones")
    batches = [_clean(spark, root, before_month, months[0])] + [_clean(spark, root, of_file, m) for m in months]
    for batch in batches:
        totals.merge_into_revenue(wh, "fact_trips", "zone_totals", models.fact_trips(batch, zones), gathered=True)
    return totals.zone_revenue(wh.table("zone_totals"))


def revenue_restatements(spark: SparkSession, root: str, first_run_before: str = "2025-01") -> DataFrame:
    """How each monthly file changed the revenue already reported for every month.  A first run
    merges the files before ``first_run_before``; a second one finds and merges the rest."""
    configure(spark)
    wh = Warehouse.for_run(spark, "restatements")
    payments = read_table(spark, root, "payment_descriptions")
    for pick in (before_month, lambda rows, service, month: rows):
        green, yellow = (pick(trips(spark, root, service), service, first_run_before)
                         .withColumn("file_month", file_month()) for service in ("green", "yellow"))
        batch = models.clean_trips(green, yellow, payments, extra=["file_month"], apart=["file_month"], by_time=True)
        totals.merge_files(wh, "trips", "revenue_log", batch, gathered=True)
    return totals.restatements(wh.table("revenue_log"))


def delete_insert(spark: SparkSession, root: str) -> DataFrame:
    """Replace the 2024-03 file's rows and add the 2024-07 file's rows, by file name."""
    configure(spark)
    wh = Warehouse.for_run(spark, "delete_insert")
    raw = trips(spark, root, "yellow")
    target = of_files(raw, "yellow", month_range("2024-01", "2024-06"))
    wh.create("yellow_trips", target.schema, partition_by=["source_file"])
    wh.replace_partitions("yellow_trips", target, loads.partition_values(target, "source_file"))
    batch = of_files(raw, "yellow", ["2024-03", "2024-07"])
    loads.delete_insert(wh, "yellow_trips", batch, "source_file")
    loads.delete_insert(wh, "yellow_trips", batch, "source_file")
    return wh.table("yellow_trips").select(*raw.columns)


def append_new_columns(spark: SparkSession, root: str) -> DataFrame:
    """A 2023 table without the two newest fee columns gains them from a 2024 batch."""
    configure(spark)
    wh = Warehouse.for_run(spark, "schema_growth")
    raw = trips(spark, root, "yellow")
    old = of_files(raw, "yellow", month_range("2023-01", "2023-12")).drop("congestion_surcharge", "Airport_fee")
    wh.create("yellow_trips", old.schema)
    wh.append("yellow_trips", old)
    batch = of_files(raw, "yellow", month_range("2024-01", "2024-12"))
    wh.add_columns("yellow_trips", batch)
    wh.append("yellow_trips", batch)
    return wh.table("yellow_trips").select(*raw.columns)


def snapshot_zone_history(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return history.snapshot_history(
        read_table(spark, root, "taxi_zones"),
        read_table(spark, root, "zone_revisions"),
        "locationid",
        ["borough", "zone", "service_zone"],
        "2023-01-01 00:00:00",
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, raw tables registered as views under their names).
# ---------------------------------------------------------------------------

def _num(c: str) -> str:
    # plain decimal text: no exponent, no trailing zeros
    return (f"CASE WHEN {c} IS NULL THEN NULL ELSE regexp_replace(regexp_replace("
            f"CAST(CAST({c} AS DECIMAL(38,10)) AS VARCHAR), '(\\.\\d*?)0+$', '\\1'), '\\.$', '') END")


def _ts(c: str) -> str:
    return f"strftime({c}, '%Y-%m-%d %H:%M:%S')"


def fingerprint_sql(service: str, sep: str = "") -> str:
    p = "tpep" if service == "yellow" else "lpep"
    parts = [f"CAST(VendorID AS VARCHAR)", _ts(f"{p}_pickup_datetime"), _ts(f"{p}_dropoff_datetime"),
             "CAST(PULocationID AS VARCHAR)", "CAST(DOLocationID AS VARCHAR)", _num("fare_amount"),
             _num("trip_distance")]
    return "md5(concat_ws('" + sep + "', " + ", ".join(f"coalesce({x}, '')" for x in parts) + "))"


_YELLOW_MERGE_COLS = (
    "CAST(VendorID AS VARCHAR) AS VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, "
    "trip_distance, CAST(RatecodeID AS VARCHAR) AS RatecodeID, store_and_fwd_flag, "
    "CAST(PULocationID AS VARCHAR) AS PULocationID, CAST(DOLocationID AS VARCHAR) AS DOLocationID, payment_type, "
    "fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge"
)


def _yellow_merge_sql(where: str) -> str:
    return (f"SELECT {fingerprint_sql('yellow')} AS unique_row_id, source_file AS filename, {_YELLOW_MERGE_COLS} "
            f"FROM yellow_trips WHERE {where}")


def _file_month(c: str = "source_file") -> str:
    return f"CAST(strptime(regexp_extract({c}, '_(\\d{{4}}-\\d{{2}})\\.', 1), '%Y-%m') AS DATE)"


ROW_FINGERPRINT_SQL = f"""
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID,
       store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount,
       tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
       {fingerprint_sql('yellow')} AS unique_row_id, source_file
FROM yellow_trips"""

LOAD_MONTH_INSERT_ONLY_SQL = f"""
WITH m1 AS ({_yellow_merge_sql("source_file = 'yellow_tripdata_2024-01.parquet'")}),
     m2 AS ({_yellow_merge_sql("source_file = 'yellow_tripdata_2024-02.parquet'")})
SELECT * FROM m1
UNION ALL
SELECT * FROM m2 WHERE unique_row_id NOT IN (SELECT unique_row_id FROM m1)"""

BACKFILL_YEAR_SQL = f"""
WITH y AS ({_yellow_merge_sql("source_file LIKE 'yellow_tripdata_2024-%'")}),
     first_file AS (SELECT unique_row_id, min(filename) AS filename FROM y GROUP BY 1)
SELECT y.* FROM y JOIN first_file f USING (unique_row_id, filename)"""

NEW_ROWS_ANTI_JOIN_SQL = f"""
SELECT * FROM ({_yellow_merge_sql("source_file = 'yellow_tripdata_2024-01.parquet'")})
WHERE unique_row_id NOT IN (
  SELECT unique_row_id FROM ({_yellow_merge_sql(f"{_file_month()} < DATE '2024-01-01'")}))"""

AFTER_HIGH_WATER_MARK_SQL = f"""
WITH t AS (SELECT max(tpep_pickup_datetime) AS h FROM yellow_trips WHERE {_file_month()} < DATE '2024-01-01')
SELECT y.* FROM yellow_trips y, t
WHERE {_file_month('y.source_file')} >= DATE '2024-01-01' AND (t.h IS NULL OR y.tpep_pickup_datetime > t.h)"""

DELETE_INSERT_SQL = """
SELECT * FROM yellow_trips
WHERE source_file IN ('yellow_tripdata_2024-01.parquet', 'yellow_tripdata_2024-02.parquet',
                      'yellow_tripdata_2024-04.parquet', 'yellow_tripdata_2024-05.parquet',
                      'yellow_tripdata_2024-06.parquet')
UNION ALL
SELECT * FROM yellow_trips
WHERE source_file IN ('yellow_tripdata_2024-03.parquet', 'yellow_tripdata_2024-07.parquet')"""

APPEND_NEW_COLUMNS_SQL = """
SELECT * REPLACE (CAST(NULL AS DOUBLE) AS congestion_surcharge, CAST(NULL AS DOUBLE) AS Airport_fee)
FROM yellow_trips WHERE source_file LIKE 'yellow_tripdata_2023-%'
UNION ALL
SELECT * FROM yellow_trips WHERE source_file LIKE 'yellow_tripdata_2024-%'"""

SNAPSHOT_ZONE_HISTORY_SQL = """
WITH states AS (
  SELECT locationid, borough, zone, service_zone, TIMESTAMP '2023-01-01 00:00:00' AS valid_from FROM taxi_zones
  UNION ALL
  SELECT DISTINCT ON (locationid, revised_at) locationid, borough, zone, service_zone, revised_at FROM zone_revisions
), flagged AS (
  SELECT *, row_number() OVER w = 1 AS first_state,
         (borough IS DISTINCT FROM lag(borough) OVER w) OR (zone IS DISTINCT FROM lag(zone) OVER w)
         OR (service_zone IS DISTINCT FROM lag(service_zone) OVER w) AS changed
  FROM states WINDOW w AS (PARTITION BY locationid ORDER BY valid_from)
)
SELECT locationid, borough, zone, service_zone, valid_from,
       lead(valid_from) OVER (PARTITION BY locationid ORDER BY valid_from) AS valid_to
FROM flagged WHERE first_state OR changed"""


def _clean_sql_where(condition: str) -> str:
    """Clean trips computed from raw rows meeting ``condition``."""
    sql = models_sql.CLEAN_TRIPS_SQL
    for t in ("green_trips", "yellow_trips"):
        sql = sql.replace(f"FROM {t} WHERE", f"FROM {t} WHERE ({condition}) AND")
    return sql


def _fact_sql_where(condition: str) -> str:
    sql = models_sql.FACT_TRIPS_SQL
    for t in ("green_trips", "yellow_trips"):
        sql = sql.replace(f"FROM {t} WHERE", f"FROM {t} WHERE ({condition}) AND")
    return sql


MERGE_UPSERT_SQL = f"""
WITH t AS ({_clean_sql_where(f"{_file_month()} < DATE '2024-03-01'")}),
     s AS ({_clean_sql_where("source_file IN ('yellow_tripdata_2024-03.parquet', 'green_tripdata_2024-03.parquet')")})
SELECT * FROM s
UNION ALL
SELECT * FROM t WHERE trip_id NOT IN (SELECT trip_id FROM s)"""

FACT_TRIPS_INCREMENTAL_SQL = f"""
WITH t AS ({_fact_sql_where(f"{_file_month()} < DATE '2024-01-01'")}),
     b AS ({_fact_sql_where(f"{_file_month()} >= DATE '2024-01-01'")}),
     h AS (SELECT max(pickup_datetime) AS h FROM t),
     l AS (SELECT b.* FROM b, h WHERE h.h IS NULL OR b.pickup_datetime > h.h)
SELECT * FROM l
UNION ALL
SELECT * FROM t WHERE trip_id NOT IN (SELECT trip_id FROM l)"""



def _widened_sql(condition: str) -> str:
    """The fact of raw rows meeting ``condition``, with the two later fees."""
    sql = _fact_sql_where(condition)
    for service, airport in (("Green", "NULL"), ("Yellow", "Airport_fee")):
        sql = sql.replace(f"'{service}' AS service_type",
                          f"'{service}' AS service_type, CAST(congestion_surcharge AS DECIMAL(38,9)) AS congestion_surcharge, "
                          f"CAST({airport} AS DECIMAL(38,9)) AS airport_fee")
    sql = sql.replace("payment_type NULLS FIRST)", "payment_type NULLS FIRST, congestion_surcharge NULLS FIRST, "
                      "airport_fee NULLS FIRST)")
    sql = sql.replace("SELECT t.vendor_id,", "SELECT t.congestion_surcharge, t.airport_fee, t.vendor_id,")
    return f"SELECT * EXCLUDE (congestion_surcharge, airport_fee), congestion_surcharge, airport_fee FROM ({sql})"


WIDEN_TRIP_FACT_SQL = f"""
WITH t AS ({_fact_sql_where(f"{_file_month()} < DATE '2025-01-01'")}),
     s AS ({_widened_sql(f"{_file_month()} >= DATE '2025-01-01'")})
SELECT * FROM s
UNION ALL BY NAME
SELECT * FROM t WHERE trip_id NOT IN (SELECT trip_id FROM s)"""


def _merged_sql(months: list[str]) -> str:
    """The fact after merging the files of each month into that of all earlier files."""
    batches = [f"{_file_month()} < DATE '{months[0]}-01'"] + [f"{_file_month()} = DATE '{m}-01'" for m in months]
    union = " UNION ALL ".join(f"SELECT *, {n} AS batch FROM ({_fact_sql_where(where)})"
                               for n, where in enumerate(batches))
    return (f"SELECT * FROM ({union}) QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY batch DESC) = 1")


MAINTAINED_ZONE_REVENUE_SQL = models_sql.MONTHLY_ZONE_REVENUE_SQL.replace(
    models_sql.FACT_TRIPS_SQL, _merged_sql(["2024-01", "2024-02", "2024-03"]))


def _clean_by_file_sql() -> str:
    """Clean trips of each file alone, with the file's month."""
    sql = models_sql.CLEAN_TRIPS_SQL
    for service in ("Green", "Yellow"):
        sql = sql.replace(f"'{service}' AS service_type",
                          f"'{service}' AS service_type, CAST({_file_month()} AS DATE) AS file_month")
    sql = sql.replace("pickup_location_id, service_type\n    ORDER BY",
                      "pickup_location_id, service_type, file_month\n    ORDER BY")
    return sql.replace("SELECT t.vendor_id,", "SELECT t.file_month, t.vendor_id,")


REVENUE_RESTATEMENTS_SQL = f"""
WITH versions AS (
  SELECT *, lag(coalesce(total_amount, 0)) OVER (PARTITION BY trip_id ORDER BY file_month) AS replaced
  FROM ({_clean_by_file_sql()})
), entries AS (
  SELECT service_type, file_month, CAST(date_trunc('month', pickup_datetime) AS DATE) AS revenue_month,
         count(*) FILTER (WHERE replaced IS NULL) AS new_trips, count(replaced) AS replaced_trips,
         sum(coalesce(total_amount, 0) - coalesce(replaced, 0)) AS change
  FROM versions GROUP BY 1, 2, 3
)
SELECT service_type, file_month, revenue_month, new_trips, replaced_trips, CAST(change AS DOUBLE) AS revenue_change,
       CAST(sum(change) OVER (PARTITION BY service_type, revenue_month ORDER BY file_month) AS DOUBLE) AS revenue_after
FROM entries"""
