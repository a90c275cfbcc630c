"""Ad-hoc reports over raw trips: zone counts, top-k durations, vendor lists,
and the checks that run on raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions import duration_interval
from farebox.operators import quality
from farebox.operators.lookups import join_pickup_zone
from farebox.operators.transforms import filter_between
from farebox.session import configure
from farebox.sources.trips import of_file, read_table, trips

MONTH = "2024-01"


def trips_per_zone_of(yellow: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips per pickup zone name; unmatched trips drop, ids sharing a name merge."""
    return join_pickup_zone(yellow, zones).groupBy("zone").agg(F.count(F.lit(1)).alias("num"))


def least_busy_zones_of(counts: DataFrame) -> DataFrame:
    """Zones from fewest to most trips, ties by zone; ``rank`` is the position.

    The window orders the per-zone counts, whose size is bounded by the zone
    lookup, so it is cheap even though it is global.
    """
    w = Window.orderBy(F.col("num").asc(), F.col("zone").asc())
    return counts.select(F.row_number().over(w).alias("rank"), "zone", "num")


def longest_trips_of(yellow: DataFrame, k: int = 5) -> DataFrame:
    """The k largest dropoff-minus-pickup intervals (a top-k, not a full sort)."""
    length = duration_interval("tpep_pickup_datetime", "tpep_dropoff_datetime").alias("length")
    return yellow.select(length).orderBy(F.desc_nulls_last("length")).limit(k)


def trips_per_zone(spark: SparkSession, root: str, month: str = MONTH) -> DataFrame:
    configure(spark)
    yellow = of_file(trips(spark, root, "yellow"), "yellow", month)
    return trips_per_zone_of(yellow, read_table(spark, root, "taxi_zones"))


def least_busy_zones(spark: SparkSession, root: str, month: str = MONTH) -> DataFrame:
    return least_busy_zones_of(trips_per_zone(spark, root, month))


def longest_trips(spark: SparkSession, root: str, month: str = MONTH, k: int = 5) -> DataFrame:
    configure(spark)
    return longest_trips_of(of_file(trips(spark, root, "yellow"), "yellow", month), k)


def distinct_vendors_in_range(spark: SparkSession, root: str, lo="2024-03-01", hi="2024-03-15") -> DataFrame:
    configure(spark)
    return filter_between(trips(spark, root, "yellow"), "tpep_dropoff_datetime", lo, hi).select("VendorID").distinct()


def check_positive(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return quality.run_checks(trips(spark, root, "yellow"), [quality.positive("trip_distance")])


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return quality.run_checks(read_table(spark, root, "payment_names"), [quality.unique("payment_type_id")])


def check_freshness(spark: SparkSession, root: str, now: str = "2026-01-01 12:00:00") -> DataFrame:
    configure(spark)
    return quality.check_freshness(
        {"green_tripdata": trips(spark, root, "green"), "yellow_tripdata": trips(spark, root, "yellow")},
        {"green_tripdata": "lpep_pickup_datetime", "yellow_tripdata": "tpep_pickup_datetime"},
        now,
    )


# Reference SQL (DuckDB dialect, raw tables registered as views under their names).
TRIPS_PER_ZONE_SQL = """
SELECT z.zone, count(*) AS num FROM yellow_trips y JOIN taxi_zones z ON y.PULocationID = z.locationid
WHERE y.source_file = 'yellow_tripdata_2024-01.parquet' GROUP BY z.zone"""
LEAST_BUSY_ZONES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY num, zone) AS INTEGER) AS rank, zone, num FROM ({TRIPS_PER_ZONE_SQL})"""
LONGEST_TRIPS_SQL = """
SELECT tpep_dropoff_datetime - tpep_pickup_datetime AS length FROM yellow_trips
WHERE source_file = 'yellow_tripdata_2024-01.parquet' ORDER BY length DESC NULLS LAST LIMIT 5"""
DISTINCT_VENDORS_IN_RANGE_SQL = """
SELECT DISTINCT VendorID FROM yellow_trips
WHERE tpep_dropoff_datetime BETWEEN TIMESTAMP '2024-03-01' AND TIMESTAMP '2024-03-15'"""
CHECK_POSITIVE_SQL = """
SELECT 'positive' AS "check", 'trip_distance' AS "column", count(*) FILTER (WHERE trip_distance <= 0) AS violations,
       count(*) FILTER (WHERE trip_distance <= 0) = 0 AS passed FROM yellow_trips"""
CHECK_UNIQUE_SQL = """
SELECT 'unique' AS "check", 'payment_type_id' AS "column",
       count(payment_type_id) - count(DISTINCT payment_type_id) AS violations,
       count(payment_type_id) - count(DISTINCT payment_type_id) = 0 AS passed FROM payment_names"""
CHECK_FRESHNESS_SQL = """
WITH m AS (SELECT 'green_tripdata' AS source, max(lpep_pickup_datetime) AS max_loaded_at FROM green_trips
           UNION ALL SELECT 'yellow_tripdata', max(tpep_pickup_datetime) FROM yellow_trips)
SELECT source, max_loaded_at,
       CAST(epoch_us(TIMESTAMP '2026-01-01 12:00:00') - epoch_us(max_loaded_at) AS DOUBLE) / 3.6e9 AS age_hours,
       CASE WHEN max_loaded_at IS NULL THEN 'error'
            WHEN (epoch_us(TIMESTAMP '2026-01-01 12:00:00') - epoch_us(max_loaded_at)) / 3.6e9 > 48 THEN 'error'
            WHEN (epoch_us(TIMESTAMP '2026-01-01 12:00:00') - epoch_us(max_loaded_at)) / 3.6e9 > 24 THEN 'warn'
            ELSE 'pass' END AS status
FROM m"""
