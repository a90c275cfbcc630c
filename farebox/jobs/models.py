"""Jobs over the trip star schema: staging views, clean trips, fact, dimensions and
monthly revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions import month_start
from farebox.operators import lookups, quality, transforms
from farebox.operators.tables import Warehouse
from farebox.plans import loads, models, staging
from farebox.schemas import PICKUP_COLUMN, TRIP_KEY
from farebox.session import configure
from farebox.sources.trips import file_month, read_table, trips


def _lookups(spark: SparkSession, root: str):
    return read_table(spark, root, "payment_descriptions"), read_table(spark, root, "taxi_zones")


def stage_green(spark: SparkSession, root: str) -> DataFrame:
    """Staged green trips, also readable as the view ``staged_green_tripdata``."""
    configure(spark)
    staged = {"green_tripdata": staging.stage_green(trips(spark, root, "green"))}
    return publish_views(spark, "staged", staged)["green_tripdata"]


def stage_yellow(spark: SparkSession, root: str) -> DataFrame:
    """Staged yellow trips, also readable as the view ``staged_yellow_tripdata``."""
    configure(spark)
    staged = {"yellow_tripdata": staging.stage_yellow(trips(spark, root, "yellow"))}
    return publish_views(spark, "staged", staged)["yellow_tripdata"]


def stage_fhv(spark: SparkSession, root: str) -> DataFrame:
    """Staged for-hire trips, also readable as the view ``staged_fhv_tripdata``."""
    configure(spark)
    staged = {"fhv_tripdata": staging.stage_fhv(trips(spark, root, "fhv"))}
    return publish_views(spark, "staged", staged)["fhv_tripdata"]


def union_positional(spark: SparkSession, root: str) -> DataFrame:
    """Green then yellow staged rows stacked by position, as the original model did;
    yellow's surcharge lands in ``ehail_fee``."""
    configure(spark)
    return staging.stage_green(trips(spark, root, "green")).union(
        staging.yellow_in_original_order(staging.stage_yellow(trips(spark, root, "yellow")))
    )


def dedup_keep_first(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    unified = models.unify_trips(
        [staging.stage_green(trips(spark, root, "green")), staging.stage_yellow(trips(spark, root, "yellow"))]
    )
    return transforms.dedup_keep_first(unified, TRIP_KEY, "dropoff_datetime")


def clean_trips(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    payments, _ = _lookups(spark, root)
    return models.clean_trips(trips(spark, root, "green"), trips(spark, root, "yellow"), payments)


def join_payment_default(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    payments, _ = _lookups(spark, root)
    keyed = models.keyed_trips(
        [staging.stage_green(trips(spark, root, "green")), staging.stage_yellow(trips(spark, root, "yellow"))]
    )
    return lookups.join_payment_default(keyed, payments).select(
        "trip_id", "payment_type", "payment_type_description"
    )


def fact_trips(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    payments, zones = _lookups(spark, root)
    clean = models.clean_trips(trips(spark, root, "green"), trips(spark, root, "yellow"), payments)
    return models.fact_trips(clean, zones)


def fact_trips_full(spark: SparkSession, root: str) -> DataFrame:
    """Build the fact and write it as a table keyed by ``trip_id``; returns the table."""
    wh = Warehouse.for_run(spark, "fact")
    wh.replace("fact_trips", fact_trips(spark, root))
    return wh.table("fact_trips")


def monthly_zone_revenue(spark: SparkSession, root: str) -> DataFrame:
    return models.monthly_zone_revenue(fact_trips(spark, root))


def _unified(spark: SparkSession, root: str) -> DataFrame:
    """Staged green and yellow trips in one frame, repeats included."""
    configure(spark)
    return models.unify_trips(
        [staging.stage_green(trips(spark, root, "green")), staging.stage_yellow(trips(spark, root, "yellow"))]
    )


def max_pickup_time(spark: SparkSession, root: str) -> DataFrame:
    """The latest pickup time of the trip fact.

    Pickup time is part of the key that the fact keeps one row for, so the staged rows have the
    same maximum and need no deduplication.  The same holds for vendors.
    """
    return _unified(spark, root).agg(F.max("pickup_datetime").alias("max_pickup_datetime"))


def dim_zones(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return lookups.dim_zones(read_table(spark, root, "taxi_zones"))


def dim_vendors(spark: SparkSession, root: str) -> DataFrame:
    return models.dim_vendors(_unified(spark, root))


def dev_sample(spark: SparkSession, root: str, target: str = "dev", window=("2024-01-01", "2024-02-01")) -> DataFrame:
    """Staged green trips as a development run sees them (a one-month window)."""
    configure(spark)
    return staging.dev_sample(staging.stage_green(trips(spark, root, "green")), target, window)


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    unified = models.unify_trips(
        [staging.stage_green(trips(spark, root, "green")), staging.stage_yellow(trips(spark, root, "yellow"))]
    )
    return quality.run_checks(
        unified,
        [
            quality.accepted_values("rate_code_id", range(1, 7)),
            quality.accepted_values("payment_type", range(1, 7)),
        ],
    )


def borough_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    return models.borough_monthly_revenue(fact_trips(spark, root))


def fhv_monthly_base_trips(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return models.fhv_monthly_base_trips(staging.stage_fhv(trips(spark, root, "fhv")))


def zone_pair_flows(spark: SparkSession, root: str) -> DataFrame:
    """Monthly trips between zones, to find the busiest corridors."""
    return models.zone_pair_flows(fact_trips(spark, root))


def service_share_by_zone(spark: SparkSession, root: str) -> DataFrame:
    """Yellow, green and for-hire trips side by side for each pickup zone and month."""
    _, zones = _lookups(spark, root)
    hired = staging.stage_fhv(trips(spark, root, "fhv"))
    return models.service_share_by_zone(fact_trips(spark, root), hired, zones)


def quarterly_revenue_growth(spark: SparkSession, root: str) -> DataFrame:
    """Each service's revenue by quarter, compared with the year before."""
    return models.quarterly_revenue_growth(fact_trips(spark, root))


def trip_load_audit(spark: SparkSession, root: str) -> DataFrame:
    """Account for every delivered trip.  Fails when a trip of the written fact is missing or
    comes from nowhere."""
    fact = fact_trips_full(spark, root)
    delivered = [
        trips(spark, root, service).select(
            F.col("VendorID").cast("int").alias("vendor_id"), F.col(PICKUP_COLUMN[service]).alias("pickup_datetime"),
            F.col("PULocationID").cast("int").alias("pickup_location_id"), F.lit(service.capitalize()).alias("service_type"),
            (file_month() != month_start(PICKUP_COLUMN[service])).alias("other_file"))
        for service in PICKUP_COLUMN
    ]
    wh = Warehouse.for_run(spark, "audit")
    wh.replace("trip_load_audit", models.trip_load_audit(delivered[0].unionByName(delivered[1]), fact))
    audit = wh.table("trip_load_audit")
    wrong = audit.where(F.col("delivered_rows") != F.col("no_vendor_rows") + F.col("duplicate_rows") + F.col("fact_trips"))
    if not wrong.isEmpty():
        raise ValueError(f"the trip fact does not account for all delivered trips: {wrong.first().asDict()}")
    return audit


def publish_views(spark: SparkSession, prefix: str, views: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Publish frames as session views named ``{prefix}_{name}``; returns the views."""
    out = {}
    for name, df in views.items():
        view = f"{prefix}_{name}"
        df.createOrReplaceTempView(view)
        out[name] = spark.table(view)
    return out


STAGED_TESTS = {
    "stg_green_tripdata": [quality.not_null("vendor_id"), quality.not_null("pickup_datetime")],
    "stg_yellow_tripdata": [quality.not_null("vendor_id"), quality.not_null("pickup_datetime")],
}


def build_all(wh: Warehouse, green_raw: DataFrame, yellow_raw: DataFrame, fhv_raw: DataFrame,
              payments: DataFrame, zones: DataFrame) -> DataFrame:
    """Build the model graph in dependency order and return monthly revenue.

    Staged models are views; their not-null tests run before anything that reads
    them.  A failing test skips every model that depends on the failing view (all
    trip marts read both trip views) while models that do not, such as the zone
    dimension, are still built; the build then fails with the test report.  Clean
    trips, dimensions and revenue are rebuilt and swapped in; the fact is merged by
    ``trip_id`` once it exists.  A rerun over the same inputs leaves every table
    with the same rows.
    """
    spark = wh.spark
    views = publish_views(spark, wh.database, {
        "stg_green_tripdata": staging.stage_green(green_raw),
        "stg_yellow_tripdata": staging.stage_yellow(yellow_raw),
        "stg_fhv_tripdata": staging.stage_fhv(fhv_raw),
    })
    reports = [
        quality.run_checks(views[name], checks).select(F.lit(name).alias("model"), "*")
        for name, checks in STAGED_TESTS.items()
    ]
    wh.replace("model_tests", reports[0].unionByName(reports[1]))
    failed = {r.model for r in wh.table("model_tests").where(~F.col("passed")).select("model").distinct().collect()}

    wh.replace("dim_zones", lookups.dim_zones(zones))
    if failed:
        quality.enforce(wh.table("model_tests"))

    keyed = models.keyed_trips([views["stg_green_tripdata"], views["stg_yellow_tripdata"]], by_time=True)
    wh.replace("clean_trips", lookups.join_payment_default(keyed, payments).select(*models.CLEAN_COLUMNS))
    fact = models.fact_trips(wh.table("clean_trips"), zones)
    loads.merge_upsert(wh, "fact_trips", fact, gathered=True)
    fact_table = wh.table("fact_trips").drop("pickup_month")
    wh.replace("dim_vendors", models.dim_vendors(fact_table))
    wh.replace("monthly_zone_revenue", models.monthly_zone_revenue(fact_table))
    return wh.table("monthly_zone_revenue")


def build_models(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    payments, zones = _lookups(spark, root)
    wh = Warehouse.for_run(spark, "models")
    return build_all(
        wh, trips(spark, root, "green"), trips(spark, root, "yellow"), trips(spark, root, "fhv"), payments, zones
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, raw tables registered as views under their
# names).  Tests run each statement and compare it with the job's result.
# ---------------------------------------------------------------------------

_MONEY = "DECIMAL(38,9)"

STAGE_GREEN_SQL = f"""
SELECT CAST(VendorID AS INTEGER) AS vendor_id, CAST(RatecodeID AS INTEGER) AS rate_code_id,
       CAST(PULocationID AS INTEGER) AS pickup_location_id, CAST(DOLocationID AS INTEGER) AS dropoff_location_id,
       lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime,
       store_and_fwd_flag, CAST(passenger_count AS INTEGER) AS passenger_count,
       CAST(trip_distance AS {_MONEY}) AS trip_distance, CAST(trip_type AS INTEGER) AS trip_type,
       CAST(fare_amount AS {_MONEY}) AS fare_amount, CAST(extra AS {_MONEY}) AS extra,
       CAST(mta_tax AS {_MONEY}) AS mta_tax, CAST(tip_amount AS {_MONEY}) AS tip_amount,
       CAST(tolls_amount AS {_MONEY}) AS tolls_amount, CAST(ehail_fee AS {_MONEY}) AS ehail_fee,
       CAST(improvement_surcharge AS {_MONEY}) AS improvement_surcharge,
       CAST(total_amount AS {_MONEY}) AS total_amount, CAST(payment_type AS INTEGER) AS payment_type,
       'Green' AS service_type
FROM green_trips WHERE VendorID IS NOT NULL
"""

STAGE_YELLOW_SQL = f"""
SELECT CAST(VendorID AS INTEGER) AS vendor_id, CAST(RatecodeID AS INTEGER) AS rate_code_id,
       CAST(PULocationID AS INTEGER) AS pickup_location_id, CAST(DOLocationID AS INTEGER) AS dropoff_location_id,
       tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
       store_and_fwd_flag, CAST(passenger_count AS INTEGER) AS passenger_count,
       CAST(trip_distance AS {_MONEY}) AS trip_distance, 1 AS trip_type,
       CAST(fare_amount AS {_MONEY}) AS fare_amount, CAST(extra AS {_MONEY}) AS extra,
       CAST(mta_tax AS {_MONEY}) AS mta_tax, CAST(tip_amount AS {_MONEY}) AS tip_amount,
       CAST(tolls_amount AS {_MONEY}) AS tolls_amount, CAST(0 AS {_MONEY}) AS ehail_fee,
       CAST(improvement_surcharge AS {_MONEY}) AS improvement_surcharge,
       CAST(total_amount AS {_MONEY}) AS total_amount, CAST(payment_type AS INTEGER) AS payment_type,
       'Yellow' AS service_type
FROM yellow_trips WHERE VendorID IS NOT NULL
"""

STAGE_FHV_SQL = """
SELECT dispatching_base_num, pickup_datetime, dropOff_datetime AS dropoff_datetime,
       PUlocationID AS pickup_location_id, DOlocationID AS dropoff_location_id,
       SR_Flag AS sr_flag, Affiliated_base_number AS affiliated_base_number
FROM fhv_trips WHERE dispatching_base_num IS NOT NULL
"""

UNION_POSITIONAL_SQL = f"""
SELECT * FROM ({STAGE_GREEN_SQL})
UNION ALL
SELECT vendor_id, rate_code_id, pickup_location_id, dropoff_location_id, pickup_datetime,
       dropoff_datetime, store_and_fwd_flag, passenger_count, trip_distance, trip_type, fare_amount,
       extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, ehail_fee, total_amount,
       payment_type, service_type
FROM ({STAGE_YELLOW_SQL})
"""

DEDUP_KEEP_FIRST_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY vendor_id, pickup_datetime, pickup_location_id, service_type
    ORDER BY dropoff_datetime NULLS FIRST, rate_code_id NULLS FIRST, dropoff_location_id NULLS FIRST,
             store_and_fwd_flag NULLS FIRST, passenger_count NULLS FIRST, trip_distance NULLS FIRST,
             trip_type NULLS FIRST, fare_amount NULLS FIRST, extra NULLS FIRST, mta_tax NULLS FIRST,
             tip_amount NULLS FIRST, tolls_amount NULLS FIRST, ehail_fee NULLS FIRST,
             improvement_surcharge NULLS FIRST, total_amount NULLS FIRST, payment_type NULLS FIRST) AS rn
  FROM (SELECT * FROM ({STAGE_GREEN_SQL}) UNION ALL BY NAME SELECT * FROM ({STAGE_YELLOW_SQL}))
) WHERE rn = 1
"""

_SURROGATE_NULL = "'_dbt_utils_surrogate_key_null_'"

KEYED_TRIPS_SQL = f"""
SELECT *, md5(concat_ws('-',
    coalesce(CAST(vendor_id AS VARCHAR), {_SURROGATE_NULL}),
    coalesce(strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S'), {_SURROGATE_NULL}),
    coalesce(CAST(pickup_location_id AS VARCHAR), {_SURROGATE_NULL}),
    coalesce(service_type, {_SURROGATE_NULL}))) AS trip_id
FROM ({DEDUP_KEEP_FIRST_SQL})
"""

CLEAN_TRIPS_SQL = f"""
SELECT t.vendor_id, t.rate_code_id, t.pickup_location_id, t.dropoff_location_id, t.pickup_datetime,
       t.dropoff_datetime, t.store_and_fwd_flag, t.passenger_count, t.trip_distance, t.trip_type,
       t.fare_amount, t.extra, t.mta_tax, t.tip_amount, t.tolls_amount, t.ehail_fee,
       t.improvement_surcharge, t.total_amount, coalesce(t.payment_type, 0) AS payment_type,
       t.service_type, t.trip_id, coalesce(p.description, 'Unknown') AS payment_type_description
FROM ({KEYED_TRIPS_SQL}) t
LEFT JOIN payment_descriptions p ON coalesce(t.payment_type, 0) = p.payment_type
"""

JOIN_PAYMENT_DEFAULT_SQL = f"""
SELECT trip_id, payment_type, payment_type_description FROM ({CLEAN_TRIPS_SQL})
"""

FACT_TRIPS_SQL = f"""
SELECT c.*, pz.borough AS pickup_borough, pz.zone AS pickup_zone,
       dz.borough AS dropoff_borough, dz.zone AS dropoff_zone,
       CAST(datediff('minute', date_trunc('minute', c.pickup_datetime),
                     date_trunc('minute', c.dropoff_datetime)) AS BIGINT) AS trip_duration_minutes
FROM ({CLEAN_TRIPS_SQL}) c
LEFT JOIN taxi_zones pz ON c.pickup_location_id = pz.locationid
LEFT JOIN taxi_zones dz ON c.dropoff_location_id = dz.locationid
"""

MONTHLY_ZONE_REVENUE_SQL = f"""
SELECT coalesce(pickup_zone, 'Unknown Zone') AS pickup_zone,
       CAST(date_trunc('month', pickup_datetime) AS DATE) AS revenue_month,
       service_type,
       CAST(sum(fare_amount) AS DOUBLE) AS revenue_monthly_fare,
       CAST(sum(extra) AS DOUBLE) AS revenue_monthly_extra,
       CAST(sum(mta_tax) AS DOUBLE) AS revenue_monthly_mta_tax,
       CAST(sum(tip_amount) AS DOUBLE) AS revenue_monthly_tip_amount,
       CAST(sum(tolls_amount) AS DOUBLE) AS revenue_monthly_tolls_amount,
       CAST(sum(ehail_fee) AS DOUBLE) AS revenue_monthly_ehail_fee,
       CAST(sum(improvement_surcharge) AS DOUBLE) AS revenue_monthly_improvement_surcharge,
       CAST(sum(total_amount) AS DOUBLE) AS revenue_monthly_total_amount,
       count(trip_id) AS total_monthly_trips,
       CAST(sum(passenger_count) AS DOUBLE) / nullif(count(passenger_count), 0) AS avg_monthly_passenger_count,
       CAST(sum(trip_distance) AS DOUBLE) / nullif(count(trip_distance), 0) AS avg_monthly_trip_distance
FROM ({FACT_TRIPS_SQL})
GROUP BY 1, 2, 3
"""

MAX_PICKUP_TIME_SQL = f"SELECT max(pickup_datetime) AS max_pickup_datetime FROM ({FACT_TRIPS_SQL})"

DIM_ZONES_SQL = "SELECT locationid AS location_id, borough, zone, service_zone FROM taxi_zones"

DIM_VENDORS_SQL = f"""
SELECT vendor_id, CASE vendor_id WHEN 1 THEN 'Creative Mobile Technologies' WHEN 2 THEN 'VeriFone Inc.'
                  WHEN 4 THEN 'Unknown/Other' END AS vendor_name
FROM (SELECT DISTINCT vendor_id FROM ({FACT_TRIPS_SQL}))
"""

DEV_SAMPLE_SQL = f"""
SELECT * FROM ({STAGE_GREEN_SQL})
WHERE pickup_datetime >= TIMESTAMP '2024-01-01' AND pickup_datetime < TIMESTAMP '2024-02-01'
"""

CHECK_ACCEPTED_VALUES_SQL = f"""
WITH s AS (SELECT * FROM ({STAGE_GREEN_SQL}) UNION ALL BY NAME SELECT * FROM ({STAGE_YELLOW_SQL}))
SELECT 'accepted_values' AS "check", 'rate_code_id' AS "column",
       CAST(count(*) FILTER (WHERE rate_code_id NOT IN (1, 2, 3, 4, 5, 6)) AS BIGINT) AS violations,
       count(*) FILTER (WHERE rate_code_id NOT IN (1, 2, 3, 4, 5, 6)) = 0 AS passed FROM s
UNION ALL
SELECT 'accepted_values', 'payment_type',
       CAST(count(*) FILTER (WHERE payment_type NOT IN (1, 2, 3, 4, 5, 6)) AS BIGINT),
       count(*) FILTER (WHERE payment_type NOT IN (1, 2, 3, 4, 5, 6)) = 0 FROM s
"""

BOROUGH_MONTHLY_REVENUE_SQL = f"""
SELECT coalesce(pickup_borough, 'Unknown Borough') AS pickup_borough,
       CAST(date_trunc('month', pickup_datetime) AS DATE) AS revenue_month, service_type,
       CAST(sum(fare_amount) AS DOUBLE) AS revenue_monthly_fare,
       CAST(sum(total_amount) AS DOUBLE) AS revenue_monthly_total_amount,
       count(*) AS total_monthly_trips,
       CAST(sum(trip_duration_minutes) AS DOUBLE) / nullif(count(trip_duration_minutes), 0) AS avg_trip_duration_minutes
FROM ({FACT_TRIPS_SQL})
GROUP BY 1, 2, 3
"""

FHV_MONTHLY_BASE_TRIPS_SQL = f"""
SELECT dispatching_base_num, CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month,
       count(*) AS trips, count(*) FILTER (WHERE sr_flag = 1) AS shared_trips
FROM ({STAGE_FHV_SQL})
GROUP BY 1, 2
"""

ZONE_PAIR_FLOWS_SQL = f"""
SELECT CAST(date_trunc('month', pickup_datetime) AS DATE) AS trip_month,
       coalesce(pickup_zone, 'Unknown Zone') AS pickup_zone, coalesce(dropoff_zone, 'Unknown Zone') AS dropoff_zone,
       count(*) AS total_trips, avg(trip_duration_minutes) AS avg_duration_minutes
FROM ({FACT_TRIPS_SQL})
GROUP BY 1, 2, 3
"""

SERVICE_SHARE_BY_ZONE_SQL = f"""
WITH all_trips AS (
  SELECT pickup_zone, pickup_datetime, service_type FROM ({FACT_TRIPS_SQL})
  UNION ALL
  SELECT z.zone, f.pickup_datetime, 'FHV' FROM ({STAGE_FHV_SQL}) f
  LEFT JOIN taxi_zones z ON f.pickup_location_id = z.locationid),
counted AS (
  SELECT coalesce(pickup_zone, 'Unknown Zone') AS pickup_zone,
         CAST(date_trunc('month', pickup_datetime) AS DATE) AS trip_month, service_type, count(*) AS total_trips
  FROM all_trips GROUP BY 1, 2, 3)
SELECT *, total_trips / sum(total_trips) OVER (PARTITION BY pickup_zone, trip_month) AS zone_share FROM counted
"""

QUARTERLY_REVENUE_GROWTH_SQL = f"""
WITH q AS (
  SELECT service_type, CAST(date_trunc('quarter', pickup_datetime) AS DATE) AS quarter_start,
         sum(coalesce(total_amount, 0)) AS revenue
  FROM ({FACT_TRIPS_SQL}) GROUP BY 1, 2)
SELECT q.service_type, q.quarter_start, CAST(q.revenue AS DOUBLE) AS revenue,
       CAST(b.revenue AS DOUBLE) AS revenue_year_before,
       CAST(q.revenue - b.revenue AS DOUBLE) / nullif(CAST(b.revenue AS DOUBLE), 0) AS growth
FROM q LEFT JOIN q b ON b.service_type = q.service_type AND b.quarter_start = q.quarter_start - INTERVAL 1 YEAR
"""

TRIP_LOAD_AUDIT_SQL = f"""
WITH raw AS (
  SELECT 'Yellow' AS service_type, VendorID, tpep_pickup_datetime AS pickup, source_file FROM yellow_trips
  UNION ALL
  SELECT 'Green', VendorID, lpep_pickup_datetime, source_file FROM green_trips),
delivered AS (
  SELECT service_type, CAST(date_trunc('month', pickup) AS DATE) AS pickup_month, count(*) AS delivered_rows,
         count(*) FILTER (WHERE VendorID IS NULL) AS no_vendor_rows,
         count(*) FILTER (WHERE regexp_extract(source_file, '_([0-9]+-[0-9]+)[.]', 1) <> strftime(pickup, '%Y-%m'))
           AS other_file_rows
  FROM raw GROUP BY 1, 2),
kept AS (
  SELECT service_type, CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month, count(*) AS fact_trips
  FROM ({FACT_TRIPS_SQL}) GROUP BY 1, 2)
SELECT service_type, pickup_month, delivered_rows, no_vendor_rows,
       delivered_rows - no_vendor_rows - coalesce(fact_trips, 0) AS duplicate_rows,
       coalesce(fact_trips, 0) AS fact_trips, other_file_rows
FROM delivered LEFT JOIN kept USING (service_type, pickup_month)
"""
