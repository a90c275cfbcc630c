"""Run-window staging and the daily payment report.

A run covers a window ``[start, end)`` of pickup times.  Ingestion stamps every row
with the run time; staging keeps valid rows of the window and, per trip, the
version of the latest run; the report sums staged trips per day, service and
payment name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.operators import quality
from farebox.operators.lookups import join_payment_name
from farebox.operators.transforms import dedup_keep_latest, filter_interval
from farebox.schemas import INTERVAL_KEY, INTERVAL_STAGED_COLUMNS

REPORT_KEY = ["pickup_date", "taxi_type", "payment_type_name"]
REPORT_MEASURES = ["total_trips", "total_passengers", "total_distance", "total_fare_amount", "total_amount"]


def valid_in_window(ingested: DataFrame, start, end) -> DataFrame:
    """Rows picked up in ``[start, end)`` with a fare of at least zero (NULL fails)."""
    return filter_interval(ingested, "pickup_datetime", start, end).where(F.col("fare_amount") >= 0)


def latest_versions(ingested: DataFrame, start, end) -> DataFrame:
    """Valid rows of the window, one per trip key: the latest extraction wins."""
    return dedup_keep_latest(valid_in_window(ingested, start, end), INTERVAL_KEY, "extracted_at")


def stage_interval(ingested: DataFrame, payment_names: DataFrame, start, end) -> DataFrame:
    """The 22 staged columns of one window, with payment names attached."""
    latest = latest_versions(ingested, start, end)
    return join_payment_name(latest, payment_names).select(*INTERVAL_STAGED_COLUMNS)


def _exact_sum(c: str):
    return F.sum(F.col(c).cast("decimal(38,9)")).cast("double")


def daily_payment_report(staged: DataFrame) -> DataFrame:
    """Trips and sums of passengers, distance, fare and total per pickup date,
    service and payment name ('unknown' when missing).  Negative totals are
    reported, not filtered."""
    return (
        staged.select(
            F.to_date("pickup_datetime").alias("pickup_date"),
            "taxi_type",
            F.coalesce(F.col("payment_type_name"), F.lit("unknown")).alias("payment_type_name"),
            "passenger_count",
            "trip_distance",
            "fare_amount",
            "total_amount",
        )
        .groupBy(*REPORT_KEY)
        .agg(
            F.count(F.lit(1)).alias("total_trips"),
            _exact_sum("passenger_count").alias("total_passengers"),
            _exact_sum("trip_distance").alias("total_distance"),
            _exact_sum("fare_amount").alias("total_fare_amount"),
            _exact_sum("total_amount").alias("total_amount"),
        )
    )


def top_payment_types(report: DataFrame, k: int = 10) -> DataFrame:
    """The k payment names with the most trips; ties at the cut go to the name."""
    return (
        report.groupBy("payment_type_name")
        .agg(F.sum("total_trips").cast("bigint").alias("trips"))
        .orderBy(F.desc("trips"), F.asc("payment_type_name"))
        .limit(k)
    )


INGESTED_CHECKS = [
    quality.not_null(c)
    for c in ["pickup_datetime", "dropoff_datetime", "pu_location_id", "do_location_id", "fare_amount", "taxi_type"]
]

STAGING_CHECKS = [
    quality.not_null(c) for c in ["pickup_datetime", "dropoff_datetime", "pu_location_id", "do_location_id", "taxi_type"]
] + [quality.non_negative("fare_amount"), quality.no_duplicates(INTERVAL_KEY)]

REPORT_CHECKS = [quality.not_null("pickup_date"), quality.not_null("taxi_type")] + [
    quality.non_negative(m) for m in REPORT_MEASURES
]


def staging_checks(staged: DataFrame, start, end) -> DataFrame:
    """The staging suite over the rows of the window."""
    return quality.run_checks(filter_interval(staged, "pickup_datetime", start, end), STAGING_CHECKS)
