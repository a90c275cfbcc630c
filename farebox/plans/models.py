"""The trip star schema: clean trips, the fact, dimensions and monthly revenue."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions import decode_vendor, duration_minutes, month_start, surrogate_key, typed_columns
from farebox.operators.lookups import join_both_zones, join_payment_default
from farebox.operators.transforms import dedup_keep_first, union_by_name
from farebox.plans.staging import stage_green, stage_yellow
from farebox.schemas import CLEAN_COLUMNS, FACT_COLUMNS, MONEY_COLUMNS, STAGED_COLUMNS, TRIP_KEY

# The trip key, in the order that sorts trips by time.
TIME_ORDER = ["pickup_datetime", "pickup_location_id", "vendor_id", "service_type"]

# Names of the monthly sums.
REVENUE_NAMES = {
    "fare_amount": "revenue_monthly_fare",
    "extra": "revenue_monthly_extra",
    "mta_tax": "revenue_monthly_mta_tax",
    "tip_amount": "revenue_monthly_tip_amount",
    "tolls_amount": "revenue_monthly_tolls_amount",
    "ehail_fee": "revenue_monthly_ehail_fee",
    "improvement_surcharge": "revenue_monthly_improvement_surcharge",
    "total_amount": "revenue_monthly_total_amount",
}


def unify_trips(staged: list[DataFrame], extra: Sequence[str] = ()) -> DataFrame:
    """Staged services stacked by column name."""
    return union_by_name([s.select(*STAGED_COLUMNS, *extra) for s in staged])


def keyed_trips(staged: list[DataFrame], extra: Sequence[str] = (), apart: Sequence[str] = (),
                by_time: bool = False) -> DataFrame:
    """One row per vendor, pickup time, pickup location and service (the earliest
    dropoff wins), keyed by ``trip_id``.  Rows that differ in the ``apart`` columns, some of
    the extra ones, are kept side by side.  With ``by_time``, each task returns the trips of one
    stretch of time, so tables by month can be written without another shuffle."""
    unified = unify_trips(staged, extra)
    deduped = dedup_keep_first(unified, [*TRIP_KEY, *apart], "dropoff_datetime", TIME_ORDER if by_time else ())
    return deduped.withColumn("trip_id", surrogate_key(typed_columns(deduped, TRIP_KEY)))


def clean_trips(green_raw: DataFrame, yellow_raw: DataFrame, payment_descriptions: DataFrame,
                extra: Sequence[str] = (), apart: Sequence[str] = (), by_time: bool = False) -> DataFrame:
    """22 columns of unified, deduplicated, keyed trips with payment descriptions, then the
    ``extra`` columns of the raw row that was kept.  Trips are deduplicated within equal values
    of the ``apart`` columns.  See :func:`keyed_trips` for ``by_time``."""
    keyed = keyed_trips([stage_green(green_raw, extra), stage_yellow(yellow_raw, extra)], extra, apart, by_time)
    return join_payment_default(keyed, payment_descriptions).select(*CLEAN_COLUMNS, *extra)


def fact_trips(clean: DataFrame, zones: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Every clean trip with pickup and dropoff borough and zone and its duration in
    minutes; no trip is dropped or repeated."""
    with_zones = join_both_zones(clean, zones)
    return with_zones.withColumn(
        "trip_duration_minutes", duration_minutes("pickup_datetime", "dropoff_datetime")
    ).select(*FACT_COLUMNS, *extra)


def dim_vendors(fact: DataFrame) -> DataFrame:
    """Vendor ids seen in the fact, with company names."""
    return fact.select("vendor_id").distinct().withColumn("vendor_name", decode_vendor("vendor_id"))


def _exact_sum(c: str):
    return F.sum(F.col(c)).cast("double")


def _mean(c: str):
    return F.try_divide(F.sum(F.col(c)).cast("double"), F.count(F.col(c)).cast("double"))


def monthly_zone_revenue(fact: DataFrame) -> DataFrame:
    """Revenue by pickup zone, month and service.

    The zone is coalesced to 'Unknown Zone' before grouping, so an unmatched trip and
    a zone really named 'Unknown Zone' form one group.  Money is summed as exact
    decimals and only then turned into doubles.  Map-side partial aggregation keeps
    the shuffle to one row per group per task.
    """
    grouped = fact.select(
        F.coalesce(F.col("pickup_zone"), F.lit("Unknown Zone")).alias("pickup_zone"),
        month_start("pickup_datetime").alias("revenue_month"),
        "service_type",
        *MONEY_COLUMNS,
        "trip_id",
        "passenger_count",
        "trip_distance",
    ).groupBy("pickup_zone", "revenue_month", "service_type")
    return grouped.agg(
        *[_exact_sum(c).alias(REVENUE_NAMES[c]) for c in MONEY_COLUMNS],
        F.count("trip_id").alias("total_monthly_trips"),
        _mean("passenger_count").alias("avg_monthly_passenger_count"),
        _mean("trip_distance").alias("avg_monthly_trip_distance"),
    )


def borough_monthly_revenue(fact: DataFrame) -> DataFrame:
    """Revenue by pickup borough, month and service ('Unknown Borough' when the zone
    is unmatched): total fare and amount, trips, mean duration in minutes."""
    return (
        fact.select(
            F.coalesce(F.col("pickup_borough"), F.lit("Unknown Borough")).alias("pickup_borough"),
            month_start("pickup_datetime").alias("revenue_month"),
            "service_type", "fare_amount", "total_amount", "trip_duration_minutes",
        )
        .groupBy("pickup_borough", "revenue_month", "service_type")
        .agg(
            _exact_sum("fare_amount").alias("revenue_monthly_fare"),
            _exact_sum("total_amount").alias("revenue_monthly_total_amount"),
            F.count(F.lit(1)).alias("total_monthly_trips"),
            _mean("trip_duration_minutes").alias("avg_trip_duration_minutes"),
        )
    )


def fhv_monthly_base_trips(staged_fhv: DataFrame) -> DataFrame:
    """For-hire trips per dispatching base and pickup month, with shared rides.
    Partial aggregation before the shuffle keeps a base that holds a large share of
    all rows to one row per task."""
    return (
        staged_fhv.select("dispatching_base_num", month_start("pickup_datetime").alias("pickup_month"), "sr_flag")
        .groupBy("dispatching_base_num", "pickup_month")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count_if(F.col("sr_flag") == 1).alias("shared_trips"),
        )
    )


def _zone(c: str):
    return F.coalesce(F.col(c), F.lit("Unknown Zone")).alias(c)


def zone_pair_flows(fact: DataFrame) -> DataFrame:
    """Trips per month from one zone to another, and their mean duration in minutes."""
    return (
        fact.select(month_start("pickup_datetime").alias("trip_month"), _zone("pickup_zone"), _zone("dropoff_zone"),
                    "trip_duration_minutes")
        .groupBy("trip_month", "pickup_zone", "dropoff_zone")
        .agg(F.count(F.lit(1)).alias("total_trips"), _mean("trip_duration_minutes").alias("avg_duration_minutes"))
    )


def service_share_by_zone(fact: DataFrame, staged_fhv: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips of each service per pickup zone and month, and their share among all services.

    Each source is counted before the counts are put together, so the share is taken over three
    rows at most.
    """
    names = zones.select(F.col("locationid").cast("int").alias("_loc"), F.col("zone").alias("pickup_zone"))
    hired = staged_fhv.join(names, F.col("pickup_location_id") == F.col("_loc"), "left").withColumn(
        "service_type", F.lit("FHV"))
    counted = [
        rows.groupBy(_zone("pickup_zone"), month_start("pickup_datetime").alias("trip_month"), "service_type")
        .agg(F.count(F.lit(1)).alias("total_trips"))
        for rows in (fact, hired)
    ]
    together = F.sum("total_trips").over(Window.partitionBy("pickup_zone", "trip_month"))
    return counted[0].unionByName(counted[1]).withColumn("zone_share", F.col("total_trips") / together)


def quarterly_revenue_growth(fact: DataFrame) -> DataFrame:
    """Revenue per service and quarter, and its growth over the same quarter a year before.

    The range frame looks exactly four quarters back, so a missing quarter is never replaced by
    another one.
    """
    exact = (
        fact.groupBy("service_type", F.trunc("pickup_datetime", "quarter").alias("quarter_start"))
        .agg(F.sum(F.coalesce(F.col("total_amount"), F.lit(0))).alias("exact"))
        .withColumn("_quarter", F.year("quarter_start") * 4 + F.quarter("quarter_start"))
    )
    year_before = Window.partitionBy("service_type").orderBy("_quarter").rangeBetween(-4, -4)
    before = exact.withColumn("before", F.first("exact").over(year_before))
    return before.select(
        "service_type", "quarter_start", F.col("exact").cast("double").alias("revenue"),
        F.col("before").cast("double").alias("revenue_year_before"),
        F.try_divide((F.col("exact") - F.col("before")).cast("double"), F.col("before").cast("double")).alias("growth"),
    )


def trip_load_audit(delivered: DataFrame, fact: DataFrame) -> DataFrame:
    """What became of the delivered trips of each service and pickup month.

    ``delivered`` holds the trip key and ``other_file``, whether the row came in another month's
    file.  Copies are counted from the key alone, independently of the fact that they are
    compared with.
    """
    month = month_start("pickup_datetime").alias("pickup_month")
    vendor = F.col("vendor_id").isNotNull()
    per_key = delivered.groupBy(*TRIP_KEY).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("other_file").alias("other"))
    none = F.lit(0).cast("bigint")
    raw = per_key.select(
        "service_type", month, F.col("rows").alias("delivered_rows"),
        F.when(~vendor, F.col("rows")).otherwise(none).alias("no_vendor_rows"),
        F.when(vendor, F.col("rows") - 1).otherwise(none).alias("duplicate_rows"),
        none.alias("fact_trips"), F.col("other").alias("other_file_rows"))
    kept = fact.groupBy("service_type", month).agg(F.count(F.lit(1)).alias("fact_trips"))
    counts = ["delivered_rows", "no_vendor_rows", "duplicate_rows", "fact_trips", "other_file_rows"]
    return (raw.unionByName(kept, allowMissingColumns=True).groupBy("service_type", "pickup_month")
            .agg(*[F.coalesce(F.sum(c), none).alias(c) for c in counts]))
