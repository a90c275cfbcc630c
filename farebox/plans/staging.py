"""Staged trip models: raw monthly rows renamed by meaning and typed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions import safe_int
from farebox.operators.transforms import filter_not_null
from farebox.schemas import MONEY_TYPE, STAGED_COLUMNS


def _strict(c: str, type_name: str) -> Column:
    return F.col(c).cast(type_name)


def _extra(raw: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Further columns: dates as they are, fees as exact decimals.  They are NULL where the
    service has no such column."""
    kinds = {name.lower(): kind for name, kind in raw.dtypes}
    return [(F.col(c) if c in kinds else F.lit(None)).cast("date" if kinds.get(c) == "date" else MONEY_TYPE).alias(c)
            for c in columns]


def stage_green(raw: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Twenty typed columns of green trips with a vendor.  Rate code, trip type and
    payment type are cast leniently (bad values become NULL); money and distance are
    exact decimals; ``ehail_fee`` is kept as given; service 'Green'.  ``extra`` names fee
    columns to carry along."""
    cols = {
        "vendor_id": _strict("VendorID", "int"),
        "rate_code_id": safe_int("RatecodeID"),
        "pickup_location_id": _strict("PULocationID", "int"),
        "dropoff_location_id": _strict("DOLocationID", "int"),
        "pickup_datetime": _strict("lpep_pickup_datetime", "timestamp_ntz"),
        "dropoff_datetime": _strict("lpep_dropoff_datetime", "timestamp_ntz"),
        "store_and_fwd_flag": _strict("store_and_fwd_flag", "string"),
        "passenger_count": _strict("passenger_count", "int"),
        "trip_distance": _strict("trip_distance", MONEY_TYPE),
        "trip_type": safe_int("trip_type"),
        "fare_amount": _strict("fare_amount", MONEY_TYPE),
        "extra": _strict("extra", MONEY_TYPE),
        "mta_tax": _strict("mta_tax", MONEY_TYPE),
        "tip_amount": _strict("tip_amount", MONEY_TYPE),
        "tolls_amount": _strict("tolls_amount", MONEY_TYPE),
        "ehail_fee": _strict("ehail_fee", MONEY_TYPE),
        "improvement_surcharge": _strict("improvement_surcharge", MONEY_TYPE),
        "total_amount": _strict("total_amount", MONEY_TYPE),
        "payment_type": safe_int("payment_type"),
        "service_type": F.lit("Green"),
    }
    return filter_not_null(raw, "VendorID").select(
        *[cols[c].alias(c) for c in STAGED_COLUMNS], *_extra(raw, extra))


def stage_yellow(raw: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Twenty typed columns of yellow trips with a vendor, with strict casts only:
    a bad value fails the job.  Trip type 1, e-hail fee 0, service 'Yellow'.  Columns
    are matched by name, so the surcharge never lands in the e-hail fee."""
    cols = {
        "vendor_id": _strict("VendorID", "int"),
        "rate_code_id": _strict("RatecodeID", "int"),
        "pickup_location_id": _strict("PULocationID", "int"),
        "dropoff_location_id": _strict("DOLocationID", "int"),
        "pickup_datetime": _strict("tpep_pickup_datetime", "timestamp_ntz"),
        "dropoff_datetime": _strict("tpep_dropoff_datetime", "timestamp_ntz"),
        "store_and_fwd_flag": _strict("store_and_fwd_flag", "string"),
        "passenger_count": _strict("passenger_count", "int"),
        "trip_distance": _strict("trip_distance", MONEY_TYPE),
        "trip_type": F.lit(1).cast("int"),
        "fare_amount": _strict("fare_amount", MONEY_TYPE),
        "extra": _strict("extra", MONEY_TYPE),
        "mta_tax": _strict("mta_tax", MONEY_TYPE),
        "tip_amount": _strict("tip_amount", MONEY_TYPE),
        "tolls_amount": _strict("tolls_amount", MONEY_TYPE),
        "ehail_fee": F.lit(0).cast(MONEY_TYPE),
        "improvement_surcharge": _strict("improvement_surcharge", MONEY_TYPE),
        "total_amount": _strict("total_amount", MONEY_TYPE),
        "payment_type": _strict("payment_type", "int"),
        "service_type": F.lit("Yellow"),
    }
    return filter_not_null(raw, "VendorID").select(
        *[cols[c].alias(c) for c in STAGED_COLUMNS], *_extra(raw, extra))


def stage_fhv(raw: DataFrame) -> DataFrame:
    """Seven renamed for-hire columns for rows with a dispatching base; values and
    types unchanged, text not trimmed."""
    return filter_not_null(raw, "dispatching_base_num").select(
        "dispatching_base_num",
        "pickup_datetime",
        F.col("dropOff_datetime").alias("dropoff_datetime"),
        F.col("PUlocationID").alias("pickup_location_id"),
        F.col("DOlocationID").alias("dropoff_location_id"),
        F.col("SR_Flag").alias("sr_flag"),
        F.col("Affiliated_base_number").alias("affiliated_base_number"),
    )


def yellow_in_original_order(staged_yellow: DataFrame) -> DataFrame:
    """Staged yellow columns in the original model's order, which lists the
    improvement surcharge before the e-hail fee."""
    cols = list(STAGED_COLUMNS)
    i, j = cols.index("ehail_fee"), cols.index("improvement_surcharge")
    cols[i], cols[j] = cols[j], cols[i]
    return staged_yellow.select(*cols)


def dev_sample(staged: DataFrame, target: str, window=("2019-01-01", "2019-02-01")) -> DataFrame:
    """In development runs keep pickups in ``window``; other targets see everything."""
    if target != "dev":
        return staged
    start, end = window
    c = F.col("pickup_datetime")
    return staged.where((c >= F.lit(start).cast("timestamp_ntz")) & (c < F.lit(end).cast("timestamp_ntz")))
