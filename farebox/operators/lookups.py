"""Small lookup tables (zones, payment codes) and the joins that attach them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def dim_zones(zones: DataFrame) -> DataFrame:
    """The zone dimension: ``location_id``, borough, zone and service zone, verbatim."""
    return zones.select(
        F.col("locationid").cast("int").alias("location_id"), "borough", "zone", "service_zone"
    )


def join_payment_default(trips: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Attach ``payment_type_description``.  A NULL code reads as 0 in key and output;
    a code with no lookup row keeps its value and gets 'Unknown'."""
    lookup = descriptions.select(
        F.col("payment_type").alias("_code"), F.col("description").alias("_description")
    )
    keyed = trips.withColumn("payment_type", F.coalesce(F.col("payment_type"), F.lit(0)))
    joined = keyed.join(lookup, keyed["payment_type"] == lookup["_code"], "left")
    return joined.withColumn(
        "payment_type_description", F.coalesce(F.col("_description"), F.lit("Unknown"))
    ).drop("_code", "_description")


def join_payment_name(trips: DataFrame, names: DataFrame) -> DataFrame:
    """Attach ``payment_type_name``; NULL and unmatched codes get NULL."""
    lookup = names.select(
        F.col("payment_type_id").alias("_code"), F.col("payment_type_name").alias("_name")
    )
    joined = trips.join(lookup, trips["payment_type"] == lookup["_code"], "left")
    return joined.withColumnRenamed("_name", "payment_type_name").drop("_code")


def join_both_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Pickup and dropoff borough and zone from one zone table; every trip is kept."""
    z = zones.select(F.col("locationid").cast("int").alias("_loc"), "borough", "zone")
    pu = z.select(
        F.col("_loc").alias("_pu_loc"),
        F.col("borough").alias("pickup_borough"),
        F.col("zone").alias("pickup_zone"),
    )
    do = z.select(
        F.col("_loc").alias("_do_loc"),
        F.col("borough").alias("dropoff_borough"),
        F.col("zone").alias("dropoff_zone"),
    )
    out = trips.join(pu, trips["pickup_location_id"] == pu["_pu_loc"], "left")
    out = out.join(do, out["dropoff_location_id"] == do["_do_loc"], "left")
    return out.drop("_pu_loc", "_do_loc")


def join_pickup_zone(trips: DataFrame, zones: DataFrame, location: str = "PULocationID") -> DataFrame:
    """Inner join of trips to the zone of their pickup location; unmatched trips drop."""
    z = zones.select(F.col("locationid").cast("int").alias("_loc"), "zone")
    return trips.join(z, trips[location].cast("int") == z["_loc"], "inner").drop("_loc")
