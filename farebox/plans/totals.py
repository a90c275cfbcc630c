"""Totals corrected by what each merge changed, instead of being summed anew.

A merge reports the rows that came and the rows that they replaced.  Adding the first and taking
off the second brings every sum up to date, so neither the trips nor the totals of other months
are read.  Sums are exact decimals, which never drift apart from a full rebuild.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions import month_start
from farebox.operators.tables import Warehouse
from farebox.operators.transforms import keep_one
from farebox.plans.loads import merge_upsert
from farebox.plans.models import REVENUE_NAMES
from farebox.schemas import MONEY_COLUMNS, MONEY_TYPE

ZONE_REVENUE_KEYS = ["pickup_zone", "service_type", "revenue_month"]
ZONE_REVENUE_SUMS = [*MONEY_COLUMNS, "passenger_count", "trip_distance"]


def correct_totals(wh: Warehouse, table: str, changes: DataFrame, keys: Sequence[str],
                   sums: Sequence[str], partition_by: str) -> None:
    """Bring a table of totals up to date with changed rows, each marked 1 or -1 in ``change``.

    The table holds one row for each combination of ``keys``: the number of ``rows`` and, for every
    summed column, its sum and how many rows have a value.  Only the partitions that changes
    fall into are read and replaced.  Groups without rows left disappear.
    """
    def signed(column: str) -> Column:
        value = F.col(column).cast(MONEY_TYPE)
        return F.when(F.col("change") < 0, -value).otherwise(value)

    measures = {"rows": F.sum("change").cast("long")}
    for column in sums:
        measures[f"{column}_sum"] = F.sum(signed(column)).cast(MONEY_TYPE)
        measures[f"{column}_rows"] = F.sum(F.when(F.col(column).isNotNull(), F.col("change")).otherwise(0)).cast("long")
    delta = changes.groupBy(*keys).agg(*(value.alias(name) for name, value in measures.items()))
    wh.create(table, delta.schema, partition_by=[partition_by])
    folder = wh.write_partitions(table, delta)
    touched = wh.partitions_in(table, folder)
    if not touched:
        return
    now = wh.table(table).where(wh.in_partitions(table, touched)).unionByName(
        wh.spark.read.schema(wh.table(table).schema).parquet(folder))
    corrected = now.groupBy(*keys).agg(
        *(F.sum(name).cast(now.schema[name].dataType).alias(name) for name in measures)).where("rows > 0")
    wh.publish_partitions(table, wh.write_partitions(table, corrected), touched)


def merge_into_revenue(wh: Warehouse, fact: str, totals: str, trips: DataFrame, gathered: bool = False) -> None:
    """Merge trips into a fact table and correct the monthly zone totals by what that changed.
    See :func:`farebox.plans.loads.merge_upsert` for ``gathered``."""
    changes = merge_upsert(wh, fact, trips, changes=True, gathered=gathered)
    correct_totals(wh, totals, changes.withColumn(
        "pickup_zone", F.coalesce("pickup_zone", F.lit("Unknown Zone"))).withColumn(
        "revenue_month", month_start("pickup_datetime")), ZONE_REVENUE_KEYS, ZONE_REVENUE_SUMS, "revenue_month")


def zone_revenue(totals: DataFrame) -> DataFrame:
    """The monthly revenue report, read from its totals."""
    def total(column: str) -> Column:
        return F.when(F.col(f"{column}_rows") > 0, F.col(f"{column}_sum").cast("double"))

    def mean(column: str) -> Column:
        return F.try_divide(total(column), F.col(f"{column}_rows").cast("double"))

    return totals.select(
        "pickup_zone", "revenue_month", "service_type", *(total(c).alias(name) for c, name in REVENUE_NAMES.items()),
        F.col("rows").alias("total_monthly_trips"), mean("passenger_count").alias("avg_monthly_passenger_count"),
        mean("trip_distance").alias("avg_monthly_trip_distance"))


def merge_files(wh: Warehouse, trips: str, log: str, batch: DataFrame, gathered: bool = False) -> None:
    """Merge the trips of new files, in order of their months, and log what each file changes.

    ``batch`` has one row for each trip and file, with the file's month in ``file_month``.  Files that
    the log lists already are left out.  All new files are merged in one pass: a trip's versions
    follow one another by month, after the one that the table holds.  The log is published before
    the trips; a run that stops in between is made good by the next one, which first merges the
    trips of logged files that the table missed.  A ``gathered`` batch has the rows of a month in few
    of its tasks and is written without a shuffle.
    """
    amount = F.coalesce("total_amount", F.lit(0).cast(MONEY_TYPE))
    rows = batch.withColumn("revenue_month", month_start("pickup_datetime"))
    wh.create(trips, rows.schema, partition_by=["revenue_month"])
    if wh.exists(log):
        logged = wh.table(log).select("service_type", "file_month").distinct()
        state = wh.table(log).groupBy("service_type", "revenue_month").agg(
            F.sum("revenue_change").alias("before"))
        missed = logged.join(wh.table(f"{log}_merged"), ["service_type", "file_month"], "left_anti")
        if not missed.isEmpty():
            _keep_last(wh, trips, rows.join(F.broadcast(missed), ["service_type", "file_month"], "left_semi"))
            wh.append(f"{log}_merged", missed)
        rows = rows.where(~_of_files(logged))
    else:
        state = None
    staged = wh.write_partitions(trips, rows, gathered=gathered)
    months = wh.partitions_in(trips, staged)
    if not months:
        return
    rows = wh.spark.read.schema(wh.table(trips).schema).parquet(staged)
    held = wh.table(trips).where(wh.in_partitions(trips, months)).withColumn("file_month", F.lit(None).cast("date"))
    versions = Window.partitionBy("trip_id").orderBy(F.asc_nulls_first("file_month"))
    changed = (held.unionByName(rows).select("trip_id", "service_type", "file_month", "revenue_month", amount.alias("amount"))
               .withColumn("replaced", F.lag("amount").over(versions)).where("file_month is not null"))
    running = Window.partitionBy("service_type", "revenue_month").orderBy("file_month")
    entries = changed.groupBy("service_type", "file_month", "revenue_month").agg(
        F.count_if(F.col("replaced").isNull()).alias("new_trips"), F.count("replaced").alias("replaced_trips"),
        F.sum(F.col("amount") - F.coalesce("replaced", F.lit(0).cast(MONEY_TYPE))).cast(MONEY_TYPE).alias("revenue_change"))
    entries = entries.withColumn("revenue_after", F.sum("revenue_change").over(running))
    if state is not None:
        entries = entries.join(state, ["service_type", "revenue_month"], "left").withColumn(
            "revenue_after", F.col("revenue_after") + F.coalesce("before", F.lit(0).cast(MONEY_TYPE))).drop("before")
    entries = entries.withColumn("revenue_after", F.col("revenue_after").cast(MONEY_TYPE))
    wh.create(log, entries.schema)
    wh.create(f"{log}_merged", entries.select("service_type", "file_month").schema)
    wh.append(log, entries)
    _keep_last(wh, trips, rows)
    wh.append(f"{log}_merged", rows.select("service_type", "file_month").distinct())


def _of_files(files: DataFrame) -> Column:
    """Condition for rows of the given files.

    There is one entry for each monthly file, so the list is short.  As a plain condition it
    reaches the rows before they are deduplicated, which a join does not.
    """
    months = {}
    for service, month in files.select("service_type", "file_month").collect():
        months.setdefault(service, []).append(month)
    held = F.lit(False)
    for service, known in months.items():
        held = held | ((F.col("service_type") == service) & F.col("file_month").isin(known))
    return F.coalesce(held, F.lit(False))


def _keep_last(wh: Warehouse, trips: str, rows: DataFrame) -> None:
    """Merge each trip's version from the latest of some files.  A trip's month is part of its key,
    so its versions meet in the same stretch of months that they are written to."""
    key = ["revenue_month", "trip_id"]
    last = keep_one(rows, key, [F.desc("file_month")], ranges=key)
    merge_upsert(wh, trips, last, partition_by="revenue_month", gathered=True)


def restatements(log: DataFrame) -> DataFrame:
    """The log of merged files, with amounts as doubles."""
    return log.select("service_type", "file_month", "revenue_month", "new_trips", "replaced_trips",
                      F.col("revenue_change").cast("double").alias("revenue_change"),
                      F.col("revenue_after").cast("double").alias("revenue_after"))
