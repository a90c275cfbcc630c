"""Incremental loads of monthly files into trip tables.

Monthly rows are fingerprinted from seven values; a load inserts only rows whose
fingerprint the table lacks (insert-only merge), keyed merges replace rows by
``trip_id``, and key-based replacement swaps whole partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions import month_start, row_fingerprint, typed_columns
from farebox.operators.tables import Warehouse, partition_values
from farebox.operators.transforms import anti_join_new_rows, after_high_water_mark
from farebox.schemas import GREEN_CSV, PICKUP_COLUMN, DROPOFF_COLUMN, YELLOW_CSV
from farebox.sources.files import read_csv_by_position
from farebox.sources.trips import of_file

RAW_COLUMNS = {"yellow": YELLOW_CSV.names, "green": GREEN_CSV.names}
# Columns stored as text in the merge target.
TEXT_COLUMNS = ("VendorID", "RatecodeID", "PULocationID", "DOLocationID")
ID_KEY = "unique_row_id"
# Stored size of a bucket beyond which an insert-only table gets twice as many.
BUCKET_BYTES = 256 * 1024 * 1024


def fingerprint_columns(service: str) -> list[str]:
    """The seven values a trip's fingerprint is made of."""
    return [
        "VendorID", PICKUP_COLUMN[service], DROPOFF_COLUMN[service], "PULocationID", "DOLocationID",
        "fare_amount", "trip_distance",
    ]


def with_fingerprint(raw: DataFrame, service: str, separator: str = "") -> DataFrame:
    cols = typed_columns(raw, fingerprint_columns(service))
    return raw.withColumn(ID_KEY, row_fingerprint(cols, separator))


def merge_layout(raw: DataFrame, service: str) -> DataFrame:
    """Rows as the merge target stores them: fingerprint, file name, then the raw
    columns in file order with vendor, rate code and locations as text."""
    fp = with_fingerprint(raw, service)
    cols = [F.col(ID_KEY), F.col("source_file").alias("filename")]
    for c in RAW_COLUMNS[service]:
        cols.append(F.col(c).cast("string").alias(c) if c in TEXT_COLUMNS else F.col(c))
    return fp.select(*cols)


def load_month(wh: Warehouse, table: str, raw: DataFrame, service: str, month: str, buckets: int,
               bucket_bytes: int = BUCKET_BYTES) -> None:
    """Insert the month's rows whose fingerprint the table lacks.

    The target is bucketed on the fingerprint, so the anti-join reads it without a
    shuffle and only the month's rows move.  Rows that share a new fingerprint all
    go in; loading the same month again adds nothing.  The table begins with ``buckets``
    buckets and gets more as it grows, so that a task always reads about as much of it.
    """
    staged = merge_layout(of_file(raw, service, month), service)
    wh.create(table, staged.schema, bucket_by=ID_KEY, buckets=buckets)
    now = wh.split_buckets(table, ID_KEY, bucket_bytes)
    new_rows = anti_join_new_rows(staged, wh.table(table), ID_KEY)
    wh.append_bucketed(table, new_rows, ID_KEY, now)


def _repeats(rows: DataFrame, value: Column) -> DataFrame:
    """Values that more than one row has."""
    return rows.groupBy(value.alias("value")).count().where("count > 1")


def merge_upsert(wh: Warehouse, table: str, source: DataFrame, key: str = "trip_id",
                 partition_by: str = "pickup_month", partition_expr=None, changes: bool = False,
                 gathered: bool = False) -> DataFrame | None:
    """Replace target rows whose key the source has and insert the rest.

    The table is partitioned by a value the key determines (the pickup month; the key includes
    the pickup time).  The source is written once, as partitions.  Those that the table lacks
    are published as they are; the others are merged with the table's rows first.  Columns that
    the source brings are added to the table, where older rows read NULL.  A source holding a
    key twice fails and leaves the table, its columns included, as it was.

    A ``gathered`` source has the rows of a partition in few of its tasks and is written without a
    shuffle.  With ``changes``, returns the rows that came (``change`` 1) and those that they replaced (-1).
    """
    expr = partition_expr if partition_expr is not None else month_start("pickup_datetime")
    rows = source.withColumn(partition_by, expr)
    wh.create(table, rows.schema, partition_by=[partition_by])
    have = wh.table(table).schema
    new = [field for field in rows.schema.fields if field.name not in have.names]
    folder = wh.write_partitions(table, rows, [field.name for field in new], gathered)
    arrived = wh.partitions_in(table, folder)
    batch = wh.spark.read.schema(T.StructType([*have.fields, *new])).parquet(folder)
    # Hashes of the keys are much smaller to shuffle; equal ones call for a look at the keys.
    if not _repeats(batch, F.xxhash64(key)).isEmpty() and not _repeats(batch, F.col(key)).isEmpty():
        raise ValueError(f"merge source repeats {key}")
    wh.add_columns(table, rows)
    signed = batch.withColumn("change", F.lit(1))
    shared = arrived & wh.partitions(table)
    if shared:
        wanted = wh.in_partitions(table, shared)
        current, keys = wh.table(table).where(wanted), batch.where(wanted).select(key)
        if changes:
            # Written before the table moves on; afterwards the replaced rows are gone from it.
            replaced = wh.write_partitions(table, current.join(keys, on=key, how="left_semi"))
            signed = signed.unionByName(wh.spark.read.schema(wh.table(table).schema).parquet(replaced)
                                        .withColumn("change", F.lit(-1)))
        kept = current.join(keys, on=key, how="left_anti")
        merged = wh.write_partitions(table, kept.unionByName(batch.where(wanted)))
        wh.publish_partitions(table, merged, shared)
    if arrived - shared:
        wh.publish_partitions(table, folder, arrived - shared)
    return signed if changes else None


def delete_insert(wh: Warehouse, table: str, batch: DataFrame, key: str) -> None:
    """Replace every row sharing a key value with the batch, then insert the batch;
    keys may repeat.  When the key is the table's partition column only the touched
    partitions are rewritten; otherwise the whole table is rewritten and swapped."""
    if not wh.exists(table):
        wh.replace(table, batch)
        return
    parts = wh._partition_columns(table)
    if parts == [key]:
        wh.replace_partitions(table, batch, partition_values(batch, key))
        return
    current = wh.table(table)
    kept = anti_join_new_rows(current, batch.select(key).distinct(), key)
    staged_dir = wh._folder(table + "_staged")
    kept.unionByName(batch).write.parquet(staged_dir)
    wh.replace(table, wh.spark.read.parquet(staged_dir))


def incremental_batch(batch: DataFrame, target: DataFrame | None, column: str = "pickup_datetime") -> DataFrame:
    """Rows of a batch strictly newer than the target's latest ``column``."""
    if target is None:
        return batch
    return after_high_water_mark(batch, target, column)


def staging_schema(service: str):
    """Merge staging layout: fingerprint, file name, then the raw columns with
    vendor, rate code and locations as text."""
    raw = {"yellow": YELLOW_CSV, "green": GREEN_CSV}[service]
    fields = [T.StructField(ID_KEY, T.StringType()), T.StructField("filename", T.StringType())]
    for f in raw.fields:
        fields.append(T.StructField(f.name, T.StringType() if f.name in TEXT_COLUMNS else f.dataType))
    return T.StructType(fields)


def reload_staging(wh: Warehouse, table: str, csv_path: str, service: str) -> None:
    """Empty the staging table and bulk-load one CSV file into its raw columns by
    position; fingerprint and file name stay NULL until a later step sets them.
    The new rows are swapped in as a whole, so readers never see a half-load."""
    schema = staging_schema(service)
    wh.create(table, schema)
    raw_schema = T.StructType(schema.fields[2:])
    rows = read_csv_by_position(wh.spark, csv_path, raw_schema)
    loaded = rows.select(
        F.lit(None).cast("string").alias(ID_KEY), F.lit(None).cast("string").alias("filename"), *raw_schema.names
    )
    wh.replace(table, loaded)
