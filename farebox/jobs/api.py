"""Jobs over landed API pages: record ingestion and the card payment share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.operators.tables import Warehouse
from farebox.session import configure
from farebox.sources.paged import land_records, records_of_pages
from farebox.sources.trips import read_table

RESOURCE = "rides/feed-000"
# Fields of a landed ride record, after renaming; other fields follow them.
API_RIDE = T.StructType(
    [T.StructField(n, t) for n, t in [
        ("lpep_pickup_datetime", T.StringType()), ("lpep_dropoff_datetime", T.StringType()),
        ("pu_location_id", T.LongType()), ("do_location_id", T.LongType()), ("passenger_count", T.LongType()),
        ("trip_distance", T.DoubleType()), ("tip_amount", T.DoubleType()), ("total_amount", T.DoubleType()),
        ("payment_type", T.StringType()),
    ]]
)


def load_json_table(wh: Warehouse, table: str, rows: DataFrame) -> None:
    """Append landed records; columns a later load brings are added to the table."""
    if not wh.exists(table):
        wh.create(table, rows.schema)
    else:
        wh.add_columns(table, rows)
    wh.append(table, rows)


def ingest_api_pages(spark: SparkSession, root: str, resource: str = RESOURCE) -> DataFrame:
    """Land every record of a resource's pages before its first empty page into a
    table, then return the table."""
    configure(spark)
    wh = Warehouse.for_run(spark, "api")
    pages = read_table(spark, root, "api_pages").where(F.col("resource") == resource)
    rows = land_records(spark, records_of_pages(pages), f"{wh.root}/landed", API_RIDE)
    load_json_table(wh, "rides", rows)
    return wh.table("rides")


def card_share(rides: DataFrame) -> DataFrame:
    """Share of records paid by card ('Card' exactly); NULL without records."""
    pay = F.col("payment_type") if "payment_type" in rides.columns else F.lit(None).cast("string")
    return rides.agg(
        F.count_if(pay == "Card").alias("card_trips"), F.count(F.lit(1)).alias("all_trips")
    ).withColumn("card_share", F.try_divide(F.col("card_trips").cast("double"), F.col("all_trips").cast("double")))


def card_payment_share(spark: SparkSession, root: str, resource: str = RESOURCE) -> DataFrame:
    return card_share(ingest_api_pages(spark, root, resource))


# Reference SQL (DuckDB dialect, raw tables registered as views under their names).
_RECORDS = f"""
WITH p AS (SELECT * FROM api_pages WHERE resource = '{RESOURCE}' AND page >= 1),
     s AS (SELECT min(page) AS stop FROM p WHERE trim(body) = '[]'),
     r AS (SELECT unnest(from_json(body, '["json"]')) AS rec FROM p, s WHERE s.stop IS NULL OR p.page < s.stop)
"""
INGEST_API_PAGES_SQL = _RECORDS + """
SELECT json_extract_string(rec, '$.lpep_pickup_datetime') AS lpep_pickup_datetime,
       json_extract_string(rec, '$.lpep_dropoff_datetime') AS lpep_dropoff_datetime,
       CAST(json_extract(rec, '$.PULocationID') AS BIGINT) AS pu_location_id,
       CAST(json_extract(rec, '$.DOLocationID') AS BIGINT) AS do_location_id,
       CAST(json_extract(rec, '$.passenger_count') AS BIGINT) AS passenger_count,
       CAST(json_extract(rec, '$.trip_distance') AS DOUBLE) AS trip_distance,
       CAST(json_extract(rec, '$.tip_amount') AS DOUBLE) AS tip_amount,
       CAST(json_extract(rec, '$.total_amount') AS DOUBLE) AS total_amount,
       json_extract_string(rec, '$.Payment_Type') AS payment_type
FROM r"""
CARD_PAYMENT_SHARE_SQL = _RECORDS + """
SELECT count(*) FILTER (WHERE json_extract_string(rec, '$.Payment_Type') = 'Card') AS card_trips,
       count(*) AS all_trips,
       CAST(count(*) FILTER (WHERE json_extract_string(rec, '$.Payment_Type') = 'Card') AS DOUBLE)
         / nullif(count(*), 0) AS card_share
FROM r"""
