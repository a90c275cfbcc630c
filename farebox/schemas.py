"""Column layouts of the raw trip files, the staged models and the messages."""

from __future__ import annotations

from pyspark.sql import types as T

DECIMAL = T.DecimalType(38, 9)
MONEY_TYPE = "decimal(38,9)"


_SIMPLE_TYPES = {
    "int": T.IntegerType(), "long": T.LongType(), "bigint": T.LongType(),
    "double": T.DoubleType(), "string": T.StringType(), "binary": T.BinaryType(),
    "date": T.DateType(), "boolean": T.BooleanType(), "timestamp": T.TimestampType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def _fields(spec: str) -> T.StructType:
    """A StructType from a flat ``name type, ...`` list, every field nullable."""
    fields = []
    for part in spec.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _SIMPLE_TYPES[type_name], True))
    return T.StructType(fields)


# Yellow monthly files, columns in file order (CSV files lack Airport_fee).
YELLOW_CSV = _fields(
    "VendorID int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "passenger_count int, trip_distance double, RatecodeID int, store_and_fwd_flag string, "
    "PULocationID int, DOLocationID int, payment_type int, fare_amount double, extra double, "
    "mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double, "
    "total_amount double, congestion_surcharge double"
)
YELLOW_RAW = T.StructType(YELLOW_CSV.fields + [T.StructField("Airport_fee", T.DoubleType(), True)])

# Green monthly files, columns in file order.
GREEN_CSV = _fields(
    "VendorID int, lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, "
    "store_and_fwd_flag string, RatecodeID int, PULocationID int, DOLocationID int, "
    "passenger_count int, trip_distance double, fare_amount double, extra double, mta_tax double, "
    "tip_amount double, tolls_amount double, ehail_fee double, improvement_surcharge double, "
    "total_amount double, payment_type int, trip_type int, congestion_surcharge double"
)

# Yellow and green monthly files together; each service lacks some of the columns.
TRIP_FILES = _fields(
    "VendorID int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, passenger_count int, "
    "trip_distance double, RatecodeID int, store_and_fwd_flag string, PULocationID int, "
    "DOLocationID int, payment_type int, fare_amount double, extra double, mta_tax double, "
    "tip_amount double, tolls_amount double, ehail_fee double, improvement_surcharge double, "
    "total_amount double, trip_type int, congestion_surcharge double, Airport_fee double"
)

FHV_RAW = _fields(
    "dispatching_base_num string, pickup_datetime timestamp_ntz, dropOff_datetime timestamp_ntz, "
    "PUlocationID int, DOlocationID int, SR_Flag int, Affiliated_base_number string"
)

# Per-service pickup and dropoff column names.
PICKUP_COLUMN = {"yellow": "tpep_pickup_datetime", "green": "lpep_pickup_datetime"}
DROPOFF_COLUMN = {"yellow": "tpep_dropoff_datetime", "green": "lpep_dropoff_datetime"}

# Staged trip models: 20 columns shared by green and yellow.
STAGED_COLUMNS = [
    "vendor_id", "rate_code_id", "pickup_location_id", "dropoff_location_id",
    "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag", "passenger_count",
    "trip_distance", "trip_type", "fare_amount", "extra", "mta_tax", "tip_amount",
    "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount", "payment_type",
    "service_type",
]
MONEY_COLUMNS = [
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
    "improvement_surcharge", "total_amount",
]
CLEAN_COLUMNS = STAGED_COLUMNS + ["trip_id", "payment_type_description"]
FACT_COLUMNS = CLEAN_COLUMNS + [
    "pickup_borough", "pickup_zone", "dropoff_borough", "dropoff_zone", "trip_duration_minutes",
]
# Fees that later files brought; the fact gains them when a batch carries them.
LATER_FEES = ["congestion_surcharge", "airport_fee"]
# Keys of the unified trip: one row per vendor, pickup time, pickup location and service.
TRIP_KEY = ["vendor_id", "pickup_datetime", "pickup_location_id", "service_type"]

# Interval ingestion: raw names mapped to common snake_case names.
COMMON_NAMES = {
    "tpep_pickup_datetime": "pickup_datetime",
    "tpep_dropoff_datetime": "dropoff_datetime",
    "lpep_pickup_datetime": "pickup_datetime",
    "lpep_dropoff_datetime": "dropoff_datetime",
    "VendorID": "vendor_id",
    "RatecodeID": "ratecode_id",
    "PULocationID": "pu_location_id",
    "DOLocationID": "do_location_id",
    "Airport_fee": "airport_fee",
}
INGESTED = _fields(
    "vendor_id int, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, "
    "passenger_count double, trip_distance double, ratecode_id double, store_and_fwd_flag string, "
    "pu_location_id int, do_location_id int, payment_type int, fare_amount double, extra double, "
    "mta_tax double, tip_amount double, tolls_amount double, ehail_fee double, "
    "improvement_surcharge double, total_amount double, trip_type int, congestion_surcharge double, "
    "airport_fee double, taxi_type string, extracted_at timestamp_ntz"
)
# The same with the name of the file each row came in.
INGESTED_FILES = T.StructType(
    INGESTED.fields[:-1] + [T.StructField("source_file", T.StringType())] + INGESTED.fields[-1:])
INTERVAL_KEY = ["pickup_datetime", "dropoff_datetime", "pu_location_id", "do_location_id", "fare_amount"]
INTERVAL_STAGED_COLUMNS = [
    "vendor_id", "pickup_datetime", "dropoff_datetime", "passenger_count", "trip_distance",
    "ratecode_id", "store_and_fwd_flag", "pu_location_id", "do_location_id", "payment_type",
    "payment_type_name", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount", "congestion_surcharge", "airport_fee", "taxi_type",
    "extracted_at",
]

# Ride messages on the green-trips topic: eight fields, times as text.
RIDE_FIELDS = [
    "lpep_pickup_datetime", "lpep_dropoff_datetime", "PULocationID", "DOLocationID",
    "passenger_count", "trip_distance", "tip_amount", "total_amount",
]
RIDE_WIRE = _fields(
    "lpep_pickup_datetime string, lpep_dropoff_datetime string, PULocationID int, "
    "DOLocationID int, passenger_count double, trip_distance double, tip_amount double, "
    "total_amount double"
)
# Ride messages on the rides topic: pickup as epoch milliseconds.
EPOCH_RIDE_WIRE = _fields(
    "PULocationID int, DOLocationID int, trip_distance double, total_amount double, "
    "tpep_pickup_datetime long"
)
# Messages as a broker delivers them.
MESSAGE_LOG = _fields(
    "topic string, partition int, offset long, key binary, value binary, timestamp timestamp"
)

# Vendor codes and the company names they stand for.
VENDOR_NAMES = {1: "Creative Mobile Technologies", 2: "VeriFone Inc.", 4: "Unknown/Other"}
