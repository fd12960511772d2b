"""Declared schemas and column names shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# The raw Parquet trip feed, in the feed's own column names and widths.
RAW_FEED_SCHEMA = T.StructType(
    [
        T.StructField("trip_id", T.LongType()),
        T.StructField("VendorID", T.LongType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.DoubleType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("RatecodeID", T.DoubleType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("PULocationID", T.LongType()),
        T.StructField("DOLocationID", T.LongType()),
        T.StructField("payment_type", T.LongType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("airport_fee", T.DoubleType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

# The declared 18-column trip schema, in file order (CSV binds by position).
TRIP_FIELDS = [
    ("vendor_id", T.IntegerType()),
    ("pickup_ts", T.TimestampNTZType()),
    ("dropoff_ts", T.TimestampNTZType()),
    ("passenger_count", T.IntegerType()),
    ("trip_distance", T.DoubleType()),
    ("rate_code_id", T.IntegerType()),
    ("store_and_fwd_flag", T.StringType()),
    ("pickup_zone_id", T.IntegerType()),
    ("dropoff_zone_id", T.IntegerType()),
    ("payment_type", T.IntegerType()),
    ("fare_amount", T.DoubleType()),
    ("extra", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("improvement_surcharge", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("congestion_surcharge", T.DoubleType()),
]
TRIP_SCHEMA = T.StructType([T.StructField(n, t) for n, t in TRIP_FIELDS])
TRIP_COLUMNS = [n for n, _ in TRIP_FIELDS]

# Feed column -> declared column, for the columns whose names differ.
FEED_RENAMES = {
    "VendorID": "vendor_id",
    "tpep_pickup_datetime": "pickup_ts",
    "tpep_dropoff_datetime": "dropoff_ts",
    "RatecodeID": "rate_code_id",
    "PULocationID": "pickup_zone_id",
    "DOLocationID": "dropoff_zone_id",
}

DERIVED_COLUMNS = [
    "trip_duration_minutes",
    "pickup_hour",
    "pickup_day_of_week",
    "trip_speed_mph",
]

# Curated table: the trip key, the declared 18 columns, the four derived ones.
CURATED_COLUMNS = ["trip_id", *TRIP_COLUMNS, *DERIVED_COLUMNS]

PARTITION_COLUMN = "pickup_day_of_week"

# Fare model: label and the eight features, in the order the models see them.
LABEL = "fare_amount"
FEATURES = [
    "trip_distance",
    "passenger_count",
    "pickup_hour",
    "pickup_day_of_week",
    "trip_duration_minutes",
    "is_weekend",
    "is_rush_hour",
    "trip_speed_mph",
]
