"""Canonical schemas of the raw trips, the trips tables and the zone lookup."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw trip record as delivered, after type conformance, in canonical order.
RAW_TRIP_FIELDS = (
    ("VendorID", T.LongType()),
    ("tpep_pickup_datetime", T.TimestampNTZType()),
    ("tpep_dropoff_datetime", T.TimestampNTZType()),
    ("passenger_count", T.DoubleType()),
    ("trip_distance", T.DoubleType()),
    ("RatecodeID", T.DoubleType()),
    ("store_and_fwd_flag", T.StringType()),
    ("PULocationID", T.LongType()),
    ("DOLocationID", T.LongType()),
    ("payment_type", T.LongType()),
    ("fare_amount", T.DoubleType()),
    ("extra", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("improvement_surcharge", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("congestion_surcharge", T.DoubleType()),
    ("airport_fee", T.DoubleType()),
    ("source_file", T.StringType()),
)
RAW_TRIP_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_TRIP_FIELDS])
RAW_TRIP_COLUMNS = [n for n, _ in RAW_TRIP_FIELDS]

# Columns a delivered monthly file must carry; the rest may be absent and read as NULL.
REQUIRED_FILE_COLUMNS = (
    "VendorID",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "PULocationID",
    "payment_type",
    "fare_amount",
    "tip_amount",
    "total_amount",
)

# Columns of the trips and trips_clean tables, in order.
TRIP_COLUMNS = [
    "VendorID",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "trip_distance",
    "PULocationID",
    "payment_type",
    "fare_amount",
    "tip_amount",
    "total_amount",
    "airport_fee",
    "trip_duration_min",
    "pickup_hour",
    "day_type",
    "source_month",
]
_RAW_TYPES = dict(RAW_TRIP_FIELDS)
TRIP_SCHEMA = T.StructType(
    [T.StructField(n, _RAW_TYPES[n], True) for n in TRIP_COLUMNS[:10]]
    + [
        T.StructField("trip_duration_min", T.LongType(), True),
        T.StructField("pickup_hour", T.LongType(), True),
        T.StructField("day_type", T.StringType(), True),
        T.StructField("source_month", T.DateType(), True),
    ]
)

ZONE_SCHEMA = T.StructType(
    [
        T.StructField("LocationID", T.LongType(), True),
        T.StructField("Borough", T.StringType(), True),
        T.StructField("Zone", T.StringType(), True),
        T.StructField("service_zone", T.StringType(), True),
    ]
)

FILE_COLUMN_TYPE = T.ArrayType(
    T.StructType(
        [
            T.StructField("name", T.StringType(), True),
            T.StructField("physical_type", T.StringType(), True),
        ]
    )
)
CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("trip_month", T.DateType(), True),
        T.StructField("landed_at", T.TimestampNTZType(), True),
        T.StructField("loaded_at", T.TimestampNTZType(), True),
        T.StructField("size_bytes", T.LongType(), True),
        T.StructField("file_columns", FILE_COLUMN_TYPE, True),
    ]
)

STATS_SCHEMA = T.StructType(
    [
        T.StructField("n_trips", T.LongType(), False),
        T.StructField("mean_duration_min", T.DoubleType(), True),
        T.StructField("stddev_duration_min", T.DoubleType(), True),
        T.StructField("upper_bound_min", T.DoubleType(), True),
    ]
)
