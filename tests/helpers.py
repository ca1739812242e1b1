"""Builders of small trip inputs for tests."""

from __future__ import annotations

from datetime import datetime, timedelta

from fareflow.sources.schema import RAW_TRIP_COLUMNS, RAW_TRIP_SCHEMA

BASE = datetime(2024, 1, 10, 12, 0, 0)


def trip(**kw):
    """One raw trip row as a tuple in raw-schema order; unspecified fields get valid defaults."""
    row = {
        "VendorID": 1,
        "tpep_pickup_datetime": BASE,
        "tpep_dropoff_datetime": BASE + timedelta(minutes=10),
        "passenger_count": 1.0,
        "trip_distance": 2.0,
        "RatecodeID": 1.0,
        "store_and_fwd_flag": "N",
        "PULocationID": 1,
        "DOLocationID": 2,
        "payment_type": 1,
        "fare_amount": 10.0,
        "extra": 0.0,
        "mta_tax": 0.5,
        "tip_amount": 2.0,
        "tolls_amount": 0.0,
        "improvement_surcharge": 1.0,
        "total_amount": 13.5,
        "congestion_surcharge": 0.0,
        "airport_fee": 0.0,
        "source_file": "yellow_tripdata_2024-01.parquet",
    }
    for k, v in kw.items():
        if k not in ("minutes", "seconds"):
            row[k] = v
    if "minutes" in kw or "seconds" in kw:
        span = timedelta(minutes=kw.get("minutes", 0), seconds=kw.get("seconds", 0))
        row["tpep_dropoff_datetime"] = row["tpep_pickup_datetime"] + span
    return tuple(row[c] for c in RAW_TRIP_COLUMNS)


def raw_frame(spark, rows):
    return spark.createDataFrame(rows, RAW_TRIP_SCHEMA)


def zones_frame(spark, rows):
    return spark.createDataFrame(rows, "LocationID long, Borough string, Zone string, service_zone string")
