from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fareflow.sources.landed import MissingColumnError, conform_landed_files, schema_drift
from fareflow.sources.schema import RAW_TRIP_COLUMNS


def _catalog(spark, files):
    rows = [(name, None, None, None, 1, [(c, t) for c, t in cols]) for name, cols in files]
    return spark.createDataFrame(
        rows,
        "file_name string, trip_month date, landed_at timestamp_ntz, loaded_at timestamp_ntz, size_bytes long, "
        "file_columns array<struct<name:string,physical_type:string>>",
    )


def _write(spark, root, name, df):
    df.write.parquet(f"{root}/{name}")


BASE_COLS = (
    "CAST(1 AS {vendor}) AS VendorID",
    "TIMESTAMP_NTZ'2024-01-01 10:00:00' AS tpep_pickup_datetime",
    "TIMESTAMP_NTZ'2024-01-01 10:12:00' AS tpep_dropoff_datetime",
    "CAST(2 AS {pax}) AS passenger_count",
    "1.5D AS trip_distance",
    "CAST(7 AS {vendor}) AS PULocationID",
    "CAST(1 AS BIGINT) AS payment_type",
    "9.0D AS fare_amount",
    "1.0D AS tip_amount",
    "11.0D AS total_amount",
    "1.75D AS {fee}",
)


def test_drifting_files_read_as_one_schema(spark, tmp_root):
    a = spark.range(2).selectExpr(*[c.format(vendor="BIGINT", pax="DOUBLE", fee="airport_fee") for c in BASE_COLS])
    b = spark.range(3).selectExpr(*[c.format(vendor="INT", pax="BIGINT", fee="Airport_fee") for c in BASE_COLS])
    _write(spark, tmp_root, "m1.parquet", a)
    _write(spark, tmp_root, "m2.parquet", b)
    catalog = _catalog(
        spark,
        [("m1.parquet", [("VendorID", "INT64")]), ("m2.parquet", [("VendorID", "INT32")])],
    )
    out = conform_landed_files(spark, tmp_root, catalog)
    assert out.columns == RAW_TRIP_COLUMNS
    rows = out.collect()
    assert len(rows) == 5
    assert {r["source_file"] for r in rows} == {"m1.parquet", "m2.parquet"}
    assert {r["airport_fee"] for r in rows} == {1.75}
    assert {r["passenger_count"] for r in rows} == {2.0}
    assert all(r["extra"] is None for r in rows)
    assert dict(out.dtypes)["VendorID"] == "bigint"


def test_nanosecond_timestamps_are_cut_to_microseconds(spark, tmp_root):
    nanos = pa.array([1_704_103_200_123_456_789, None], pa.timestamp("ns"))
    columns = {c: pa.array([1.0, 2.0]) for c in ("passenger_count", "trip_distance", "fare_amount", "tip_amount", "total_amount", "airport_fee")}
    columns |= {c: pa.array([1, 2]) for c in ("VendorID", "PULocationID", "payment_type")}
    table = pa.table({"tpep_pickup_datetime": nanos, "tpep_dropoff_datetime": nanos, **columns})
    pq.write_table(table, f"{tmp_root}/may.parquet", version="2.6")
    catalog = _catalog(spark, [("may.parquet", [("tpep_pickup_datetime", "TIMESTAMP_NANOS")])])
    rows = conform_landed_files(spark, tmp_root, catalog).collect()
    assert [r["tpep_pickup_datetime"] for r in rows] == [datetime(2024, 1, 1, 10, 0, 0, 123456), None]


def test_missing_required_column_names_file_and_column(spark, tmp_root):
    cols = [c for c in BASE_COLS if "fare_amount" not in c]
    _write(spark, tmp_root, "bad.parquet", spark.range(1).selectExpr(*[c.format(vendor="INT", pax="INT", fee="airport_fee") for c in cols]))
    catalog = _catalog(spark, [("bad.parquet", [("VendorID", "INT32")])])
    with pytest.raises(MissingColumnError, match="bad.parquet.*fare_amount"):
        conform_landed_files(spark, tmp_root, catalog)


def test_drift_report_kinds(spark):
    catalog = _catalog(
        spark,
        [
            ("a", [("VendorID", "INT64"), ("airport_fee", "DOUBLE"), ("extra", "DOUBLE")]),
            ("b", [("VendorID", "INT32"), ("Airport_fee", "DOUBLE"), ("new_col", "INT64")]),
        ],
    ).withColumn("trip_month", F.when(F.col("file_name") == "a", F.lit("2024-01-01").cast("date")).otherwise(F.lit("2024-02-01").cast("date")))
    got = sorted(tuple(r) for r in schema_drift(catalog).collect())
    assert got == [
        ("b", "VendorID", "type", "INT64", "INT32"),
        ("b", "airport_fee", "name_case", "DOUBLE", "DOUBLE"),
        ("b", "extra", "missing", "DOUBLE", None),
        ("b", "new_col", "extra", None, "INT64"),
    ]
