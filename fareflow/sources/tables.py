"""Readers for the three input tables: raw trips, the zone lookup and the landing catalog.

A table directory holds ``taxi_trips.parquet``, ``taxi_zones.parquet`` and
``landed_files.parquet``. Each reader conforms its table to the canonical
schema, so downstream code never sees a physical type.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.sources.schema import CATALOG_SCHEMA, RAW_TRIP_SCHEMA, REQUIRED_FILE_COLUMNS, ZONE_SCHEMA

TRIPS_FILE = "taxi_trips.parquet"
ZONES_FILE = "taxi_zones.parquet"
CATALOG_FILE = "landed_files.parquet"


def _join(root: str, name: str) -> str:
    return root.rstrip("/") + "/" + name


class MissingColumnError(ValueError):
    """An input lacks a column that the jobs cannot do without."""


def conform(df: DataFrame, schema, required: tuple[str, ...] = ()) -> DataFrame:
    """Select ``schema``'s columns from ``df`` by name, ignoring case, cast to their types.

    Columns absent from ``df`` become typed NULLs, but for the ``required`` ones:
    without one of those a ``MissingColumnError`` names it.
    """
    by_lower = {c.lower(): c for c in df.columns}
    for name in required:
        if name.lower() not in by_lower:
            raise MissingColumnError(f"the input lacks required column {name}")
    cols = []
    for field in schema.fields:
        src = by_lower.get(field.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.col(f"`{src}`").cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_raw_trips(spark: SparkSession, path: str) -> DataFrame:
    """Raw trip rows already carrying ``source_file``, conformed to the raw schema."""
    return conform(spark.read.parquet(path), RAW_TRIP_SCHEMA, REQUIRED_FILE_COLUMNS)


def read_zones(spark: SparkSession, path: str) -> DataFrame:
    """Zone lookup from Parquet, names kept byte for byte, key as 64-bit integer."""
    return conform(spark.read.parquet(path), ZONE_SCHEMA)


def read_zones_csv(spark: SparkSession, path: str) -> DataFrame:
    """Zone lookup from a headed CSV file.

    The schema is explicit, so 'N/A' and 'Unknown' stay text. Only an empty field
    without quotes is NULL. Surrounding spaces are kept, as is all that stands in
    quotes: commas, line breaks, backslashes and doubled quotes.
    """
    return (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("emptyValue", "")
        # What an empty field without quotes is read as, before it becomes NULL;
        # with the default, quoted empty text would become NULL as well.
        .option("nullValue", "\0")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .schema(ZONE_SCHEMA)
        .csv(path)
    )


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Landing catalog: one row per delivered monthly file."""
    return conform(spark.read.parquet(path), CATALOG_SCHEMA)


@dataclass(frozen=True)
class TripTables:
    """The three input tables of one data set."""

    trips: DataFrame
    zones: DataFrame
    catalog: DataFrame

    @classmethod
    def from_dir(cls, spark: SparkSession, root: str) -> "TripTables":
        return cls(
            trips=read_raw_trips(spark, _join(root, TRIPS_FILE)),
            zones=read_zones(spark, _join(root, ZONES_FILE)),
            catalog=read_catalog(spark, _join(root, CATALOG_FILE)),
        )


def trips_path(root: str) -> str:
    return _join(root, TRIPS_FILE)


def zones_path(root: str) -> str:
    return _join(root, ZONES_FILE)


def catalog_path(root: str) -> str:
    return _join(root, CATALOG_FILE)


LOAD_ZONES_SQL = """
SELECT CAST(LocationID AS BIGINT) AS LocationID, Borough, Zone, service_zone FROM taxi_zones
"""
