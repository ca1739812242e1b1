"""Joins of trips to small lookup tables.

A lookup is broadcast only after its row count has been checked against a
bound; beyond the bound the join is left to Spark, which plans a shuffle
join and, with adaptive execution, splits skewed keys. Trips are never
broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookups up to this many rows are broadcast to every task.
DEFAULT_BROADCAST_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``F.broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df``.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap for a
    lookup and does not scan a large table in full.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def with_source_month(trips: DataFrame, catalog: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Add ``source_month``: the ``trip_month`` of the catalog row naming the row's file.

    Rows whose file has no catalog entry keep NULL; no row is dropped or
    repeated, because file names are unique in the catalog.
    """
    months = catalog.select(
        F.col("file_name").alias("_file"), F.col("trip_month").alias("source_month")
    )
    months = broadcast_if_small(months, max_rows)
    return trips.join(months, trips["source_file"] == months["_file"], "left").drop("_file")


def with_zone(
    trips: DataFrame,
    zones: DataFrame,
    key: str = "PULocationID",
    columns: tuple[str, ...] = ("Zone", "Borough"),
    how: str = "inner",
    prefix: str = "",
    max_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Join the zone lookup on ``key = LocationID``.

    ``inner`` drops unmatched and NULL keys; ``left`` keeps them with NULL
    names. Output zone columns are renamed with ``prefix``.
    """
    lookup = zones.select(
        F.col("LocationID").alias("_loc"), *[F.col(c).alias(prefix + c) for c in columns]
    )
    lookup = broadcast_if_small(lookup, max_rows)
    return trips.join(lookup, trips[key] == lookup["_loc"], how).drop("_loc")
