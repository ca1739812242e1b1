"""Data-quality audits over raw trip rows and the zone lookup.

Each audit is one scan with a two-phase aggregate per file or key. Nothing
is removed from any table: the audits measure what the reports would count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.functions.columns import round_half_away, rounded_sum
from fareflow.functions.predicates import PICKUP, REJECT_REASONS, is_valid_trip, reject_reason
from fareflow.operators.joins import broadcast_if_small, with_zone
from fareflow.sources.schema import RAW_TRIP_COLUMNS

_VALID_SQL = """fare_amount > 0 AND trip_distance > 0 AND passenger_count > 0
  AND tpep_dropoff_datetime > tpep_pickup_datetime"""

_REASON_SQL = """CASE
    WHEN fare_amount IS NULL OR trip_distance IS NULL OR passenger_count IS NULL
      OR tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL THEN 'null_field'
    WHEN fare_amount <= 0 THEN 'fare_not_positive'
    WHEN trip_distance <= 0 THEN 'distance_not_positive'
    WHEN passenger_count <= 0 THEN 'passengers_not_positive'
    WHEN tpep_dropoff_datetime <= tpep_pickup_datetime THEN 'dropoff_not_after_pickup'
  END"""


def quarantine(raw: DataFrame) -> DataFrame:
    """Every invalid raw row, unchanged, with the first rule it fails."""
    return raw.withColumn("reject_reason", reject_reason()).where(F.col("reject_reason").isNotNull())


QUARANTINE_INVALID_TRIPS_SQL = f"""
SELECT {', '.join(RAW_TRIP_COLUMNS)}, reason AS reject_reason
FROM (SELECT *, {_REASON_SQL} AS reason FROM taxi_trips) WHERE reason IS NOT NULL
"""


def table_profile(spark: SparkSession, names: tuple[str, ...]) -> DataFrame:
    """Rows, NULLs and distinct values of every column of the tables registered under ``names``.

    One scan per table. Equal values of a column are counted together first, so
    distinct values need no second shuffle of the rows. Amounts and times keep
    their type, as writing them as text costs more than all the rest.
    """
    parts = []
    for name in names:
        table = spark.table(name)
        cells = [
            F.struct(
                F.lit(i).cast("long").alias("column_position"),
                (F.col(c) if kind == "double" else F.lit(None).cast("double")).alias("amount"),
                (F.col(c) if kind == "timestamp_ntz" else F.lit(None).cast("timestamp_ntz")).alias("time"),
                (F.lit(None) if kind in ("double", "timestamp_ntz") else F.col(c)).cast("string").alias("text"),
            )
            for i, (c, kind) in enumerate(table.dtypes, 1)
        ]
        columns = spark.createDataFrame(
            [(name, i, c) for i, c in enumerate(table.columns, 1)], "table_name string, column_position long, column_name string"
        )
        values = table.select(F.inline(F.array(*cells))).groupBy("column_position", "amount", "time", "text").count()
        is_null = F.col("amount").isNull() & F.col("time").isNull() & F.col("text").isNull()
        counts = values.groupBy("column_position").agg(
            F.sum("count").alias("total_rows"),
            F.sum(F.when(is_null, F.col("count"))).alias("null_rows"),
            F.count_if(~is_null).alias("distinct_values"),
        )
        parts.append(columns.join(counts, "column_position", "left").select(*columns.columns, *counts.columns[1:]))
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out.fillna(0).orderBy("table_name", "column_position")


def validity_summary(raw: DataFrame) -> DataFrame:
    """Raw and valid rows per file, and invalid rows per first failed rule."""
    reason = reject_reason()
    aggs = [F.count(F.lit(1)).alias("raw_rows"), F.count_if(reason.isNull()).alias("valid_rows")]
    aggs += [F.count_if(reason == F.lit(r)).alias(r) for r in REJECT_REASONS]
    return raw.groupBy("source_file").agg(*aggs).orderBy(F.col("source_file").asc_nulls_last())


VALIDITY_SUMMARY_SQL = f"""
SELECT source_file, COUNT(*) AS raw_rows, COUNT(*) FILTER (WHERE r IS NULL) AS valid_rows,
  {', '.join(f"COUNT(*) FILTER (WHERE r = '{r}') AS {r}" for r in REJECT_REASONS)}
FROM (SELECT source_file, {_REASON_SQL} AS r FROM taxi_trips)
GROUP BY source_file ORDER BY source_file
"""


def row_digest() -> list[F.Column]:
    """Two numbers, ``_a`` and ``_b``, by which equal raw rows are known: 128 bits over all columns."""
    # Hashes pass over NULLs, so each value goes in with a flag that says whether it is one.
    cells = [x for c in RAW_TRIP_COLUMNS for x in (F.col(c).isNull(), F.col(c))]
    return [F.xxhash64(*cells).alias("_a"), F.xxhash64(F.lit(1), *cells).alias("_b")]


def duplicate_rows_by_file(raw: DataFrame) -> DataFrame:
    """Exact repeats per file: rows equal in every column, NULLs equal to NULLs.

    Rows are known by a 128-bit digest of all columns, so what is shuffled is a
    file name and two numbers a row. They are first counted per digest (a partial
    aggregate per task), then summarised per file. Two different rows among a
    trillion share a digest with a probability of about one in 10^14.
    """
    copies = raw.groupBy("source_file", *row_digest()).agg(F.count(F.lit(1)).alias("_n"))
    return (
        copies.groupBy("source_file")
        .agg(
            F.sum("_n").cast("long").alias("raw_rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.max("_n").cast("long").alias("max_copies"),
        )
        .select(
            "source_file",
            "raw_rows",
            "distinct_rows",
            (F.col("raw_rows") - F.col("distinct_rows")).alias("extra_copies"),
            "max_copies",
        )
        .orderBy(F.col("source_file").asc_nulls_last())
    )


DUPLICATE_ROWS_BY_FILE_SQL = f"""
WITH c AS (SELECT {', '.join(RAW_TRIP_COLUMNS)}, COUNT(*) AS n FROM taxi_trips GROUP BY ALL)
SELECT source_file, CAST(SUM(n) AS BIGINT) AS raw_rows, COUNT(*) AS distinct_rows,
  CAST(SUM(n) AS BIGINT) - COUNT(*) AS extra_copies, MAX(n) AS max_copies
FROM c GROUP BY source_file ORDER BY source_file
"""


def out_of_month_rows(raw: DataFrame, catalog: DataFrame, far_days: int = 31) -> DataFrame:
    """Raw rows per catalogued file whose pickup falls outside the file's month."""
    months = broadcast_if_small(
        catalog.select(F.col("file_name").alias("source_file"), "trip_month")
    )
    start = F.col("trip_month").cast("timestamp_ntz")
    nxt = F.add_months(F.col("trip_month"), 1).cast("timestamp_ntz")
    p = F.col(PICKUP)
    before = p < start
    after = p >= nxt
    far = (p < start - F.expr(f"INTERVAL {far_days} DAYS")) | (p > nxt + F.expr(f"INTERVAL {far_days} DAYS"))
    return (
        raw.select("source_file", PICKUP)
        .join(months, "source_file")
        .groupBy("source_file")
        .agg(
            F.count(F.lit(1)).alias("raw_rows"),
            F.count_if(before).alias("before_month"),
            F.count_if(after).alias("after_month"),
            F.count_if(far).alias("far_rows"),
        )
        .orderBy("source_file")
    )


OUT_OF_MONTH_ROWS_SQL = """
WITH j AS (
  SELECT t.source_file, t.tpep_pickup_datetime AS p, CAST(l.trip_month AS TIMESTAMP) AS s,
    CAST(l.trip_month + INTERVAL 1 MONTH AS TIMESTAMP) AS e
  FROM taxi_trips t JOIN landed_files l ON t.source_file = l.file_name
)
SELECT source_file, COUNT(*) AS raw_rows, COUNT(*) FILTER (WHERE p < s) AS before_month,
  COUNT(*) FILTER (WHERE p >= e) AS after_month,
  COUNT(*) FILTER (WHERE p < s - INTERVAL 31 DAY OR p > e + INTERVAL 31 DAY) AS far_rows
FROM j GROUP BY source_file ORDER BY source_file
"""


def airport_fee_mismatch(valid: DataFrame, zones: DataFrame) -> DataFrame:
    """Valid trips whose airport fee disagrees with whether the pickup zone is an airport.

    Trips are counted per (zone ID, fee charged) first; the lookup join and
    the comparison then run over at most two rows per zone.
    """
    g = valid.groupBy(
        "PULocationID", F.coalesce(F.col("airport_fee") > 0, F.lit(False)).alias("_fee")
    ).agg(F.count(F.lit(1)).alias("trips"))
    named = with_zone(g, zones, columns=("Zone", "Borough", "service_zone"), how="left")
    airport = F.coalesce(F.col("service_zone") == F.lit("Airports"), F.lit(False))
    kind = (
        F.when(F.col("_fee") & ~airport, F.lit("fee_off_airport"))
        .when(airport & ~F.col("_fee"), F.lit("airport_without_fee"))
    )
    return (
        named.withColumn("mismatch_kind", kind)
        .where(F.col("mismatch_kind").isNotNull())
        .select("PULocationID", "Zone", "Borough", "mismatch_kind", "trips")
        .orderBy(F.col("trips").desc(), F.col("PULocationID").asc_nulls_last(), "mismatch_kind")
    )


AIRPORT_FEE_MISMATCH_SQL = f"""
WITH v AS (
  SELECT t.PULocationID, COALESCE(t.airport_fee > 0, FALSE) AS fee,
    COALESCE(z.service_zone = 'Airports', FALSE) AS airport, z.Zone, z.Borough
  FROM taxi_trips t LEFT JOIN taxi_zones z ON t.PULocationID = z.LocationID
  WHERE {_VALID_SQL}
),
k AS (
  SELECT PULocationID, Zone, Borough,
    CASE WHEN fee AND NOT airport THEN 'fee_off_airport'
         WHEN airport AND NOT fee THEN 'airport_without_fee' END AS mismatch_kind
  FROM v
)
SELECT PULocationID, Zone, Borough, mismatch_kind, COUNT(*) AS trips
FROM k WHERE mismatch_kind IS NOT NULL GROUP BY 1, 2, 3, 4
ORDER BY trips DESC, PULocationID NULLS LAST, mismatch_kind
"""

# Charge components that make up a trip's total, in the order they are added.
TOTAL_PARTS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)


def total_amount_check(raw: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Per file, rows whose total differs from the sum of its parts by more than ``tolerance``."""
    expected = None
    for part in TOTAL_PARTS:
        term = F.coalesce(F.col(part), F.lit(0.0))
        expected = term if expected is None else expected + term
    diff = F.abs(F.col("total_amount") - expected)
    return (
        raw.where(F.col("total_amount").isNotNull())
        .withColumn("_diff", diff)
        .groupBy("source_file")
        .agg(
            F.count(F.lit(1)).alias("checked_rows"),
            F.count_if(F.col("_diff") > tolerance).alias("mismatched_rows"),
            round_half_away(F.max("_diff"), 2).alias("max_abs_diff"),
        )
        .orderBy(F.col("source_file").asc_nulls_last())
    )


TOTAL_AMOUNT_CHECK_SQL = f"""
WITH d AS (
  SELECT source_file, ABS(total_amount - ({' + '.join(f'COALESCE({p}, 0)' for p in TOTAL_PARTS)})) AS diff
  FROM taxi_trips WHERE total_amount IS NOT NULL
)
SELECT source_file, COUNT(*) AS checked_rows, COUNT(*) FILTER (WHERE diff > 0.01) AS mismatched_rows,
  ROUND(MAX(diff), 2) AS max_abs_diff
FROM d GROUP BY source_file ORDER BY source_file
"""


def negative_amount_summary(raw: DataFrame) -> DataFrame:
    """Refund-like rows (negative total) per file and payment code."""
    return (
        raw.where(F.col("total_amount") < 0)
        .groupBy("source_file", "payment_type")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            rounded_sum("total_amount").alias("total_usd"),
            rounded_sum("fare_amount").alias("fare_usd"),
        )
        .orderBy(F.col("source_file").asc_nulls_last(), F.col("payment_type").asc_nulls_last())
    )


NEGATIVE_AMOUNT_SUMMARY_SQL = """
SELECT source_file, payment_type, COUNT(*) AS rows, CAST(ROUND(SUM(CAST(total_amount AS DECIMAL(24, 6))), 2) AS DOUBLE) AS total_usd,
  CAST(ROUND(SUM(CAST(fare_amount AS DECIMAL(24, 6))), 2) AS DOUBLE) AS fare_usd
FROM taxi_trips WHERE total_amount < 0 GROUP BY 1, 2 ORDER BY source_file, payment_type NULLS LAST
"""


def zone_name_collisions(zones: DataFrame) -> DataFrame:
    """Zone names that name-grouped reports would merge or split.

    The normal form trims surrounding white space and lower-cases letters,
    keeping accents. A normal form is listed when it covers two or more IDs
    or two or more distinct stored names. Groups are bounded by the lookup.
    """
    normal = F.lower(F.regexp_replace("Zone", r"^\s+|\s+$", ""))
    return (
        zones.where(F.col("Zone").isNotNull())
        .groupBy(normal.alias("normal_name"))
        .agg(
            F.count(F.lit(1)).alias("n_ids"),
            F.array_sort(F.collect_list("LocationID")).alias("location_ids"),
            F.array_sort(F.collect_set("Zone")).alias("zone_variants"),
            F.array_sort(F.collect_set("Borough")).alias("boroughs"),
        )
        .where((F.col("n_ids") >= 2) | (F.size("zone_variants") >= 2))
        .orderBy("normal_name")
    )


ZONE_NAME_COLLISIONS_SQL = r"""
SELECT lower(regexp_replace(Zone, '^\s+|\s+$', '', 'g')) AS normal_name, COUNT(*) AS n_ids,
  list_sort(list(LocationID)) AS location_ids, list_sort(list(DISTINCT Zone)) AS zone_variants,
  list_sort(list(DISTINCT Borough) FILTER (WHERE Borough IS NOT NULL)) AS boroughs
FROM taxi_zones WHERE Zone IS NOT NULL GROUP BY 1
HAVING COUNT(*) >= 2 OR COUNT(DISTINCT Zone) >= 2 ORDER BY 1
"""

__all__ = [
    "airport_fee_mismatch",
    "duplicate_rows_by_file",
    "is_valid_trip",
    "negative_amount_summary",
    "out_of_month_rows",
    "quarantine",
    "total_amount_check",
    "validity_summary",
    "zone_name_collisions",
]
