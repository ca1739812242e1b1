"""The landing catalog: delivered monthly files, their physical schemas and load state.

The catalog is one row per file, so it is small next to the trips; jobs here
either stay on the catalog alone or read each group of identically typed
files in one scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareflow.sources.schema import RAW_TRIP_SCHEMA, REQUIRED_FILE_COLUMNS
from fareflow.sources.tables import MissingColumnError

# With this setting Spark reads nanosecond timestamps, which it has no type for,
# as 64-bit integers. Without it, it refuses the whole file.
NANOS_AS_INTEGERS = "spark.sql.legacy.parquet.nanosAsLong"


def schema_profile(catalog: DataFrame) -> DataFrame:
    """One row per file and stored column: its 1-based position, name and physical type."""
    return (
        catalog.select("file_name", F.posexplode("file_columns").alias("pos", "col"))
        .select(
            "file_name",
            (F.col("pos") + 1).cast("long").alias("column_position"),
            F.col("col.name").alias("column_name"),
            F.col("col.physical_type").alias("physical_type"),
        )
        .orderBy("file_name", "column_position")
    )


def schema_drift(catalog: DataFrame) -> DataFrame:
    """Where each file's schema departs from the earliest month's.

    Columns are matched by name ignoring case. Each file row is compared with
    the baseline's column list inside one row (the lists are as wide as the
    schema), so no join is needed.
    """
    lowered = F.transform(
        "file_columns",
        lambda c: F.struct(
            F.lower(c["name"]).alias("key"),
            c["name"].alias("name"),
            c["physical_type"].alias("physical_type"),
        ),
    )
    files = catalog.select("file_name", "trip_month", lowered.alias("cols"))
    baseline = files.orderBy(F.col("trip_month").asc_nulls_last(), F.col("file_name")).limit(1)
    # The baseline is one row, attached to every file as scalar subqueries.
    paired = files.select(
        "file_name",
        "cols",
        baseline.select("file_name").scalar().alias("base_file"),
        baseline.select("cols").scalar().alias("base_cols"),
    ).where(F.col("file_name") != F.col("base_file"))

    def first_match(b):
        return F.try_element_at(F.filter("cols", lambda f: f["key"] == b["key"]), F.lit(1))

    per_base = F.transform(
        "base_cols",
        lambda b: F.struct(b.alias("b"), first_match(b).alias("f")),
    )

    def mk(name, kind, btype, ftype):
        return F.struct(
            name.alias("column_name"),
            F.lit(kind).alias("drift_kind"),
            btype.alias("baseline_type"),
            ftype.alias("file_type"),
        )

    type_rows = F.transform(
        F.filter(per_base, lambda p: p["f"].isNotNull() & (p["f"]["physical_type"] != p["b"]["physical_type"])),
        lambda p: mk(p["b"]["name"], "type", p["b"]["physical_type"], p["f"]["physical_type"]),
    )
    case_rows = F.transform(
        F.filter(per_base, lambda p: p["f"].isNotNull() & (p["f"]["name"] != p["b"]["name"])),
        lambda p: mk(p["b"]["name"], "name_case", p["b"]["physical_type"], p["f"]["physical_type"]),
    )
    missing_rows = F.transform(
        F.filter(per_base, lambda p: p["f"].isNull()),
        lambda p: mk(p["b"]["name"], "missing", p["b"]["physical_type"], F.lit(None).cast("string")),
    )
    extra_rows = F.transform(
        F.filter("cols", lambda f: ~F.exists("base_cols", lambda b: b["key"] == f["key"])),
        lambda f: mk(f["name"], "extra", F.lit(None).cast("string"), f["physical_type"]),
    )
    return (
        paired.select(
            "file_name",
            F.explode(F.concat(type_rows, case_rows, missing_rows, extra_rows)).alias("d"),
        )
        .select("file_name", "d.column_name", "d.drift_kind", "d.baseline_type", "d.file_type")
        .orderBy("file_name", "column_name", "drift_kind")
    )


def pending_files(catalog: DataFrame, loaded: DataFrame | None = None) -> DataFrame:
    """Files never loaded, or landed again after their last load.

    ``loaded`` optionally adds the warehouse's own load log (``file_name``,
    ``loaded_at``); a file's last load is the later of the two records.
    """
    cat = catalog
    if loaded is not None:
        log = loaded.groupBy("file_name").agg(F.max("loaded_at").alias("_logged_at"))
        cat = (
            cat.join(F.broadcast(log), "file_name", "left")
            .withColumn("loaded_at", F.greatest("loaded_at", "_logged_at"))
            .drop("_logged_at")
        )
    return (
        cat.where(F.col("loaded_at").isNull() | (F.col("loaded_at") < F.col("landed_at")))
        .select(
            "file_name",
            "trip_month",
            "landed_at",
            F.when(F.col("loaded_at").isNull(), F.lit("never_loaded"))
            .otherwise(F.lit("landed_again"))
            .alias("reason"),
        )
        .orderBy(F.col("trip_month").asc_nulls_last(), "file_name")
    )


def file_row_audit(raw: DataFrame) -> DataFrame:
    """Raw rows delivered per file, before any validation."""
    return (
        raw.groupBy(F.col("source_file").alias("filename"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy(F.col("filename").asc_nulls_last())
    )


def landing_delay(catalog: DataFrame, raw: DataFrame) -> DataFrame:
    """Per landed file: rows delivered and whole days from the close of its month to landing and to loading.

    A month closes at midnight on the first day of the next month, so a file
    landing that day has a delay of 0. ``load_delay_days`` is NULL for a file
    never loaded. Rows are counted per file with a partial aggregate before
    the shuffle; the catalog then meets one row per file, and a file with no
    rows counts 0. Rows naming a file the catalog lacks are not reported here.
    """
    rows = raw.groupBy(F.col("source_file").alias("file_name")).agg(F.count(F.lit(1)).alias("_rows"))
    closed = F.add_months(F.col("trip_month"), 1)
    return (
        catalog.join(rows, "file_name", "left")
        .select(
            "file_name",
            "trip_month",
            "landed_at",
            "loaded_at",
            F.coalesce(F.col("_rows"), F.lit(0)).cast("long").alias("rows_delivered"),
            F.datediff(F.to_date("landed_at"), closed).cast("long").alias("landing_delay_days"),
            F.datediff(F.to_date("loaded_at"), closed).cast("long").alias("load_delay_days"),
        )
        .orderBy(F.col("trip_month").asc_nulls_last(), "file_name")
    )


# Physical Parquet types a landed column may carry, as Spark reads them.
_TIMESTAMP_COLUMNS = ("tpep_pickup_datetime", "tpep_dropoff_datetime")


def _epoch() -> F.Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _conformed_column(df: DataFrame, field: T.StructField, src: str | None) -> F.Column:
    if src is None:
        return F.lit(None).cast(field.dataType).alias(field.name)
    col = F.col(f"`{src}`")
    src_type = df.schema[src].dataType
    if field.name in _TIMESTAMP_COLUMNS and isinstance(src_type, (T.LongType, T.IntegerType)):
        # Nanoseconds since the epoch, read as integers: cut to whole
        # microseconds and placed on the wall clock without a zone shift.
        micros = F.expr(f"`{src}` div 1000")
        return F.timestamp_add("MICROSECOND", micros, _epoch()).alias(field.name)
    if field.name in _TIMESTAMP_COLUMNS and isinstance(src_type, T.TimestampType):
        # Instant-typed files: take the stored UTC clock reading, not the session's.
        return F.timestamp_add("MICROSECOND", F.unix_micros(col), _epoch()).alias(field.name)
    return col.cast(field.dataType).alias(field.name)


def conform_file_group(df: DataFrame, file_names: Iterable[str]) -> DataFrame:
    """Conform one scan of identically typed files to the raw trip schema.

    Names match without regard to case; integer codes widen to 64 bits,
    integer passenger counts become doubles, and absent optional columns are
    NULL. A missing required column fails naming the file and the column.
    """
    names = list(file_names)
    by_lower = {c.lower(): c for c in df.columns}
    for req in REQUIRED_FILE_COLUMNS:
        if req.lower() not in by_lower:
            raise MissingColumnError(f"file {', '.join(names)} lacks required column {req}")
    cols = []
    for field in RAW_TRIP_SCHEMA.fields:
        if field.name == "source_file":
            continue
        cols.append(_conformed_column(df, field, by_lower.get(field.name.lower())))
    return df.select(*cols, F.col("source_file"))


def landed_file_name() -> F.Column:
    """Name of the landed file a row was read from.

    A landed file is a Parquet file, or a directory of Parquet part files,
    directly under the landing folder.
    """
    path = F.col("_metadata.file_path")
    parts = F.split(path, "/")
    last = F.try_element_at(parts, F.lit(-1))
    parent = F.try_element_at(parts, F.lit(-2))
    return F.when(last.startswith("part-"), parent).otherwise(last)


def conform_landed_files(spark: SparkSession, landing_dir: str, catalog: DataFrame) -> DataFrame:
    """Read every catalogued file under ``landing_dir`` as one canonically typed table.

    Files are grouped by their recorded physical schema; each group is one
    scan, cast to the canonical types, and the groups are combined with
    ``unionByName``. The catalog is one row per file, so grouping it on the
    driver is bounded by the number of files, not by the trips. The session is
    set to read nanosecond timestamps, and stays so, as the result is read later.
    """
    spark.conf.set(NANOS_AS_INTEGERS, "true")
    groups: dict[tuple, list[str]] = {}
    for row in catalog.select("file_name", "file_columns").collect():
        key = tuple((c["name"], c["physical_type"]) for c in (row["file_columns"] or []))
        groups.setdefault(key, []).append(row["file_name"])
    root = landing_dir.rstrip("/")
    parts = []
    for _, names in sorted(groups.items(), key=lambda kv: sorted(kv[1])[0]):
        scan = spark.read.parquet(*[f"{root}/{n}" for n in sorted(names)])
        scan = scan.withColumn("source_file", landed_file_name())
        parts.append(conform_file_group(scan, sorted(names)))
    if not parts:
        return spark.createDataFrame([], RAW_TRIP_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


LANDED_SCHEMA_PROFILE_SQL = """
SELECT file_name, CAST(pos AS BIGINT) AS column_position, c.name AS column_name, c.physical_type
FROM (SELECT file_name, unnest(file_columns) AS c, unnest(generate_series(1, len(file_columns))) AS pos
      FROM landed_files)
ORDER BY file_name, column_position
"""

SCHEMA_DRIFT_CHECK_SQL = """
WITH c2 AS (
  SELECT file_name, c.name AS name, lower(c.name) AS key, c.physical_type AS t
  FROM (SELECT file_name, unnest(file_columns) AS c FROM landed_files)
),
bf AS (SELECT file_name FROM landed_files ORDER BY trip_month NULLS LAST, file_name LIMIT 1),
base AS (SELECT * FROM c2 WHERE file_name = (SELECT file_name FROM bf)),
files AS (SELECT file_name FROM landed_files WHERE file_name <> (SELECT file_name FROM bf))
SELECT c.file_name, b.name AS column_name, 'type' AS drift_kind, b.t AS baseline_type, c.t AS file_type
FROM c2 c JOIN base b ON c.key = b.key JOIN files f ON f.file_name = c.file_name WHERE c.t <> b.t
UNION ALL
SELECT c.file_name, b.name, 'name_case', b.t, c.t
FROM c2 c JOIN base b ON c.key = b.key JOIN files f ON f.file_name = c.file_name WHERE c.name <> b.name
UNION ALL
SELECT f.file_name, b.name, 'missing', b.t, NULL
FROM files f, base b
WHERE NOT EXISTS (SELECT 1 FROM c2 c WHERE c.file_name = f.file_name AND c.key = b.key)
UNION ALL
SELECT c.file_name, c.name, 'extra', NULL, c.t
FROM c2 c JOIN files f ON f.file_name = c.file_name
WHERE NOT EXISTS (SELECT 1 FROM base b WHERE b.key = c.key)
"""

PENDING_MONTHS_SQL = """
SELECT file_name, trip_month, landed_at,
  CASE WHEN loaded_at IS NULL THEN 'never_loaded' ELSE 'landed_again' END AS reason
FROM landed_files WHERE loaded_at IS NULL OR loaded_at < landed_at
ORDER BY trip_month, file_name
"""

FILE_ROW_AUDIT_SQL = """
SELECT source_file AS filename, COUNT(*) AS rows FROM taxi_trips GROUP BY 1 ORDER BY 1
"""

LANDING_DELAY_BY_FILE_SQL = """
WITH r AS (SELECT source_file AS file_name, COUNT(*) AS n FROM taxi_trips GROUP BY 1)
SELECT l.file_name, l.trip_month, l.landed_at, l.loaded_at, COALESCE(r.n, 0) AS rows_delivered,
  date_diff('day', CAST(l.trip_month + INTERVAL 1 MONTH AS DATE), CAST(l.landed_at AS DATE)) AS landing_delay_days,
  date_diff('day', CAST(l.trip_month + INTERVAL 1 MONTH AS DATE), CAST(l.loaded_at AS DATE)) AS load_delay_days
FROM landed_files l LEFT JOIN r ON l.file_name = r.file_name
ORDER BY l.trip_month NULLS LAST, l.file_name
"""
