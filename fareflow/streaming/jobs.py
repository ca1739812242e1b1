"""Structured Streaming jobs over arriving trip rows and landed files.

Every job reads its source with a file stream (new files are picked up as
they land, as many in one batch as fit into ``BATCH_BYTES``), keeps its
progress and state in a checkpoint folder, and writes only through
fault-tolerant sinks:

* append outputs use the Parquet file sink, whose commit log makes each
  batch visible exactly once, even after a restart;
* running aggregates use complete mode, and each batch's full result is
  written to a new snapshot folder recorded in a commit log;
* pickup sessions are stored batch by batch and merged into one snapshot at the end of a run.

Late rows are never dropped: aggregates carry no watermark and keep every
group in the state store, which is partitioned by group key across the
cluster. Results therefore do not depend on how the input is split into
batches or on arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from fareflow.functions.columns import rounded_quotient, rounded_sum
from fareflow.functions.predicates import PICKUP, is_valid_trip
from fareflow.operators import cleaning, quality
from fareflow.operators.sessions import gap_sessions, merged_sessions
from fareflow.plans.snapshots import CommitLog
from fareflow.session import new_run_id, run_concurrently
from fareflow.sources.schema import RAW_TRIP_SCHEMA, TRIP_COLUMNS


ALERT_SCHEMA = (
    "VendorID long, tpep_pickup_datetime timestamp_ntz, PULocationID long, trip_distance double, fare_amount double, "
    "trip_duration_min long, alert_kind string"
)
SESSION_SCHEMA = "PULocationID long, session_start timestamp_ntz, session_end timestamp_ntz, trips long"

# Keeps state on each executor's disk rather than in its memory.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


# Waiting files that one batch takes in. A batch has a fixed cost, the larger the more state a job keeps,
# so their number must follow the size of what arrives and not the number of files it comes in.
BATCH_BYTES = 1 << 30

# What one task of an ingest takes in. A batch then keeps many cores busy, and a task has memory to sort its rows by month.
TASK_BYTES = 32 << 20


def _reader(spark: SparkSession, schema, max_files_per_trigger: int | None, file_glob: str | None) -> DataStreamReader:
    r = spark.readStream.schema(schema)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        r = r.option("maxBytesPerTrigger", BATCH_BYTES)
    if file_glob:
        r = r.option("pathGlobFilter", file_glob)
    return r


def trip_stream(
    spark: SparkSession, source: str, max_files_per_trigger: int | None = None, file_glob: str | None = None
) -> DataFrame:
    """Raw trip rows arriving as Parquet files under ``source``.

    A batch takes in ``max_files_per_trigger`` files, or up to ``BATCH_BYTES`` when no number is given.
    """
    return _reader(spark, RAW_TRIP_SCHEMA, max_files_per_trigger, file_glob).parquet(source)


def table_stream(
    spark: SparkSession, tables_dir: str, name: str, schema, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The rows of one table of a table directory, as they arrive.

    A table that is a folder of part files is watched itself. A table in a single
    file is watched through its directory, as a stream needs a folder.
    """
    folder = tables_dir.rstrip("/")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}")
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(path).isDirectory():
        return _reader(spark, schema, max_files_per_trigger, None).parquet(f"{folder}/{name}")
    return _reader(spark, schema, max_files_per_trigger, name).parquet(folder)


def _run_append(df: DataFrame, path: str, checkpoint: str, partition_by: list[str] | None = None) -> None:
    w = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.trigger(availableNow=True).start(path).awaitTermination()


def _run_complete(df: DataFrame, out_root: str, checkpoint: str) -> None:
    spark = df.sparkSession
    log = CommitLog(spark, out_root)

    def write_snapshot(batch: DataFrame, batch_id: int) -> None:
        folder = f"{out_root}/snapshots/{batch_id:012d}-{new_run_id()}"
        batch.write.mode("errorifexists").parquet(folder)
        log.commit({"batch_id": batch_id, "dir": folder})

    (
        df.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_snapshot)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def latest_snapshot(spark: SparkSession, out_root: str, schema) -> DataFrame:
    """The newest complete result written by a running aggregate."""
    latest = CommitLog(spark, out_root).latest()
    if latest is None:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(latest[1]["dir"])


# ---------------------------------------------------------------- append jobs


def ingest_trips(stream: DataFrame, catalog: DataFrame, out_root: str) -> tuple[str, str]:
    """Append valid rows with derived columns to ``trips`` and invalid rows to ``quarantine``.

    Trips also carry their ``source_file``. Two queries over the same source, each with its own checkpoint, so each
    output is exactly once and a restart resumes where it stopped. They run side by side.
    """
    trips = cleaning.valid_trips(stream, catalog).select(*TRIP_COLUMNS, "source_file")
    bad = quality.quarantine(stream)
    trips_path, q_path = f"{out_root}/trips", f"{out_root}/quarantine"
    conf, setting = stream.sparkSession.conf, "spark.sql.files.maxPartitionBytes"
    before = conf.get(setting)
    conf.set(setting, TASK_BYTES)
    try:
        run_concurrently(
            {
                "trips": lambda: _run_append(trips, trips_path, f"{out_root}/_checkpoints/trips", ["source_month"]),
                "quarantine": lambda: _run_append(bad, q_path, f"{out_root}/_checkpoints/quarantine"),
            }
        )
    finally:
        conf.set(setting, before)
    return trips_path, q_path


def ingested_by_file(spark: SparkSession, trips_path: str, quarantine_path: str) -> DataFrame:
    """Per landed file, the rows that ``ingest_trips`` wrote to each of its tables."""
    columns = {"trip_rows": trips_path, "quarantined_rows": quarantine_path}
    parts = [
        spark.read.schema("source_file string").parquet(path).select("source_file", F.lit(name).alias("part"))
        for name, path in columns.items()
    ]
    counts = [F.count_if(F.col("part") == name).alias(name) for name in columns]
    return parts[0].union(parts[1]).groupBy("source_file").agg(*counts).orderBy("source_file")


def duration_alerts(stream: DataFrame, stats: DataFrame, out_root: str) -> str:
    """Append arriving valid trips whose duration is outside the stored band.

    The stored statistics row is read once when the job starts and stays
    fixed while it runs.
    """
    bound = stats.select("upper_bound_min").first()[0]
    valid = cleaning.with_trip_features(stream.where(is_valid_trip()))
    d = F.col(cleaning.DURATION)
    long_trip = F.lit(False) if bound is None else d > F.lit(bound)
    alerts = (
        valid.withColumn(
            "alert_kind", F.when(long_trip, F.lit("long")).when(d < 1, F.lit("short"))
        )
        .where(F.col("alert_kind").isNotNull())
        .select("VendorID", PICKUP, "PULocationID", "trip_distance", "fare_amount", cleaning.DURATION, "alert_kind")
    )
    path = f"{out_root}/alerts"
    _run_append(alerts, path, f"{out_root}/_checkpoints/alerts")
    return path


def dedup_raw(stream: DataFrame, out_root: str) -> str:
    """Append the first copy of every distinct raw row; later repeats are dropped.

    The state holds one entry per distinct row, so a repeat arriving long after
    its first copy is still recognised. An entry is the row's digest of 128 bits,
    a small part of the row's own size. All of them outgrow memory, so the session
    is set to keep state on disk.
    """
    conf = stream.sparkSession.conf
    conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    # Counting the entries costs a second lookup for every row that is added.
    conf.set("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", "false")
    path = f"{out_root}/distinct"
    distinct = stream.select("*", *quality.row_digest()).dropDuplicates(["_a", "_b"]).drop("_a", "_b")
    _run_append(distinct, path, f"{out_root}/_checkpoints/distinct")
    return path


def pickup_sessions(stream: DataFrame, out_root: str, gap_minutes: int = 10) -> DataFrame:
    """Sessions per pickup zone over all valid pickups so far.

    Only the sessions are kept. Each batch's pickups form sessions of their own,
    which are stored beside the earlier ones. When all that waits is taken in, the
    stored sessions are merged once, so a late row joins whatever sessions its time
    falls in, no pickup is read twice, and no batch rewrites what others found.
    """
    spark, log = stream.sparkSession, CommitLog(stream.sparkSession, out_root)

    def store(found: DataFrame, batch_id: int) -> str:
        folder = f"{out_root}/snapshots/{batch_id:012d}-{new_run_id()}"
        found.write.mode("errorifexists").parquet(folder)
        return folder

    def add(batch: DataFrame, batch_id: int) -> None:
        latest = log.latest()
        if latest and latest[1]["batch_id"] >= batch_id:
            return  # Stored before a restart.
        folder = store(gap_sessions(batch, "PULocationID", PICKUP, gap_minutes), batch_id)
        if latest:
            log.commit({**latest[1], "batch_id": batch_id, "unmerged": [*latest[1].get("unmerged", []), folder]}, latest[0])
        else:
            log.commit({"batch_id": batch_id, "dir": folder})

    (
        stream.where(is_valid_trip())
        .select("PULocationID", PICKUP)
        .writeStream.option("checkpointLocation", f"{out_root}/_checkpoints/sessions")
        .foreachBatch(add)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    latest = log.latest()
    if latest and latest[1].get("unmerged"):
        batch_id, folders = latest[1]["batch_id"], [latest[1]["dir"], *latest[1]["unmerged"]]
        merged = merged_sessions(spark.read.schema(SESSION_SCHEMA).parquet(*folders), "PULocationID")
        log.commit({"batch_id": batch_id, "dir": store(merged, batch_id)}, latest[0])
    return latest_snapshot(spark, out_root, SESSION_SCHEMA).orderBy(F.col("PULocationID").asc_nulls_last(), "session_start")


# ---------------------------------------------------------------- running aggregates


def hourly_windows(stream: DataFrame, out_root: str) -> DataFrame:
    """Trips and revenue of valid rows per one-hour tumbling pickup window."""
    agg = (
        stream.where(is_valid_trip())
        .groupBy(F.window(PICKUP, "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("trips"), rounded_sum("total_amount").alias("revenue"))
    )
    _run_complete(agg, out_root, f"{out_root}/_checkpoints/hourly")
    snap = latest_snapshot(stream.sparkSession, out_root, "w struct<start:timestamp_ntz,end:timestamp_ntz>, trips long, revenue double")
    return snap.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "trips",
        F.col("revenue").alias("revenue_usd"),
    ).orderBy("window_start")


def zone_totals(stream: DataFrame, out_root: str) -> DataFrame:
    """Running trips, revenue and latest pickup per pickup zone ID over valid rows."""
    agg = (
        stream.where(is_valid_trip())
        .groupBy("PULocationID")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            rounded_sum("total_amount").alias("revenue"),
            F.max(PICKUP).alias("last_pickup"),
        )
    )
    _run_complete(agg, out_root, f"{out_root}/_checkpoints/zones")
    snap = latest_snapshot(
        stream.sparkSession, out_root, "PULocationID long, trips long, revenue double, last_pickup timestamp_ntz"
    )
    return snap.select(
        "PULocationID", "trips", F.col("revenue").alias("revenue_usd"), "last_pickup"
    ).orderBy(F.col("trips").desc(), F.col("PULocationID").asc_nulls_last())


def airport_share(stream: DataFrame, out_root: str) -> DataFrame:
    """Share of valid trips paying an airport fee in 1-hour windows sliding every 15 minutes."""
    agg = (
        stream.where(is_valid_trip())
        .groupBy(F.window(PICKUP, "1 hour", "15 minutes").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count_if(F.coalesce(F.col("airport_fee") > 0, F.lit(False))).alias("airport_trips"),
        )
    )
    _run_complete(agg, out_root, f"{out_root}/_checkpoints/airport")
    snap = latest_snapshot(
        stream.sparkSession, out_root, "w struct<start:timestamp_ntz,end:timestamp_ntz>, trips long, airport_trips long"
    )
    return snap.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "trips",
        "airport_trips",
        rounded_quotient(F.col("airport_trips") * F.lit(100), "trips").alias("airport_share_pct"),
    ).orderBy("window_start")


# ---------------------------------------------------------------- landed files


def ingest_landed_files(catalog_rows: DataFrame, raw: DataFrame, warehouse, checkpoint: str) -> None:
    """For each batch of newly landed catalog rows, ingest those files into the warehouse.

    Each batch replaces its files' months in trips, rebuilds the statistics
    and trips_clean in full, re-exports the reports, and records the files as
    loaded (the warehouse commit). A file landing again replaces its month.
    The batch holds catalog rows only, one per file, so it is collected.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        # The newest landing of each file in the batch wins.
        lookup = (
            batch.groupBy("file_name")
            .agg(F.max_by(F.struct(*batch.columns), "landed_at").alias("r"))
            .select("r.*")
        )
        names = sorted(r["file_name"] for r in lookup.select("file_name").collect())
        if not names:
            return
        warehouse.ingest(raw, lookup, names, drop_missing=False)
        warehouse.export_reports()

    (
        catalog_rows.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(process)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


__all__ = [
    "airport_share",
    "dedup_raw",
    "duration_alerts",
    "hourly_windows",
    "ingest_landed_files",
    "ingest_trips",
    "ingested_by_file",
    "pickup_sessions",
    "table_stream",
    "trip_stream",
    "zone_totals",
]


# Reference statements in DuckDB for the final results of the jobs above.
_VALID_TRIPS_SQL = """SELECT * FROM taxi_trips
  WHERE fare_amount > 0 AND trip_distance > 0 AND passenger_count > 0
    AND tpep_dropoff_datetime > tpep_pickup_datetime"""

STREAMING_HOURLY_WINDOWS_SQL = f"""
WITH v AS ({_VALID_TRIPS_SQL})
SELECT date_trunc('hour', tpep_pickup_datetime) AS window_start,
  date_trunc('hour', tpep_pickup_datetime) + INTERVAL 1 HOUR AS window_end,
  COUNT(*) AS trips, ROUND(SUM(total_amount), 2) AS revenue_usd
FROM v GROUP BY 1, 2 ORDER BY 1
"""

STREAMING_ZONE_TOTALS_SQL = f"""
WITH v AS ({_VALID_TRIPS_SQL})
SELECT PULocationID, COUNT(*) AS trips, ROUND(SUM(total_amount), 2) AS revenue_usd,
  MAX(tpep_pickup_datetime) AS last_pickup
FROM v GROUP BY 1 ORDER BY trips DESC, PULocationID NULLS LAST
"""

STREAMING_AIRPORT_SHARE_SQL = f"""
WITH v AS ({_VALID_TRIPS_SQL}),
b AS (
  SELECT date_trunc('hour', tpep_pickup_datetime)
           + to_minutes(CAST(15 * (minute(tpep_pickup_datetime) // 15) AS BIGINT)) AS q,
         COALESCE(airport_fee > 0, FALSE) AS fee
  FROM v
),
w AS (SELECT q - to_minutes(CAST(15 * k AS BIGINT)) AS window_start, fee FROM b, unnest([0, 1, 2, 3]) AS t(k))
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, COUNT(*) AS trips,
  COUNT(*) FILTER (WHERE fee) AS airport_trips,
  ROUND(COUNT(*) FILTER (WHERE fee) * 100 / COUNT(*), 2) AS airport_share_pct
FROM w GROUP BY 1, 2 ORDER BY 1
"""

STREAMING_RAW_DEDUP_SQL = "SELECT DISTINCT * FROM taxi_trips"

STREAMING_PICKUP_SESSIONS_SQL = f"""
WITH v AS (SELECT PULocationID, tpep_pickup_datetime AS t FROM ({_VALID_TRIPS_SQL})),
o AS (SELECT *, LAG(t) OVER (PARTITION BY PULocationID ORDER BY t) AS p FROM v),
s AS (
  SELECT *, SUM(CASE WHEN p IS NULL OR t > p + INTERVAL 10 MINUTE THEN 1 ELSE 0 END)
    OVER (PARTITION BY PULocationID ORDER BY t ROWS UNBOUNDED PRECEDING) AS sid
  FROM o
)
SELECT PULocationID, MIN(t) AS session_start, MAX(t) + INTERVAL 10 MINUTE AS session_end, COUNT(*) AS trips
FROM s GROUP BY PULocationID, sid ORDER BY PULocationID NULLS LAST, session_start
"""
