"""The trip warehouse: trips, quarantine, duration statistics, trips_clean and zones.

Each table version is written to a new snapshot folder and becomes current
only when a commit record naming it is written afterwards (see
``snapshots``). A table is complete when the current commit records it for
the current inputs:

* ``trips`` and ``quarantine`` are kept per source month, and every landed
  file in them is recorded with its month, landing time and size. A changed or
  new file makes only its month stale, and a month is always rewritten from all
  of its files. Rows of files that the catalog lacks are kept under a month of
  their own, ``NO_MONTH``.
* ``stats`` records the trips version it was computed from, and
  ``trips_clean`` the stats version; both are rebuilt in full whenever the
  trips change, because the threshold is global.
* ``zones`` records a content fingerprint of the lookup.

Layout under the warehouse root::

    trips/<run>/source_month=YYYY-MM-DD/       quarantine/<run>/source_month=.../
    stats/<run>/                               trips_clean/<run>/source_month=.../
    zones/<run>/                               audit/<run>/{schema_profile,file_rows}/
    exports/<run>/<report>/                    dashboard/<run>/{trips,zones}/
    _commits/<seq>-<run>/

Stopping at any point leaves either an uncommitted folder, which is ignored
and rebuilt, or a committed table; a restart therefore neither trusts a
half-written table nor duplicates rows.
"""

from __future__ import annotations

import hashlib
import json
from collections import defaultdict
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareflow.functions.columns import AIRPORT_TRIP
from fareflow.operators import cleaning, quality
from fareflow.operators.joins import with_source_month
from fareflow.operators.rollup import trip_rollup
from fareflow.plans import reports
from fareflow.plans.export import read_back_counts, write_report_csv
from fareflow.plans.snapshots import CommitLog
from fareflow.session import checkpoint_root, new_run_id, run_concurrently
from fareflow.sources import landed
from fareflow.sources.schema import RAW_TRIP_SCHEMA, STATS_SCHEMA, TRIP_SCHEMA, ZONE_SCHEMA

QUARANTINE_SCHEMA = T.StructType(
    RAW_TRIP_SCHEMA.fields
    + [T.StructField("reject_reason", T.StringType(), True), T.StructField("source_month", T.DateType(), True)]
)

# The key, and Spark's partition value, of rows without a source month.
NO_MONTH = "__HIVE_DEFAULT_PARTITION__"

# The exported reports, by export name, in export order.
REPORT_NAMES = (
    "q1_demand_pattern",
    "q2_revenue_zone",
    "q3_tip_analysis",
    "q4_anomaly_detection",
    "q5_weekday_weekend",
    "q6_airport_compare",
    "q6_airport_zone",
)


def _version(obj: Any) -> str:
    return hashlib.sha1(json.dumps(obj, sort_keys=True, default=str).encode()).hexdigest()[:16]


def _now() -> str:
    return datetime.now(timezone.utc).replace(tzinfo=None).isoformat(sep=" ")


def zones_fingerprint(zones: DataFrame) -> str:
    """Content fingerprint of the lookup: row count and an order-free hash of its rows."""
    row = zones.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64(*[F.col(c) for c in zones.columns]).cast("decimal(38,0)")).alias("h"),
    ).first()
    return f"{row['n']}:{row['h']}"


def catalog_files(catalog: DataFrame) -> dict[str, dict[str, Any]]:
    """File name to (month, landing time, size) for every catalogued file.

    The catalog has one row per delivered file, so it is collected whole.
    """
    out = {}
    for r in catalog.select("file_name", "trip_month", "landed_at", "size_bytes").collect():
        out[r["file_name"]] = {
            "month": r["trip_month"].isoformat() if r["trip_month"] else NO_MONTH,
            "landed_at": str(r["landed_at"]) if r["landed_at"] else None,
            "size_bytes": r["size_bytes"],
        }
    return out


class Warehouse:
    """Snapshot tables under ``root`` with a commit log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = CommitLog(spark, self.root)
        self._latest: tuple[int, dict[str, Any]] | None = None

    # ------------------------------------------------------------ state

    def state(self) -> dict[str, Any]:
        """A copy of the newest committed state.

        Read from the commit log once, then kept in step with this object's
        own commits (one writer per warehouse at a time).
        """
        if self._latest is None:
            self._latest = self.log.latest() or (-1, {"tables": {}, "loaded": {}})
        return json.loads(json.dumps(self._latest[1]))

    def _commit(self, state: dict[str, Any]) -> None:
        seq = self.log.commit(state, after=self._latest[0] if self._latest else None)
        self._latest = (seq, json.loads(json.dumps(state)))

    def _folder(self, table: str) -> str:
        return f"{self.root}/{table}/{new_run_id()}"

    # ------------------------------------------------------------ readers

    def _read_months(self, table: str, schema: T.StructType) -> DataFrame:
        months = self.state()["tables"].get(table, {}).get("months", {})
        by_dir: dict[str, list[str]] = defaultdict(list)
        for month, info in months.items():
            if info.get("dir") and info.get("rows", 0) > 0:
                by_dir[info["dir"]].append(month)
        parts = [
            self.spark.read.schema(schema)
            .option("basePath", d)
            .parquet(*[f"{d}/source_month={m}" for m in sorted(ms)])
            for d, ms in sorted(by_dir.items())
        ]
        if not parts:
            return self.spark.createDataFrame([], schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.select(*schema.fieldNames())

    def trips(self) -> DataFrame:
        return self._read_months("trips", TRIP_SCHEMA)

    def quarantine(self) -> DataFrame:
        return self._read_months("quarantine", QUARANTINE_SCHEMA)

    def trips_clean(self) -> DataFrame:
        info = self.state()["tables"].get("trips_clean")
        if not info or not info.get("rows"):
            return self.spark.createDataFrame([], TRIP_SCHEMA)
        return self.spark.read.schema(TRIP_SCHEMA).parquet(info["dir"]).select(*TRIP_SCHEMA.fieldNames())

    def stats(self) -> DataFrame:
        info = self.state()["tables"].get("stats")
        if not info:
            raise LookupError("the warehouse holds no duration statistics yet")
        return self.spark.read.schema(STATS_SCHEMA).parquet(info["dir"])

    def zones(self) -> DataFrame:
        info = self.state()["tables"].get("zones")
        if not info:
            raise LookupError("the warehouse holds no zones table yet")
        return self.spark.read.schema(ZONE_SCHEMA).parquet(info["dir"])

    def load_log(self) -> DataFrame:
        """Files this warehouse has loaded, with when it loaded them."""
        rows = sorted(self.state().get("loaded", {}).items())
        df = self.spark.createDataFrame(rows, "file_name string, loaded_at string")
        return df.select("file_name", F.col("loaded_at").cast("timestamp_ntz").alias("loaded_at"))

    # ------------------------------------------------------------ completeness

    def stale_files(self, catalog: DataFrame) -> list[str]:
        """Catalogued files that are missing from the trips table or were written from another delivery."""
        recorded = self.state()["tables"].get("trips", {}).get("files", {})
        return sorted(name for name, meta in catalog_files(catalog).items() if recorded.get(name) != meta)

    def incomplete_tables(self, catalog: DataFrame, zones: DataFrame) -> list[str]:
        """Tables that are absent, half written or written from other inputs."""
        st = self.state()["tables"]
        out = []
        trips = st.get("trips")
        complete = trips is not None and NO_MONTH in trips["months"] and set(trips["files"]) == set(catalog_files(catalog))
        if not complete or self.stale_files(catalog):
            out.append("trips")
        trips_version = trips.get("version") if trips else None
        stats = st.get("stats")
        if "trips" in out or stats is None or stats.get("trips_version") != trips_version:
            out.append("stats")
        clean = st.get("trips_clean")
        if "stats" in out or clean is None or clean.get("stats_version") != (stats or {}).get("version"):
            out.append("trips_clean")
        z = st.get("zones")
        if z is None or z.get("fingerprint") != zones_fingerprint(zones):
            out.append("zones")
        return out

    # ------------------------------------------------------------ writers

    def write_trips(
        self, raw: DataFrame, catalog: DataFrame, files: list[str] | None = None, drop_missing: bool = True
    ) -> list[str]:
        """Validate the rows of ``files`` (default: every catalogued file) into new month snapshots.

        Replaces the months of those files, each from all of its files. With
        ``drop_missing`` the catalog is taken as complete: files that left it are
        dropped, and rows of files it never had are written under ``NO_MONTH``.
        Without it, the catalog may list only the arriving files, and every other
        file is kept. Invalid rows go to the quarantine beside the trips. Commits
        only after both writes succeed; returns the months written.
        """
        current = catalog_files(catalog)
        st = self.state()
        tables = st["tables"]
        known = tables.get("trips", {}).get("files", {})
        listed = current if drop_missing else known | current
        wanted = set(current) if files is None else set(files) & set(current)
        gone = set(known) - set(listed)
        months = {listed[n]["month"] for n in wanted} | {known[n]["month"] for n in (wanted & set(known)) | gone}
        if drop_missing and (months or NO_MONTH not in tables.get("trips", {}).get("months", {})):
            months.add(NO_MONTH)
        names = sorted(n for n, meta in listed.items() if meta["month"] in months)
        kept = {n: meta for n, meta in known.items() if meta["month"] not in months}
        tables["trips"] = {**tables.get("trips", {"months": {}}), "files": kept | {n: listed[n] for n in names}}
        if months:
            staying = sorted(set(listed) - set(names))
            if not drop_missing:
                subset = raw.where(F.col("source_file").isin(names))
            elif staying:
                subset = raw.where(F.col("source_file").isNull() | ~F.col("source_file").isin(staying))
            else:
                subset = raw
            lookup = self.spark.createDataFrame(
                [(n, None if listed[n]["month"] == NO_MONTH else listed[n]["month"]) for n in names],
                "file_name string, trip_month string",
            ).withColumn("trip_month", F.col("trip_month").cast("date"))
            written = {
                "trips": (cleaning.trips_table(cleaning.valid_trips(subset, lookup)), TRIP_SCHEMA),
                "quarantine": (with_source_month(quality.quarantine(subset), lookup), QUARANTINE_SCHEMA),
            }
            folders = {table: self._folder(table) for table in written}
            run_concurrently(
                {
                    table: lambda rows=rows, folder=folders[table]: rows.write.partitionBy("source_month")
                    .mode("errorifexists")
                    .parquet(folder)
                    for table, (rows, _) in written.items()
                }
            )
            counts = run_concurrently(
                {
                    table: lambda folder=folders[table], schema=schema: self._month_counts(folder, schema)
                    for table, (_, schema) in written.items()
                }
            )
            for table, found in counts.items():
                others = {m: i for m, i in tables.get(table, {}).get("months", {}).items() if m not in months}
                new = {m: {"dir": folders[table], "rows": found.get(m, 0)} for m in sorted(months)}
                tables[table] = {**tables.get(table, {}), "months": others | new, "version": _version(others | new)}
        tables["trips"].setdefault("version", _version({}))
        stamp = _now()
        st.setdefault("loaded", {}).update({name: stamp for name in names})
        self._commit(st)
        return sorted(months)

    def _month_counts(self, folder: str, schema: T.StructType) -> dict[str, int]:
        rows = self.spark.read.schema(schema).parquet(folder).groupBy("source_month").count().collect()
        return {r["source_month"].isoformat() if r["source_month"] else NO_MONTH: r["count"] for r in rows}

    def write_stats(self) -> None:
        """Recompute the duration statistics over the whole trips table."""
        st = self.state()
        trips_version = st["tables"]["trips"]["version"]
        folder = self._folder("stats")
        cleaning.duration_stats(self.trips()).coalesce(1).write.mode("errorifexists").parquet(folder)
        st = self.state()
        st["tables"]["stats"] = {"dir": folder, "version": _version([folder]), "trips_version": trips_version}
        self._commit(st)

    def write_clean(self) -> None:
        """Rebuild trips_clean in full from the trips table and the stored statistics."""
        st = self.state()
        stats_version = st["tables"]["stats"]["version"]
        folder = self._folder("trips_clean")
        clean = cleaning.clean_trips(self.trips(), self.stats())
        clean.write.partitionBy("source_month").mode("errorifexists").parquet(folder)
        counts = self._month_counts(folder, TRIP_SCHEMA)
        st = self.state()
        st["tables"]["trips_clean"] = {
            "dir": folder,
            "version": _version([folder]),
            "stats_version": stats_version,
            "months": counts,
            "rows": sum(counts.values()),
        }
        self._commit(st)

    def write_zones(self, zones: DataFrame) -> None:
        folder = self._folder("zones")
        fingerprint = zones_fingerprint(zones)
        zones.select(*ZONE_SCHEMA.fieldNames()).write.mode("errorifexists").parquet(folder)
        st = self.state()
        st["tables"]["zones"] = {"dir": folder, "fingerprint": fingerprint}
        self._commit(st)

    def write_input_profile(self, raw: DataFrame, catalog: DataFrame) -> str:
        """Store the landed schema profile and the per-file row audit of the inputs."""
        folder = self._folder("audit")
        profile, file_rows = landed.schema_profile(catalog), landed.file_row_audit(raw)
        run_concurrently(
            {
                "schema_profile": lambda: profile.coalesce(1)
                .write.mode("errorifexists")
                .parquet(f"{folder}/schema_profile"),
                "file_rows": lambda: file_rows.coalesce(1).write.mode("errorifexists").parquet(f"{folder}/file_rows"),
            }
        )
        st = self.state()
        st["audit"] = {"dir": folder}
        self._commit(st)
        return folder

    # ------------------------------------------------------------ lifecycle

    def ensure_built(self, raw: DataFrame, catalog: DataFrame, zones: DataFrame) -> list[str]:
        """Build whichever tables are missing or incomplete; returns what was built.

        The inputs are profiled first whenever anything needs building. Trips
        are rebuilt only for the months whose delivery changed.
        """
        todo = self.incomplete_tables(catalog, zones)
        if not todo:
            return []
        self.write_input_profile(raw, catalog)
        if "trips" in todo:
            # Only the months whose delivery changed are rewritten; months whose
            # file left the catalog are dropped from the table.
            self.write_trips(raw, catalog, self.stale_files(catalog))
        if "stats" in todo:
            self.write_stats()
        if "trips_clean" in todo:
            self.write_clean()
        if "zones" in todo:
            self.write_zones(zones)
        return todo

    def refresh(self, raw: DataFrame, catalog: DataFrame, zones: DataFrame) -> None:
        """Rebuild every table from every landed file, whatever the warehouse held."""
        self.write_input_profile(raw, catalog)
        self.write_trips(raw, catalog, None)
        self.write_stats()
        self.write_clean()
        self.write_zones(zones)

    def ingest(self, raw: DataFrame, catalog: DataFrame, files: list[str] | None, drop_missing: bool = True) -> list[str]:
        """Replace the months of ``files`` in trips, then rebuild statistics and trips_clean."""
        months = self.write_trips(raw, catalog, files, drop_missing)
        if months:
            self.write_stats()
            self.write_clean()
        return months

    def register(self, *names: str) -> None:
        """Make built tables (``trips``, ``trips_clean``, ``zones``) available to ``spark.sql`` under their names."""
        for name in names:
            getattr(self, name)().createOrReplaceTempView(name)

    # ------------------------------------------------------------ outputs

    def reports(self, rollup: DataFrame | None = None) -> dict[str, DataFrame]:
        """The seven reports over the current tables, by export name.

        Six of them are sums over clean trips; given ``rollup`` (a trip
        rollup of trips_clean over every rollup key) they are derived from it
        instead of scanning trips_clean each.
        """
        zones = self.zones()
        r = trip_rollup(self.trips_clean()) if rollup is None else rollup
        return {
            "q1_demand_pattern": reports.hourly_demand_from_rollup(r),
            "q2_revenue_zone": reports.zone_revenue_efficiency_from_rollup(r, zones),
            "q3_tip_analysis": reports.tip_by_hour_payment_from_rollup(r),
            "q4_anomaly_detection": reports.duration_anomalies(self.trips(), self.stats()),
            "q5_weekday_weekend": reports.weekday_weekend_summary_from_rollup(r),
            "q6_airport_compare": reports.airport_comparison_from_rollup(r),
            "q6_airport_zone": reports.airport_zone_detail_from_rollup(r, zones),
        }

    def _computed_reports(self) -> dict[str, DataFrame]:
        """The seven reports, computed and checkpointed.

        One scan of trips_clean feeds six reports: the rollup is bounded by its
        key ranges, not by the trips, and is kept for the report jobs.
        """
        checkpoint_root(self.spark)
        rollup = trip_rollup(self.trips_clean()).checkpoint()
        return run_concurrently({name: df.checkpoint for name, df in self.reports(rollup).items()})

    def _publish(self, computed: dict[str, DataFrame]) -> dict[str, str]:
        """Write each report as one headed CSV into a new export folder, then make that folder current."""
        folder = self._folder("exports")
        paths = {name: f"{folder}/{name}" for name in REPORT_NAMES}
        run_concurrently(
            {name: (lambda df=computed[name], path=paths[name]: write_report_csv(df, path)) for name in REPORT_NAMES}
        )
        st = self.state()
        st["export"] = {"dir": folder, "reports": paths}
        self._commit(st)
        return paths

    def export_reports(self) -> DataFrame:
        """Run the seven reports and write each as one headed CSV.

        The CSV files are written only once every report has succeeded. Returns
        one row per report with the rows read back from its file.
        """
        computed = self._computed_reports()
        paths = self._publish(computed)
        return read_back_counts(self.spark, paths, {name: computed[name].columns for name in REPORT_NAMES})

    def release_reports(self) -> DataFrame:
        """Run the seven reports and publish them only if their totals agree with the tables.

        Returns one row per report: the trips it accounts for, the number it is
        held against, and whether it passed. If any fails, the published files
        stay as they were.
        """
        computed = self._computed_reports()
        checks = self._report_checks(computed)
        if all(passed for *_, passed in checks):
            self._publish(computed)
        schema = "report_name string, report_total long, expected_total long, passed boolean"
        return self.spark.createDataFrame(checks, schema).orderBy("report_name")

    def _report_checks(self, computed: dict[str, DataFrame]) -> list[tuple[str, int, int, bool]]:
        """Name, total, expected total and verdict of each report.

        What is expected is counted from the tables, not from the rollup that the
        reports share. Reports that leave trips out may only stay below it.
        """
        anomalies, airport = "q4_anomaly_detection", "q6_airport_compare"
        sums = {
            name: df.agg(F.count(F.lit(1)) if name == anomalies else F.sum("total_trips")) for name, df in computed.items()
        }
        sums["trips"] = self.trips().agg(F.count(F.lit(1)))
        sums["clean"] = self.trips_clean().agg(F.count(F.lit(1)))
        sums["tipped"] = self.trips_clean().agg(F.count("tip_amount"))
        sums["airport"] = computed[airport].where(F.col("trip_type") == AIRPORT_TRIP).agg(F.sum("total_trips"))
        found = {name: row[0] or 0 for name, row in run_concurrently({name: df.first for name, df in sums.items()}).items()}
        equal = {"q1_demand_pattern": "clean", "q3_tip_analysis": "tipped", "q5_weekday_weekend": "clean", airport: "clean"}
        at_most = {
            "q2_revenue_zone": found["clean"],
            anomalies: found["trips"] - found["clean"],
            "q6_airport_zone": found["airport"],
        }
        checks = [(name, found[name], found[of], found[name] == found[of]) for name, of in equal.items()]
        return checks + [(name, found[name], limit, found[name] <= limit) for name, limit in at_most.items()]

    def export_dashboard(self) -> DataFrame:
        """Write the additive dashboard table and, beside it, the zone lookup, each as one headed CSV.

        Both go to a new folder, which then replaces the former one as the
        current extract. Returns the extract.
        """
        checkpoint_root(self.spark)
        extract = reports.dashboard_extract(self.trips_clean()).checkpoint()
        folder = self._folder("dashboard")
        paths = {"trips": f"{folder}/trips", "zones": f"{folder}/zones"}
        write_report_csv(extract, paths["trips"])
        write_report_csv(self.zones().orderBy("LocationID"), paths["zones"])
        st = self.state()
        st["dashboard"] = paths
        self._commit(st)
        return extract

    def current_dashboard(self) -> dict[str, str]:
        """Folders of the current extract: ``trips`` and ``zones``."""
        return self.state().get("dashboard", {})

    def current_export(self) -> dict[str, str]:
        return self.state().get("export", {}).get("reports", {})

    def table_counts(self) -> DataFrame:
        """Rows per table (trips, trips_clean, zones) read from the current tables."""
        parts = [
            self.trips().select(F.lit("trips").alias("table_name")),
            self.trips_clean().select(F.lit("trips_clean").alias("table_name")),
            self.zones().select(F.lit("zones").alias("table_name")),
        ]
        rows = parts[0].unionByName(parts[1]).unionByName(parts[2])
        names = self.spark.createDataFrame([("trips",), ("trips_clean",), ("zones",)], "table_name string")
        counts = rows.groupBy("table_name").agg(F.count(F.lit(1)).alias("row_count"))
        return (
            names.join(counts, "table_name", "left")
            .select("table_name", F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"))
            .orderBy("table_name")
        )

    def month_counts(self) -> DataFrame:
        """Per source month, trips rows and trips_clean rows, read from the current tables."""
        t = self.trips().groupBy("source_month").agg(F.count(F.lit(1)).alias("trip_rows"))
        c = self.trips_clean().groupBy("source_month").agg(F.count(F.lit(1)).alias("clean_rows"))
        return (
            t.join(c, "source_month", "full")
            .select(
                "source_month",
                F.coalesce("trip_rows", F.lit(0)).cast("long").alias("trip_rows"),
                F.coalesce("clean_rows", F.lit(0)).cast("long").alias("clean_rows"),
            )
            .orderBy("source_month")
        )

    def table_month_counts(self) -> DataFrame:
        """Rows per (table, source month) for trips and trips_clean."""
        t = self.trips().groupBy("source_month").agg(F.count(F.lit(1)).alias("row_count"))
        c = self.trips_clean().groupBy("source_month").agg(F.count(F.lit(1)).alias("row_count"))
        return (
            t.select(F.lit("trips").alias("table_name"), "source_month", "row_count")
            .unionByName(c.select(F.lit("trips_clean").alias("table_name"), "source_month", "row_count"))
            .orderBy("table_name", "source_month")
        )


# Reference statements in DuckDB for the results of the lifecycle jobs.
MONTH_COUNTS_SQL = reports.CLEAN_TRIPS_SQL + """
SELECT v.source_month, COUNT(*) AS trip_rows,
  COUNT(*) FILTER (WHERE v.trip_duration_min BETWEEN 1 AND s.upper_bound_min) AS clean_rows
FROM valid v, stats s GROUP BY v.source_month ORDER BY v.source_month
"""

TABLE_COUNTS_SQL = reports.CLEAN_TRIPS_SQL + """
SELECT 'trips' AS table_name, (SELECT COUNT(*) FROM valid) AS row_count
UNION ALL SELECT 'trips_clean', (SELECT COUNT(*) FROM clean)
UNION ALL SELECT 'zones', (SELECT COUNT(*) FROM taxi_zones)
"""

TABLE_MONTH_COUNTS_SQL = reports.CLEAN_TRIPS_SQL + """
SELECT 'trips' AS table_name, source_month, COUNT(*) AS row_count FROM valid GROUP BY 2
UNION ALL SELECT 'trips_clean', source_month, COUNT(*) FROM clean GROUP BY 2
ORDER BY 1, 2
"""
