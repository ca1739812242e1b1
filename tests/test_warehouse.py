import csv
import glob
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from fareflow.operators import quality
from fareflow.plans import jobs
from fareflow.plans.export import write_report_csv
from fareflow.plans.warehouse import Warehouse
from fareflow.sources.tables import MissingColumnError, TripTables, read_raw_trips, read_zones_csv
from tests.helpers import raw_frame, trip, zones_frame


def _counts(df):
    return sorted(tuple(r) for r in df.collect())


def test_repeat_run_builds_nothing_and_partial_writes_are_ignored(spark, small_dir, tmp_root):
    t = TripTables.from_dir(spark, small_dir)
    wh = Warehouse(spark, tmp_root)
    assert set(wh.ensure_built(t.trips, t.catalog, t.zones)) == {"trips", "stats", "trips_clean", "zones"}
    first = _counts(wh.table_counts())
    commits = len(glob.glob(f"{tmp_root}/_commits/*"))
    assert wh.ensure_built(t.trips, t.catalog, t.zones) == []
    assert len(glob.glob(f"{tmp_root}/_commits/*")) == commits
    # A folder written without a commit, as a stopped build leaves it, is never read.
    t.trips.limit(5).write.parquet(f"{tmp_root}/trips_clean/stopped-run")
    assert _counts(wh.table_counts()) == first


def test_incremental_ingest_equals_a_full_build(spark, small_dir, tmp_root):
    t = TripTables.from_dir(spark, small_dir)
    full = Warehouse(spark, f"{tmp_root}/full")
    full.refresh(t.trips, t.catalog, t.zones)
    inc = Warehouse(spark, f"{tmp_root}/inc")
    first = t.catalog.where(F.col("trip_month") < "2024-03-01")
    inc.ensure_built(t.trips, first, t.zones)
    later = [r[0] for r in t.catalog.where(F.col("trip_month") >= "2024-03-01").select("file_name").collect()]
    inc.ingest(t.trips, t.catalog, later)
    # Loading a month twice does not double it.
    inc.ingest(t.trips, t.catalog, later[:1])
    assert _counts(inc.month_counts()) == _counts(full.month_counts())
    assert inc.stats().first() == full.stats().first()
    assert sorted(map(tuple, inc.trips_clean().collect())) == sorted(map(tuple, full.trips_clean().collect()))


def test_export_writes_text_exactly(spark, tmp_root):
    # Made-up report rows covering 'N/A', a trailing space, a large amount and a timestamp.
    df = spark.createDataFrame(
        [("N/A", "Dockside ", 12345678.9, datetime(2023, 2, 1, 14, 0, 5), None)],
        "zone string, name string, amount double, ts timestamp_ntz, missing double",
    )
    write_report_csv(df, f"{tmp_root}/report")
    (path,) = glob.glob(f"{tmp_root}/report/part-*.csv")
    with open(path, newline="") as fh:
        rows = list(csv.reader(fh))
    assert rows == [["zone", "name", "amount", "ts", "missing"], ["N/A", "Dockside ", "12345678.9", "2023-02-01 14:00:05", ""]]


def test_export_runs_the_seven_reports(spark, small_dir, tmp_root):
    t = TripTables.from_dir(spark, small_dir)
    wh = Warehouse(spark, tmp_root)
    wh.ensure_built(t.trips, t.catalog, t.zones)
    counts = dict(tuple(r) for r in wh.export_reports().collect())
    assert counts["q1_demand_pattern"] == 48
    assert set(counts) == {
        "q1_demand_pattern", "q2_revenue_zone", "q3_tip_analysis", "q4_anomaly_detection",
        "q5_weekday_weekend", "q6_airport_compare", "q6_airport_zone",
    }
    q1 = wh.current_export()["q1_demand_pattern"]
    (path,) = glob.glob(f"{q1}/part-*.csv")
    with open(path) as fh:
        header = fh.readline().strip()
    assert header == "pickup_hour,day_type,total_trips,moving_avg_3hr"


def test_reports_are_released_only_if_all_checks_pass(spark, odd_dir, tmp_root, monkeypatch):
    checks = jobs.checked_report_release(spark, odd_dir, tmp_root).collect()
    wh = Warehouse(spark, tmp_root)
    published = wh.current_export()
    assert [r["report_name"] for r in checks] == sorted(published) and all(r["passed"] for r in checks)
    expected = {r["report_name"]: r["expected_total"] for r in checks}
    clean = wh.trips_clean()
    assert expected["q1_demand_pattern"] == expected["q2_revenue_zone"] == clean.count()
    assert expected["q3_tip_analysis"] == clean.where("tip_amount is not null").count()
    assert expected["q4_anomaly_detection"] == wh.trips().count() - clean.count()
    assert expected["q6_airport_zone"] == clean.where("airport_fee > 0").count()

    # One report loses an hour: nothing may be published, the other six included.
    whole = Warehouse.reports
    short = lambda self, rollup=None: {
        name: df.where("pickup_hour <> 12") if name == "q1_demand_pattern" else df for name, df in whole(self, rollup).items()
    }
    monkeypatch.setattr(Warehouse, "reports", short)
    failed = [r["report_name"] for r in Warehouse(spark, tmp_root).release_reports().collect() if not r["passed"]]
    assert failed == ["q1_demand_pattern"]
    assert Warehouse(spark, tmp_root).current_export() == published
    monkeypatch.undo()
    wh.release_reports()
    assert Warehouse(spark, tmp_root).current_export() != published


def test_dashboard_files_give_the_reports_back(spark, small_dir, tmp_root):
    extract = jobs.dashboard_extract(spark, small_dir, tmp_root)
    wh = Warehouse(spark, tmp_root)
    paths = wh.current_dashboard()
    written = spark.read.option("header", True).schema(extract.schema).csv(paths["trips"])
    assert written.count() == extract.count()
    demand = written.groupBy("pickup_hour", "day_type").agg(F.sum("total_trips")).collect()
    report = jobs.hourly_demand(spark, small_dir).select("pickup_hour", "day_type", "total_trips").collect()
    assert sorted(map(tuple, demand)) == sorted(map(tuple, report))
    assert sorted(map(tuple, read_zones_csv(spark, paths["zones"]).collect())) == sorted(map(tuple, wh.zones().collect()))


def test_zone_names_are_exported_unchanged(spark, tmp_root):
    # Made-up names with everything a CSV field can hold.
    zones = zones_frame(spark, [(1, "N/A", ' a, "b" \\ ', None), (2, "NULL", "two\nlines", ""), (3, "C\\", '"', "x")])
    write_report_csv(zones, f"{tmp_root}/zones")
    assert sorted(map(tuple, read_zones_csv(spark, f"{tmp_root}/zones").collect())) == sorted(map(tuple, zones.collect()))


def _delivered(spark, files):
    """Made-up catalog rows: (file name, month) each."""
    rows = [(name, month, "2024-03-01 00:00:00", 10) for name, month in files]
    return spark.createDataFrame(rows, "file_name string, trip_month string, landed_at string, size_bytes long").select(
        "file_name", F.col("trip_month").cast("date"), F.col("landed_at").cast("timestamp_ntz"), "size_bytes",
        F.lit(None).cast("array<struct<name:string,physical_type:string>>").alias("file_columns"),
    )


def test_two_files_of_one_month_and_files_outside_the_catalog_all_stay(spark, tmp_root):
    names = ["a1", "a2", "b", "stray"]
    raw = raw_frame(spark, [trip(source_file=n, fare_amount=f) for n in names for f in (1.0, 2.0, -1.0)])
    zones = zones_frame(spark, [(1, "B", "Z", "Core Zone")])
    catalog = _delivered(spark, [("a1", "2024-01-01"), ("a2", "2024-01-01"), ("b", "2024-02-01")])
    wh = Warehouse(spark, tmp_root)
    wh.ensure_built(raw, catalog, zones)

    def held():
        assert wh.trips().count() + wh.quarantine().count() == raw.count()
        return sorted(((str(r[0]), r[1]) for r in wh.trips().groupBy("source_month").count().collect()))

    full = [("2024-01-01", 4), ("2024-02-01", 2), ("None", 2)]
    assert held() == full
    assert Warehouse(spark, tmp_root).ensure_built(raw, catalog, zones) == []
    wh.ingest(raw, catalog, ["a1"])
    assert held() == full
    wh.ingest(raw, catalog.where("file_name = 'a2'"), ["a2"], drop_missing=False)
    assert held() == full
    # A file that leaves the catalog keeps its rows, without a month.
    wh.ensure_built(raw, catalog.where("file_name <> 'a1'"), zones)
    assert held() == [("2024-01-01", 2), ("2024-02-01", 2), ("None", 4)]


def test_a_full_build_takes_every_row_without_comparing_file_names(spark, tmp_root, monkeypatch):
    taken, whole = [], quality.quarantine
    monkeypatch.setattr(quality, "quarantine", lambda rows: taken.append(rows) or whole(rows))
    raw = raw_frame(spark, [trip(source_file=n, fare_amount=f) for n in ("a", "b", "stray", None) for f in (1.0, -1.0)])
    catalog = _delivered(spark, [("a", "2024-01-01"), ("b", "2024-02-01")])
    wh = Warehouse(spark, tmp_root)
    wh.write_trips(raw, catalog)
    wh.write_trips(raw, catalog, ["b"])
    wh.write_trips(raw, catalog, ["b"], drop_missing=False)
    assert [{r["source_file"] for r in rows.collect()} for rows in taken] == [{"a", "b", "stray", None}, {"b", "stray", None}, {"b"}]
    assert ["Filter" in rows._jdf.queryExecution().optimizedPlan().toString() for rows in taken] == [False, True, True]
    assert (wh.trips().count(), wh.quarantine().count()) == (4, 4)


def test_table_jobs_register_their_tables(spark, small_dir, tmp_root):
    for job, name in ((jobs.build_trips, "trips"), (jobs.build_trips_clean, "trips_clean"), (jobs.load_zones, "zones")):
        found = job(spark, small_dir, f"{tmp_root}/{name}")
        assert spark.table(name).count() == found.count() > 0
    profile = {(r["table_name"], r["column_name"]): r for r in jobs.warehouse_table_profile(spark, small_dir).collect()}
    zones = spark.read.parquet(f"{small_dir}/taxi_zones.parquet")
    own = profile["zones", "Borough"]
    assert (own["total_rows"], own["null_rows"], own["distinct_values"]) == (265, 0, zones.select("Borough").distinct().count())
    assert profile["zones", "service_zone"]["null_rows"] == zones.where("service_zone is null").count()
    fares = profile["trips", "fare_amount"]
    assert fares["distinct_values"] == spark.table("trips").select("fare_amount").distinct().count()


def test_a_profile_tells_values_of_each_type_apart(spark):
    at = datetime(2024, 3, 1)
    rows = [
        (0.0, at, 2**53, "a", at.date()), (-0.0, at, 2**53 + 1, "A", at.date()), (float("nan"), at.replace(microsecond=1), None, "", None),
        (float("nan"), None, 2**53, None, None), (None, None, None, "a ", None), (0.1 + 0.2, at, 0, "a", at.date()), (0.3, at, 0, "a", at.date()),
    ]
    schema = "amount double, time timestamp_ntz, number long, text string, day date"
    spark.createDataFrame(rows, schema).createOrReplaceTempView("odd_values")
    spark.createDataFrame([], "amount double").createOrReplaceTempView("no_rows")
    profile = quality.table_profile(spark, ("odd_values", "no_rows"))
    assert [tuple(r) for r in profile.collect()] == [
        ("no_rows", 1, "amount", 0, 0, 0),
        ("odd_values", 1, "amount", 7, 1, 4),
        ("odd_values", 2, "time", 7, 2, 2),
        ("odd_values", 3, "number", 7, 2, 3),
        ("odd_values", 4, "text", 7, 1, 4),
        ("odd_values", 5, "day", 7, 3, 1),
    ]
    # Amounts and times are compared as they are, not as text.
    plan = profile._jdf.queryExecution().optimizedPlan().toString()
    assert "cast(number#" in plan and "cast(amount#" not in plan and "cast(time#" not in plan and "cast((amount#" not in plan


def test_zones_come_back_from_csv_as_delivered(spark, tmp_root):
    # Made-up names with everything a CSV field can hold.
    text = 'LocationID,Borough,Zone,service_zone\n1,"N/A"," a, ""b"" \\ ",\n2,"NULL","two\nlines",""\n'
    with open(f"{tmp_root}/zones.csv", "w", newline="") as file:
        file.write(text)
    rows = jobs.load_zones_csv(spark, f"{tmp_root}/zones.csv", f"{tmp_root}/wh").orderBy("LocationID").collect()
    assert [tuple(r) for r in rows] == [(1, "N/A", ' a, "b" \\ ', None), (2, "NULL", "two\nlines", "")]
    assert spark.table("zones").count() == 2


def test_a_trip_table_without_fares_is_refused(spark, tmp_root):
    raw_frame(spark, [trip()]).drop("fare_amount").write.parquet(f"{tmp_root}/trips")
    with pytest.raises(MissingColumnError, match="fare_amount"):
        read_raw_trips(spark, f"{tmp_root}/trips")
