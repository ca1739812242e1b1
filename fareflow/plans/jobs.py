"""Runnable jobs: each reads a table directory and returns one result DataFrame.

A table directory holds ``taxi_trips.parquet``, ``taxi_zones.parquet`` and
``landed_files.parquet``. Every job has the signature ``job(spark, tables_dir)``
and stays lazy unless its purpose is to write (warehouse and streaming jobs).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareflow.operators import cleaning, quality, records
from fareflow.plans import fleet, reports, zone_network
from fareflow.sources import landed
from fareflow.sources.tables import TripTables, read_zones_csv


def _tables(spark: SparkSession, tables_dir: str) -> TripTables:
    return TripTables.from_dir(spark, tables_dir)


def _valid(t: TripTables, with_month: bool = False) -> DataFrame:
    return cleaning.valid_trips(t.trips, t.catalog if with_month else None)


def _clean(t: TripTables, with_month: bool = False) -> DataFrame:
    return cleaning.clean_trips(_valid(t, with_month))


# ---------------------------------------------------------------- tables


def build_trips(spark: SparkSession, tables_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Write the trips table, validated and with derived columns, and register it as ``trips``."""
    t, wh = _tables(spark, tables_dir), _warehouse(spark, warehouse_root)
    wh.write_trips(t.trips, t.catalog)
    wh.register("trips")
    return wh.trips()


def duration_statistics(spark: SparkSession, tables_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Store count, mean, sample deviation and upper bound of valid-trip duration."""
    t, wh = _tables(spark, tables_dir), _warehouse(spark, warehouse_root)
    wh.write_trips(t.trips, t.catalog)
    wh.write_stats()
    return wh.stats()


def build_trips_clean(spark: SparkSession, tables_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Write the table of valid trips inside the duration band and register it as ``trips_clean``."""
    t, wh = _tables(spark, tables_dir), _warehouse(spark, warehouse_root)
    wh.ingest(t.trips, t.catalog, None)
    wh.register("trips", "trips_clean")
    return wh.trips_clean()


def load_zones(spark: SparkSession, tables_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Write the zone lookup, names exactly as delivered, and register it as ``zones``."""
    return _zones_table(spark, _tables(spark, tables_dir).zones, warehouse_root)


def load_zones_csv(spark: SparkSession, path: str, warehouse_root: str | None = None) -> DataFrame:
    """Write the zone lookup from its CSV file and register it as ``zones``."""
    return _zones_table(spark, read_zones_csv(spark, path), warehouse_root)


def _zones_table(spark: SparkSession, zones: DataFrame, warehouse_root: str | None) -> DataFrame:
    wh = _warehouse(spark, warehouse_root)
    wh.write_zones(zones)
    wh.register("zones")
    return wh.zones()


def warehouse_table_profile(spark: SparkSession, tables_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Build trips, trips_clean and zones, and count rows, NULLs and distinct values of each of their columns by name."""
    t, wh = _tables(spark, tables_dir), _warehouse(spark, warehouse_root)
    wh.ensure_built(t.trips, t.catalog, t.zones)
    names = ("trips", "trips_clean", "zones")
    wh.register(*names)
    return quality.table_profile(spark, names)


# ---------------------------------------------------------------- the seven reports


def hourly_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.hourly_demand(_clean(_tables(spark, tables_dir)))


def zone_revenue_efficiency(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return reports.zone_revenue_efficiency(_clean(t), t.zones)


def tip_by_hour_payment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.tip_by_hour_payment(_clean(_tables(spark, tables_dir)))


def duration_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    valid = _valid(_tables(spark, tables_dir))
    return reports.duration_anomalies(valid, cleaning.duration_stats(valid))


def weekday_weekend_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.weekday_weekend_summary(_clean(_tables(spark, tables_dir)))


def airport_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.airport_comparison(_clean(_tables(spark, tables_dir)))


def airport_zone_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return reports.airport_zone_detail(_clean(t), t.zones)


# ---------------------------------------------------------------- further reports


def monthly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_summary(_clean(_tables(spark, tables_dir), with_month=True))


def daily_trip_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_trip_counts(_clean(_tables(spark, tables_dir)))


def payment_mix_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.payment_mix_by_month(_valid(_tables(spark, tables_dir), with_month=True))


def borough_flow_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return reports.borough_flow_matrix(_clean(t), t.zones)


def zone_hourly_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return reports.zone_hourly_demand(_clean(t), t.zones)


def peak_hour_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return reports.peak_hour_by_zone(_clean(t), t.zones)


def vendor_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.vendor_quality_summary(cleaning.with_quality_flags(_tables(spark, tables_dir).trips))


def trim_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    from fareflow.operators.joins import with_source_month

    return reports.trim_reconciliation(cleaning.with_quality_flags(with_source_month(t.trips, t.catalog)))


def rate_code_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.rate_code_summary(_clean(_tables(spark, tables_dir)))


def hourly_demand_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.hourly_demand_rate(_clean(_tables(spark, tables_dir)))


def monthly_zone_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return reports.monthly_zone_leaders(_clean(t, with_month=True), t.zones)


def duration_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.duration_histogram(cleaning.with_quality_flags(_tables(spark, tables_dir).trips))


def implausible_speed_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.implausible_speed_trips(_clean(_tables(spark, tables_dir)))


def weekday_weekend_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.weekday_weekend_by_month(_clean(_tables(spark, tables_dir), with_month=True))


def airport_trend_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.airport_trend_by_month(_clean(_tables(spark, tables_dir), with_month=True))


def tip_by_month_payment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.tip_by_month_payment(_clean(_tables(spark, tables_dir), with_month=True))


def unusual_demand_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return reports.unusual_demand_hours(_clean(t), t.catalog)


def unmatched_zone_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return reports.unmatched_zone_ids(_clean(t), t.zones)


def fare_per_mile_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fare per mile of clean trips per delivered month and pickup zone."""
    t = _tables(spark, tables_dir)
    return reports.fare_per_mile_by_zone(_clean(t, with_month=True), t.zones)


def hourly_speed_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean speed of clean trips per pickup hour and day type."""
    return reports.hourly_speed_profile(_clean(_tables(spark, tables_dir)))


def charge_components_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Charges of clean trips per delivered month, split by receipt component."""
    return reports.charge_components_by_month(_clean(_tables(spark, tables_dir), with_month=True))


def tip_rate_by_distance_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tipped share and mean tip percentage of clean trips per distance band and payment method."""
    return reports.tip_rate_by_distance_band(_clean(_tables(spark, tables_dir)))


def monthly_zone_share_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each pickup zone's share of a month's clean trips and its change from the month before."""
    return reports.monthly_zone_share_shift(_clean(_tables(spark, tables_dir), with_month=True))


def congestion_surcharge_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of clean trips charged the congestion surcharge, and the amount, per pickup borough and month."""
    t = _tables(spark, tables_dir)
    return reports.congestion_surcharge_by_borough(_clean(t, with_month=True), t.zones)


def vendor_store_and_forward_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of delivered rows held in the vehicle before sending, per vendor and month."""
    from fareflow.operators.joins import with_source_month

    t = _tables(spark, tables_dir)
    return reports.vendor_store_and_forward_share(with_source_month(t.trips, t.catalog))


def passenger_mix_by_trip_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fleet.passenger_mix_by_trip_type(_clean(_tables(spark, tables_dir)))


def zone_vehicle_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fleet.zone_vehicle_balance(_clean(_tables(spark, tables_dir)))


def zone_pair_travel_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fleet.zone_pair_travel_time(_clean(_tables(spark, tables_dir)))


def reversed_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fleet.reversed_trips(_tables(spark, tables_dir).trips)


def peak_concurrent_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fleet.peak_concurrent_trips(_clean(_tables(spark, tables_dir)))


def threshold_restatement_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return fleet.threshold_restatement_by_month(_valid(t, with_month=True), t.catalog)


def trip_gap_by_vendor(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return fleet.trip_gap_by_vendor(t.trips, t.catalog)


def near_repeat_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.near_repeat_trips(_tables(spark, tables_dir).trips)


def receipt_audit_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.receipt_audit_sample(_tables(spark, tables_dir).trips)


def travel_time_via_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return zone_network.travel_time_via_zones(_clean(t), t.zones)


def zone_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zone_network.zone_communities(_clean(_tables(spark, tables_dir)))


def zone_demand_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return zone_network.zone_demand_correlation(_clean(t), t.catalog)


def demand_level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return zone_network.demand_level_shifts(_clean(t), t.catalog)


# ---------------------------------------------------------------- quality audits


def quarantine_invalid_trips(spark: SparkSession, tables_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Write the invalid rows, each with its reason, beside the trips table."""
    t, wh = _tables(spark, tables_dir), _warehouse(spark, warehouse_root)
    wh.write_trips(t.trips, t.catalog)
    return wh.quarantine().drop("source_month")


def validity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.validity_summary(_tables(spark, tables_dir).trips)


def duplicate_rows_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_rows_by_file(_tables(spark, tables_dir).trips)


def out_of_month_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return quality.out_of_month_rows(t.trips, t.catalog)


def airport_fee_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return quality.airport_fee_mismatch(_valid(t), t.zones)


def total_amount_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.total_amount_check(_tables(spark, tables_dir).trips)


def negative_amount_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.negative_amount_summary(_tables(spark, tables_dir).trips)


def zone_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.zone_name_collisions(_tables(spark, tables_dir).zones)


# ---------------------------------------------------------------- landing catalog


def landed_schema_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landed.schema_profile(_tables(spark, tables_dir).catalog)


def schema_drift_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landed.schema_drift(_tables(spark, tables_dir).catalog)


def pending_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landed.pending_files(_tables(spark, tables_dir).catalog)


def file_row_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landed.file_row_audit(_tables(spark, tables_dir).trips)


def landing_delay_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows delivered and days from month close to landing and loading, per landed file."""
    t = _tables(spark, tables_dir)
    return landed.landing_delay(t.catalog, t.trips)


# ---------------------------------------------------------------- iterative, graph and approximate


def converged_duration_trim(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.converged_trim(_valid(_tables(spark, tables_dir)))


def zone_flow_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    from fareflow.operators.graph import zone_flow_rank as rank

    return rank(_clean(_tables(spark, tables_dir)))


def approx_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    from fareflow.operators.approx import duration_quantiles

    return duration_quantiles(_clean(_tables(spark, tables_dir)))


def approx_distinct_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    from fareflow.operators.approx import distinct_routes_by_month

    return distinct_routes_by_month(_valid(_tables(spark, tables_dir), with_month=True))


def approx_zone_fare_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    from fareflow.operators.approx import zone_fare_medians

    return zone_fare_medians(_clean(_tables(spark, tables_dir)))


def approx_top_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    from fareflow.operators.approx import top_routes

    return top_routes(_valid(_tables(spark, tables_dir)))


# ---------------------------------------------------------------- warehouse lifecycle


def _warehouse(spark: SparkSession, root: str | None):
    from fareflow.plans.warehouse import Warehouse
    from fareflow.session import scratch_folder

    return Warehouse(spark, root or scratch_folder(spark, "warehouse"))


def warehouse_main_run(spark: SparkSession, tables_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Build missing or incomplete tables (profiling the inputs first), then export the reports."""
    t = _tables(spark, tables_dir)
    wh = _warehouse(spark, warehouse_root)
    wh.ensure_built(t.trips, t.catalog, t.zones)
    return wh.export_reports()


def export_reports(spark: SparkSession, tables_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Export the seven reports of the warehouse, building it first if it is incomplete."""
    return warehouse_main_run(spark, tables_dir, warehouse_root)


def checked_report_release(spark: SparkSession, tables_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Run the seven reports, check their totals against the tables, and publish all of them or none."""
    t, wh = _tables(spark, tables_dir), _warehouse(spark, warehouse_root)
    wh.ensure_built(t.trips, t.catalog, t.zones)
    return wh.release_reports()


def dashboard_extract(spark: SparkSession, tables_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Write sums of clean trips by month, hour, day type, zone, payment and trip type as CSV for dashboards."""
    t, wh = _tables(spark, tables_dir), _warehouse(spark, warehouse_root)
    wh.ensure_built(t.trips, t.catalog, t.zones)
    return wh.export_dashboard()


def full_refresh(spark: SparkSession, tables_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Rebuild every table from every landed file, export the reports, and count the tables."""
    t = _tables(spark, tables_dir)
    wh = _warehouse(spark, warehouse_root)
    wh.refresh(t.trips, t.catalog, t.zones)
    wh.export_reports()
    return wh.table_counts()


def incremental_month_ingest(spark: SparkSession, tables_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Load the pending monthly files into the warehouse, replacing only their months.

    Without ``warehouse_root`` a new warehouse is first built from the files
    the catalog records as loaded, which is the state the catalog describes.
    """
    from pyspark.sql import functions as F

    t = _tables(spark, tables_dir)
    wh = _warehouse(spark, warehouse_root)
    if warehouse_root is None:
        waiting = t.catalog.where(F.col("loaded_at").isNull()).select(F.col("file_name").alias("source_file"))
        landed_rows = t.trips.join(waiting, "source_file", "left_anti").select(*t.trips.columns)
        wh.ensure_built(landed_rows, t.catalog.where(F.col("loaded_at").isNotNull()), t.zones)
    pending = [r["file_name"] for r in landed.pending_files(t.catalog, wh.load_log()).collect()]
    wh.ingest(t.trips, t.catalog, pending)
    return wh.month_counts()


# ---------------------------------------------------------------- streaming


def _stream_out(spark: SparkSession, purpose: str, output_root: str | None) -> str:
    """The folder of a stream's output and progress: a given one is resumed, otherwise a new one is begun."""
    from fareflow.session import scratch_folder

    return output_root or scratch_folder(spark, purpose)


def _trip_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    from fareflow.sources.schema import RAW_TRIP_SCHEMA
    from fareflow.sources.tables import TRIPS_FILE
    from fareflow.streaming import jobs as streaming

    return streaming.table_stream(spark, tables_dir, TRIPS_FILE, RAW_TRIP_SCHEMA)


def streaming_trip_ingest(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Stream raw rows into the trips table and quarantine; returns the trips table."""
    from fareflow.sources.schema import TRIP_COLUMNS, TRIP_SCHEMA
    from fareflow.streaming import jobs as streaming

    out = _stream_out(spark, "stream-trips", output_root)
    trips_path, _ = streaming.ingest_trips(_trip_stream(spark, tables_dir), _tables(spark, tables_dir).catalog, out)
    return spark.read.schema(TRIP_SCHEMA).parquet(trips_path).select(*TRIP_COLUMNS)


def streaming_hourly_windows(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    from fareflow.streaming import jobs as streaming

    return streaming.hourly_windows(_trip_stream(spark, tables_dir), _stream_out(spark, "stream-hourly", output_root))


def streaming_zone_totals(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    from fareflow.streaming import jobs as streaming

    return streaming.zone_totals(_trip_stream(spark, tables_dir), _stream_out(spark, "stream-zones", output_root))


def streaming_airport_share(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    from fareflow.streaming import jobs as streaming

    return streaming.airport_share(_trip_stream(spark, tables_dir), _stream_out(spark, "stream-airport", output_root))


def streaming_duration_alerts(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Store the duration statistics of the table, then flag arriving anomalous trips against them."""
    from fareflow.streaming import jobs as streaming

    out = _stream_out(spark, "stream-alerts", output_root)
    cleaning.duration_stats(_valid(_tables(spark, tables_dir))).coalesce(1).write.mode("ignore").parquet(f"{out}/stats")
    stored = spark.read.parquet(f"{out}/stats")
    path = streaming.duration_alerts(_trip_stream(spark, tables_dir), stored, out)
    return spark.read.schema(streaming.ALERT_SCHEMA).parquet(path)


def streaming_raw_dedup(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    from fareflow.sources.schema import RAW_TRIP_SCHEMA
    from fareflow.streaming import jobs as streaming

    path = streaming.dedup_raw(_trip_stream(spark, tables_dir), _stream_out(spark, "stream-dedup", output_root))
    return spark.read.schema(RAW_TRIP_SCHEMA).parquet(path)


def streaming_pickup_sessions(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    from fareflow.streaming import jobs as streaming

    return streaming.pickup_sessions(_trip_stream(spark, tables_dir), _stream_out(spark, "stream-pickups", output_root))


def streaming_file_ingest(spark: SparkSession, tables_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Watch the landing catalog and ingest each newly landed file into the warehouse."""
    from fareflow.sources.schema import CATALOG_SCHEMA
    from fareflow.sources.tables import CATALOG_FILE
    from fareflow.streaming import jobs as streaming

    t = _tables(spark, tables_dir)
    wh = _warehouse(spark, warehouse_root)
    if "zones" not in wh.state()["tables"]:
        wh.write_zones(t.zones)
    catalog = streaming.table_stream(spark, tables_dir, CATALOG_FILE, CATALOG_SCHEMA)
    streaming.ingest_landed_files(catalog, t.trips, wh, f"{wh.root}/_checkpoints/catalog")
    wh.ensure_built(t.trips, t.catalog, t.zones)
    return wh.month_counts()


# ---------------------------------------------------------------- models


def fare_model(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Train the charge model on early months, save it, and score the later months."""
    from fareflow.plans import models
    from fareflow.session import scratch_folder

    path = model_path or scratch_folder(spark, "fare-model")
    return models.fare_model(_clean(_tables(spark, tables_dir), with_month=True), path)


def tip_propensity_model(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Train the tip-propensity model on early months, save it, and score the later months."""
    from fareflow.plans import models
    from fareflow.session import scratch_folder

    path = model_path or scratch_folder(spark, "tip-model")
    return models.tip_propensity_model(_clean(_tables(spark, tables_dir), with_month=True), path)


def zone_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly clean-trip forecast per pickup zone for the week after the catalogued months."""
    from fareflow.plans import models

    t = _tables(spark, tables_dir)
    return models.seasonal_forecast(_clean(t), models.data_end(t.catalog))


def zone_profile_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segments of pickup zones by hourly demand shape, charge and tipping."""
    from fareflow.plans import models

    t = _tables(spark, tables_dir)
    return models.zone_segments(_clean(t), t.zones)


def trip_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joint robust anomaly score of duration, distance and charge for every valid trip."""
    from fareflow.plans import models

    return models.trip_anomaly_scores(_valid(_tables(spark, tables_dir)))
