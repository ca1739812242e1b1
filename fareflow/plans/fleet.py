"""Reports for running a fleet: who rides, where vehicles gather, how long trips take and which were cancelled."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareflow.functions.columns import airport_label, day_type, rounded_mean, rounded_quotient, rounded_sum
from fareflow.functions.predicates import is_valid_trip
from fareflow.operators.cleaning import DURATION, MIN_MINUTES, SIGMAS, mean_and_deviation
from fareflow.operators.intervals import longest_gaps, peak_open_by_date
from fareflow.session import checkpoint_root

PICKUP, DROPOFF = "tpep_pickup_datetime", "tpep_dropoff_datetime"


def passenger_mix_by_trip_type(clean: DataFrame) -> DataFrame:
    """Clean trips, their share and mean charge per trip type and passenger count."""
    groups = clean.groupBy(airport_label("airport_fee").alias("trip_type"), "passenger_count").agg(
        F.count(F.lit(1)).alias("total_trips"), rounded_mean("total_amount").alias("avg_fare_usd")
    )
    of_type = F.sum("total_trips").over(Window.partitionBy("trip_type"))
    share = rounded_quotient(F.col("total_trips") * 100, of_type).alias("share_pct")
    return groups.select("trip_type", "passenger_count", "total_trips", share, "avg_fare_usd").orderBy(
        "trip_type", "passenger_count"
    )


def zone_vehicle_balance(clean: DataFrame) -> DataFrame:
    """Arrivals and departures per zone, hour and day type. A trip counts once at each end that has a zone."""

    def end(zone: str, at: str, leaves: int) -> F.Column:
        return F.struct(
            F.col(zone).alias("LocationID"),
            F.hour(at).cast("long").alias("hour"),
            day_type(at).alias("day_type"),
            F.lit(leaves).alias("leaves"),
        )

    ends = clean.select(F.explode(F.array(end("PULocationID", PICKUP, 1), end("DOLocationID", DROPOFF, 0))).alias("e"))
    counts = (
        ends.select("e.*").where("LocationID is not null").groupBy("LocationID", "hour", "day_type")
        .agg(F.count_if(F.col("leaves") == 1).alias("departures"), F.count_if(F.col("leaves") == 0).alias("arrivals"))
    )
    return counts.withColumn("net_arrivals", F.col("arrivals") - F.col("departures")).orderBy("LocationID", "day_type", "hour")


def zone_pair_travel_time(clean: DataFrame, min_trips: int = 100) -> DataFrame:
    """Median and 90th percentile of duration per zone pair and six-hour band, for pairs with ``min_trips`` clean trips.

    Each percentile is the duration of one of the trips. Trips are first counted per
    duration in minutes, so running counts go over at most as many rows as there are
    different durations.
    """
    band = (F.floor(F.hour(PICKUP) / 6) * 6).cast("long").alias("band_start_hour")
    pair = ["PULocationID", "DOLocationID"]
    counted = clean.where("PULocationID is not null and DOLocationID is not null").groupBy(*pair, band, DURATION).count()
    of_band = Window.partitionBy(*pair, "band_start_hour")
    counted = counted.withColumns({"n": F.sum("count").over(of_band), "up_to": F.sum("count").over(of_band.orderBy(DURATION))})
    quantile = lambda tenths: F.min(F.when(F.col("up_to") * 10 >= F.col("n") * tenths, F.col(DURATION))).cast("double")
    bands = counted.groupBy(*pair, "band_start_hour").agg(
        F.sum("count").alias("total_trips"), quantile(5).alias("p50_min"), quantile(9).alias("p90_min")
    )
    of_pair = F.sum("total_trips").over(Window.partitionBy(*pair))
    return (
        bands.withColumn("of_pair", of_pair).where(F.col("of_pair") >= min_trips)
        .select(*pair, "band_start_hour", "total_trips", "p50_min", "p90_min")
        .orderBy(*pair, "band_start_hour")
    )


def peak_concurrent_trips(clean: DataFrame) -> DataFrame:
    """Per calendar date the largest number of clean trips under way at once, and the first instant with that number."""
    found = peak_open_by_date(clean, PICKUP, DROPOFF)
    return found.select(F.col("date").alias("trip_date"), F.col("peak").alias("peak_trips"), "peak_at").orderBy("trip_date")


def trip_gap_by_vendor(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per meter vendor and delivered month the longest stretch without any pickup, and the month's pickups."""
    pickups = raw.where(f"VendorID is not null and {PICKUP} is not null")
    gaps = longest_gaps(pickups, "VendorID", PICKUP, catalog.select(F.col("trip_month").alias("month")))
    parts = {"DAY": 86400, "HOUR": 3600, "MINUTE": 60, "SECOND": 1}
    seconds = " + ".join(f"cast(extract({part} from gap_end - gap_start) as bigint) * {size}" for part, size in parts.items())
    return gaps.select(
        "VendorID", F.col("month").alias("trip_month"), F.col("events").alias("pickups"), "gap_start", "gap_end", F.expr(seconds).alias("gap_seconds")
    ).orderBy("VendorID", "trip_month")


def threshold_restatement_by_month(valid: DataFrame, catalog: DataFrame) -> DataFrame:
    """How each further month moves the duration threshold, and how many trips of earlier months it restates.

    ``valid`` has ``source_month``. Trips are counted once, by month and duration. All
    else follows from these counts: sums up to each month give its threshold, and the
    thresholds divide all durations into as many ranges as there are months.
    """
    spark = valid.sparkSession
    checkpoint_root(spark)
    counted = valid.where("source_month is not null").groupBy("source_month", F.col(DURATION).alias("d")).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    exact = lambda c: F.col(c).cast("decimal(20,0)")
    sums = counted.groupBy("source_month").agg(
        F.sum("n").alias("n"), F.sum(exact("n") * exact("d")).alias("s1"), F.sum(exact("n") * exact("d") * exact("d")).alias("s2")
    )
    months = catalog.select(F.col("trip_month").alias("source_month")).distinct().join(sums, "source_month", "left")
    in_order = Window.orderBy("source_month")
    upto = lambda c, kind: F.coalesce(F.sum(c).over(in_order), F.lit(0)).cast(kind).alias(c)
    merged = months.select("source_month", upto("n", "long"), upto("s1", "decimal(38,0)"), upto("s2", "decimal(38,0)"))
    mean, deviation = mean_and_deviation(F.col("n"), F.col("s1"), F.col("s2"))
    bounds = merged.select("source_month", F.col("n").alias("n_trips"), (mean + SIGMAS * deviation).alias("upper_bound_min"))
    bounds = bounds.withColumn("previous", F.lag("upper_bound_min").over(in_order)).checkpoint()

    # A duration is below just those thresholds that the first one above it is.
    edges = F.broadcast(bounds.agg(F.sort_array(F.collect_set("upper_bound_min")).alias("edges")))
    ranges = counted.where(F.col("d") >= MIN_MINUTES).join(edges, how="cross")
    ranges = ranges.withColumn("edge", F.get(F.filter("edges", lambda e: e >= F.col("d")), F.lit(0)))
    ranges = ranges.groupBy(F.col("source_month").alias("loaded"), "edge").agg(F.sum("n").alias("n"))
    met = bounds.join(F.broadcast(ranges), F.col("loaded") <= F.col("source_month"), "left")
    under = lambda bound: F.coalesce(F.col("edge") <= F.col(bound), F.lit(False))
    count = lambda which: F.coalesce(F.sum(F.when(which, F.col("n"))), F.lit(0))
    changed = (F.col("loaded") < F.col("source_month")) & (under("upper_bound_min") != under("previous"))
    return (
        met.groupBy("source_month", "n_trips", "upper_bound_min")
        .agg(count(under("upper_bound_min")).alias("clean_rows"), count(changed).alias("restated_rows"))
        .orderBy("source_month")
    )


def reversed_trips(raw: DataFrame) -> DataFrame:
    """Per landed file, negative records, and the valid trips that one of them cancels.

    A negative record cancels a trip of the same vendor, times and zones with the
    opposite total. The two may stand in different files.
    """
    same = ["VendorID", PICKUP, DROPOFF, "PULocationID", "DOLocationID", "amount"]
    negative = raw.where("total_amount < 0").withColumn("amount", -F.col("total_amount"))
    valid = raw.where(is_valid_trip()).withColumn("amount", F.col("total_amount"))
    files = raw.groupBy("source_file").agg(F.count_if(F.col("total_amount") < 0).alias("reversal_rows"))
    matched = negative.join(valid.select(*same).distinct(), same, "left_semi").groupBy("source_file")
    cancelled = valid.join(negative.select(*same).distinct(), same, "left_semi").groupBy("source_file")
    return (
        files.join(matched.agg(F.count(F.lit(1)).alias("matched_reversals")), "source_file", "left")
        .join(
            cancelled.agg(F.count(F.lit(1)).alias("reversed_trips"), rounded_sum("total_amount").alias("reversed_revenue_usd")),
            "source_file", "left",
        )
        .fillna(0)
        .orderBy("source_file")
    )
