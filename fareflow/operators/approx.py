"""Approximate and bounded-memory aggregates.

Quantiles of durations use Spark's mergeable quantile sketch (``percentile_approx``) and
distinct counts its HyperLogLog++ sketch (``approx_count_distinct``). Both
are partial aggregates: each task builds a small sketch and only sketches
cross the shuffle, so a hot group costs no more than a cold one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareflow.functions.columns import tip_percent
from fareflow.operators.cleaning import DURATION

# Sketch accuracy: rank error is at most 1/ACCURACY of the group size.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def duration_quantiles(clean: DataFrame, quantiles=(0.5, 0.9, 0.99)) -> DataFrame:
    """Median, 90th and 99th percentile of duration per day type, with exact counts."""
    q = F.percentile_approx(F.col(DURATION), list(quantiles), QUANTILE_ACCURACY)
    names = ["p50_min", "p90_min", "p99_min"]
    return (
        clean.groupBy("day_type")
        .agg(F.count(F.lit(1)).alias("total_trips"), q.alias("_q"))
        .select(
            "day_type",
            "total_trips",
            *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(names)],
        )
        .orderBy("day_type")
    )


def _route() -> F.Column:
    pu, do = F.col("PULocationID"), F.col("DOLocationID")
    return F.when(pu.isNotNull() & do.isNotNull(), F.struct(pu.alias("pu"), do.alias("do")))


def distinct_routes_by_month(valid: DataFrame) -> DataFrame:
    """Exact valid trips and estimated distinct (pickup, dropoff) routes per month."""
    return (
        valid.groupBy("source_month")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.approx_count_distinct(_route(), DISTINCT_RSD).alias("distinct_routes"),
        )
        .orderBy(F.col("source_month").asc_nulls_last())
    )


def zone_fare_medians(clean: DataFrame) -> DataFrame:
    """Median total and tip percentage per pickup zone ID (NULL ID its own row), each the value of one of the trips.

    Trips are first counted per zone and value, in every task and then over all.
    Running counts go over different values only, however many trips a zone has.
    """
    tip = tip_percent("tip_amount", "fare_amount")
    values = clean.select("PULocationID", F.posexplode(F.array("total_amount", tip)).alias("measure", "value"))
    counted = values.groupBy("PULocationID", "measure", "value").count()
    of_measure = Window.partitionBy("PULocationID", "measure")
    known = F.when(F.col("value").isNotNull(), F.col("count"))
    ranked = counted.withColumns(
        {"n": F.sum(known).over(of_measure), "up_to": F.sum("count").over(of_measure.orderBy(F.col("value").asc_nulls_last()))}
    )
    median = lambda measure: F.min(F.when((F.col("measure") == measure) & (F.col("up_to") * 2 >= F.col("n")), F.col("value")))
    return (
        ranked.groupBy("PULocationID")
        .agg(
            F.sum(F.when(F.col("measure") == 0, F.col("count"))).alias("total_trips"),
            median(0).alias("median_total_usd"),
            median(1).alias("median_tip_pct"),
        )
        .orderBy(F.col("total_trips").desc(), F.col("PULocationID").asc_nulls_last())
    )


def top_routes(valid: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most travelled routes with their trip counts.

    Counts are exact: a two-phase hash aggregate (which spills rather than
    grows without bound) followed by a top-k that keeps ``k`` rows per task,
    so an estimate never exceeds or falls below the true count.
    """
    pu, do = F.col("PULocationID"), F.col("DOLocationID")
    return (
        valid.where(pu.isNotNull() & do.isNotNull())
        .groupBy("PULocationID", "DOLocationID")
        .agg(F.count(F.lit(1)).alias("trips"))
        .orderBy(F.col("trips").desc(), "PULocationID", "DOLocationID")
        .limit(k)
    )


APPROX_TOP_ROUTES_SQL = """
WITH v AS (
  SELECT PULocationID, DOLocationID FROM taxi_trips
  WHERE fare_amount > 0 AND trip_distance > 0 AND passenger_count > 0
    AND tpep_dropoff_datetime > tpep_pickup_datetime
    AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
)
SELECT PULocationID, DOLocationID, COUNT(*) AS trips FROM v GROUP BY 1, 2
ORDER BY trips DESC, PULocationID, DOLocationID LIMIT 20
"""
