"""Validation, derived columns, duration statistics and the three-sigma trim.

``valid_trips`` keeps rows that pass the validity rules and derives duration,
pickup hour and day type. ``duration_stats`` is one row: count, mean, sample
standard deviation and ``mean + sigmas * deviation``. Clean trips are the
valid ones with ``min_minutes <= duration <= upper bound``; anomalies are the
complement among valid trips.

The threshold enters the row filters as a scalar subquery: Spark computes
the one-row aggregate once and the filter stays a plain predicate inside
generated code, with no join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareflow.functions.columns import day_type, minute_boundaries, pickup_hour
from fareflow.functions.predicates import DROPOFF, PICKUP, is_valid_trip, valid_flag
from fareflow.operators.joins import with_source_month
from fareflow.sources.schema import TRIP_COLUMNS

DURATION = "trip_duration_min"
MIN_MINUTES = 1
SIGMAS = 3.0


def with_trip_features(df: DataFrame) -> DataFrame:
    """Add ``trip_duration_min``, ``pickup_hour`` and ``day_type``."""
    return df.withColumns(
        {
            DURATION: minute_boundaries(PICKUP, DROPOFF),
            "pickup_hour": pickup_hour(PICKUP),
            "day_type": day_type(PICKUP),
        }
    )


def valid_trips(raw: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Valid raw rows with derived columns; every raw column is kept.

    With a catalog, ``source_month`` is added from the row's file. Repeated
    rows stay repeated.
    """
    df = raw.where(is_valid_trip())
    if catalog is not None:
        df = with_source_month(df, catalog)
    return with_trip_features(df)


def trips_table(valid: DataFrame) -> DataFrame:
    """Project valid trips to the columns of the trips table."""
    return valid.select(*TRIP_COLUMNS)


def mean_and_deviation(n: Column, s1: Column, s2: Column) -> tuple[Column, Column]:
    """Mean and sample deviation from a count, an exact sum and an exact sum of squares; NULL below one and two values."""
    # n * sum((d - mean)^2), exact in integers.
    m2 = s2 * n.cast("decimal(20,0)") - s1 * s1
    mean = F.when(n > 0, s1.cast("double") / n.cast("double"))
    return mean, F.when(n > 1, F.sqrt(m2.cast("double") / (n.cast("double") * (n - 1).cast("double"))))


def duration_stats(valid: DataFrame, sigmas: float = SIGMAS) -> DataFrame:
    """One row: ``n_trips``, mean, sample deviation and upper bound of duration.

    Durations are whole minutes, so the count, sum and sum of squares are
    summed exactly (as decimals) and each statistic is rounded once at the
    end. The row is therefore the same whatever the partitioning or the
    order rows arrive in, which keeps incremental and full builds equal.
    The deviation is NULL for fewer than two trips, and so is the bound.
    """
    exact = "decimal(38,0)"
    # Trips per distinct duration first: a partial hash aggregate on one long
    # key, so the exact decimal arithmetic only runs over the small histogram.
    hist = valid.groupBy(F.col(DURATION).alias("_d")).agg(F.count(F.lit(1)).alias("_n"))
    n_d = F.col("_n").cast("decimal(20,0)") * F.col("_d").cast("decimal(20,0)")
    sums = hist.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("n_trips"),
        F.sum(n_d).cast(exact).alias("_s1"),
        F.sum(n_d * F.col("_d").cast("decimal(20,0)")).cast(exact).alias("_s2"),
    )
    mean, sd = mean_and_deviation(F.col("n_trips"), F.col("_s1"), F.col("_s2"))
    return sums.select(
        "n_trips",
        mean.alias("mean_duration_min"),
        sd.alias("stddev_duration_min"),
    ).withColumn(
        "upper_bound_min",
        F.col("mean_duration_min") + F.lit(sigmas) * F.col("stddev_duration_min"),
    )


def upper_bound(stats: DataFrame) -> Column:
    """The stored upper bound as a scalar-subquery column."""
    return stats.select("upper_bound_min").scalar()


def inlier(bound: Column, min_minutes: int = MIN_MINUTES) -> Column:
    """``min_minutes <= duration <= bound``, both ends inclusive; NULL bound gives NULL."""
    return F.col(DURATION).between(F.lit(min_minutes), bound)


def outlier(bound: Column, min_minutes: int = MIN_MINUTES) -> Column:
    """Duration above the bound or below ``min_minutes``; with a NULL bound only the latter."""
    return (F.col(DURATION) > bound) | (F.col(DURATION) < F.lit(min_minutes))


def clean_trips(valid: DataFrame, stats: DataFrame | None = None, min_minutes: int = MIN_MINUTES) -> DataFrame:
    """Valid trips inside the duration band; empty when the deviation is NULL."""
    stats = duration_stats(valid) if stats is None else stats
    return valid.where(inlier(upper_bound(stats), min_minutes))


def anomalous_trips(valid: DataFrame, stats: DataFrame | None = None, min_minutes: int = MIN_MINUTES) -> DataFrame:
    """Valid trips outside the duration band."""
    stats = duration_stats(valid) if stats is None else stats
    return valid.where(outlier(upper_bound(stats), min_minutes))


def with_quality_flags(raw: DataFrame, stats: DataFrame | None = None, min_minutes: int = MIN_MINUTES) -> DataFrame:
    """Every raw row with ``is_valid``, ``is_long``, ``is_short`` and ``is_clean`` flags.

    Used by reconciliations that must account for every raw row in one scan.
    """
    df = with_trip_features(raw).withColumn("is_valid", valid_flag())
    if stats is None:
        stats = duration_stats(df.where("is_valid"))
    bound = upper_bound(stats)
    d = F.col(DURATION)
    return df.withColumns(
        {
            "is_long": F.col("is_valid") & F.coalesce(d > bound, F.lit(False)),
            "is_short": F.col("is_valid") & (d < F.lit(min_minutes)),
            "is_clean": F.col("is_valid") & F.coalesce(inlier(bound, min_minutes), F.lit(False)),
        }
    )


def duration_histogram_counts(valid: DataFrame) -> DataFrame:
    """Valid trips per whole-minute duration: the input of iterative trims.

    One row per distinct duration, so repeated passes read a table as large as
    the range of durations rather than the trips.
    """
    return valid.groupBy(F.col(DURATION).alias("d")).agg(F.count(F.lit(1)).alias("n"))


def _moments(hist: DataFrame) -> tuple[int, int, int]:
    exact = "decimal(38,0)"
    n, d = F.col("n").cast(exact), F.col("d").cast(exact)
    row = hist.agg(
        F.coalesce(F.sum(n), F.lit(0).cast(exact)),
        F.coalesce(F.sum(n * d), F.lit(0).cast(exact)),
        F.coalesce(F.sum(n * d * d), F.lit(0).cast(exact)),
    ).first()
    return int(row[0]), int(row[1]), int(row[2])


def _mean_sd(n: int, s1: int, s2: int) -> tuple[float | None, float | None]:
    from fractions import Fraction
    import math

    if n == 0:
        return None, None
    mean = Fraction(s1, n)
    if n < 2:
        return float(mean), None
    var = (Fraction(s2) - Fraction(s1 * s1, n)) / (n - 1)
    return float(mean), math.sqrt(float(var))


def converged_trim(valid: DataFrame, sigmas: float = SIGMAS, min_minutes: int = MIN_MINUTES) -> DataFrame:
    """Repeat the duration trim on the surviving trips until a pass removes nothing.

    Works on the per-duration histogram with exact integer moments; each pass
    is one small aggregate whose one-row result sets the next band. Returns
    one row: passes that removed trips, and count, mean, sample deviation and
    upper bound of the final set.
    """
    from fareflow.session import checkpoint_root

    checkpoint_root(valid.sparkSession)
    hist = duration_histogram_counts(valid).checkpoint()
    rounds, bound = 0, float("inf")
    n, s1, s2 = _moments(hist)
    mean, sd = _mean_sd(n, s1, s2)
    while sd is not None:
        bound = min(bound, mean + sigmas * sd)
        kn, k1, k2 = _moments(hist.where(F.col("d").between(F.lit(min_minutes), F.lit(bound))))
        if kn == n:
            break
        rounds += 1
        n, s1, s2 = kn, k1, k2
        mean, sd = _mean_sd(n, s1, s2)
    upper = None if sd is None else mean + sigmas * sd
    spark = valid.sparkSession
    return spark.createDataFrame(
        [(rounds, n, mean, sd, upper)],
        "rounds long, n_trips long, mean_duration_min double, stddev_duration_min double, upper_bound_min double",
    )
