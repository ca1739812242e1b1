"""Trip validity rules.

A trip is valid when fare, distance and passenger count are all positive and
the dropoff is strictly after the pickup. A NULL in any of them makes the
trip invalid. Pickup dates, tips, totals and fees are not checked.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

# Reasons a raw row is rejected, in the order they are tested; the first that
# applies is reported.
REJECT_REASONS = (
    "null_field",
    "fare_not_positive",
    "distance_not_positive",
    "passengers_not_positive",
    "dropoff_not_after_pickup",
)


def is_valid_trip() -> Column:
    """Validity predicate; NULL (and so filtered out) when an input is NULL."""
    return (
        (F.col("fare_amount") > 0)
        & (F.col("trip_distance") > 0)
        & (F.col("passenger_count") > 0)
        & (F.col(DROPOFF) > F.col(PICKUP))
    )


def valid_flag() -> Column:
    """Validity as a non-NULL boolean, for counting."""
    return F.coalesce(is_valid_trip(), F.lit(False))


def reject_reason() -> Column:
    """First failed rule of a raw row, or NULL for a valid row."""
    any_null = (
        F.col("fare_amount").isNull()
        | F.col("trip_distance").isNull()
        | F.col("passenger_count").isNull()
        | F.col(PICKUP).isNull()
        | F.col(DROPOFF).isNull()
    )
    return (
        F.when(any_null, F.lit(REJECT_REASONS[0]))
        .when(F.col("fare_amount") <= 0, F.lit(REJECT_REASONS[1]))
        .when(F.col("trip_distance") <= 0, F.lit(REJECT_REASONS[2]))
        .when(F.col("passenger_count") <= 0, F.lit(REJECT_REASONS[3]))
        .when(F.col(DROPOFF) <= F.col(PICKUP), F.lit(REJECT_REASONS[4]))
    )
