"""Additive rollup of clean trips: one scan that several reports share.

A rollup row holds, for one combination of report keys, counts and sums that
add across rows: trips, revenue, minutes, exact decimal sums of amounts and
distances with their counts, and tip-percentage sums with their counts. A
report groups the rollup by its own keys and divides sums by counts, which
gives the figures it would get from the trips themselves.

The rollup is as large as the product of its key ranges (24 hours x 2 day
types x 5 payment labels x 2 trip types x the zone IDs, about 250 thousand
rows at most), whatever the number of trips. It is built with a partial
aggregate in every task, so a pickup zone holding a third of all trips is
combined before the shuffle. Measures a report does not use are pruned from
the aggregate by the optimizer; grouping keys are not, so each report asks only
for the keys it needs, and a caller feeding several reports asks for the union.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from fareflow.functions.columns import (
    MEAN_DECIMAL,
    airport_label,
    payment_label,
    tip_percent,
    unguarded_tip_percent,
)
from fareflow.operators.cleaning import DURATION

# Every key a rollup may carry, in a fixed order.
ROLLUP_KEYS = ("pickup_hour", "day_type", "payment_method", "trip_type", "PULocationID")

# Exact sums are re-added at this precision before dividing, which leaves the
# quotient twelve decimals, well past the two that are reported.
RESUM_DECIMAL = DecimalType(32, 6)


def _key_column(name: str) -> Column:
    if name == "payment_method":
        return payment_label("payment_type")
    if name == "trip_type":
        return airport_label("airport_fee")
    return F.col(name)


def trip_rollup(clean: DataFrame, keys: tuple[str, ...] | list[str] = ROLLUP_KEYS) -> DataFrame:
    """Clean trips summed per combination of ``keys`` (a subset of ``ROLLUP_KEYS``)."""
    unknown = set(keys) - set(ROLLUP_KEYS)
    if unknown:
        raise ValueError(f"not rollup keys: {sorted(unknown)}")
    amount, distance, minutes = F.col("total_amount"), F.col("trip_distance"), F.col(DURATION)
    tip = tip_percent("tip_amount", "fare_amount")
    any_tip = unguarded_tip_percent("tip_amount", "fare_amount")
    ordered = [k for k in ROLLUP_KEYS if k in keys]
    return clean.groupBy(*[_key_column(k).alias(k) for k in ordered]).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(amount).alias("revenue"),
        F.sum(minutes).alias("minutes"),
        F.count(minutes).alias("minutes_n"),
        F.sum(amount.cast(MEAN_DECIMAL)).alias("amount_exact"),
        F.count(amount).alias("amount_n"),
        F.sum(distance.cast(MEAN_DECIMAL)).alias("distance_exact"),
        F.count(distance).alias("distance_n"),
        F.sum(tip).alias("tip_pct_sum"),
        F.count(tip).alias("tip_pct_n"),
        F.sum(any_tip).alias("any_tip_pct_sum"),
        F.count(any_tip).alias("any_tip_pct_n"),
    )


def total(measure: str) -> Column:
    """Re-add a count or sum over rollup rows."""
    return F.sum(measure)


def exact_mean(sum_measure: str, count_measure: str, digits: int = 2) -> Column:
    """Mean from an exact sum and its count, rounded halves away from zero."""
    s = F.sum(sum_measure).cast(RESUM_DECIMAL)
    return F.round(F.try_divide(s, F.sum(count_measure)), digits).cast("double")


def float_mean(sum_measure: str, count_measure: str) -> Column:
    """Unrounded mean from a floating-point sum and its count; NULL without values."""
    return F.try_divide(F.sum(sum_measure), F.sum(count_measure))
