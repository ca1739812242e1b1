"""Scalar column expressions.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Timestamps are wall-clock ``TIMESTAMP_NTZ`` values; nothing
here depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Payment codes and their report labels; any other code, NULL included, is 'Other'.
PAYMENT_LABELS = {1: "Credit Card", 2: "Cash", 3: "No Charge", 4: "Dispute"}
OTHER_PAYMENT = "Other"

WEEKEND = "Weekend"
WEEKDAY = "Weekday"
AIRPORT_TRIP = "Airport Trip"
NON_AIRPORT = "Non Airport"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def minute_boundaries(start: Column | str, end: Column | str) -> Column:
    """Whole minutes between ``start`` and ``end`` after truncating both to the minute.

    10:00:59 to 10:01:01 gives 1. Computed from calendar fields, so the result
    is the same in every session time zone, across daylight-saving changes too.
    """
    s, e = _col(start), _col(end)
    days = F.datediff(F.to_date(e), F.to_date(s)).cast("long")
    return (
        days * F.lit(1440)
        + (F.hour(e) - F.hour(s)).cast("long") * F.lit(60)
        + (F.minute(e) - F.minute(s)).cast("long")
    )


def pickup_hour(ts: Column | str) -> Column:
    """Hour of day, 0 to 23, as a 64-bit integer."""
    return F.hour(_col(ts)).cast("long")


def day_type(ts: Column | str) -> Column:
    """'Weekend' for Saturday and Sunday, else 'Weekday'.

    Spark numbers Sunday 1 and Saturday 7.
    """
    return F.when(F.dayofweek(_col(ts)).isin(1, 7), F.lit(WEEKEND)).otherwise(F.lit(WEEKDAY))


def hour_start(ts: Column | str) -> Column:
    """The wall-clock hour containing ``ts``, as ``TIMESTAMP_NTZ``."""
    t = _col(ts)
    return F.make_timestamp_ntz(
        F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0)
    )


def payment_label(code: Column | str) -> Column:
    """Report label of a payment code; unknown codes and NULL are 'Other'."""
    c = _col(code)
    expr = None
    for k, label in PAYMENT_LABELS.items():
        expr = F.when(c == k, F.lit(label)) if expr is None else expr.when(c == k, F.lit(label))
    return expr.otherwise(F.lit(OTHER_PAYMENT))


def airport_label(fee: Column | str) -> Column:
    """'Airport Trip' when the airport fee is positive; zero, negative or NULL is not."""
    return F.when(_col(fee) > 0, F.lit(AIRPORT_TRIP)).otherwise(F.lit(NON_AIRPORT))


def safe_divide(a: Column | str, b: Column | str) -> Column:
    """``a / b``, NULL when ``b`` is zero or NULL (never raises under ANSI mode)."""
    return F.try_divide(_col(a), _col(b))


def tip_percent(tip: Column | str, fare: Column | str) -> Column:
    """Tip as a percentage of the fare, NULL unless the fare is positive."""
    t, f = _col(tip), _col(fare)
    return F.when(f > 0, F.try_divide(t, f) * F.lit(100))


def unguarded_tip_percent(tip: Column | str, fare: Column | str) -> Column:
    """Tip as a percentage of the fare, NULL only when the fare is zero or either is NULL."""
    return F.try_divide(_col(tip), _col(fare)) * F.lit(100)


# Stored amounts, distances and minutes are summed at this fixed point: six
# decimals, up to a trillion per value. With 18 digits a value stays a plain
# 64-bit integer inside Spark.
MEAN_DECIMAL = DecimalType(18, 6)


def rounded_mean(x: Column | str, digits: int = 2) -> Column:
    """Mean of a stored quantity (an amount, a distance, minutes), rounded halves away from zero.

    An aggregate. Values are summed as decimals, so the mean does not depend on
    the order partial sums meet in: 740.25 over 30 trips is exactly 24.675 and
    always reports 24.68, where a floating-point sum can land on either side of
    the half.
    """
    c = _col(x).cast(MEAN_DECIMAL)
    return F.round(F.try_divide(F.sum(c), F.count(c)), digits).cast("double")


def rounded_sum(x: Column | str, digits: int = 2) -> Column:
    """Sum of a stored quantity, added up as decimals and rounded once. An aggregate."""
    return F.round(F.sum(_col(x).cast(MEAN_DECIMAL)), digits).cast("double")


def rounded_mean_sql(x: str, digits: int = 2) -> str:
    """The same mean in DuckDB SQL, for reference statements.

    DuckDB divides decimals in floating point; the quotient is within one unit
    in the last place of the exact mean, so it is pinned to nine decimals before
    the decimal rounding.
    """
    return (
        f"CAST(ROUND(CAST(SUM(CAST({x} AS DECIMAL(24, 6))) / COUNT({x}) AS DECIMAL(38, 9)), {digits})"
        " AS DOUBLE)"
    )


def rounded_ratio_of_sums(num: Column | str, den: Column | str, digits: int = 2) -> Column:
    """``sum(num) / sum(den)`` rounded halves away from zero; NULL when the denominator sums to zero.

    An aggregate. Both sums are decimal, so the ratio is decided exactly, as in
    ``rounded_mean``.
    """
    n, d = F.sum(_col(num).cast(MEAN_DECIMAL)), F.sum(_col(den).cast(MEAN_DECIMAL))
    return F.round(F.try_divide(n, d), digits).cast("double")


def rounded_ratio_of_sums_sql(num: str, den: str, digits: int = 2) -> str:
    """The same ratio in DuckDB SQL, for reference statements."""
    return (
        f"CAST(ROUND(CAST(SUM(CAST({num} AS DECIMAL(24, 6))) / NULLIF(SUM(CAST({den} AS DECIMAL(24, 6))), 0)"
        f" AS DECIMAL(38, 9)), {digits}) AS DOUBLE)"
    )


def rounded_quotient(a: Column | str, b: Column | str, digits: int = 2) -> Column:
    """The quotient of two whole numbers, rounded halves away from zero; NULL when ``b`` is 0.

    Divided as decimals, so an exact half such as 201 per 200 at two digits is
    seen as one.
    """
    whole = DecimalType(20, 0)
    return F.round(F.try_divide(_col(a).cast(whole), _col(b).cast(whole)), digits).cast("double")


def rate_per_hour(amount: Column | str, minutes: Column | str, digits: int = 2) -> Column:
    """A decimal sum of amounts per hour, from whole minutes, rounded once; NULL without minutes."""
    amount = _col(amount).cast(DecimalType(28, 6)) * F.lit(60)
    return F.round(F.try_divide(amount, _col(minutes).cast(DecimalType(20, 0))), digits).cast("double")


def round_half_away(x: Column | str, digits: int = 2) -> Column:
    """Round a double to ``digits`` places, halves away from zero.

    Scales first, so the decision is made on the scaled binary value: 1.005 is
    stored just below 1.005 and becomes 1.0, while 0.125 becomes 0.13.
    """
    scale = float(10 ** digits)
    return F.round(_col(x) * F.lit(scale), 0) / F.lit(scale)
