"""Reports on single trip records: near repeats, and samples for an audit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareflow.functions.predicates import DROPOFF, PICKUP
from fareflow.operators.joins import broadcast_if_small
from fareflow.session import checkpoint_root
from fareflow.sources.schema import RAW_TRIP_COLUMNS

NEAR_SECONDS = 120
NEAR_CENTS = 100
# The longer a stretch of time, the fewer records lie near its edges: about two in so many.
REACHES_PER_STRETCH = 100
SAMPLE_SIZE = 100
SEED = 20240101
# The more bins, the fewer receipts are put in order: about one in so many.
BINS_PER_DRAW = 100


def near_repeat_trips(raw: DataFrame, seconds: int = NEAR_SECONDS, cents: int = NEAR_CENTS) -> DataFrame:
    """Records with near repeats, and their number: same vendor and zones, pickups and totals close together.

    Exact copies count as one record. Records without any other close in time are
    left out first. The others are counted by vendor, zones, pickup and total, and
    each record is compared with such points of its own time slot and the two beside it.
    """
    shown = ["VendorID", PICKUP, DROPOFF, "PULocationID", "DOLocationID", "total_amount", "source_file"]
    same = ["VendorID", "PULocationID", "DOLocationID"]
    whole = F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in RAW_TRIP_COLUMNS]).alias("whole")
    day = F.datediff(F.to_date(PICKUP), F.lit("1970-01-01").cast("date")).cast("long")
    second = day * 86400 + F.hour(PICKUP) * 3600 + F.minute(PICKUP) * 60 + F.second(PICKUP)
    full = raw.where(" and ".join(f"{c} is not null" for c in (*same, PICKUP, "total_amount"))).select(*shown, whole)
    records = _close_in_time(full, same, second, seconds).distinct()
    # With the same filter and columns in all that is made of them, the records are read and shuffled once.
    points = records.withColumns({"cents": F.round(F.round("total_amount", 2) * 100).cast("long"), "slot": F.floor(second / seconds)})
    points = points.where("cents is not null and slot is not null")
    key = [*same, "slot", PICKUP, "cents"]
    own = points.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
    beside = F.explode(F.array(*[F.col("slot") + i for i in (-1, 0, 1)])).alias("slot")
    other = own.select(*same, F.col(PICKUP).alias("at"), F.col("cents").alias("amount"), F.col("n").alias("others"), beside)
    reach = F.make_dt_interval(secs=F.lit(seconds))
    near = F.col("at").between(F.col(PICKUP) - reach, F.col(PICKUP) + reach) & (F.abs(F.col("amount") - F.col("cents")) <= cents)
    found = own.join(other, [*same, "slot"]).where(near).groupBy(*key, "n").agg((F.sum("others") - 1).alias("near_repeats"))
    return points.join(found.where("near_repeats > 0"), key).select(*shown, "near_repeats")


def _close_in_time(records: DataFrame, same: list[str], second: Column, seconds: int) -> DataFrame:
    """The records that may have another one with equal ``same`` columns within ``seconds``.

    Each is compared with the one before and the one after it in a stretch of time,
    so a busy pair of zones is dealt to many tasks. Records near the edge of a
    stretch all stay, as their neighbours may lie beyond it.
    """
    length = seconds * REACHES_PER_STRETCH
    order = Window.partitionBy(*same, F.floor(second / length)).orderBy(PICKUP)
    reach = F.make_dt_interval(secs=F.lit(seconds))
    beside = {"before": F.lag(PICKUP).over(order), "after": F.lead(PICKUP).over(order)}
    edge = ~F.pmod(second, F.lit(length)).between(seconds, length - seconds - 1)
    close = (F.col("before") >= F.col(PICKUP) - reach) | (F.col("after") <= F.col(PICKUP) + reach)
    return records.withColumns(beside).where(edge | close).drop(*beside)


def receipt_audit_sample(raw: DataFrame, sample_size: int = SAMPLE_SIZE, seed: int = SEED) -> DataFrame:
    """``sample_size`` receipts of each file, drawn one after another with a chance in proportion to their total.

    Each receipt waits for a random time that is the shorter the larger its total,
    and the first ones are drawn. The time comes from a hash of the row and the seed,
    so it does not depend on where the row stands. Of equal rows only the earliest
    times are made, one after another, as no more can be drawn. Only rows that may
    be among the first are grouped and put in order.
    """
    values = [F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in RAW_TRIP_COLUMNS]
    receipts = raw.where("total_amount > 0").withColumn("row", F.xxhash64(*values))

    def wait(i, amount):
        chance = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("row"), i), 11) + F.lit(0.5)) / F.lit(2.0**53)
        return -F.log(chance) / amount

    early = _early_receipts(receipts, wait(F.lit(1).cast("long"), F.col("total_amount")), sample_size)
    groups = early.groupBy("source_file", "row").agg(F.count(F.lit(1)).alias("copies"), F.first(F.struct(*RAW_TRIP_COLUMNS)).alias("receipt"))
    counts = F.sequence(F.lit(1).cast("long"), F.least("copies", F.lit(sample_size)))
    times = F.transform(counts, lambda i: wait(i, F.col("receipt.total_amount") * (F.col("copies") - i + 1)))
    summed = F.transform(times, lambda _, i: F.aggregate(F.slice(times, 1, i + 1), F.lit(0.0), lambda a, x: a + x))
    drawn = groups.select("source_file", "row", "receipt", F.posexplode(F.when(F.col("copies") > 1, summed).otherwise(times)).alias("copy", "time"))
    order = Window.partitionBy("source_file").orderBy("time", "row", "copy")
    first = drawn.withColumn("draw", F.row_number().over(order).cast("long")).where(F.col("draw") <= sample_size)
    return first.select("receipt.*", "draw").orderBy("source_file", "draw")


def _early_receipts(receipts: DataFrame, alone: Column, sample_size: int) -> DataFrame:
    """The receipts that may be among the first ``sample_size`` of their file, with all their copies.

    ``alone`` is the time that a row waits if it has no copies; with n copies the first
    of them waits an n-th of it. Rows are dealt into bins by their hash. The earliest
    rows of ``sample_size`` bins are as many different receipts, so nothing later than
    the last of them is drawn. A row has at most as many copies as its bin has rows.
    """
    timed = receipts.withColumns({"alone": alone, "bin": F.pmod("row", F.lit(BINS_PER_DRAW * sample_size))})
    bins = timed.groupBy("source_file", "bin").agg(F.count(F.lit(1)).alias("n"), F.min("alone").alias("earliest"))
    checkpoint_root(receipts.sparkSession)
    bins = bins.checkpoint()
    last = bins.groupBy("source_file").agg(F.get(F.sort_array(F.collect_list("earliest")), F.lit(sample_size - 1)).alias("last"))
    # A little later than the bound, as times are rounded. Files with fewer bins have no bound.
    bounds = bins.join(last, "source_file").select("source_file", "bin", (F.col("last") * F.col("n") * F.lit(1 + 1e-9)).alias("bound"))
    may_be_drawn = F.col("bound").isNull() | (F.col("alone") <= F.col("bound"))
    return timed.join(broadcast_if_small(bounds), ["source_file", "bin"]).where(may_be_drawn)
