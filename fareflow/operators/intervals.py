"""Open intervals and gaps, found from sorted pieces of time that no single task has to hold together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def peak_open_by_date(intervals: DataFrame, start: str, end: str) -> DataFrame:
    """``date``, the largest number of intervals open at one instant of it, ``peak``, and the earliest such instant, ``peak_at``.

    An interval is open from its start, included, to its end, excluded, and must not
    be empty. It is cut at each midnight. Starts and ends are added up by the minute,
    so a running sum inside a minute and one over a date's 1,440 minutes suffice,
    however many intervals a date has.
    """

    def change(at: Column, by: int) -> Column:
        return F.struct(at.alias("at"), F.lit(by).cast("long").alias("by"))

    last = F.to_date(F.col(end) - F.expr("INTERVAL '0.000001' SECOND"))
    days = intervals.select(start, end, F.explode(F.sequence(F.to_date(start), last)).alias("date"))
    opens = F.greatest(F.col(start), F.col("date").cast("timestamp_ntz"))
    closes = F.when(F.col(end) < F.date_add("date", 1).cast("timestamp_ntz"), F.col(end))
    changes = days.select("date", F.explode(F.array(change(opens, 1), change(closes, -1))).alias("e")).select("date", "e.*")
    minute = (F.hour("at") * 60 + F.minute("at")).alias("minute")
    changes = changes.where("at is not null").groupBy("date", minute, "at").agg(F.sum("by").alias("by"))
    so_far = Window.partitionBy("date", "minute").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    running = changes.withColumn("open", F.sum("by").over(so_far))
    # The least pair has the largest number and of equal ones the earliest instant.
    minutes = running.groupBy("date", "minute").agg(F.sum("by").alias("by"), F.min(F.struct((-F.col("open")).alias("less"), "at")).alias("top"))
    before = Window.partitionBy("date").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    carried = minutes.withColumn("carried", F.coalesce(F.sum("by").over(before), F.lit(0)))
    peak = F.min(F.struct((F.col("top.less") - F.col("carried")).alias("less"), "top.at"))
    return carried.groupBy("date").agg(peak.alias("p")).select("date", (-F.col("p.less")).alias("peak"), F.col("p.at").alias("peak_at"))


def longest_gaps(events: DataFrame, key: str, at: str, months: DataFrame) -> DataFrame:
    """Each key's longest stretch without an event in each of the ``months``, with the number of ``events`` there.

    ``months`` has ``month``, the first day of each. A month without an event is one
    stretch. Of equally long ones the earliest counts. Events are sorted within their
    hour, and the hours of a month then joined by their first and last events.
    """
    hour = [F.to_date(at).alias("day"), F.hour(at).alias("hour")]
    counted = events.groupBy(key, *hour, F.col(at).alias("at")).agg(F.count(F.lit(1)).alias("n"))
    within = counted.withColumn("before", F.lag("at").over(Window.partitionBy(key, "day", "hour").orderBy("at")))

    def longest(start: Column | str, end: Column | str) -> Column:
        """The least struct has the largest gap and of equal ones the earliest."""
        start, end = (F.col(c) if isinstance(c, str) else c for c in (start, end))
        return F.when(start.isNotNull(), F.struct((start - end).alias("less"), start.alias("start"), end.alias("end")))

    hours = within.groupBy(key, F.trunc("day", "month").alias("month"), "day", "hour").agg(
        F.sum("n").alias("n"), F.min("at").alias("first"), F.max("at").alias("last"), F.min(longest("before", "at")).alias("inner")
    )
    edge = lambda day: day.cast("timestamp_ntz")
    so_far = F.lag("last", 1).over(Window.partitionBy(key, "month").orderBy("day", "hour"))
    hours = hours.withColumn("outer", longest(F.coalesce(so_far, edge(F.col("month"))), "first"))
    found = hours.groupBy(key, "month").agg(F.sum("n").alias("events"), F.max("last").alias("last"), F.min(F.least("inner", "outer")).alias("gap"))
    every = events.select(key).distinct().join(F.broadcast(months.select("month").distinct()), how="cross")
    met = every.join(found, [key, "month"], "left")
    rest = longest(F.coalesce("last", edge(F.col("month"))), edge(F.add_months("month", 1)))
    met = met.withColumn("gap", F.least("gap", rest))
    return met.select(key, "month", F.coalesce("events", F.lit(0)).alias("events"), F.col("gap.start").alias("gap_start"), F.col("gap.end").alias("gap_end"))
