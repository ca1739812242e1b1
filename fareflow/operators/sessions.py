"""Gap-based sessions per key, computed without gathering a key in one task.

A session of a key is a maximal run of its events in time order where each
event comes at most ``gap`` after the previous one; equal times join. The
session ends ``gap`` after its last event.

A busy key can hold a large share of all events, so the work is spread by
(key, hour bucket): events are first reduced to distinct (key, time) counts,
sessions are opened inside each bucket with a window over that bucket only,
and the state that crosses bucket edges (the previous bucket's last event and
last session start) comes from a window over per-bucket summaries, which is
as long as the number of hours, not events. NULL keys form their own group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareflow.functions.columns import hour_start

_KEYS = ["_k_null", "_k", "_b"]


def gap_sessions(events: DataFrame, key: str, ts: str, gap_minutes: int = 10) -> DataFrame:
    """One row per session: ``key``, ``session_start``, ``session_end``, ``trips``."""
    gap = F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    key_type = events.schema[key].dataType
    points = (
        events.where(F.col(ts).isNotNull())
        .groupBy(
            F.col(key).isNull().alias("_k_null"),
            F.coalesce(F.col(key), F.lit(0).cast(key_type)).alias("_k"),
            F.col(ts).alias("_t"),
        )
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_b", hour_start("_t"))
    )
    per_key = Window.partitionBy("_k_null", "_k").orderBy("_b")
    prev_bucket_end = (
        points.groupBy(*_KEYS)
        .agg(F.max("_t").alias("_bmax"))
        .select(*_KEYS, F.lag("_bmax").over(per_key).alias("_prev_b"))
    )
    in_bucket = Window.partitionBy(*_KEYS).orderBy("_t")
    prev = F.coalesce(F.lag("_t").over(in_bucket), F.col("_prev_b"))
    opened = (
        points.join(prev_bucket_end, _KEYS)
        .withColumn("_start", prev.isNull() | (F.col("_t") > prev + gap))
        .withColumn(
            "_start_in_b",
            F.max(F.when(F.col("_start"), F.col("_t"))).over(
                in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
        )
    )
    carried = (
        opened.groupBy(*_KEYS)
        .agg(F.max(F.when(F.col("_start"), F.col("_t"))).alias("_last_start"))
        .select(
            *_KEYS,
            F.last("_last_start", ignorenulls=True)
            .over(per_key.rowsBetween(Window.unboundedPreceding, -1))
            .alias("_carried"),
        )
    )
    assigned = opened.join(carried, _KEYS).withColumn(
        "session_start", F.coalesce("_start_in_b", "_carried")
    )
    return assigned.groupBy("_k_null", "_k", "session_start").agg(
        (F.max("_t") + gap).alias("session_end"), F.sum("_n").cast("long").alias("trips")
    ).select(
        F.when(~F.col("_k_null"), F.col("_k")).alias(key),
        "session_start",
        "session_end",
        "trips",
    )


def merged_sessions(sessions: DataFrame, key: str) -> DataFrame:
    """Sessions of several sets of events as those of all events together.

    Takes and returns the columns of ``gap_sessions``. Two sessions of a key join
    where one begins no later than the other ends. Within one set they lie more
    than the gap apart, so a key has at most as many as fit into its time span,
    however many events it has.
    """
    in_order = Window.partitionBy(key).orderBy("session_start", "session_end")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    opens = F.coalesce(F.col("session_start") > F.max("session_end").over(before), F.lit(True))
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first = F.max(F.when(F.col("_opens"), F.col("session_start"))).over(so_far)
    return (
        sessions.withColumn("_opens", opens)
        .withColumn("_first", first)
        .groupBy(key, "_first")
        .agg(F.max("session_end").alias("session_end"), F.sum("trips").alias("trips"))
        .select(key, F.col("_first").alias("session_start"), "session_end", "trips")
    )
