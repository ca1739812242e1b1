"""Reports on how zones relate: travel time along chains of zones, dispatch areas, shared demand, lasting changes."""

from __future__ import annotations

from datetime import date, timedelta
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.functions.predicates import PICKUP
from fareflow.operators.cleaning import DURATION
from fareflow.operators.joins import broadcast_if_small
from fareflow.session import checkpoint_root

# Zones up to which areas are formed from one square table of trips between them.
MAX_ZONES = 5000
# Changes of a score or a time below this count as none.
TOLERANCE = 1e-10


def travel_time_via_zones(clean: DataFrame, zones: DataFrame, min_trips: int = 100) -> DataFrame:
    """The quickest chain of well-travelled zone pairs for every pair that is not one itself.

    Each pass joins the quickest chains known so far to each other, so chains may be
    twice as long after it. It ends when no pair gets quicker.
    """
    checkpoint_root(clean.sparkSession)
    places = broadcast_if_small(zones.where("Borough not in ('Unknown', 'N/A')").select(F.col("LocationID").alias("place")))
    flows = clean.where("PULocationID != DOLocationID").groupBy(F.col("PULocationID").alias("a"), F.col("DOLocationID").alias("b"))
    legs = flows.agg(F.count(F.lit(1)).alias("n"), F.avg(DURATION).alias("minutes")).where(F.col("n") >= min_trips)
    for end in ("a", "b"):
        legs = legs.join(places.withColumnRenamed("place", end), end, "left_semi")
    none = F.array().cast("array<bigint>")
    chains = legs.select("a", "b", "minutes", none.alias("via"), F.lit(True).alias("leg"), F.lit(True).alias("new")).checkpoint()
    while not chains.where("new").isEmpty():
        first = chains.select("a", F.col("b").alias("at"), F.col("minutes").alias("m1"), F.col("via").alias("v1"), F.col("new").alias("n1"))
        second = chains.select(F.col("a").alias("at"), "b", F.col("minutes").alias("m2"), F.col("via").alias("v2"), F.col("new").alias("n2"))
        # Two chains that were both known before have been joined already.
        longer = first.join(second, "at").where("a != b and (n1 or n2)")
        longer = longer.select("a", "b", (F.col("m1") + F.col("m2")).alias("minutes"), F.concat("v1", F.array("at"), "v2").alias("via"))
        best = longer.groupBy("a", "b").agg(F.min(F.struct("minutes", "via")).alias("found"))
        met = chains.join(best, ["a", "b"], "full")
        quicker = F.coalesce(F.col("found.minutes") < F.col("minutes") - TOLERANCE, F.col("minutes").isNull())
        pick = lambda c: F.when(quicker, F.col(f"found.{c}")).otherwise(F.col(c)).alias(c)
        chains = met.select("a", "b", pick("minutes"), pick("via"), F.coalesce("leg", F.lit(False)).alias("leg"), quicker.alias("new")).checkpoint()
    return chains.where("not leg").select(
        F.col("a").alias("PULocationID"), F.col("b").alias("DOLocationID"), F.col("minutes").alias("est_minutes"), F.col("via").alias("via_zones")
    )


def divided(trips: np.ndarray) -> np.ndarray:
    """The area of each zone, from the trips from each zone to each other.

    Zones move to the area that raises the score most until none does; then the two
    areas whose union raises it most are merged, and so on until nothing helps. The
    score is the share of trips inside areas less what the areas' sizes explain.
    """
    total, n = trips.sum(), len(trips)
    links = (trips + trips.T).astype(np.float64)
    ends = links.sum(axis=1)
    np.fill_diagonal(links, 0)
    area = np.arange(n)
    while True:
        moved = True
        while moved:
            moved = False
            for i in range(n):
                inside, size = np.bincount(area, links[i], n), np.bincount(area, ends, n)
                size[area[i]] -= ends[i]
                gain = (inside - inside[area[i]]) / total - ends[i] * (size - size[area[i]]) / (2 * total**2)
                best = int(np.argmax(gain))
                if gain[best] > TOLERANCE:
                    area[i], moved = best, True
        member = np.eye(n)[area]
        size = ends @ member
        gain = (member.T @ links @ member) / total - np.outer(size, size) / (2 * total**2)
        np.fill_diagonal(gain, 0)
        a, b = np.unravel_index(np.argmax(gain), gain.shape)
        if gain[a, b] <= TOLERANCE:
            return area
        area[area == b] = a


def zone_communities(clean: DataFrame) -> DataFrame:
    """Each zone's dispatch area, named by its smallest zone, with the zone's trips and those that stay in the area.

    Only the trips between zones are gathered, one number for each pair. There may be
    ``MAX_ZONES`` zones.
    """
    flows = clean.where("PULocationID is not null and DOLocationID is not null").groupBy("PULocationID", "DOLocationID").count()
    flows = flows.limit(MAX_ZONES**2 // 4 + 1).toArrow()
    start, end, n = (flows[c].to_numpy() for c in ("PULocationID", "DOLocationID", "count"))
    ids, place = np.unique(np.concatenate([start, end]), return_inverse=True)
    if len(ids) > MAX_ZONES or len(n) > MAX_ZONES**2 // 4:
        raise ValueError(f"areas are formed from at most {MAX_ZONES} zones")
    schema = "LocationID long, area_id long, total_trips long, inner_trips long"
    if not len(ids):
        return clean.sparkSession.createDataFrame([], schema)
    trips = np.zeros((len(ids), len(ids)), dtype=np.int64)
    trips[place[: len(n)], place[len(n) :]] = n
    area = divided(trips)
    same = area[:, None] == area
    own = np.diag(trips)
    least = np.array([ids[area == a].min() for a in area])
    total = trips.sum(axis=0) + trips.sum(axis=1) - own
    inner = (trips * same).sum(axis=0) + (trips * same).sum(axis=1) - own
    rows = zip(*(c.tolist() for c in (ids, least, total, inner)))
    return clean.sparkSession.createDataFrame(list(rows), schema).orderBy("area_id", "LocationID")


def period(catalog: DataFrame) -> tuple[date, date] | None:
    """The first day of the earliest month in the catalog and the day after the latest; none without a month."""
    start, end = catalog.agg(F.min("trip_month"), F.add_months(F.max("trip_month"), 1)).first()
    return start and (start, end)


def _products(cells: pa.Table) -> pa.Table:
    """For every two zones of a day the sum, over its hours, of the products of their trips."""
    hours, zones, n = (cells[c].to_numpy() for c in ("hour", "zone", "n"))
    ids, at = np.unique(zones, return_inverse=True)
    table = np.zeros((24, len(ids)), dtype=np.int64)
    table[hours, at] = n
    sums = table.T @ table
    a, b = np.nonzero(np.triu(sums))
    return pa.table({"zone_a": ids[a], "zone_b": ids[b], "xy": sums[a, b]})


def zone_demand_correlation(clean: DataFrame, catalog: DataFrame) -> DataFrame:
    """The correlation of hourly clean trips for every two pickup zones over the catalog's months.

    Trips are counted by zone and hour. Each day's hours are multiplied as one block,
    and the blocks' products are added up as whole numbers.
    """
    schema = "zone_a long, zone_b long, correlation double"
    span = period(catalog)
    if span is None:
        return clean.sparkSession.createDataFrame([], schema)
    hours = (span[1] - span[0]).days * 24
    cells = clean.where("PULocationID is not null").groupBy(
        F.to_date(PICKUP).alias("day"), F.hour(PICKUP).alias("hour"), F.col("PULocationID").alias("zone")
    ).agg(F.count(F.lit(1)).alias("n"))
    cells = cells.where((F.col("day") >= F.lit(span[0])) & (F.col("day") < F.lit(span[1])))
    checkpoint_root(clean.sparkSession)
    cells = cells.checkpoint()
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    products = cells.groupBy("day").applyInArrow(_products, "zone_a long, zone_b long, xy long")
    products = products.groupBy("zone_a", "zone_b").agg(F.sum("xy").alias("xy")).checkpoint()
    sums = cells.groupBy("zone").agg(F.sum("n").alias("x"))
    squares = products.where("zone_a = zone_b").select(F.col("zone_a").alias("zone"), F.col("xy").alias("xx"))
    spread = hours * exact("xx") - exact("x") * exact("x")
    zones = sums.join(squares, "zone").withColumn("spread", spread).where("spread > 0").drop("xx")
    a, b = (zones.select(*[F.col(c).alias(f"{c}_{end}") for c in zones.columns]) for end in "ab")
    pairs = a.join(broadcast_if_small(b), F.col("zone_a") < F.col("zone_b")).join(products, ["zone_a", "zone_b"], "left")
    shared = hours * F.coalesce(exact("xy"), F.lit(0).cast("decimal(19,0)")) - exact("x_a") * exact("x_b")
    size = F.sqrt(F.col("spread_a").cast("double")) * F.sqrt(F.col("spread_b").cast("double"))
    found = pairs.select("zone_a", "zone_b", F.round(shared.cast("double") / size, 4).alias("correlation"))
    return found.orderBy(F.desc("correlation"), "zone_a", "zone_b")


def level_runs(counts: list[int], min_weeks: int) -> list[int]:
    """Where new runs begin when the weeks are divided into runs of steady demand at the smallest cost.

    A boundary costs 4 ln n. A run of S trips in L weeks saves 2 S ln(S / L). Of equally
    cheap divisions the one with fewer boundaries counts, then the one with earlier ones.
    """
    n = len(counts)
    sums = np.concatenate([[0], np.cumsum(counts)]).tolist()
    best: list[tuple[float, list[int]] | None] = [(0.0, [])] + [None] * n
    for end in range(min_weeks, n + 1):
        for start in range(end - min_weeks + 1):
            if best[start] is None:
                continue
            trips = sums[end] - sums[start]
            cost = best[start][0] - (2 * trips * log(trips / (end - start)) if trips else 0) + (4 * log(n) if start else 0)
            cuts = best[start][1] + ([start] if start else [])
            known = best[end]
            slack = 1e-12 * max(1.0, abs(cost))
            if known is None or cost < known[0] - slack or (cost <= known[0] + slack and (len(cuts), cuts) < (len(known[1]), known[1])):
                best[end] = cost, cuts
    return best[n][1] if best[n] else []


def demand_level_shifts(clean: DataFrame, catalog: DataFrame, min_weeks: int = 4) -> DataFrame:
    """Mondays on which a pickup zone's weekly clean trips changed lastingly, with the mean before and after.

    Weeks are whole ones, Monday to Sunday, inside the catalog's months. A zone's weeks
    are few, so they are gathered and divided together.
    """
    schema = "PULocationID long, shift_date date, weekly_before double, weekly_after double"
    span = period(catalog)
    first = span and span[0] + timedelta(days=-span[0].weekday() % 7)
    weeks = (span[1] - first).days // 7 if span else 0
    if weeks <= 0:
        return clean.sparkSession.createDataFrame([], schema)
    week = F.floor(F.datediff(F.to_date(PICKUP), F.lit(first)) / 7).cast("int")
    counted = clean.where("PULocationID is not null").groupBy("PULocationID", week.alias("week")).agg(F.count(F.lit(1)).alias("n"))
    counted = counted.where(F.col("week").between(0, weeks - 1))
    series = counted.groupBy("PULocationID").agg(F.map_from_entries(F.collect_list(F.struct("week", "n"))).alias("trips"))

    def shifts(trips):
        counts = [trips.get(i, 0) for i in range(weeks)]
        edges = [0, *level_runs(counts, min_weeks), weeks]
        means = [sum(counts[a:b]) / (b - a) for a, b in zip(edges, edges[1:])]
        return list(zip(edges[1:-1], means, means[1:]))

    found = series.select("PULocationID", F.explode(F.udf(shifts, "array<struct<week: int, before: double, after: double>>")("trips")).alias("s"))
    start = F.date_add(F.lit(first), F.col("s.week") * 7).alias("shift_date")
    return found.select("PULocationID", start, F.col("s.before").alias("weekly_before"), F.col("s.after").alias("weekly_after")).orderBy("PULocationID", "shift_date")
