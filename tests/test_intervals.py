"""Trips under way at once and the moving threshold, against plain Python."""

import random
from datetime import datetime, timedelta
from statistics import mean, stdev

from fareflow.operators import cleaning
from fareflow.plans import fleet
from tests.helpers import BASE, raw_frame, trip

DAY = timedelta(days=1)


def test_peaks_equal_a_count_at_every_start(spark):
    rng = random.Random(2)
    spans = []
    for _ in range(250):
        start = datetime(2024, 2, 27, 12) + timedelta(seconds=rng.randrange(3 * 86400), microseconds=rng.choice([0, 0, 1, 999_999]))
        spans.append((start, start + timedelta(minutes=rng.randrange(1, 600))))
    midnight = datetime(2024, 3, 5)
    spans += [(midnight - timedelta(minutes=9), midnight), (midnight + DAY, midnight + 3 * DAY), (midnight + DAY, midnight + DAY + timedelta(hours=1))]
    spans += spans[:20]
    found = fleet.peak_concurrent_trips(raw_frame(spark, [trip(tpep_pickup_datetime=a, tpep_dropoff_datetime=b) for a, b in spans]))
    expected = []
    for date in (datetime(2024, 2, 27) + i * DAY for i in range(12)):
        instants = {date, *(a for a, _ in spans if date <= a < date + DAY)}
        best = max((sum(a <= at < b for a, b in spans), -(at - date), at) for at in instants)
        if best[0]:
            expected.append((date.date(), best[0], best[2]))
    assert [tuple(r) for r in found.collect()] == expected


def test_each_month_restates_earlier_ones(spark):
    rng = random.Random(5)
    months = {f"m{i}": datetime(2024, i, 1).date() for i in range(1, 7)}
    longest = {"m1": 0, "m2": 30, "m3": 200, "m4": 40, "m6": 90}
    rows = [("m2", 5), ("m9", 7)] + [(m, rng.randrange(0, top) if rng.random() < 0.2 else rng.randrange(5, 20)) for m, top in longest.items() if top for _ in range(80)]
    raw = raw_frame(spark, [trip(source_file=m, minutes=d, seconds=30) for m, d in rows])
    catalog = spark.createDataFrame(list(months.items()), "file_name string, trip_month date")
    found = fleet.threshold_restatement_by_month(cleaning.valid_trips(raw, catalog), catalog).collect()
    bound, expected = None, []
    for i, month in enumerate(sorted(months.values())):
        known = [d for m, d in rows if m in months and months[m] <= month]
        before, bound = bound, mean(known) + 3 * stdev(known) if len(known) > 1 else None
        clean = lambda d, top: top is not None and 1 <= d <= top
        restated = sum(clean(d, bound) != clean(d, before) for m, d in rows if m in months and months[m] < month)
        expected.append((month, len(known), bound, sum(clean(d, bound) for d in known), restated))
    assert [(r[0], r[1], r[3], r[4]) for r in found] == [(e[0], e[1], e[3], e[4]) for e in expected]
    assert all((r[2] is None) == (e[2] is None) and abs((r[2] or 0) - (e[2] or 0)) < 1e-9 for r, e in zip(found, expected))
    assert any(e[4] for e in expected)


def test_percentiles_are_durations_of_trips(spark):
    """Half of these trips take 5 minutes and half 90, so the middle lies between two durations."""
    rows = [trip(PULocationID=1, DOLocationID=2, minutes=m) for m in (5, 5, 5, 90, 90, 91)]
    found = fleet.zone_pair_travel_time(cleaning.valid_trips(raw_frame(spark, rows)), min_trips=6)
    assert [(r["p50_min"], r["p90_min"]) for r in found.collect()] == [(5.0, 91.0)]


def test_longest_gaps_equal_a_walk_over_sorted_pickups(spark):
    rng = random.Random(8)
    months = [datetime(2024, m, 1) for m in (1, 2, 4, 12)]
    rows = [(v, datetime(2023, 12, 30) + timedelta(seconds=rng.randrange(70 * 86400), microseconds=rng.choice([0, 1]))) for v in (1, 1, 1, 2) for _ in range(60)]
    rows += [(6, datetime(2020, 1, 1)), (None, months[0]), (2, months[1]), (2, None)] + rows[:30]
    raw = raw_frame(spark, [trip(VendorID=v, tpep_pickup_datetime=at, tpep_dropoff_datetime=BASE) for v, at in rows])
    catalog = spark.createDataFrame([(str(i), m.date()) for i, m in enumerate([*months, months[0]])], "file_name string, trip_month date")
    expected = []
    for v in (1, 2, 6):
        for start in months:
            end = (start + 31 * DAY).replace(day=1)
            own = sorted(at for o, at in rows if o == v and at and start <= at < end)
            edges = [start, *own, end]
            gap, first = max(((b - a), -i) for i, (a, b) in enumerate(zip(edges, edges[1:])))
            expected.append((v, start.date(), len(own), edges[-first], edges[-first] + gap, gap // timedelta(seconds=1)))
    assert [tuple(r) for r in fleet.trip_gap_by_vendor(raw, catalog).collect()] == expected
