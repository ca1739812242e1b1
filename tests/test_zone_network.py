"""Chains, areas, shared demand and lasting changes of zones, against plain Python."""

import random
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import combinations
from math import log

import numpy as np
import pytest

from fareflow.operators import cleaning
from fareflow.plans import zone_network as zn
from tests.helpers import raw_frame, trip, zones_frame


def _valid(spark, rows):
    return cleaning.valid_trips(raw_frame(spark, rows))


def _catalog(spark, *months):
    return spark.createDataFrame([(str(m), m) for m in months], "file_name string, trip_month date")


def test_chains_are_the_quickest(spark):
    rng = random.Random(3)
    legs = {(a, b): rng.randrange(5, 60) for a in range(1, 12) for b in range(1, 12) if a != b and (abs(a - b) == 1 or rng.random() < 0.1)}
    rows = [trip(PULocationID=a, DOLocationID=b, minutes=m + d) for (a, b), m in legs.items() for d in (0, 1)]
    rows += [trip(PULocationID=1, DOLocationID=11, minutes=3), trip(PULocationID=5, DOLocationID=99, minutes=3)] + [trip(PULocationID=20, DOLocationID=i, minutes=1) for i in (1, 1, 2, 2)]
    legs = {k: m + 0.5 for k, m in legs.items()} | ({} if (1, 11) not in legs else {(1, 11): (2 * legs[1, 11] + 1 + 3) / 3})
    zones = zones_frame(spark, [(i, "Unknown" if i == 20 else "Centre", "z", None) for i in (*range(1, 12), 20)])
    best = {(a, b): legs.get((a, b), float("inf")) for a in range(1, 12) for b in range(1, 12)}
    for k in range(1, 12):
        for a, b in best:
            best[a, b] = min(best[a, b], best[a, k] + best[k, b])
    found = {(r[0], r[1]): r for r in zn.travel_time_via_zones(_valid(spark, rows), zones, min_trips=2).collect()}
    assert set(found) == {(a, b) for a, b in best if a != b and (a, b) not in legs}
    for (a, b), r in found.items():
        stops = [a, *r["via_zones"], b]
        assert r["est_minutes"] == pytest.approx(best[a, b]) == pytest.approx(sum(legs[x] for x in zip(stops, stops[1:])))


def test_no_move_and_no_merger_improves_the_areas(spark):
    rng = random.Random(9)
    rows = []
    for _ in range(1500):
        a = rng.randrange(24)
        b = rng.choice([z for z in range(24) if z % 4 == a % 4]) if rng.random() < 0.6 else rng.randrange(24)
        rows.append((a * 10, b * 10))
    found = zn.zone_communities(_valid(spark, [trip(PULocationID=a, DOLocationID=b) for a, b in rows] + [trip(PULocationID=None)])).collect()
    area = {r["LocationID"]: r["area_id"] for r in found}
    assert [(r["area_id"], r["LocationID"]) for r in found] == sorted((r["area_id"], r["LocationID"]) for r in found)
    for r in found:
        z = r["LocationID"]
        assert r["area_id"] == min(k for k, v in area.items() if v == r["area_id"])
        assert r["total_trips"] == sum(z in t for t in rows)
        assert r["inner_trips"] == sum(z in t and area[t[0]] == area[t[1]] for t in rows)

    def score(area):
        inner, ends = Counter(), Counter()
        for a, b in rows:
            inner[area[a]] += area[a] == area[b]
            ends.update([area[a], area[b]])
        return sum(inner[k] / len(rows) - (e / (2 * len(rows))) ** 2 for k, e in ends.items())

    own, groups = score(area), sorted(set(area.values()))
    assert len(groups) > 1
    assert all(score(area | {z: g}) <= own + 1e-9 for z in area for g in (*groups, -1))
    assert all(score({z: a if g == b else g for z, g in area.items()}) <= own + 1e-9 for a, b in combinations(groups, 2))


def test_correlations_equal_those_of_full_series(spark):
    rng = random.Random(1)
    start = datetime(2024, 2, 1)
    rows = [(rng.choice([1, 2, 3, 7]), start + timedelta(hours=min(rng.randrange(29 * 24), rng.randrange(29 * 24)), minutes=5)) for _ in range(3000)]
    rows += [(2, at) for z, at in rows if z == 1][:500] + [(9, start - timedelta(hours=1)), (8, start + timedelta(days=29))]
    clean = _valid(spark, [trip(PULocationID=z, tpep_pickup_datetime=at, minutes=5) for z, at in rows])
    series = {z: np.zeros(29 * 24) for z in (1, 2, 3, 7)}
    for z, at in rows:
        if z in series:
            series[z][int((at - start).total_seconds() // 3600)] += 1
    expected = {(a, b): np.corrcoef(series[a], series[b])[0, 1] for a, b in combinations(series, 2)}
    found = zn.zone_demand_correlation(clean, _catalog(spark, date(2024, 2, 1))).collect()
    assert {(r["zone_a"], r["zone_b"]): r["correlation"] for r in found} == {k: pytest.approx(v, abs=6e-5) for k, v in expected.items()}
    assert [r["correlation"] for r in found] == sorted((r["correlation"] for r in found), reverse=True)


def test_shifts_equal_a_search_of_all_divisions(spark):
    rng = random.Random(7)
    first, weeks = date(2024, 1, 1), 17
    levels = {1: [3] * 8 + [12] * 9, 2: [5] * 17, 3: [0] * 5 + [9] * 6 + [1] * 6, 4: [rng.randrange(15) for _ in range(weeks)]}
    rows = [
        trip(PULocationID=z, tpep_pickup_datetime=datetime(2024, 1, 1, 9) + timedelta(days=7 * w + rng.randrange(7)), minutes=5)
        for z, counts in levels.items() for w, n in enumerate(counts) for _ in range(n)
    ]
    rows.append(trip(PULocationID=1, tpep_pickup_datetime=datetime(2024, 4, 30), minutes=5))
    expected = []
    for z, counts in levels.items():
        options = []
        for k in range(4):
            for cuts in combinations(range(1, weeks), k):
                edges = [0, *cuts, weeks]
                runs = [counts[a:b] for a, b in zip(edges, edges[1:])]
                if min(map(len, runs)) >= 4:
                    cost = 4 * log(weeks) * k - sum(2 * sum(r) * log(sum(r) / len(r)) for r in runs if sum(r))
                    options.append((round(cost, 8), k, cuts, [sum(r) / len(r) for r in runs]))
        _, _, cuts, means = min(options)
        expected += [(z, first + timedelta(days=7 * c), means[i], means[i + 1]) for i, c in enumerate(cuts)]
    found = zn.demand_level_shifts(_valid(spark, rows), _catalog(spark, first, date(2024, 4, 1)))
    assert [tuple(r) for r in found.collect()] == expected and len(expected) >= 3


def test_no_trips_and_no_catalog(spark):
    none, catalog = _valid(spark, []), _catalog(spark)
    assert zn.zone_communities(none).collect() == zn.travel_time_via_zones(none, zones_frame(spark, [])).collect() == []
    for months in (catalog, _catalog(spark, date(2024, 1, 1))):
        assert zn.zone_demand_correlation(none, months).collect() == zn.demand_level_shifts(none, months).collect() == []
