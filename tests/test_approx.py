from fareflow.operators import approx, cleaning
from fareflow.sources.tables import TripTables
from tests.helpers import raw_frame, trip


def test_quantiles_fall_within_their_rank_band(spark, mid_dir):
    t = TripTables.from_dir(spark, mid_dir)
    clean = cleaning.clean_trips(cleaning.valid_trips(t.trips))
    got = {r["day_type"]: r for r in approx.duration_quantiles(clean).collect()}
    for day_type, row in got.items():
        values = sorted(r[0] for r in clean.where(f"day_type = '{day_type}'").select("trip_duration_min").collect())
        n = len(values)
        assert row["total_trips"] == n
        for q, name in ((0.5, "p50_min"), (0.9, "p90_min"), (0.99, "p99_min")):
            v = row[name]
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.001 * n <= q * n <= hi + 0.001 * n


def test_distinct_routes_within_five_percent(spark, mid_dir):
    t = TripTables.from_dir(spark, mid_dir)
    valid = cleaning.valid_trips(t.trips, t.catalog)
    exact = {
        r["source_month"]: r["n"]
        for r in valid.where("PULocationID IS NOT NULL AND DOLocationID IS NOT NULL")
        .select("source_month", "PULocationID", "DOLocationID")
        .distinct()
        .groupBy("source_month")
        .count()
        .withColumnRenamed("count", "n")
        .collect()
    }
    for r in approx.distinct_routes_by_month(valid).collect():
        assert abs(r["distinct_routes"] - exact[r["source_month"]]) <= 0.05 * exact[r["source_month"]]


def test_zone_medians_fall_within_their_rank_band(spark, odd_dir):
    t = TripTables.from_dir(spark, odd_dir)
    clean = cleaning.clean_trips(cleaning.valid_trips(t.trips))
    for row in approx.zone_fare_medians(clean).where("PULocationID IN (161, 140)").collect():
        values = sorted(
            r[0] for r in clean.where(f"PULocationID = {row['PULocationID']} AND total_amount IS NOT NULL")
            .select("total_amount").collect()
        )
        m = len(values)
        v = row["median_total_usd"]
        lo = sum(1 for x in values if x < v)
        hi = sum(1 for x in values if x <= v)
        assert lo - 0.01 * m <= m / 2 <= hi + 0.01 * m


def test_zone_medians_are_values_of_the_zone(spark):
    # Zone 1: totals 1, 2, 2, 9 and one unknown, tips of 10 % and 50 %. Zone 2 has no totals at all.
    rows = [trip(total_amount=a, tip_amount=t) for a, t in [(1.0, 1.0), (2.0, 5.0), (2.0, None), (9.0, None), (None, None)]]
    rows += [trip(PULocationID=None, total_amount=3.0, tip_amount=0.0), trip(PULocationID=2, total_amount=None, tip_amount=None)]
    found = approx.zone_fare_medians(cleaning.valid_trips(raw_frame(spark, rows))).collect()
    assert [tuple(r) for r in found] == [(1, 5, 2.0, 10.0), (2, 1, None, None), (None, 1, 3.0, 0.0)]
