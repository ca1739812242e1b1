"""Near repeats and audit samples against plain Python."""

import random
from collections import Counter
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from fareflow.operators import records
from tests.helpers import BASE, raw_frame, trip


def test_near_repeats_equal_a_comparison_of_all_records(spark):
    rng = random.Random(4)
    rows = [
        trip(
            VendorID=rng.choice([1, 2, None]), PULocationID=rng.choice([1, 1, 1, 3]), tip_amount=rng.choice([1.0, None]),
            tpep_pickup_datetime=BASE + timedelta(seconds=rng.randrange(1500), microseconds=rng.choice([0, 0, 1])), minutes=9,
            total_amount=rng.choice([None, -5.0, 10.0, 10.004, 10.995, 11.0, 11.01, 12.0, 1e6]), source_file=rng.choice("ab"),
        )
        for _ in range(300)
    ]
    rows += rows[:60]
    own = sorted(set(rows), key=str)
    cents = lambda r: round(r[16] * 100 + 1e-9)
    near = lambda a, b: a[0] == b[0] and a[7:9] == b[7:9] and abs(a[1] - b[1]) <= timedelta(seconds=120) and abs(cents(a) - cents(b)) <= 100
    full = [r for r in own if None not in (r[0], r[7], r[8], r[1], r[16])]
    expected = Counter()
    for i, r in enumerate(full):
        n = sum(near(r, o) for j, o in enumerate(full) if j != i)
        if n:
            expected[(r[0], r[1], r[2], r[7], r[8], r[16], r[19], n)] += 1
    found = Counter(tuple(r) for r in records.near_repeat_trips(raw_frame(spark, rows).repartition(5)).collect())
    assert found == expected and len(found) > 50


def test_near_repeats_are_found_across_the_edges_of_stretches(spark):
    """Pairs of pickups around an edge: those 120 seconds apart are near repeats, those 121 seconds apart are not."""
    stretch = records.NEAR_SECONDS * records.REACHES_PER_STRETCH
    edge = datetime(1970, 1, 1) + timedelta(seconds=stretch * 142_000)
    rows = []
    for i in range(122):
        first = edge - timedelta(seconds=i)
        rows += [trip(PULocationID=i, tpep_pickup_datetime=first + timedelta(seconds=s)) for s in (0, 120)]
        rows += [trip(PULocationID=1000 + i, tpep_pickup_datetime=first + timedelta(seconds=s)) for s in (0, 121)]
    found = records.near_repeat_trips(raw_frame(spark, rows)).collect()
    assert sorted((r["PULocationID"], r["near_repeats"]) for r in found) == [(i, 1) for i in range(122) for _ in range(2)]


def test_near_repeats_read_the_trips_once_and_drop_lone_records_early(spark, tmp_root):
    at = lambda minutes: BASE + timedelta(minutes=minutes)
    rows = [trip(PULocationID=i, tpep_pickup_datetime=at(m)) for i in range(50) for m in (10, 40)]
    raw_frame(spark, rows + [trip(PULocationID=7, tpep_pickup_datetime=at(11))]).write.parquet(f"{tmp_root}/trips")
    trips = spark.read.parquet(f"{tmp_root}/trips")
    found = records.near_repeat_trips(trips)
    assert [r["PULocationID"] for r in found.collect()] == [7, 7]
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("FileScan") == 1
    second = F.unix_timestamp(F.col("tpep_pickup_datetime").cast("timestamp"))
    assert records._close_in_time(trips, ["VendorID", "PULocationID", "DOLocationID"], second, records.NEAR_SECONDS).count() == 2


def test_a_sample_depends_on_rows_and_seed_alone(spark):
    rng = random.Random(6)
    rows = [trip(total_amount=rng.choice([None, -1.0, 0.0, *range(1, 50)]) and float(rng.randrange(1, 50)), trip_distance=float(i), source_file=rng.choice("ab")) for i in range(300)]
    rows += [trip(total_amount=30.0, source_file="c")] * 7 + [trip(total_amount=-3.0, source_file="d")]
    read = lambda df, **kw: [tuple(r) for r in records.receipt_audit_sample(df, **kw).collect()]
    all_rows = raw_frame(spark, rows)
    first = read(all_rows, sample_size=20)
    assert [(r[-2], r[-1]) for r in first] == [(f, i) for f, n in (("a", 20), ("b", 20), ("c", 7)) for i in range(1, n + 1)]
    rng.shuffle(rows)
    assert read(raw_frame(spark, rows).repartition(7), sample_size=20) == first
    assert read(all_rows.where("source_file = 'b'"), sample_size=5) == [r for r in first if r[-2] == "b"][:5]
    assert read(all_rows, sample_size=20, seed=7) != first


def test_larger_amounts_are_drawn_in_proportion(spark):
    """In each of many files one receipt of 30 lies beside two equal ones of 10 and one of 50."""
    rows = [trip(total_amount=a, source_file=f"f{i}") for i in range(3000) for a in (30.0, 10.0, 10.0, 50.0)]
    first = Counter(r["total_amount"] for r in records.receipt_audit_sample(raw_frame(spark, rows), sample_size=1).collect())
    assert sum(first.values()) == 3000
    for amount, share in ((30.0, 0.3), (10.0, 0.2), (50.0, 0.5)):
        assert abs(first[amount] / 3000 - share) < 0.04


def test_a_small_sample_puts_few_receipts_in_order_and_draws_the_same(spark):
    rows = [trip(total_amount=float(1 + i % 60), trip_distance=float(i)) for i in range(1, 3001)]
    rows += [trip(total_amount=9.0, trip_distance=0.5)] * 300
    all_rows = raw_frame(spark, rows).repartition(3)
    everything = [tuple(r) for r in records.receipt_audit_sample(all_rows, sample_size=3300).collect()]
    assert Counter(r[:-1] for r in everything) == Counter(rows)
    assert [tuple(r) for r in records.receipt_audit_sample(all_rows, sample_size=20).collect()] == everything[:20]
    hashed = all_rows.withColumn("row", F.xxhash64("trip_distance"))
    early = records._early_receipts(hashed, F.col("trip_distance") / F.col("total_amount"), sample_size=20)
    copies = early.where("trip_distance = 0.5").count()
    assert copies == 300 and 20 <= early.count() - copies < 600
