from datetime import datetime, timedelta

from pyspark.sql import functions as F

from fareflow.operators import cleaning
from tests.helpers import BASE, raw_frame, trip


def test_validity_filter_drops_non_positive_null_and_reversed_rows(spark):
    rows = [
        trip(),
        trip(fare_amount=0.0),
        trip(fare_amount=-3.0),
        trip(fare_amount=None),
        trip(trip_distance=0.0),
        trip(trip_distance=None),
        trip(passenger_count=0.0),
        trip(passenger_count=None),
        trip(minutes=0),
        trip(minutes=-5),
        trip(tpep_pickup_datetime=None),
        # Kept: an exact repeat, a pickup outside the file's month, a negative tip.
        trip(),
        trip(tpep_pickup_datetime=datetime(2008, 12, 31, 23, 0), minutes=7),
        trip(tip_amount=-1.0),
    ]
    valid = cleaning.valid_trips(raw_frame(spark, rows))
    assert valid.count() == 4


def _durations(spark, minutes):
    """Valid trips with the given whole-minute durations; 0 is a 30-second trip within one minute."""
    rows = [
        trip(tpep_pickup_datetime=BASE + timedelta(hours=i), **({"seconds": 30} if m == 0 else {"minutes": m}))
        for i, m in enumerate(minutes)
    ]
    return cleaning.valid_trips(raw_frame(spark, rows))


def test_few_rows_cannot_exceed_three_sigma(spark):
    valid = _durations(spark, [10] * 9 + [1000])
    assert cleaning.anomalous_trips(valid).where(F.col("trip_duration_min") > 1).count() == 0


def test_no_valid_trips_gives_zero_count_and_null_stats(spark):
    valid = _durations(spark, [])
    stats = cleaning.duration_stats(valid).first()
    assert stats["n_trips"] == 0 and stats["mean_duration_min"] is None


def test_clean_and_anomalies_partition_the_valid_trips(spark, odd_dir):
    from fareflow.sources.tables import TripTables

    t = TripTables.from_dir(spark, odd_dir)
    valid = cleaning.valid_trips(t.trips)
    assert cleaning.clean_trips(valid).count() + cleaning.anomalous_trips(valid).count() == valid.count()


def test_converged_trim_matches_a_plain_loop(spark):
    import statistics

    minutes = [1, 2, 3, 5, 8, 13, 21, 34, 55, 89, 144, 233, 377, 610, 987] * 3 + [0, 0, 5000]
    valid = _durations(spark, minutes)
    current = list(minutes)
    rounds = 0
    while len(current) >= 2:
        bound = statistics.mean(current) + 3 * statistics.stdev(current)
        kept = [d for d in current if 1 <= d <= bound]
        if len(kept) == len(current):
            break
        rounds += 1
        current = kept
    row = cleaning.converged_trim(valid).first()
    assert row["rounds"] == rounds
    assert row["n_trips"] == len(current)
    assert abs(row["mean_duration_min"] - statistics.mean(current)) < 1e-9
    assert abs(row["stddev_duration_min"] - statistics.stdev(current)) < 1e-9
    assert row["n_trips"] <= cleaning.clean_trips(valid).count()
