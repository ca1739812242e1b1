"""Fleet reports on small inputs with results worked out by hand."""

from datetime import datetime

from fareflow.operators import cleaning
from fareflow.plans import fleet
from tests.helpers import raw_frame, trip


def _clean(spark, rows):
    return cleaning.valid_trips(raw_frame(spark, rows))


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_passenger_mix_shares_add_up_within_a_trip_type(spark):
    rows = [trip(passenger_count=1.0, total_amount=10.0)] * 2 + [trip(passenger_count=2.0, total_amount=None)]
    rows += [trip(passenger_count=1.0, airport_fee=1.75, total_amount=30.25)]
    assert _rows(fleet.passenger_mix_by_trip_type(_clean(spark, rows))) == [
        ("Airport Trip", 1.0, 1, 100.0, 30.25), ("Non Airport", 1.0, 2, 66.67, 10.0), ("Non Airport", 2.0, 1, 33.33, None)
    ]


def test_a_trip_over_midnight_leaves_and_arrives_on_different_days(spark):
    # Sunday night into Monday.
    late = {"tpep_pickup_datetime": datetime(2024, 1, 14, 23, 50), "minutes": 20}
    rows = [trip(PULocationID=1, DOLocationID=2, **late), trip(PULocationID=None, DOLocationID=1, **late)]
    assert _rows(fleet.zone_vehicle_balance(_clean(spark, rows))) == [
        (1, 0, "Weekday", 0, 1, 1), (1, 23, "Weekend", 1, 0, -1), (2, 0, "Weekday", 0, 1, 1)
    ]


def test_travel_times_of_pairs_with_enough_trips(spark):
    at = datetime(2024, 1, 10, 6, 0)
    rows = [trip(PULocationID=1, DOLocationID=2, tpep_pickup_datetime=at, minutes=m) for m in range(1, 12)]
    rows += [trip(PULocationID=1, DOLocationID=2, tpep_pickup_datetime=at.replace(hour=5), minutes=7)]
    rows += [trip(PULocationID=2, DOLocationID=1, tpep_pickup_datetime=at, minutes=7)]
    found = fleet.zone_pair_travel_time(_clean(spark, rows), min_trips=12)
    assert _rows(found) == [(1, 2, 0, 1, 7.0, 7.0), (1, 2, 6, 11, 6.0, 10.0)]


def test_a_reversal_cancels_every_equal_trip(spark):
    rows = [trip(total_amount=13.5, source_file="a")] * 2 + [trip(total_amount=-13.5, fare_amount=-10.0, source_file="b")]
    rows += [trip(total_amount=-9.0, fare_amount=-9.0, source_file="b"), trip(total_amount=None, source_file="c")]
    assert _rows(fleet.reversed_trips(raw_frame(spark, rows))) == [("a", 0, 0, 2, 27.0), ("b", 2, 1, 0, 0.0), ("c", 0, 0, 0, 0.0)]
