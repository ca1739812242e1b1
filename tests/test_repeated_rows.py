"""Exact repeats of delivered rows, where values are missing or have two spellings."""

from fareflow.operators.quality import duplicate_rows_by_file
from tests.helpers import raw_frame, trip


def test_missing_values_keep_their_place_and_both_zeros_are_equal(spark):
    rows = [trip(VendorID=None), trip(VendorID=None), trip(RatecodeID=None), trip(passenger_count=None), trip()]
    rows += [trip(source_file=None, extra=x) for x in (0.0, -0.0, float("nan"), float("nan"), None)]
    found = [tuple(r) for r in duplicate_rows_by_file(raw_frame(spark, rows)).collect()]
    assert found == [("yellow_tripdata_2024-01.parquet", 5, 4, 1, 2), (None, 5, 3, 2, 2)]
