"""Fare per mile, store-and-forward share and landing delay on small built inputs."""

from datetime import date, datetime
from fareflow.sources.landed import landing_delay
from fareflow.sources.schema import CATALOG_SCHEMA
from tests.helpers import raw_frame, trip

JAN = "yellow_tripdata_2024-01.parquet"
FEB = "yellow_tripdata_2024-02.parquet"


def _catalog(spark, rows):
    return spark.createDataFrame([(*r, 1, []) for r in rows], CATALOG_SCHEMA)


def _two_months(spark):
    return _catalog(
        spark,
        [
            (JAN, date(2024, 1, 1), datetime(2024, 2, 1, 0, 5), datetime(2024, 2, 3, 9, 0)),
            (FEB, date(2024, 2, 1), datetime(2024, 3, 20, 23, 59), None),
        ],
    )


def test_landing_delay_counts_from_the_first_day_after_the_month(spark):
    rows = [trip(), trip(), trip(source_file="stray.parquet")]
    out = [tuple(r) for r in landing_delay(_two_months(spark), raw_frame(spark, rows)).collect()]
    assert [(r[0], r[4], r[5], r[6]) for r in out] == [
        (JAN, 2, 0, 2),
        (FEB, 0, 19, None),
    ]
