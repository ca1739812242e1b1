from datetime import datetime

import pytest
from pyspark.sql import functions as F

from fareflow.functions.columns import (
    airport_label,
    day_type,
    minute_boundaries,
    payment_label,
    round_half_away,
    rounded_quotient,
    safe_divide,
    tip_percent,
)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_duration_counts_minute_boundaries_in_any_session_zone(spark, zone):
    pairs = [
        (datetime(2023, 1, 5, 10, 0, 59), datetime(2023, 1, 5, 10, 1, 1), 1),
        (datetime(2023, 1, 5, 10, 0, 0), datetime(2023, 1, 5, 10, 0, 59), 0),
        (datetime(2023, 1, 5, 10, 0, 50), datetime(2023, 1, 5, 10, 10, 10), 10),
        (datetime(2023, 3, 12, 1, 50, 0), datetime(2023, 3, 12, 3, 10, 0), 80),
        (datetime(2023, 3, 12, 2, 30, 10), datetime(2023, 3, 12, 3, 10, 0), 40),
        (datetime(2023, 1, 31, 23, 59, 30), datetime(2023, 2, 1, 0, 0, 10), 1),
    ]
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(a, b) for a, b, _ in pairs], "a timestamp_ntz, b timestamp_ntz")
        got = [r[0] for r in df.select(minute_boundaries("a", "b")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [e for _, _, e in pairs]


def test_day_type_uses_saturday_and_sunday(spark):
    df = spark.createDataFrame(
        [(datetime(2023, 1, 1),), (datetime(2023, 1, 6),), (datetime(2023, 1, 7),)], "t timestamp_ntz"
    )
    assert [r[0] for r in df.select(day_type("t")).collect()] == ["Weekend", "Weekday", "Weekend"]


def test_labels_default_to_other_and_non_airport(spark):
    df = spark.createDataFrame([(0, 0.0), (5, -1.25), (None, None), (1, 1.25)], "p long, fee double")
    rows = df.select(payment_label("p"), airport_label("fee")).collect()
    assert [tuple(r) for r in rows] == [
        ("Other", "Non Airport"),
        ("Other", "Non Airport"),
        ("Other", "Non Airport"),
        ("Credit Card", "Airport Trip"),
    ]


def test_zero_divisor_gives_null_under_ansi(spark):
    assert spark.conf.get("spark.sql.ansi.enabled") == "true"
    df = spark.createDataFrame([(1.0, 0.0), (1.0, None)], "a double, b double")
    assert [r[0] for r in df.select(safe_divide("a", "b")).collect()] == [None, None]


def test_tip_percent_needs_a_positive_fare(spark):
    df = spark.createDataFrame([(5.0, 10.0), (1.0, 0.0), (1.0, -2.0), (None, 10.0)], "t double, f double")
    assert [r[0] for r in df.select(tip_percent("t", "f")).collect()] == [50.0, None, None, None]


def test_rounding_decides_on_the_scaled_binary_value(spark):
    df = spark.createDataFrame([(1.005,), (0.285,), (0.125,), (-0.125,), (2.5,)], "x double")
    got = [r[0] for r in df.select(round_half_away("x", 2)).collect()]
    assert got == [1.0, 0.28, 0.13, -0.13, 2.5]
    one = [r[0] for r in df.select(round_half_away(F.col("x") * 10, 0)).collect()]
    assert one[-1] == 25.0


def test_run_concurrently_returns_every_result_and_raises_after_all_finish():
    import pytest

    from fareflow.session import run_concurrently

    done = []

    def ok(v):
        done.append(v)
        return v

    def boom():
        raise ValueError("made-up failure for the test")

    assert run_concurrently({"a": lambda: ok(1), "b": lambda: ok(2)}) == {"a": 1, "b": 2}
    with pytest.raises(ValueError):
        run_concurrently({"bad": boom, "c": lambda: ok(3)})
    assert sorted(done) == [1, 2, 3]
    assert run_concurrently({}) == {}


def test_exact_halves_of_whole_quotients_round_away_from_zero(spark):
    row = spark.range(1).select(
        rounded_quotient(F.lit(20_100), F.lit(20_000)), rounded_quotient(F.lit(-201), F.lit(200)), rounded_quotient(F.lit(1), F.lit(0))
    ).first()
    assert tuple(row) == (1.01, -1.01, None)
