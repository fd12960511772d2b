import datetime as dt

from pyspark.sql import functions as F

from cabmetrics.functions import (
    day_name,
    is_rush_hour,
    is_weekend,
    pickup_day_of_week,
    pickup_hour,
    trip_duration_minutes,
    trip_speed_mph,
    whole_int,
)


def test_whole_int_keeps_only_whole_numbers(spark):
    df = spark.createDataFrame([(1.0,), (1.5,), (float("nan"),), (3e9,), (None,), (-2.0,)], "x double")
    got = [r[0] for r in df.select(whole_int("x")).collect()]
    assert got == [1, None, None, None, None, -2]


def test_whole_int_from_bigint_range(spark):
    df = spark.createDataFrame([(5,), (2**31,), (-(2**31),), (None,)], "x bigint")
    assert [r[0] for r in df.select(whole_int("x")).collect()] == [5, None, -(2**31), None]


def test_duration_truncates_each_endpoint(spark):
    a = dt.datetime(2026, 3, 1, 0, 0, 0, 900000)
    b = dt.datetime(2026, 3, 1, 0, 0, 1, 100000)
    c = dt.datetime(2026, 3, 1, 0, 0, 0, 100000)
    df = spark.createDataFrame([(a, b), (c, a)], "s timestamp_ntz, e timestamp_ntz")
    got = [r[0] for r in df.select(trip_duration_minutes("s", "e")).collect()]
    assert got == [1 / 60, 0.0]


def test_wall_clock_columns_ignore_the_session_zone(spark):
    # A wall-clock span across a daylight-saving change in New York.
    s = dt.datetime(2026, 3, 8, 1, 30)
    e = dt.datetime(2026, 3, 8, 3, 30)
    df = spark.createDataFrame([(s, e)], "s timestamp_ntz, e timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        row = df.select(trip_duration_minutes("s", "e"), pickup_hour("s"), pickup_day_of_week("s")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert tuple(row) == (120.0, 1, 1)


def test_speed_is_zero_without_positive_duration(spark):
    df = spark.createDataFrame(
        [(3.0, 30.0), (3.0, 0.0), (3.0, -5.0), (3.0, None), (None, 30.0), (float("nan"), 30.0)],
        "d double, m double",
    )
    got = [r[0] for r in df.select(trip_speed_mph("d", "m")).collect()]
    assert got[:5] == [6.0, 0.0, 0.0, 0.0, None]
    assert got[5] != got[5]


def test_day_names_and_flags(spark):
    df = spark.createDataFrame([(0,), (1,), (7,), (8,), (None,)], "d int")
    assert [r[0] for r in df.select(day_name("d")).collect()] == [None, "Sunday", "Saturday", None, None]
    assert [r[0] for r in df.select(is_weekend("d")).collect()] == [0, 1, 1, 0, 0]
    hours = spark.createDataFrame([(h,) for h in (6, 7, 9, 10, 16, 17, 19, 20, None)], "h int")
    assert [r[0] for r in hours.select(is_rush_hour("h")).collect()] == [0, 1, 1, 0, 0, 1, 1, 0, 0]


def test_every_weekday_has_a_name(spark):
    df = spark.range(1, 8).select(day_name(F.col("id").cast("int")))
    assert [r[0] for r in df.collect()] == [
        "Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday",
    ]
