import datetime as dt

from pyspark.sql import functions as F

from cabmetrics.operators.cleaning import clean_trips, curate
from cabmetrics.operators.quality import (
    file_quality_report,
    quality_report,
    quarantine_bad_rows,
    retention_report,
)
from tests.rows import BASE, frame, trip

NAN = float("nan")


def _verdicts(df):
    return {r["check_name"]: (r["issue_count"], r["passed"]) for r in quality_report(df).collect()}


def test_empty_input(spark):
    v = _verdicts(frame(spark, []))
    assert v["Null pickup/dropoff times"] == (0, True)
    assert all(not passed for name, (_, passed) in v.items() if name != "Null pickup/dropoff times")
    r = retention_report(frame(spark, [])).first()
    assert (r["original_rows"], r["cleaned_rows"], r["removed_rows"], r["retained_pct"]) == (0, 0, 0, None)


def test_tolerance_is_strict(spark):
    good = [trip(i) for i in range(96)]
    four = frame(spark, good + [trip(100 + i, passengers=0) for i in range(4)])
    five = frame(spark, good[:95] + [trip(100 + i, passengers=11) for i in range(5)])
    assert _verdicts(four)["Invalid passenger count"] == (4, True)
    assert _verdicts(five)["Invalid passenger count"] == (5, False)


def test_row_breaking_several_rules_counts_once_per_rule(spark):
    bad = trip(1, minutes=-5, passengers=0, distance=0.0, fare=-1.0)
    v = _verdicts(frame(spark, [bad]))
    assert v["Invalid trip duration"][0] == 1
    assert v["Invalid passenger count"][0] == 1
    assert v["Negative trip distance"][0] == 1
    assert v["Invalid fare amount"][0] == 1
    assert quarantine_bad_rows(frame(spark, [bad])).count() == 1


def test_nan_and_null_handling(spark):
    rows = [trip(1, distance=NAN), trip(2, fare=NAN), trip(3, passengers=None), trip(4, pickup=None)]
    df = frame(spark, rows)
    v = _verdicts(df)
    assert v["Negative trip distance"][0] == 0
    assert v["Invalid fare amount"][0] == 1
    assert v["Invalid passenger count"][0] == 0
    assert v["Null pickup/dropoff times"][0] == 1
    assert [r["trip_id"] for r in clean_trips(df).collect()] == [1]


def test_bounds_of_cleaning(spark):
    day = 86400 / 60
    rows = [
        trip(1, minutes=day),          # exactly a day: kept
        trip(2, minutes=day + 1 / 60),  # one second more: removed
        trip(3, minutes=0),            # zero duration: removed
        trip(4, passengers=8),         # kept
        trip(5, passengers=9),         # removed
        trip(6, fare=0.0),             # kept
        trip(7, fare=500.0),           # kept
        trip(8, fare=500.01),          # removed
        trip(9, distance=0.0),         # removed
    ]
    kept = sorted(r["trip_id"] for r in clean_trips(frame(spark, rows)).collect())
    assert kept == [1, 4, 6, 7]


def test_quarantine_partitions_the_input(spark):
    rows = [
        trip(1),
        trip(2, pickup=None),
        trip(3, dropoff=BASE - dt.timedelta(minutes=1)),
        trip(4, passengers=None, distance=None, fare=None),
        trip(5, distance=NAN, fare=NAN),
        trip(1),
    ]
    df = frame(spark, rows)
    kept = clean_trips(df).count()
    bad = {r["trip_id"]: r["reasons"] for r in quarantine_bad_rows(df).collect()}
    assert kept + len(bad) == len(rows)
    assert bad[2] == ["missing_time"]
    assert bad[3] == ["bad_duration"]
    assert bad[4] == ["bad_passengers", "bad_distance", "bad_fare"]
    assert bad[5] == ["bad_fare"]


def test_cleaning_is_idempotent(spark):
    rows = [trip(i, passengers=i % 10, fare=float(i * 60 - 100)) for i in range(20)]
    once = clean_trips(frame(spark, rows))
    assert sorted(once.collect()) == sorted(clean_trips(once).collect())


def test_enrichment_columns(spark):
    row = curate(frame(spark, [trip(1, minutes=30, distance=6.0)])).first()
    assert row["trip_duration_minutes"] == 30.0
    assert row["trip_speed_mph"] == 12.0
    assert row["pickup_hour"] == 8
    assert row["pickup_day_of_week"] == 3  # 2026-03-10 is a Tuesday


def test_file_quality_report_uses_each_files_own_count(spark):
    rows = [trip(i) for i in range(10)] + [trip(20, fare=2000.0)]
    file_name = F.when(F.col("trip_id") < 5, "a.parquet").otherwise("b.parquet")
    df = frame(spark, rows).withColumn("source_file", file_name)
    got = {r["source_file"]: r for r in file_quality_report(df).collect()}
    assert got["a.parquet"]["failed_checks"] == 0
    assert got["b.parquet"]["fare_issues"] == 1
    assert got["b.parquet"]["failed_checks"] == 1
    assert got["b.parquet"]["cleaned_rows"] == 5
