import datetime as dt

from cabmetrics.operators import reports
from cabmetrics.operators.cleaning import curate
from tests.rows import BASE, frame, trip


def _curated(spark, rows):
    return curate(frame(spark, rows))


def test_sub_second_trip_survives_with_zero_duration(spark):
    start = dt.datetime(2026, 3, 10, 8, 0, 0, 100000)
    row = _curated(spark, [trip(1, pickup=start, dropoff=start.replace(microsecond=900000))]).first()
    assert row["trip_duration_minutes"] == 0.0 and row["trip_speed_mph"] == 0.0


def test_ties_go_to_the_earlier_hour(spark):
    rows = [trip(i, pickup=BASE.replace(hour=9)) for i in range(3)]
    rows += [trip(10 + i, pickup=BASE.replace(hour=7)) for i in range(3)]
    rows += [trip(20, pickup=BASE.replace(hour=5))]
    peak = [tuple(r) for r in reports.peak_demand_hours(_curated(spark, rows), 3).collect()]
    assert peak == [(1, 7, "07:00", 3), (2, 9, "09:00", 3), (3, 5, "05:00", 1)]
    top = reports.top_revenue_hours(_curated(spark, rows), 2).collect()
    assert [(r["rank"], r["pickup_hour"]) for r in top] == [(1, 7), (2, 9)]


def test_fewer_hours_than_k(spark):
    rows = [trip(1, pickup=BASE.replace(hour=23))]
    assert reports.peak_demand_hours(_curated(spark, rows), 3).count() == 1


def test_revenue_is_the_sum_of_fares(spark):
    rows = [trip(i, fare=10.0 + i, tip_amount=100.0) for i in range(4)]
    r = reports.hourly_revenue(_curated(spark, rows)).first()
    assert r["total_revenue"] == 46.0 and r["trip_count"] == 4 and r["avg_fare"] == 11.5


def test_profile_of_no_trips(spark):
    r = reports.dataset_profile(_curated(spark, [])).first()
    assert (r["row_count"], r["first_pickup"], r["last_pickup"]) == (0, None, None)


def test_preview_orders_by_trip_id_and_keeps_ten(spark):
    rows = [trip(100 - i) for i in range(30)]
    got = [r["trip_id"] for r in reports.preview(_curated(spark, rows)).collect()]
    assert got == list(range(71, 81))
