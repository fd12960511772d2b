"""Forecasts rest on the past alone, follow each zone's pattern and beat a flat rate."""

import datetime as dt

import pytest

from cabmetrics.operators.cleaning import curate
from cabmetrics.operators.forecast import forecast_zone_demand
from cabmetrics.plans import reports
from tests.rows import frame, trip

START = dt.datetime(2026, 3, 25)
ZONES = "location_id bigint, borough string"


def busy_at(hour, days, zone, count):
    """Made-up trips, so many a day in one hour."""
    return [
        trip(k, pickup=START + dt.timedelta(days=day, hours=hour, minutes=k), pickup_zone_id=zone)
        for day in days for k in range(count)
    ]


def forecasts(spark, rows, zones=(7, 8, 9)):
    places = spark.createDataFrame([(z, "x") for z in zones], ZONES)
    found = forecast_zone_demand(curate(frame(spark, rows)), places, START).collect()
    return {(r.zone_id, r.hour_start): (r.forecast, r.trip_count) for r in found}


def test_later_trips_change_only_the_actual_side(spark):
    past = busy_at(8, range(-21, 0), 7, 4) + busy_at(18, range(-21, 0), 8, 4)
    before = forecasts(spark, past)
    after = forecasts(spark, past + busy_at(3, range(0, 7), 7, 9) + busy_at(8, range(7, 9), 7, 9))
    assert {k: v[0] for k, v in before.items()} == pytest.approx({k: v[0] for k, v in after.items()}, rel=1e-12)
    assert len(before) == 3 * 168 and sum(v[1] for v in before.values()) == 0
    assert sum(v[1] for v in after.values()) == 63 and after[7, START + dt.timedelta(hours=3)][1] == 9


def test_zones_keep_their_own_pattern_and_level(spark):
    found = forecasts(spark, busy_at(8, range(-21, 0), 7, 12) + busy_at(18, range(-21, 0), 8, 6))
    assert found[7, START + dt.timedelta(hours=8)][0] == pytest.approx(12, rel=0.2)
    assert found[7, START + dt.timedelta(hours=18)][0] < 1
    assert {f for (zone, _), (f, _) in found.items() if zone == 9} == {0.0}


def test_no_trips_and_no_zones(spark):
    assert set(forecasts(spark, []).values()) == {(0.0, 0)}
    assert forecasts(spark, busy_at(8, [-1], 7, 2), zones=()) == {}


def test_forecast_beats_the_flat_rate(spark, sf001):
    found = reports.forecast_zone_demand(spark, sf001).toPandas()
    trips = reports.curated_trips(spark, sf001).where("pickup_ts >= '2026-03-01' and pickup_ts < '2026-03-25'")
    rates = trips.groupBy("pickup_zone_id").count().toPandas().set_index("pickup_zone_id")["count"] / (24 * 24)
    flat = found.zone_id.map(rates).fillna(0)
    assert ((found.forecast - found.trip_count) ** 2).sum() < ((flat - found.trip_count) ** 2).sum()
