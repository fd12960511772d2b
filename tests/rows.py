"""Small hand-built trip rows for unit tests (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt

from cabmetrics.schema import TRIP_COLUMNS

CONFORMED_DDL = (
    "trip_id bigint, vendor_id int, pickup_ts timestamp_ntz, dropoff_ts timestamp_ntz, passenger_count int, "
    "trip_distance double, rate_code_id int, store_and_fwd_flag string, pickup_zone_id int, dropoff_zone_id int, "
    "payment_type int, fare_amount double, extra double, mta_tax double, tip_amount double, tolls_amount double, "
    "improvement_surcharge double, total_amount double, congestion_surcharge double"
)

BASE = dt.datetime(2026, 3, 10, 8, 0, 0)


def trip(trip_id=1, pickup=BASE, minutes=10.0, passengers=1, distance=2.0, fare=12.5, **kw):
    """One conformed trip row as a tuple, with sensible defaults."""
    dropoff = None if pickup is None or minutes is None else pickup + dt.timedelta(minutes=minutes)
    if "dropoff" in kw:
        dropoff = kw.pop("dropoff")
    values = {
        "vendor_id": 1,
        "pickup_ts": pickup,
        "dropoff_ts": dropoff,
        "passenger_count": passengers,
        "trip_distance": distance,
        "rate_code_id": 1,
        "store_and_fwd_flag": "N",
        "pickup_zone_id": 161,
        "dropoff_zone_id": 237,
        "payment_type": 1,
        "fare_amount": fare,
        "extra": 0.5,
        "mta_tax": 0.5,
        "tip_amount": 2.0,
        "tolls_amount": 0.0,
        "improvement_surcharge": 1.0,
        "total_amount": fare + 4.0 if fare is not None else None,
        "congestion_surcharge": 2.5,
    }
    values.update(kw)
    return (trip_id, *[values[c] for c in TRIP_COLUMNS])


def frame(spark, rows):
    return spark.createDataFrame(rows, CONFORMED_DDL)
