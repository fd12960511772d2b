"""Cleaning rules and the four derived trip columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabmetrics.functions import (
    pickup_day_of_week,
    pickup_hour,
    trip_duration_minutes,
    trip_duration_seconds,
    trip_speed_mph,
)

# Bounds a curated trip must meet (cleaning keeps rows inside all of them).
MAX_TRIP_SECONDS = 86_400
CLEAN_PASSENGERS = (1, 8)
CLEAN_FARE = (0.0, 500.0)


def clean_conditions() -> list[tuple[str, Column]]:
    """Named failure conditions of cleaning, in reporting order.

    Each condition is true when a row fails that part of cleaning and never
    null.  NaN sorts above every number, so a NaN distance passes and a NaN
    fare fails.
    """
    pickup, dropoff = F.col("pickup_ts"), F.col("dropoff_ts")
    secs = trip_duration_seconds(pickup, dropoff)
    both_times = pickup.isNotNull() & dropoff.isNotNull()
    pax, dist, fare = F.col("passenger_count"), F.col("trip_distance"), F.col("fare_amount")
    return [
        ("missing_time", ~both_times),
        ("bad_duration", both_times & ((dropoff <= pickup) | (secs > MAX_TRIP_SECONDS))),
        ("bad_passengers", pax.isNull() | ~pax.between(*CLEAN_PASSENGERS)),
        ("bad_distance", dist.isNull() | (dist <= 0)),
        ("bad_fare", fare.isNull() | ~fare.between(*CLEAN_FARE)),
    ]


def keep_condition() -> Column:
    """True exactly for the rows cleaning keeps (never null)."""
    fails = None
    for _, cond in clean_conditions():
        fails = cond if fails is None else (fails | cond)
    return ~fails


def clean_trips(trips: DataFrame) -> DataFrame:
    """Keep trips with both times, a gap in (0, 86400] s, 1-8 passengers,
    a positive distance and a fare in [0, 500]."""
    pickup, dropoff = F.col("pickup_ts"), F.col("dropoff_ts")
    secs = trip_duration_seconds(pickup, dropoff)
    # Written as plain comparisons so that Parquet pushdown can use them. A NaN
    # distance is asked for by itself: file statistics may leave NaN out, and a
    # scan would then skip row groups whose other distances are not positive.
    distance = F.col("trip_distance")
    return trips.filter(
        pickup.isNotNull()
        & dropoff.isNotNull()
        & (dropoff > pickup)
        & (secs <= MAX_TRIP_SECONDS)
        & F.col("passenger_count").between(*CLEAN_PASSENGERS)
        & ((distance > 0) | F.isnan(distance))
        & F.col("fare_amount").between(*CLEAN_FARE)
    )


def enrich_trips(trips: DataFrame) -> DataFrame:
    """Append duration (minutes), pickup hour, weekday (1 = Sunday) and speed."""
    minutes = trip_duration_minutes("pickup_ts", "dropoff_ts")
    return trips.withColumns(
        {
            "trip_duration_minutes": minutes,
            "pickup_hour": pickup_hour("pickup_ts"),
            "pickup_day_of_week": pickup_day_of_week("pickup_ts"),
        }
    ).withColumn(
        "trip_speed_mph", trip_speed_mph("trip_distance", "trip_duration_minutes")
    )


def curate(trips: DataFrame) -> DataFrame:
    """Clean, then enrich: the rows and columns of the curated trip table."""
    return enrich_trips(clean_trips(trips))
