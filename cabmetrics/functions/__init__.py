"""Column functions: each takes and returns a ``Column`` and runs in codegen."""

from cabmetrics.functions.trip_columns import (
    day_name,
    epoch_seconds,
    is_rush_hour,
    is_weekend,
    pickup_day_of_week,
    pickup_hour,
    trip_duration_minutes,
    trip_duration_seconds,
    trip_speed_mph,
    whole_int,
)

__all__ = [
    "day_name",
    "epoch_seconds",
    "is_rush_hour",
    "is_weekend",
    "pickup_day_of_week",
    "pickup_hour",
    "trip_duration_minutes",
    "trip_duration_seconds",
    "trip_speed_mph",
    "whole_int",
]
