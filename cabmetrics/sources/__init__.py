"""Readers for the raw trip feed, vendor CSV drops and lookup tables."""

from cabmetrics.sources.csv_drops import read_trips_csv, write_csv_drops
from cabmetrics.sources.fallback import read_with_fallback
from cabmetrics.sources.feed import conform_trips, read_trip_feed
from cabmetrics.sources.lookups import read_table

__all__ = [
    "conform_trips",
    "read_table",
    "read_trip_feed",
    "read_trips_csv",
    "read_with_fallback",
    "write_csv_drops",
]
