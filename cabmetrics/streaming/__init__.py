"""Structured Streaming jobs: the curated table kept current as records arrive,
and running aggregates (hourly windows, quality audit, zone demand)."""
