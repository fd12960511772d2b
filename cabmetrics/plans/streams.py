"""Streaming jobs over a data folder: its trip feed read as a stream.

Each job streams the feed's Parquet files into a fresh output under the
shared work folder, runs until every available file is processed, and
returns the stored result.  Production runs pass a stable checkpoint and
output folder to the operators in :mod:`cabmetrics.streaming.jobs`, so a
restarted job resumes where it stopped.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cabmetrics.plans.common import FEED, zones
from cabmetrics.plans.ingest import materialize_csv_drops
from cabmetrics.schema import CURATED_COLUMNS, DERIVED_COLUMNS, PARTITION_COLUMN, TRIP_SCHEMA
from cabmetrics.session import fresh_path
from cabmetrics.sources.csv_drops import stream_trips_csv
from cabmetrics.streaming import jobs
from cabmetrics.streaming.source import trip_stream

HOURLY_SCHEMA = "window_start timestamp_ntz, window_end timestamp_ntz, trip_count bigint, total_fare double"
QUALITY_SCHEMA = "check_name string, issue_count bigint, total_rows bigint, passed boolean"
ZONE_SCHEMA = "pickup_zone_id int, borough string, zone_name string, trip_count bigint, total_fare double"
SCORED_SCHEMA = (
    "vendor_id int, pickup_ts timestamp_ntz, dropoff_ts timestamp_ntz, pickup_zone_id int, dropoff_zone_id int, "
    "trip_distance double, fare_amount double, prediction double"
)
CURATED_SCHEMA = T.StructType(
    [T.StructField("trip_id", T.LongType()), *TRIP_SCHEMA.fields]
    + [T.StructField(name, T.IntegerType() if name in ("pickup_hour", PARTITION_COLUMN) else T.DoubleType()) for name in DERIVED_COLUMNS]
)
REVENUE_SCHEMA = "window_start timestamp_ntz, window_end timestamp_ntz, total_fare double, trip_count bigint"


def feed_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """The data folder's trip feed as a stream of its Parquet files."""
    return trip_stream(spark, data_dir, f"{FEED}.parquet", max_files_per_trigger)


def _paths(spark: SparkSession, name: str) -> tuple[str, str]:
    run = fresh_path(spark, "streams", name)
    return os.path.join(run, "output"), os.path.join(run, "checkpoint")


def stream_ingest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into the curated table and return the stored table."""
    out, ckpt = _paths(spark, "curated_trips")
    jobs.ingest_stream(feed_stream(spark, data_dir), out, ckpt)
    return jobs.read_appended(spark, out, CURATED_SCHEMA).select(*CURATED_COLUMNS)


def stream_trips_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept trips and fare revenue per pickup hour, maintained as rows arrive."""
    out, ckpt = _paths(spark, "trips_per_hour")
    jobs.trips_per_hour_stream(feed_stream(spark, data_dir), out, ckpt)
    return jobs.read_result(spark, out, HOURLY_SCHEMA)


def stream_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five-rule audit, maintained as rows arrive."""
    out, ckpt = _paths(spark, "quality")
    jobs.quality_stream(feed_stream(spark, data_dir), out, ckpt)
    return jobs.read_result(spark, out, QUALITY_SCHEMA)


def stream_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and fare revenue per named pickup zone, maintained as rows arrive."""
    out, ckpt = _paths(spark, "zone_demand")
    jobs.zone_demand_stream(feed_stream(spark, data_dir), zones(spark, data_dir), out, ckpt)
    return jobs.read_result(spark, out, ZONE_SCHEMA)


def stream_revenue_with_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly fare revenue, dropping records later than the lateness bound."""
    out, ckpt = _paths(spark, "revenue_watermark")
    jobs.revenue_with_watermark_stream(feed_stream(spark, data_dir), out, ckpt)
    return jobs.read_result(spark, out, REVENUE_SCHEMA)


def stream_score_drops(spark: SparkSession, data_dir: str, model_path: str) -> DataFrame:
    """Fares that the model stored at ``model_path`` expects for the trips of the CSV drops."""
    out, ckpt = _paths(spark, "scored_drops")
    jobs.score_stream(stream_trips_csv(spark, materialize_csv_drops(spark, data_dir)), model_path, out, ckpt)
    return jobs.read_appended(spark, out, SCORED_SCHEMA)
