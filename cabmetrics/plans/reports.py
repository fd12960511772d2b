"""Report jobs over the curated trips of a data folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cabmetrics.operators import distributions, forecast, reports, sampling, zones
from cabmetrics.operators.arrivals import late_arrival_report as arrival_delays
from cabmetrics.plans.common import conformed_trips, curated_trips
from cabmetrics.plans.common import zones as zone_lookup

HISTOGRAM_COLUMNS = ["fare_amount", "trip_distance", "trip_duration_minutes"]
SUMMARY_COLUMNS = [
    "trip_distance",
    "fare_amount",
    "trip_duration_minutes",
    "trip_speed_mph",
    "passenger_count",
]


def curated_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts and the earliest and latest pickup."""
    return reports.dataset_profile(curated_trips(spark, data_dir))


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and mean fare, distance and duration per pickup hour."""
    return reports.hourly_profile(curated_trips(spark, data_dir))


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and mean fare and distance per named weekday."""
    return reports.weekday_profile(curated_trips(spark, data_dir))


def trips_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per pickup hour."""
    return reports.trips_by_hour(curated_trips(spark, data_dir))


def trips_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per pickup weekday."""
    return reports.trips_by_weekday(curated_trips(spark, data_dir))


def weekday_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and mean fare per weekday-hour cell."""
    return reports.weekday_hour_demand(curated_trips(spark, data_dir))


def daily_trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup date: trips, fare revenue, total charged and mean duration."""
    return reports.daily_trip_summary(curated_trips(spark, data_dir))


def hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare revenue per hour, highest first."""
    return reports.hourly_revenue(curated_trips(spark, data_dir))


def top_revenue_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five hours earning the most fare revenue."""
    return reports.top_revenue_hours(curated_trips(spark, data_dir), k=5)


def peak_demand_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three busiest pickup hours, labelled."""
    return reports.peak_demand_hours(curated_trips(spark, data_dir), k=3)


def trip_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten curated trips, first by trip id."""
    return reports.preview(curated_trips(spark, data_dir))


def trip_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """50-bin distributions of fare, distance and duration over all curated trips."""
    return distributions.histogram(curated_trips(spark, data_dir), HISTOGRAM_COLUMNS, 50)


def trip_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics with approximate quartiles."""
    return distributions.summary_stats(curated_trips(spark, data_dir), SUMMARY_COLUMNS)


def trip_summary_stats_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics with exact quartiles."""
    return distributions.summary_stats_exact(curated_trips(spark, data_dir), SUMMARY_COLUMNS)


def hourly_fare_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile fare per pickup hour."""
    return distributions.group_percentiles(curated_trips(spark, data_dir), "pickup_hour", "fare_amount")


def pickup_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and fare revenue per named pickup zone."""
    return zones.pickup_zone_demand(curated_trips(spark, data_dir), zone_lookup(spark, data_dir))


def top_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest pickup zones."""
    return zones.top_pickup_zones(pickup_zone_demand(spark, data_dir), k=10)


def borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and mean fare between pickup and drop-off boroughs."""
    return zones.borough_flow_matrix(curated_trips(spark, data_dir), zone_lookup(spark, data_dir))


def sample_to_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """About 10,000 curated trips with distance and fare."""
    rows = curated_trips(spark, data_dir).select("trip_id", "trip_distance", "fare_amount")
    return sampling.sample_to_size(rows, n=10_000, seed=42)


def sample_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """One percent of the curated trips."""
    rows = curated_trips(spark, data_dir).select("trip_id", "pickup_hour", "trip_distance", "fare_amount")
    return sampling.sample_fraction(rows, fraction=0.01, seed=42)


def daily_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, fare revenue and share of the day per pickup date and named zone."""
    return zones.daily_zone_demand(curated_trips(spark, data_dir), zone_lookup(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source file: late rows and arrival delays, to size streaming lateness bounds."""
    return arrival_delays(conformed_trips(spark, data_dir, keep=("source_file", "received_at")))


def zone_hour_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips that start against trips that end, per named zone and hour of the day."""
    return zones.zone_hour_balance(curated_trips(spark, data_dir), zone_lookup(spark, data_dir))


def forecast_zone_demand(
    spark: SparkSession, data_dir: str, start: dt.datetime = dt.datetime(2026, 3, 25), horizon: int = 168
) -> DataFrame:
    """Forecast and actual pickups of every zone for each hour of the week from ``start`` on."""
    trips = curated_trips(spark, data_dir)
    return forecast.forecast_zone_demand(trips, zone_lookup(spark, data_dir), start, horizon)
