"""Demand, revenue and profile reports over curated trips.

Every report is a single-key (or two-key) aggregate that Spark plans as a
partial aggregate per task plus a final merge, so at most one row per key
leaves each task whatever the skew of the key.  Top-k reports put the limit
in the plan (``TakeOrderedAndProject``) instead of sorting everything.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabmetrics.functions import day_name


def dataset_shape(df: DataFrame) -> DataFrame:
    """Row count and column count of any stage."""
    return df.agg(F.count(F.lit(1)).alias("row_count"), F.lit(len(df.columns)).cast("int").alias("column_count"))


def time_coverage(df: DataFrame, ts: str = "pickup_ts") -> DataFrame:
    """Earliest and latest value of ``ts``."""
    return df.agg(F.min(ts).alias("first_pickup"), F.max(ts).alias("last_pickup"))


def dataset_profile(trips: DataFrame, ts: str = "pickup_ts") -> DataFrame:
    """Row count, column count and the earliest and latest value of ``ts``."""
    return trips.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.lit(len(trips.columns)).cast("int").alias("column_count"),
        F.min(ts).alias("first_pickup"),
        F.max(ts).alias("last_pickup"),
    )


def week_cells(trips: DataFrame) -> DataFrame:
    """Trips and sums of fare, distance and duration per weekday and hour.

    These at most 168 rows stand for the trips in every report by weekday or hour below,
    so that one scan serves them all.
    """
    return _totals(trips, "pickup_day_of_week", "pickup_hour")


def _totals(trips: DataFrame, *keys: str) -> DataFrame:
    """Trips and sums per key, over curated trips (whose measures are never null) or :func:`week_cells`."""
    sums = {"fares": "fare_amount", "miles": "trip_distance", "minutes": "trip_duration_minutes"}
    counted = "fares" in trips.columns
    return trips.groupBy(*keys).agg(
        (F.sum("trip_count") if counted else F.count(F.lit(1))).alias("trip_count"),
        *(F.sum(name if counted else column).alias(name) for name, column in sums.items()),
    )


def _mean(total: str, name: str) -> Column:
    return (F.col(total) / F.col("trip_count")).alias(name)


def hourly_profile(trips: DataFrame) -> DataFrame:
    """Per pickup hour: trips and mean fare, distance and duration, by hour."""
    means = _mean("fares", "avg_fare"), _mean("miles", "avg_distance"), _mean("minutes", "avg_duration")
    return _totals(trips, "pickup_hour").select("pickup_hour", "trip_count", *means).orderBy("pickup_hour")


def weekday_profile(trips: DataFrame) -> DataFrame:
    """Per weekday: trips, mean fare and distance, and the day's name."""
    return (
        _totals(trips, "pickup_day_of_week")
        .select(
            "pickup_day_of_week", "trip_count", _mean("fares", "avg_fare"), _mean("miles", "avg_distance"),
            day_name("pickup_day_of_week").alias("day_name"),
        )
        .orderBy("pickup_day_of_week")
    )


def trips_by_hour(trips: DataFrame) -> DataFrame:
    """Trips per pickup hour; hours without trips are absent."""
    return _totals(trips, "pickup_hour").select("pickup_hour", "trip_count").orderBy("pickup_hour")


def trips_by_weekday(trips: DataFrame) -> DataFrame:
    """Trips per pickup weekday (1 = Sunday); days without trips are absent."""
    return _totals(trips, "pickup_day_of_week").select("pickup_day_of_week", "trip_count").orderBy("pickup_day_of_week")


def weekday_hour_demand(trips: DataFrame) -> DataFrame:
    """Trips and mean fare per (weekday, hour) cell of the week."""
    keys = "pickup_day_of_week", "pickup_hour"
    return _totals(trips, *keys).select(*keys, "trip_count", _mean("fares", "avg_fare")).orderBy(*keys)


def daily_trip_summary(trips: DataFrame) -> DataFrame:
    """Per pickup date: trips, fare revenue, total charged and mean duration."""
    return (
        trips.groupBy(F.to_date("pickup_ts").alias("pickup_date"))
        .agg(
            F.count(F.lit(1)).alias("trip_count"),
            F.sum("fare_amount").alias("total_fare"),
            F.sum("total_amount").alias("total_charged"),
            F.avg("trip_duration_minutes").alias("avg_duration"),
        )
        .orderBy("pickup_date")
    )


def hourly_revenue(trips: DataFrame) -> DataFrame:
    """Fare revenue per pickup hour, highest first, ties by the earlier hour.

    Only the fare counts; ``total_revenue`` is the sum of fares, which equals
    the mean fare times the trip count.
    """
    return (
        _totals(trips, "pickup_hour")
        .select("pickup_hour", _mean("fares", "avg_fare"), "trip_count", F.col("fares").alias("total_revenue"))
        .orderBy(F.desc("total_revenue"), F.asc("pickup_hour"))
    )


def _ranked(top: DataFrame, order) -> DataFrame:
    """Number the rows of an already-limited top-k frame from 1."""
    # The frame holds at most k rows, so one window partition is harmless.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_revenue_hours(trips: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` hours earning the most fare revenue, ranked from 1."""
    order = [F.desc("total_revenue"), F.asc("pickup_hour")]
    top = hourly_revenue(trips).limit(k)
    return _ranked(top, order).select(
        "rank", "pickup_hour", "avg_fare", "trip_count", "total_revenue"
    ).orderBy("rank")


def peak_demand_hours(trips: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` busiest pickup hours, ranked from 1 and labelled ``HH:00``."""
    order = [F.desc("trip_count"), F.asc("pickup_hour")]
    top = trips_by_hour(trips).orderBy(*order).limit(k)
    return _ranked(top, order).select(
        "rank",
        "pickup_hour",
        F.format_string("%02d:00", F.col("pickup_hour")).alias("hour_label"),
        "trip_count",
    ).orderBy("rank")


PREVIEW_COLUMNS = [
    "trip_id",
    "pickup_ts",
    "trip_distance",
    "fare_amount",
    "trip_duration_minutes",
    "pickup_hour",
]


def preview(
    trips: DataFrame,
    cols: list[str] | None = None,
    n: int = 10,
    order_by: list[str] | None = None,
) -> DataFrame:
    """The first ``n`` rows of ``cols`` in ``order_by`` order (a top-n, not a sort)."""
    cols = PREVIEW_COLUMNS if cols is None else cols
    order_by = ["trip_id", "fare_amount", "pickup_ts"] if order_by is None else order_by
    return trips.orderBy(*order_by).limit(n).select(*cols)
