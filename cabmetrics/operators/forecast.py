"""Pickups expected per zone and hour, from each zone's own past weeks.

A zone's count in one hour of the week is small and noisy, so it is weighed against
what the zone's level and the week's common pattern make of it. How much a zone's own
pattern counts is estimated from the past itself: the more its counts differ from the
common pattern beyond chance, the more they are trusted.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabmetrics.functions import epoch_seconds
from cabmetrics.session import checkpoint_root

WEEK_HOURS = 168
HISTORY_WEEKS = 3


def _moment(value: dt.datetime) -> Column:
    return F.lit(str(value)).cast("timestamp_ntz")


def hourly_pickups(trips: DataFrame, start: dt.datetime, weeks: int, horizon: int) -> DataFrame:
    """Trips per ``zone_id`` and ``hour``, counted from ``start`` (negative before it).

    Covers whole weeks before ``start`` and the hours of the horizon after it.
    """
    first, end = start - dt.timedelta(weeks=weeks), start + dt.timedelta(hours=horizon)
    since = epoch_seconds("pickup_ts") - F.lit(calendar.timegm(start.timetuple()))
    return (
        trips.where((F.col("pickup_ts") >= _moment(first)) & (F.col("pickup_ts") < _moment(end)))
        .groupBy(F.col("pickup_zone_id").cast("long").alias("zone_id"), F.floor(since / 3600).cast("int").alias("hour"))
        .agg(F.count("*").alias("trips"))
    )


def expected_pickups(past: DataFrame, zones: DataFrame, weeks: int) -> DataFrame:
    """Expected trips per zone of ``zones`` and hour of the week (``slot``), for one week.

    With y trips counted where m were expected from the zone's total and the common
    pattern, the forecast is m * (k + y) / (k + m): the mean of a rate whose spread
    around m, k, follows from all cells together.
    """
    slot = F.pmod("hour", F.lit(WEEK_HOURS)).alias("slot")
    counted = past.groupBy("zone_id", slot).agg(F.sum("trips").alias("y"))
    known = counted.join(zones, "zone_id", "left_semi")
    grid = zones.select("zone_id", F.explode(F.sequence(F.lit(0), F.lit(WEEK_HOURS - 1))).alias("slot"))
    total = known.agg(F.sum("y")).scalar()
    cells = (
        grid.join(known, ["zone_id", "slot"], "left")
        .join(known.groupBy("zone_id").agg(F.sum("y").alias("of_zone")), "zone_id", "left")
        .join(known.groupBy("slot").agg(F.sum("y").alias("of_slot")), "slot", "left")
        .select("zone_id", "slot", F.coalesce("y", F.lit(0)).alias("y"), F.coalesce(F.col("of_zone") * F.col("of_slot") / total, F.lit(0.0)).alias("m"))
    )
    # Beyond chance, squared differences exceed the expected counts by m * m / k.
    excess = F.greatest(F.sum((F.col("y") - F.col("m")) ** 2 - F.col("m")), F.lit(0.0))
    trust = F.coalesce(F.try_divide(cells.agg(excess).scalar(), cells.agg(F.sum(F.col("m") ** 2)).scalar()), F.lit(0.0))
    return cells.select(
        "zone_id", "slot", (F.col("m") * (1 + trust * F.col("y")) / (1 + trust * F.col("m")) / weeks).alias("forecast")
    )


def forecast_zone_demand(
    trips: DataFrame, zones: DataFrame, start: dt.datetime, horizon: int = WEEK_HOURS, weeks: int = HISTORY_WEEKS
) -> DataFrame:
    """Forecast and actual pickups of every zone in every hour from ``start`` on.

    Only trips picked up before ``start`` shape the forecast. Trips are counted once per
    zone and hour, and these counts, never more than zones times hours, are stored
    before both sides use them. Zones without past trips get a forecast of 0.
    """
    checkpoint_root(trips.sparkSession)
    counts = hourly_pickups(trips, start, weeks, horizon).checkpoint()
    places = zones.select(F.col("location_id").cast("long").alias("zone_id")).distinct()
    week = expected_pickups(counts.where("hour < 0"), places, weeks)
    hours = places.select("zone_id", F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))).alias("hour"))
    actual = counts.where("hour >= 0")
    return (
        hours.withColumn("slot", F.col("hour") % WEEK_HOURS)
        .join(week, ["zone_id", "slot"])
        .join(actual, ["zone_id", "hour"], "left")
        .select(
            "zone_id", (_moment(start) + F.make_dt_interval(hours=F.col("hour"))).alias("hour_start"), "forecast",
            F.coalesce("trips", F.lit(0)).cast("long").alias("trip_count"),
        )
    )
