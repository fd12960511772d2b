"""Zone and borough reports: trips joined to the zone lookup.

The trips are aggregated to one row per zone (or zone pair) first, with
partial aggregation, and only then joined to the lookup.  A hot zone that
holds a large share of all trips is therefore combined inside each task and
never shuffled row by row, and the join sees at most zones x zones rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def pickup_zone_demand(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and fare revenue per pickup zone, with the zone's borough and name.

    Names are copied as stored; a zone id with no lookup row gets nulls.
    """
    per_zone = trips.groupBy("pickup_zone_id").agg(
        F.count(F.lit(1)).alias("trip_count"), F.sum("fare_amount").alias("total_fare")
    )
    lookup = zones.select(
        F.col("location_id").alias("pickup_zone_id"), "borough", "zone_name"
    ).dropDuplicates(["pickup_zone_id"])
    return per_zone.join(lookup, "pickup_zone_id", "left").select(
        F.col("pickup_zone_id").cast("int").alias("pickup_zone_id"),
        "borough",
        "zone_name",
        "trip_count",
        "total_fare",
    )


def top_pickup_zones(demand: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` zones with most trips, ties by the lower zone id, ranked from 1."""
    order = [F.desc("trip_count"), F.asc("pickup_zone_id")]
    top = demand.orderBy(*order).limit(k)
    return (
        top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
        .select("rank", "pickup_zone_id", "zone_name", "trip_count")
        .orderBy("rank")
    )


def borough_flow_matrix(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and mean fare for each (pickup borough, drop-off borough) pair.

    A zone id without a lookup row, or a lookup row without a borough, falls
    in the null borough group.
    """
    pairs = trips.groupBy("pickup_zone_id", "dropoff_zone_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("fare_amount").alias("fare_sum")
    )
    boroughs = zones.select("location_id", "borough").dropDuplicates(["location_id"])
    pu = boroughs.select(
        F.col("location_id").alias("pickup_zone_id"), F.col("borough").alias("pickup_borough")
    )
    do = boroughs.select(
        F.col("location_id").alias("dropoff_zone_id"), F.col("borough").alias("dropoff_borough")
    )
    return (
        pairs.join(pu, "pickup_zone_id", "left")
        .join(do, "dropoff_zone_id", "left")
        .groupBy("pickup_borough", "dropoff_borough")
        .agg(F.sum("n").alias("trip_count"), F.sum("fare_sum").alias("fare_sum"))
        .select(
            "pickup_borough",
            "dropoff_borough",
            F.col("trip_count").cast("long").alias("trip_count"),
            (F.col("fare_sum") / F.col("trip_count")).alias("avg_fare"),
        )
    )


def daily_zone_demand(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips, fare revenue and share of the day's trips per pickup date and zone.

    Aggregated to one row per (date, zone) before the lookup join; the
    day's total comes from a window over those aggregated rows, at most one
    row per zone in each day's window partition.
    """
    per_cell = trips.groupBy(F.to_date("pickup_ts").alias("pickup_date"), "pickup_zone_id").agg(
        F.count(F.lit(1)).alias("trip_count"), F.sum("fare_amount").alias("total_fare")
    )
    lookup = zones.select(
        F.col("location_id").alias("pickup_zone_id"), "borough", "zone_name"
    ).dropDuplicates(["pickup_zone_id"])
    day = Window.partitionBy("pickup_date")
    return (
        per_cell.join(lookup, "pickup_zone_id", "left")
        .select(
            "pickup_date",
            F.col("pickup_zone_id").cast("int").alias("pickup_zone_id"),
            "borough",
            "zone_name",
            "trip_count",
            "total_fare",
            (F.col("trip_count") / F.sum("trip_count").over(day)).alias("share_of_day"),
        )
        .orderBy("pickup_date", "pickup_zone_id")
    )


def zone_hour_balance(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips that start and that end per zone and hour of the day, and the difference.

    One scan: every trip counts as a pickup in its first zone and hour and as a drop-off
    in its last, added up inside each task. A null zone id is a zone of its own.
    """
    ends = F.array(
        F.struct(F.col("pickup_zone_id").alias("zone_id"), F.hour("pickup_ts").alias("hour_of_day"), F.lit(1).alias("starts")),
        F.struct(F.col("dropoff_zone_id").alias("zone_id"), F.hour("dropoff_ts").alias("hour_of_day"), F.lit(0).alias("starts")),
    )
    counted = (
        trips.select(F.inline(ends))
        .groupBy("zone_id", "hour_of_day")
        .agg(F.sum("starts").alias("pickups"), F.sum(1 - F.col("starts")).alias("dropoffs"))
    )
    lookup = zones.select(F.col("location_id").alias("zone_id"), "borough", "zone_name").dropDuplicates(["zone_id"])
    return counted.join(lookup, "zone_id", "left").select(
        F.col("zone_id").cast("int").alias("zone_id"), "hour_of_day", "borough", "zone_name", "pickups", "dropoffs",
        (F.col("dropoffs") - F.col("pickups")).alias("net_arrivals"),
    )
