"""Streaming operators over the raw feed: ingest and running aggregates.

Every operator takes a streaming frame of raw feed rows plus a checkpoint
folder and an output folder.  Progress and running state live in the
checkpoint, so a stopped query restarts where it left off; each arrived row
is counted or stored exactly once.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cabmetrics.functions import epoch_seconds
from cabmetrics.models.fare import load_model, score_curated
from cabmetrics.operators.cleaning import clean_trips, curate
from cabmetrics.operators.quality import audit_rules, rule_counts, verdict_rows
from cabmetrics.schema import CURATED_COLUMNS, PARTITION_COLUMN
from cabmetrics.sources.feed import conform_trips
from cabmetrics.streaming.sinks import SnapshotSink, read_snapshot, run_to_end, start_with

SCORED_COLUMNS = [
    "vendor_id", "pickup_ts", "dropoff_ts", "pickup_zone_id", "dropoff_zone_id", "trip_distance", "fare_amount", "prediction",
]

def ingest_stream(raw: DataFrame, table_path: str, checkpoint: str):
    """Append each arrival, conformed, cleaned and enriched, to the curated table.

    The file sink commits every micro-batch in its own log, so across stops
    and restarts each arrived row is stored exactly once; late rows are
    appended like any other.
    """
    curated = curate(conform_trips(raw)).select(*CURATED_COLUMNS)
    writer = (
        curated.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy(PARTITION_COLUMN)
        .option("checkpointLocation", checkpoint)
        .option("path", table_path)
    )
    return run_to_end(writer)


def score_stream(trips: DataFrame, model_path: str, table_path: str, checkpoint: str):
    """Append the fare that a stored model expects for every curated trip that arrives.

    ``trips`` are arriving rows under the declared trip schema. The model is loaded, never
    fitted, and its file sink stores each arrived trip exactly once across restarts.
    """
    scored = score_curated(load_model(model_path), curate(trips)).select(*SCORED_COLUMNS)
    writer = scored.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint).option("path", table_path)
    return run_to_end(writer)


def read_appended(spark: SparkSession, table_path: str, schema: str | StructType) -> DataFrame:
    """The rows that a stream has appended so far (none before its first arrival)."""
    try:
        return spark.read.schema(schema).parquet(table_path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def trips_per_hour_stream(raw: DataFrame, result_path: str, checkpoint: str):
    """Kept trips and fare revenue per calendar hour of pickup, late rows included.

    No watermark: a window's count is updated whenever a late record for it
    arrives.  The number of hourly windows is small, so the state stays small.
    """
    kept = clean_trips(conform_trips(raw))
    agg = kept.groupBy(F.window("pickup_ts", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("trip_count"), F.sum("fare_amount").alias("total_fare")
    )
    out = agg.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "trip_count", "total_fare"
    )
    sink = SnapshotSink(result_path)
    return start_with(out, sink, "complete", checkpoint)


def quality_stream(raw: DataFrame, result_path: str, checkpoint: str):
    """Running five-rule audit: counts over every row arrived so far."""
    trips = conform_trips(raw)
    rules = audit_rules()
    counts = trips.agg(F.count(F.lit(1)).alias("total_rows"), *rule_counts(trips, rules))
    sink = SnapshotSink(result_path, transform=lambda df: verdict_rows(df, rules))
    return start_with(counts, sink, "complete", checkpoint)


def zone_demand_stream(raw: DataFrame, zones: DataFrame, result_path: str, checkpoint: str):
    """Running trips and fare revenue per pickup zone, named from the lookup.

    The stream keeps one state row per zone; the lookup join happens on the
    aggregated rows in each batch, never on the stream of trips.
    """
    kept = clean_trips(conform_trips(raw))
    agg = kept.groupBy("pickup_zone_id").agg(
        F.count(F.lit(1)).alias("trip_count"), F.sum("fare_amount").alias("total_fare")
    )

    def name_zones(batch: DataFrame) -> DataFrame:
        lookup = zones.select(F.col("location_id").alias("pickup_zone_id"), "borough", "zone_name").dropDuplicates(
            ["pickup_zone_id"]
        )
        return batch.join(lookup, "pickup_zone_id", "left").select(
            "pickup_zone_id", "borough", "zone_name", "trip_count", "total_fare"
        )

    sink = SnapshotSink(result_path, transform=name_zones)
    return start_with(agg, sink, "complete", checkpoint)


def event_time(ts: str) -> F.Column:
    """A zone-less wall-clock time as an instant with the same digits in UTC."""
    return F.timestamp_seconds(epoch_seconds(ts))


def wall_clock(instant: F.Column) -> F.Column:
    """Inverse of :func:`event_time`."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def revenue_with_watermark_stream(
    raw: DataFrame, result_path: str, checkpoint: str, lateness: str = "6 hours"
):
    """Fare revenue per one-hour pickup window, dropping records later than ``lateness``.

    The watermark trails the latest pickup seen by ``lateness``; a record
    whose window is already behind the watermark is dropped, and windows
    behind it are finalised and leave the state, which therefore stays
    bounded however long the stream runs.
    """
    kept = clean_trips(conform_trips(raw)).withColumn("event_time", event_time("pickup_ts"))
    agg = (
        kept.withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 hour").alias("w"))
        .agg(F.sum("fare_amount").alias("total_fare"), F.count(F.lit(1)).alias("trip_count"))
    )
    out = agg.select(
        wall_clock(F.col("w.start")).alias("window_start"),
        wall_clock(F.col("w.end")).alias("window_end"),
        "total_fare",
        "trip_count",
    )
    sink = SnapshotSink(result_path, key=["window_start"])
    return start_with(out, sink, "update", checkpoint)


def read_result(spark: SparkSession, result_path: str, schema: str) -> DataFrame:
    """The newest stored result of a streaming aggregate (empty before any batch)."""
    snap = read_snapshot(spark, result_path)
    return snap if snap is not None else spark.createDataFrame([], schema)
