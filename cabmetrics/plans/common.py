"""Frames every job starts from: the conformed feed and the curated trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabmetrics.operators.cleaning import curate
from cabmetrics.schema import CURATED_COLUMNS
from cabmetrics.sources.feed import conform_trips, read_trip_feed
from cabmetrics.sources.lookups import read_table, table_path

FEED = "trip_records"
LINES = "trip_lines"
MANIFEST = "trip_files"
ZONES = "taxi_zones"

CURATED_TABLE = "curated_trips"


def feed_path(data_dir: str) -> str:
    """Location of the raw Parquet trip feed in a data folder."""
    return table_path(data_dir, FEED)


def raw_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw feed rows, under the feed's declared schema."""
    return read_trip_feed(spark, feed_path(data_dir))


def conformed_trips(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Feed rows renamed and cast to the declared trip schema."""
    return conform_trips(raw_feed(spark, data_dir), keep)


def curated_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The curated trips (cleaned and enriched feed rows), computed lazily.

    Reports read this plan directly so that their filters and column
    pruning reach the Parquet scan; the stored table holds the same rows.
    """
    return curate(conformed_trips(spark, data_dir)).select(*CURATED_COLUMNS)


def zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone lookup."""
    return read_table(spark, data_dir, ZONES)


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor CSV drops as text lines."""
    return read_table(spark, data_dir, LINES)


def manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivery manifest."""
    return read_table(spark, data_dir, MANIFEST)
