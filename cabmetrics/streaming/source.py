"""The raw trip feed read as a stream of arriving Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabmetrics.schema import RAW_FEED_SCHEMA


def trip_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files arriving in ``folder`` under the feed's declared schema.

    ``file_glob`` restricts the files picked up (by name); files are taken
    oldest first, at most ``max_files_per_trigger`` per micro-batch.
    """
    reader = spark.readStream.schema(RAW_FEED_SCHEMA).option("latestFirst", "false")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)
