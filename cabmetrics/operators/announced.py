"""Which delivered files may be loaded: those announced whose row count agrees."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOADED, HELD_BACK, NOT_ARRIVED, UNANNOUNCED = "loaded", "held back", "not arrived", "unannounced"


def judge_files(manifest: DataFrame, feed: DataFrame, lines: DataFrame) -> DataFrame:
    """``file_name``, ``declared_rows``, ``arrived_rows`` and ``status`` of every announced or arrived file.

    A file's rows are its rows in the feed and its CSV lines after the first. It is held
    back if the sender declared another number; a file declared without one is loaded.
    Counted inside each task first, so one very large file does not matter.
    """
    in_feed = feed.groupBy(F.col("source_file").alias("file_name")).agg(F.count("*").alias("n"))
    in_drops = lines.groupBy("file_name").agg(F.count_if(F.col("line_no") > 1).alias("n"))
    arrived = in_feed.unionByName(in_drops).groupBy("file_name").agg(F.sum("n").alias("arrived_rows"))
    announced = manifest.select("file_name", "declared_rows", F.lit(True).alias("announced"))
    agrees = F.col("declared_rows").isNull() | (F.col("declared_rows") == F.col("arrived_rows"))
    status = (
        F.when(F.col("announced").isNull(), UNANNOUNCED).when(F.col("arrived_rows").isNull(), NOT_ARRIVED)
        .when(agrees, LOADED).otherwise(HELD_BACK)
    )
    return announced.join(arrived, "file_name", "full").select("file_name", "declared_rows", "arrived_rows", status.alias("status"))
