"""Read the primary CSV location, or the Parquet feed when it does not exist."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmetrics.schema import TRIP_COLUMNS
from cabmetrics.sources.csv_drops import read_trips_csv
from cabmetrics.sources.feed import conform_trips, read_trip_feed


def _is_missing_path(err: AnalysisException) -> bool:
    return (err.getCondition() or "") == "PATH_NOT_FOUND"


def read_with_fallback(
    spark: SparkSession, primary_csv: str, fallback_parquet: str
) -> tuple[DataFrame, str]:
    """Conformed trips from ``primary_csv``, else from ``fallback_parquet``.

    Only a missing primary path triggers the fallback; bad content under an
    existing path is parsed as usual, with bad fields null.  Both branches
    give ``trip_id`` plus the declared 18 columns (CSV rows carry no id, so it
    is null).  Returns the frame and the name of the branch taken; raises
    when neither path exists.
    """
    try:
        csv = read_trips_csv(spark, primary_csv)
        return csv.select(F.lit(None).cast("long").alias("trip_id"), *TRIP_COLUMNS), "csv"
    except AnalysisException as err:
        if not _is_missing_path(err):
            raise
    return conform_trips(read_trip_feed(spark, fallback_parquet)), "parquet"
