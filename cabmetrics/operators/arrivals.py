"""Arrival delays of the feed: how late records reach the lake, per file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmetrics.functions import epoch_seconds
from cabmetrics.operators.distributions import QUANTILE_ACCURACY

LATE_AFTER_HOURS = 24.0


def late_arrival_report(trips: DataFrame, late_after_hours: float = LATE_AFTER_HOURS) -> DataFrame:
    """Per source file: rows, rows received more than ``late_after_hours`` after
    pickup, and the approximate median and the maximum delay in hours.

    Rows without a pickup time count in ``total_rows`` only.  The delay
    statistics are mergeable aggregates, so a file holding most of the rows
    is combined inside each task like any other.
    """
    delay = (epoch_seconds("received_at") - epoch_seconds("pickup_ts")) / F.lit(3600.0)
    return (
        trips.groupBy("source_file")
        .agg(
            F.count(F.lit(1)).alias("total_rows"),
            F.count_if(delay > late_after_hours).alias("late_rows"),
            F.percentile_approx(delay, 0.5, QUANTILE_ACCURACY).alias("median_delay_hours"),
            F.max(delay).alias("max_delay_hours"),
        )
        .orderBy("source_file")
    )
