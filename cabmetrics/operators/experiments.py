"""A/B tests on zones and days: did what happened differ between the arms by more than chance?"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmetrics.functions import is_rush_hour

#: Standard errors on each side of a difference that hold it 95 times in 100.
CONFIDENCE = 1.96
OUTCOMES = ("trips", "fare_revenue")


def rush_hour_outcomes(trips: DataFrame, units: DataFrame) -> DataFrame:
    """``units`` (``zone_id``, ``date``, ``arm``) with their rush-hour ``trips`` and ``fare_revenue``.

    A trip counts for the zone and date of its pickup. Units without trips keep zeros.
    """
    per_unit = (
        trips.where(is_rush_hour("pickup_hour") == 1)
        .groupBy(F.col("pickup_zone_id").alias("zone_id"), F.to_date("pickup_ts").alias("date"))
        .agg(F.count("*").alias("trips"), F.sum("fare_amount").alias("fare_revenue"))
    )
    return units.join(per_unit, ["zone_id", "date"], "left").na.fill(0, list(OUTCOMES))


def compare_arms(units: DataFrame, treated: str, control: str = "control", outcomes: tuple[str, ...] = OUTCOMES) -> DataFrame:
    """Mean of every outcome per arm, their difference, and its standard error and 95% interval.

    One row per ``metric``, in one aggregate pass. What an arm has too few units for is null.
    """
    rows = []
    for name in outcomes:
        value = F.col(name).cast("double")
        arms = [F.when(F.col("arm") == arm, value) for arm in (control, treated)]
        shares = [F.try_divide(F.var_samp(arm), F.count(arm)) for arm in arms]
        rows.append(F.struct(
            F.lit(name).alias("metric"), F.avg(arms[0]).alias("control_mean"), F.avg(arms[1]).alias(f"{treated}_mean"),
            F.sqrt(shares[0] + shares[1]).alias("std_error"),
        ))
    difference = F.col(f"{treated}_mean") - F.col("control_mean")
    return units.agg(F.array(*rows).alias("rows")).select(F.inline("rows")).select(
        "metric", "control_mean", f"{treated}_mean", difference.alias("difference"), "std_error",
        (difference - CONFIDENCE * F.col("std_error")).alias("ci_low"), (difference + CONFIDENCE * F.col("std_error")).alias("ci_high"),
    )
