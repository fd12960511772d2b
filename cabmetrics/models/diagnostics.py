"""Diagnostics of a scored fare model, computed over all scored rows on the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmetrics.operators.distributions import histogram_of_values
from cabmetrics.operators.sampling import sample_fraction
from cabmetrics.schema import LABEL
from cabmetrics.session import checkpoint_root


def predicted_vs_actual(scored: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A Bernoulli sample of (actual, prediction) pairs and the actual fares' extent.

    The sample is stored once (``checkpoint`` to the shared checkpoint
    folder), so its rows and the extent computed over them agree even if a
    task is recomputed; the extent is a scalar subquery over that sample.
    """
    checkpoint_root(scored.sparkSession)
    pairs = scored.select("trip_id", F.col(LABEL).alias("actual"), "prediction")
    kept = sample_fraction(pairs, fraction, seed).checkpoint()
    lo = kept.select(F.min("actual")).scalar()
    hi = kept.select(F.max("actual")).scalar()
    return kept.select("trip_id", "actual", "prediction", lo.alias("actual_min"), hi.alias("actual_max"))


def residual_histogram(scored: DataFrame, bins: int = 50) -> DataFrame:
    """Equal-width histogram of actual minus predicted over every scored row."""
    values = scored.select((F.col(LABEL) - F.col("prediction")).alias("v"))
    return histogram_of_values(values, bins, key=None)
