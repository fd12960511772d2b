"""How a fare model ages: its error on every day after the trips it was fitted on."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cabmetrics.models.fare import score
from cabmetrics.schema import LABEL


def daily_errors(model: PipelineModel, rows: DataFrame, cutoff: dt.date) -> DataFrame:
    """Errors of ``model`` per ``pickup_date`` from ``cutoff`` on, beside its error before it.

    One scan adds up the errors of every day; ``train_rmse`` joins those of the days
    before the cutoff, on which the model was fitted.
    """
    e = F.col(LABEL) - F.col("prediction")
    days = score(model, rows).groupBy("pickup_date").agg(
        F.count("*").alias("n_rows"), F.sum(e * e).alias("squares"), F.avg(F.abs(e)).alias("mae"), F.avg(e).alias("mean_error")
    )
    before, all_days = F.col("pickup_date") < F.lit(cutoff), W.partitionBy(F.lit(True))
    fitted = F.sum(F.when(before, F.col("squares"))).over(all_days) / F.sum(F.when(before, F.col("n_rows"))).over(all_days)
    return (
        days.withColumn("train_rmse", F.sqrt(fitted))
        .where(~before)
        .select("pickup_date", "n_rows", F.sqrt(F.col("squares") / F.col("n_rows")).alias("rmse"), "mae", "mean_error", "train_rmse")
    )
