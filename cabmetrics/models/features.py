"""The fare-modelling table and the scaled features the models receive."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabmetrics.functions import is_rush_hour, is_weekend
from cabmetrics.schema import FEATURES, LABEL

# Modelling keeps trips inside these open bounds (tighter than cleaning).
MODEL_FARE = (0.0, 100.0)
MODEL_DISTANCE = (0.0, 50.0)
MODEL_MINUTES = (1.0, 120.0)


def _open(c: str, bounds: tuple[float, float]):
    return (F.col(c) > bounds[0]) & (F.col(c) < bounds[1])


def trim_outliers(curated: DataFrame) -> DataFrame:
    """Keep trips with fare in (0, 100), distance in (0, 50) and 1-120 minutes, bounds open.

    NaN fails every bound.  Written as column-to-literal comparisons so the
    bounds on stored columns reach the Parquet scan.
    """
    return curated.filter(
        _open("fare_amount", MODEL_FARE)
        & _open("trip_distance", MODEL_DISTANCE)
        & _open("trip_duration_minutes", MODEL_MINUTES)
    )


def add_model_features(trimmed: DataFrame, *keep: Column) -> DataFrame:
    """The modelling columns plus weekend and rush-hour flags, the speed and the columns to ``keep``."""
    return trimmed.select(
        "trip_id",
        "trip_distance",
        "passenger_count",
        "pickup_hour",
        "pickup_day_of_week",
        "trip_duration_minutes",
        "pickup_zone_id",
        "dropoff_zone_id",
        "fare_amount",
        is_weekend("pickup_day_of_week").alias("is_weekend"),
        is_rush_hour("pickup_hour").alias("is_rush_hour"),
        (F.col("trip_distance") / (F.col("trip_duration_minutes") / F.lit(60.0))).alias("trip_speed_mph"),
        *keep,
    )


def fare_model_features(curated: DataFrame, *keep: Column) -> DataFrame:
    """The fare-modelling table: trimmed curated trips with the model features."""
    return add_model_features(trim_outliers(curated), *keep)


def assembler(features: list[str] = FEATURES) -> VectorAssembler:
    """Packs the features into one vector; a null feature is an error."""
    return VectorAssembler(inputCols=features, outputCol="features", handleInvalid="error")


def scaler() -> StandardScaler:
    """Divides each feature by its training sample deviation, without centring."""
    return StandardScaler(inputCol="features", outputCol="scaled_features", withMean=False, withStd=True)


def fit_scaling(df: DataFrame, features: list[str] = FEATURES) -> PipelineModel:
    """Fit the assembler-and-scaler stages on ``df``."""
    return Pipeline(stages=[assembler(features), scaler()]).fit(df)


def scale_features(train: DataFrame, df: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Assemble ``df``'s features and divide by deviations measured on ``train``."""
    return fit_scaling(train, features).transform(df)


def scaled_features(df: DataFrame, features: list[str] = FEATURES, keep=("trip_id",)) -> DataFrame:
    """``keep`` columns plus ``s_<feature>`` = feature / its sample deviation (0 if none)."""
    if df.isEmpty():
        return df.select(*keep, *[F.lit(0.0).alias(f"s_{f}") for f in features])
    model = fit_scaling(df, features)
    arr = vector_to_array(F.col("scaled_features"))
    return model.transform(df).select(
        *keep, *[arr[i].alias(f"s_{f}") for i, f in enumerate(features)]
    )


__all__ = [
    "LABEL",
    "add_model_features",
    "assembler",
    "fare_model_features",
    "fit_scaling",
    "scale_features",
    "scaled_features",
    "scaler",
    "trim_outliers",
]
