"""Fare-model jobs over the curated trips of a data folder."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmetrics.models import diagnostics, duration, fare, monitoring
from cabmetrics.models.features import fare_model_features as build_features
from cabmetrics.models.features import scaled_features
from cabmetrics.operators import sampling
from cabmetrics.plans.common import curated_trips
from cabmetrics.schema import LABEL
from cabmetrics.session import checkpoint_root, fresh_path, work_path
from cabmetrics.storage.tables import publish_table

SPLIT_SEED = 42
PRODUCTION = "production_fare_model"
DEPLOYMENT_WEEKS = tuple(dt.date(2026, 3, day) for day in (8, 15, 22, 29))
ERRORS = "pickup_date date, n_rows bigint, rmse double, mae double, mean_error double, train_rmse double"


def model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fare-modelling table of a data folder."""
    return build_features(curated_trips(spark, data_dir))


def split_rows(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Training and test rows, about 80 to 20, stored once so that every model sees the same."""
    checkpoint_root(rows.sparkSession)
    labelled = sampling.label_split(rows, (0.8, 0.2), SPLIT_SEED).checkpoint()
    train, test = (labelled.where(F.col("split") == side).drop("split") for side in ("train", "test"))
    return train, test


def compare_fare_models(spark: SparkSession, train: DataFrame, test: DataFrame) -> tuple[DataFrame, dict]:
    """Fit, log, store and compare the linear model and the forest."""
    pipelines = [(fare.LINEAR, fare.linear_pipeline()), (fare.FOREST, fare.forest_pipeline())]
    paths = {"model_root": work_path(spark, "models"), "run_table": work_path(spark, "run_log")}
    return fare.fit_and_compare(spark, train, test, pipelines, **paths)


def fare_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated trips trimmed for modelling, with weekend, rush-hour and speed."""
    return model_rows(spark, data_dir)


def scaled_fare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight features divided by their sample deviations, not centred."""
    return scaled_features(model_rows(spark, data_dir))


def fit_linear_fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """OLS fare model on every modelling row; coefficients in raw units, none without rows."""
    rows = model_rows(spark, data_dir)
    if rows.isEmpty():
        return spark.createDataFrame([], fare.COEFFICIENT_SCHEMA)
    return fare.coefficient_frame(spark, fare.fit_linear(rows))


def linear_fare_fit_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE, R squared and MAE of the linear model on its own training rows."""
    rows = model_rows(spark, data_dir)
    if rows.isEmpty():
        return fare.regression_metrics(rows.withColumn("prediction", F.lit(None).cast("double")))
    model = fare.fit_linear(rows)
    return fare.regression_metrics(fare.score(model, rows))


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impurity importances of the 50-tree forest fitted on every modelling row, none without rows."""
    rows = model_rows(spark, data_dir)
    if rows.isEmpty():
        return spark.createDataFrame([], fare.IMPORTANCE_SCHEMA)
    return fare.feature_importance(spark, fare.fit_forest(rows))


def scored_with_stored_model(spark: SparkSession, data_dir: str, model_path: str) -> DataFrame:
    """Every modelling row with the prediction of the model stored at ``model_path``."""
    return fare.score(fare.load_model(model_path), model_rows(spark, data_dir))


def score_trips(spark: SparkSession, data_dir: str, model_path: str) -> DataFrame:
    """Actual and predicted fares under a model that an earlier job stored."""
    return scored_with_stored_model(spark, data_dir, model_path).select("trip_id", LABEL, "prediction")


def scored_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the linear model, save it, load it back and score every modelling row."""
    rows = model_rows(spark, data_dir)
    if rows.isEmpty():
        return rows.withColumn("prediction", F.lit(None).cast("double"))
    path = fare.save_model(fare.fit_linear(rows), fresh_path(spark, "models", fare.LINEAR))
    return scored_with_stored_model(spark, data_dir, path)


def score_trips_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of a saved-and-reloaded linear fare model."""
    return scored_with_saved_model(spark, data_dir).select("trip_id", LABEL, "prediction")


def predicted_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 1% sample of actual and predicted fares, with the actual fares' extent."""
    return diagnostics.predicted_vs_actual(scored_with_saved_model(spark, data_dir), 0.01, seed=SPLIT_SEED)


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """50-bin distribution of the linear model's residuals over every modelling row."""
    return diagnostics.residual_histogram(scored_with_saved_model(spark, data_dir), 50)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every modelling row labelled 'train' or 'test' at random, 80 to 20."""
    labelled = sampling.label_split(model_rows(spark, data_dir), (0.8, 0.2), SPLIT_SEED)
    return labelled.select("trip_id", LABEL, "split")


def train_fare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit linear and forest models on 80%, score the other 20%, pick the best.

    Each run's metrics are appended to the run table and each fitted model
    is saved, both under the shared work folder.
    """
    return compare_fare_models(spark, *split_rows(model_rows(spark, data_dir)))[0]


def tune_forest_hyperparameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated search over forest settings on the training rows."""
    labelled = sampling.label_split(model_rows(spark, data_dir), (0.8, 0.2), SPLIT_SEED)
    train = labelled.filter(F.col("split") == "train").drop("split")
    if train.isEmpty():
        return spark.createDataFrame([], fare.SETTINGS_SCHEMA)
    best, table = fare.tune_forest(spark, train)
    fare.save_model(best, fresh_path(spark, "models", "random_forest_tuned"))
    return table


def monitor_and_retrain(spark: SparkSession, data_dir: str, cutoff: dt.date = dt.date(2026, 3, 16)) -> DataFrame:
    """Daily errors, from ``cutoff`` on, of the linear model fitted before it; then refit on all trips.

    The refitted model is stored under ``models/linear_regression_refitted``. Without trips
    before the cutoff there is no model to watch and the result is empty.
    """
    rows = build_features(curated_trips(spark, data_dir), F.to_date("pickup_ts").alias("pickup_date"))
    before = rows.where(F.col("pickup_date") < F.lit(cutoff))
    if before.isEmpty():
        errors = spark.createDataFrame([], ERRORS)
    else:
        errors = monitoring.daily_errors(fare.fit_linear(before), rows, cutoff)
    if not rows.isEmpty():
        fare.save_model(fare.fit_linear(rows), fresh_path(spark, "models", "linear_regression_refitted"))
    return errors


def predict_trip_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted and actual duration of held-out trips, from what is known before they start.

    The fitted model is stored under ``models/trip_duration``.
    """
    train, test = split_rows(model_rows(spark, data_dir))
    if train.isEmpty():
        return test.select("trip_id", duration.DURATION, F.lit(None).cast("double").alias("prediction")).limit(0)
    model = fare.fit(duration.duration_pipeline(), train)
    path = fare.save_model(model, fresh_path(spark, "models", "trip_duration"))
    return fare.score(fare.load_model(path), test).select("trip_id", duration.DURATION, "prediction")


def deploy_fare_model(
    spark: SparkSession, data_dir: str, weeks: tuple[dt.date, ...] = DEPLOYMENT_WEEKS
) -> DataFrame:
    """Refit both fare models every week and deploy one only if it beats the one in production.

    Models are fitted on all trips before a week and compete on that week's trips with the
    production model, which wins a tie. Every fitted model is stored as a version of its
    own; ``production_fare_model`` names the one to score with (:func:`production_model`).
    Weeks without trips, or without any before them, change nothing.
    """
    checkpoint_root(spark)
    rows = build_features(curated_trips(spark, data_dir), F.to_date("pickup_ts").alias("pickup_date")).checkpoint()
    days = F.col("pickup_date")
    production, results = None, []
    for start in weeks:
        week = rows.where((days >= F.lit(start)) & (days < F.lit(start + dt.timedelta(days=7)))).drop("pickup_date")
        before = rows.where(days < F.lit(start)).drop("pickup_date")
        count = week.count()
        if not count or before.isEmpty():
            continue
        fitted = [(fare.LINEAR, fare.fit_linear(before)), (fare.FOREST, fare.fit_forest(before))]
        paths = {name: fare.save_model(model, fresh_path(spark, "models", f"{name}_weekly")) for name, model in fitted}
        contenders = [("production", production), *fitted] if production else fitted
        outcome = fare.compete(contenders, week)
        winner = next(name for name, _, chosen in outcome if chosen)
        if winner != "production":
            production = dict(fitted)[winner]
            deployed = spark.createDataFrame([(winner, paths[winner], start)], "model string, model_path string, since date")
            publish_table(spark, deployed, PRODUCTION, fresh_path(spark, "tables", PRODUCTION), by=None)
        results += [(start, name, count, error, chosen) for name, error, chosen in outcome]
    return spark.createDataFrame(results, "week_start date, contender string, n_rows bigint, rmse double, chosen boolean")


def production_model(spark: SparkSession) -> PipelineModel:
    """The fare model that the last deployment put in production."""
    return fare.load_model(spark.table(PRODUCTION).first()["model_path"])
