"""The analysis job and the scheduled end-to-end refresh.

The analysis job reads the published curated table by its catalog name, as
a separate job would, computes every report and both fare models, and
stores each result as its own small table.  The refresh runs ingest, then
analysis, in order; a failed step stops the steps after it.
"""

from __future__ import annotations

import os
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmetrics.models import diagnostics, fare
from cabmetrics.models.features import fare_model_features
from cabmetrics.operators import distributions, reports, sampling
from cabmetrics.plans.common import CURATED_TABLE, feed_path
from cabmetrics.plans.ingest import CSV_TABLE, ingest_csv_drops, ingest_parquet_feed, materialize_csv_drops
from cabmetrics.plans.modelling import compare_fare_models, model_rows, split_rows
from cabmetrics.plans.reports import HISTOGRAM_COLUMNS, SUMMARY_COLUMNS
from cabmetrics.schema import LABEL
from cabmetrics.session import work_path
from cabmetrics.storage.tables import point_name, read_table_name

SUMMARY_SCHEMA = "step string, output string, rows bigint, location string"
REPORT_THREADS = 4


def _store(df: DataFrame, root: str, name: str) -> tuple[str, int, str]:
    path = os.path.join(root, name)
    df.write.mode("errorifexists").parquet(path)
    return name, df.sparkSession.read.parquet(path).count(), path


def run_analysis(spark: SparkSession, trips: DataFrame, out_root: str, with_models: bool = True) -> list[tuple]:
    """Compute every report (and the fare models) over ``trips``; store each.

    ``trips`` is a stored table, scanned once for the eight reports by weekday and hour;
    the others read only the columns they need.  The best model on the held-out trips is stored with its feature
    weights, a sample of predicted and actual fares, and its residuals there.
    """
    cells = reports.week_cells(trips)
    outputs = [("analysis", *_store(cells, out_root, "week_cells"))]
    cells = spark.read.parquet(outputs[0][-1])
    by_week = (
        reports.hourly_profile, reports.weekday_profile, reports.trips_by_hour, reports.trips_by_weekday,
        reports.weekday_hour_demand, reports.hourly_revenue, reports.top_revenue_hours, reports.peak_demand_hours,
    )
    builders = {report.__name__: partial(report, cells) for report in by_week} | {
        "profile": lambda: reports.dataset_profile(trips),
        "summary_stats": lambda: distributions.summary_stats(trips, SUMMARY_COLUMNS),
        "histograms": lambda: distributions.histogram(trips, HISTOGRAM_COLUMNS, 50),
        "plot_sample": lambda: sampling.sample_to_size(
            trips.select("trip_id", "trip_distance", "fare_amount"), 10_000
        ),
    }
    # The reports are small independent jobs; submitting a few at a time
    # keeps the cluster busy while each one's last stage finishes.
    with ThreadPoolExecutor(max_workers=REPORT_THREADS) as pool:
        done = pool.map(lambda item: _store(item[1](), out_root, item[0]), builders.items())
        outputs += [("analysis", *row) for row in done]
    if with_models:
        outputs += diagnose_best_model(spark, fare_model_features(trips), out_root)[1]
    return outputs


def diagnose_best_model(spark: SparkSession, rows: DataFrame, out_root: str) -> tuple[DataFrame | None, list[tuple]]:
    """Train both fare models and store how the better one does on held-out trips.

    Stores the comparison, the best model's feature weights, a one-percent sample of actual
    and predicted fares, and the distribution of its residuals. Returns the scored test
    trips with the ``model``'s name, and what was stored. Without rows to fit on, there is
    no best model and only the empty comparison is stored.
    """
    train, test = split_rows(rows)
    comparison, models = compare_fare_models(spark, train, test)
    stored = {"model_comparison": comparison}
    scored = None
    if models:
        name = comparison.filter("is_best").first()["model"]
        scored = fare.score(models[name], test).withColumn("model", F.lit(name))
        stored |= {
            "best_model_features": fare.feature_weights(spark, models[name]),
            "best_model_predictions": diagnostics.predicted_vs_actual(scored, 0.01),
            "best_model_residuals": diagnostics.residual_histogram(scored, 50),
        }
    return scored, [("models", *_store(frame, out_root, name)) for name, frame in stored.items()]


def best_model_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out trips with the better model's prediction and what it missed.

    Both models' test metrics, the feature weights, the residuals' distribution and a
    sample of predictions are stored under ``reports/``, readable as ``best_model_<name>``
    and ``model_comparison``.
    """
    scored, stored = diagnose_best_model(spark, model_rows(spark, data_dir), work_path(spark, "reports", uuid.uuid4().hex))
    for _, name, _, path in stored:
        point_name(spark, name, path)
    if scored is None:
        return spark.createDataFrame([], "trip_id bigint, fare_amount double, model string, prediction double, residual double")
    return scored.select("trip_id", LABEL, "model", "prediction", (F.col(LABEL) - F.col("prediction")).alias("residual"))


def trip_analysis_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the curated table from the feed, then run the whole analysis on it."""
    ingest_parquet_feed(spark, feed_path(data_dir))
    out_root = work_path(spark, "reports", uuid.uuid4().hex)
    outputs = run_analysis(spark, read_table_name(spark, CURATED_TABLE), out_root)
    return spark.createDataFrame(outputs, SUMMARY_SCHEMA)


def end_to_end_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed and the CSV drops, then run the reports and fare models."""
    steps = []
    parquet = ingest_parquet_feed(spark, feed_path(data_dir))
    steps.append(("ingest_parquet", CURATED_TABLE, parquet.check.stored_rows, parquet.location))
    csv = ingest_csv_drops(spark, materialize_csv_drops(spark, data_dir), table_name=CSV_TABLE)
    steps.append(("ingest_csv", CSV_TABLE, csv.check.stored_rows, csv.location))
    out_root = work_path(spark, "reports", uuid.uuid4().hex)
    steps += run_analysis(spark, read_table_name(spark, CURATED_TABLE), out_root)
    return spark.createDataFrame(steps, SUMMARY_SCHEMA)
