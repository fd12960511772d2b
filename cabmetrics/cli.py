"""Command line: run one job over a data folder and store or show its result.

    python -m cabmetrics <job> <data_dir> [--output PATH] [--format parquet|csv|json]

Without ``--output`` the first rows are printed.  The session comes from the
environment (``spark-submit`` settings or ``SparkSession.builder`` defaults);
jobs keep their own tables, models and checkpoints under
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cabmetrics.plans import analysis, ingest, modelling, reports, storage, streams


#: Jobs that need a stored model.
SCORING = ("score_trips", "stream_score_drops")


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job by name."""
    out: dict[str, Callable[[SparkSession, str], DataFrame]] = {}
    for module, names in (
        (ingest, ["conform_trips_parquet", "read_trips_csv", "enrich_trips", "quality_report",
                  "retention_report", "file_quality_report", "vendor_drop_quality", "drop_parse_failures",
                  "quarantine_bad_rows",
                  "ingest_trips_parquet", "ingest_trips_csv", "ingest_with_fallback", "ingest_run_report"]),
        (reports, ["curated_table_profile", "hourly_profile", "weekday_profile", "trips_by_hour",
                   "trips_by_weekday", "weekday_hour_demand", "daily_trip_summary", "hourly_revenue",
                   "top_revenue_hours", "peak_demand_hours", "trip_preview", "trip_histograms",
                   "trip_summary_stats", "trip_summary_stats_exact", "hourly_fare_percentiles",
                   "pickup_zone_demand", "top_pickup_zones", "borough_flow_matrix", "sample_to_size",
                   "sample_fraction", "daily_zone_demand", "late_arrival_report", "forecast_zone_demand",
                   "zone_hour_balance"]),
        (storage, ["write_partitioned_overwrite", "write_evolving_schema", "read_curated_by_name",
                   "reconcile_write", "reconcile_file_loads", "merge_trip_corrections",
                   "correction_audit", "publish_trip_changes", "load_announced_files"]),
        (modelling, ["fare_model_features", "scaled_fare_features", "fit_linear_fare_model",
                     "linear_fare_fit_metrics", "forest_feature_importance",
                     "score_trips", "score_trips_with_saved_model", "predicted_vs_actual", "residual_histogram",
                     "train_test_split", "train_fare_models", "tune_forest_hyperparameters",
                     "monitor_and_retrain", "predict_trip_durations", "deploy_fare_model"]),
        (analysis, ["trip_analysis_reports", "end_to_end_refresh", "best_model_diagnostics"]),
        (streams, ["stream_ingest_trips", "stream_trips_per_hour", "stream_quality_report",
                   "stream_zone_demand", "stream_revenue_with_watermark", "stream_score_drops"]),
    ):
        for name in names:
            out[name] = getattr(module, name)
    return out


def main(argv: list[str] | None = None) -> int:
    registry = jobs()
    parser = argparse.ArgumentParser(prog="cabmetrics", description="Run a trip-analytics job.")
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("data_dir", help="folder holding one Parquet file per table")
    parser.add_argument("--output", help="where to store the result (a new folder)")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --output")
    parser.add_argument("--model", help="folder of a stored fare model, for jobs that score")
    args = parser.parse_args(argv)
    if (args.job in SCORING) != bool(args.model):
        parser.error(f"--model goes with {' and '.join(SCORING)}, which need it")

    spark = SparkSession.builder.appName(f"cabmetrics-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.data_dir, *([args.model] if args.model else []))
    if args.output:
        writer = result.write.mode("errorifexists").format(args.format)
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.save(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0
