"""Jobs without an SQL statement, checked against brute force on real tables."""

import math
import os

import numpy as np
import pandas as pd
import pytest

from cabmetrics.plans import modelling, reports
from cabmetrics.plans.common import curated_trips


@pytest.fixture(scope="module")
def curated_pdf(spark, sf001):
    return curated_trips(spark, sf001).toPandas()


def _rank_ok(values: np.ndarray, got: float, p: float, n: int, tol: float) -> bool:
    """``got`` occurs in ``values`` at a 1-based rank within ``tol * n`` of ``p * n``."""
    ordered = np.sort(values)  # NaN sorts last, as in Spark
    hits = np.flatnonzero((ordered == got) | (np.isnan(ordered) & (got != got)))
    if hits.size == 0:
        return False
    lo_rank, hi_rank = hits[0] + 1, hits[-1] + 1
    target = p * n
    return lo_rank - tol * n <= target + 1 and hi_rank + tol * n >= target


def test_summary_stats_quartiles_and_moments(spark, sf001, curated_pdf):
    rows = {r["column_name"]: r for r in reports.trip_summary_stats(spark, sf001).collect()}
    for col, r in rows.items():
        vals = curated_pdf[col].astype(float).to_numpy()  # curated columns hold no nulls; NaN stays
        assert r["count"] == len(vals)
        for q, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
            assert _rank_ok(vals, r[q], p, len(vals), 0.01), (col, q, r[q])
        if np.isnan(vals).any():
            assert math.isnan(r["mean"]) and math.isnan(r["max"])
        else:
            assert math.isclose(r["mean"], vals.mean(), rel_tol=1e-9)
            assert math.isclose(r["stddev"], vals.std(ddof=1), rel_tol=1e-9)
            assert r["min"] == vals.min() and r["max"] == vals.max()


def test_hourly_fare_percentiles(spark, sf001, curated_pdf):
    got = {r["pickup_hour"]: r for r in reports.hourly_fare_percentiles(spark, sf001).collect()}
    for hour, g in curated_pdf.groupby("pickup_hour"):
        vals = g["fare_amount"].to_numpy(float)
        r = got[hour]
        assert r["trip_count"] == len(vals)
        assert _rank_ok(vals, r["fare_p50"], 0.5, len(vals), 0.01)
        assert _rank_ok(vals, r["fare_p90"], 0.9, len(vals), 0.01)


def test_samples_of_the_curated_trips(spark, sf001, curated_pdf):
    n = len(curated_pdf)
    kept = reports.sample_fraction(spark, sf001).toPandas()
    assert abs(len(kept) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1
    assert set(kept["trip_id"]) <= set(curated_pdf["trip_id"])
    sized = reports.sample_to_size(spark, sf001).count()
    assert abs(sized - min(10000, n)) <= 4 * math.sqrt(10000)


def test_split_and_models_on_real_rows(spark, sf001):
    split = modelling.train_test_split(spark, sf001).toPandas()
    n = len(split)
    assert abs((split["split"] == "train").sum() - 0.8 * n) <= 4 * math.sqrt(0.16 * n) + 1
    models = {r["model"]: r for r in modelling.train_fare_models(spark, sf001).collect()}
    assert models["linear_regression"]["r2"] > 0.5
    assert sum(r["is_best"] for r in models.values()) == 1
    assert all(r["r2"] > 0 for r in models.values())  # both beat the mean
    imp = modelling.forest_feature_importance(spark, sf001).collect()
    assert abs(sum(r["importance"] for r in imp) - 1) < 1e-9
    assert imp[0]["feature"] in ("trip_distance", "trip_duration_minutes", "trip_speed_mph")


def test_predicted_vs_actual_on_real_rows(spark, sf001):
    scored = modelling.score_trips_with_saved_model(spark, sf001).toPandas()
    kept = modelling.predicted_vs_actual(spark, sf001).toPandas()
    n = len(scored)
    assert abs(len(kept) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n)
    assert (kept["actual_min"] == kept["actual"].min()).all()
    merged = kept.merge(scored, on="trip_id")
    assert np.allclose(merged["prediction_x"], merged["prediction_y"], rtol=1e-6)


def test_late_arrival_counts_sum_to_the_feed(spark, sf001):
    rows = reports.late_arrival_report(spark, sf001).collect()
    raw = pd.read_parquet(os.path.join(sf001, "trip_records.parquet"), columns=["trip_id"])
    assert sum(r["total_rows"] for r in rows) == len(raw)
