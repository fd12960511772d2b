"""The analysis job's stored results, forest tuning, and scoring with a stored model."""

import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F
from cabmetrics.plans import analysis, modelling, reports
from cabmetrics.plans.common import curated_trips


def test_analysis_stores_reports_and_the_best_model(spark, sf0001):
    steps = {r.output: r for r in analysis.trip_analysis_reports(spark, sf0001).collect()}

    def stored(name):
        return spark.read.parquet(steps[name].location)

    assert all(stored(name).count() == r.rows for name, r in steps.items())
    assert sorted(stored("trips_by_hour").collect()) == sorted(reports.trips_by_hour(spark, sf0001).collect())
    assert sorted(stored("weekday_hour_demand").collect()) == sorted(reports.weekday_hour_demand(spark, sf0001).collect())
    assert stored("profile").collect() == reports.curated_table_profile(spark, sf0001).collect()

    compared = stored("model_comparison").collect()
    assert [r.model for r in compared if r.is_best] == [min(compared, key=lambda r: r.rmse).model]
    weights = [r.importance for r in stored("best_model_features").collect()]
    assert len(weights) == 8 and sum(weights) == pytest.approx(1)
    # Residuals cover the held-out fifth of the trips only.
    held_out = stored("best_model_residuals").select(F.sum("n")).first()[0]
    every = modelling.fare_model_features(spark, sf0001).count()
    assert 0.1 * every < held_out < 0.3 * every
