"""Reports on whole runs: both ingests' audits and the better fare model's diagnosis."""

import pytest
from pyspark.sql import functions as F

from cabmetrics.operators import quality, reports
from cabmetrics.plans import analysis, ingest, modelling
from cabmetrics.plans.common import curated_trips


def test_the_run_report_holds_every_check_of_both_sources(spark, odd_dir):
    found = ingest.ingest_run_report(spark, odd_dir).collect()
    assert len(found) == 10
    for source, rows, table in (
        ("parquet", ingest.conform_trips_parquet(spark, odd_dir), "curated_trips"),
        ("csv", ingest.read_trips_csv(spark, odd_dir), "curated_trips_csv"),
    ):
        mine = [r for r in found if r.source == source]
        want = {tuple(r) for r in quality.quality_report(rows).collect()}
        assert {(r.check_name, r.issue_count, r.total_rows, r.passed) for r in mine} == want
        kept = quality.retention_report(rows).first()
        assert {(r.cleaned_rows, r.retained_pct) for r in mine} == {(kept.cleaned_rows, kept.retained_pct)}
        assert spark.table(table).count() == kept.cleaned_rows
    assert sorted(spark.table("ingest_run_report").collect()) == sorted(found)


def test_the_better_model_is_diagnosed_on_held_out_trips(spark, sf0001):
    found = analysis.best_model_diagnostics(spark, sf0001).cache()
    compared = {r.model: r for r in spark.table("model_comparison").collect()}
    best = next(r for r in compared.values() if r.is_best)
    assert best.rmse == min(r.rmse for r in compared.values())
    assert [r.model for r in found.select("model").distinct().collect()] == [best.model]
    assert found.select(F.sqrt(F.avg(F.col("residual") ** 2))).first()[0] == pytest.approx(best.rmse)
    pairs = "trip_id", "fare_amount"
    assert found.select(*pairs).exceptAll(modelling.model_rows(spark, sf0001).select(*pairs)).count() == 0
    assert spark.table("best_model_residuals").agg(F.sum("n")).first()[0] == found.count()


def test_weekly_cells_give_the_same_reports_as_the_trips(spark, sf0001):
    trips = curated_trips(spark, sf0001)
    cells = reports.week_cells(trips).cache()
    assert cells.count() <= 168
    for report in (
        reports.hourly_profile, reports.weekday_profile, reports.trips_by_hour, reports.trips_by_weekday,
        reports.weekday_hour_demand, reports.hourly_revenue, reports.top_revenue_hours, reports.peak_demand_hours,
    ):
        for a, b in zip(report(trips).collect(), report(cells).collect(), strict=True):
            assert list(a) == pytest.approx(list(b), nan_ok=True)
