"""Physical plans: pushdown, pruning, one scan per audit, no Python in the hot path."""

import contextlib
import io
import re

from cabmetrics.plans import ingest, reports


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_cleaning_filters_reach_the_parquet_scan(spark, sf001):
    text = formatted(reports.hourly_profile(spark, sf001))
    pushed = re.search(r"PushedFilters: \[(.*)\]", text).group(1)
    assert "trip_distance,0.0" not in pushed  # would lose NaN distances
    assert "LessThanOrEqual(fare_amount,500.0)" in pushed
    schema = re.search(r"ReadSchema: struct<(.*)>", text).group(1)
    # Columns the report and the cleaning rules never touch are not read.
    for unused in ("tip_amount", "total_amount", "store_and_fwd_flag", "source_file", "airport_fee"):
        assert unused not in schema


def test_quality_report_reads_the_feed_once(spark, sf001):
    text = formatted(ingest.quality_report(spark, sf001))
    assert len(re.findall(r"^\(\d+\) Scan parquet", text, re.M)) == 1


def test_no_python_evaluation_in_report_plans(spark, sf001):
    for job in (reports.hourly_revenue, reports.pickup_zone_demand, reports.trip_histograms,
                reports.borough_flow_matrix, ingest.file_quality_report):
        plan = plan_of(job(spark, sf001))
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_zone_demand_aggregates_before_the_lookup_join(spark, sf001):
    text = plan_of(reports.pickup_zone_demand(spark, sf001))
    assert "partial_count" in text
    join_at = min(i for i in (text.find("BroadcastHashJoin"), text.find("SortMergeJoin"), text.find("ShuffledHashJoin")) if i >= 0)
    assert text.rfind("partial_count") > join_at  # the partial aggregate sits below the join


def test_weekday_filter_prunes_partitions_of_the_stored_table(spark, sf001, tmp_path):
    from cabmetrics.plans.common import curated_trips
    from cabmetrics.storage import tables

    path = str(tmp_path / "curated")
    tables.write_partitioned(curated_trips(spark, sf001), path)
    text = formatted(tables.read_table_path(spark, path).filter("pickup_day_of_week = 1"))
    assert re.search(r"PartitionFilters: \[.*pickup_day_of_week.*= 1\)", text)
