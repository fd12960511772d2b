import math

from pyspark.sql import functions as F

from cabmetrics.models import diagnostics
from cabmetrics.operators.quality import check_distance, check_fare, check_null_times
from tests.rows import frame, trip


def _scored(spark, n=20000):
    return spark.range(n).select(
        F.col("id").alias("trip_id"),
        (F.col("id") % 97 + 2.5).alias("fare_amount"),
        (F.col("id") % 97 + 2.0 + (F.col("id") % 3) * 0.25).alias("prediction"),
    )


def test_predicted_vs_actual_sample(spark):
    scored = _scored(spark)
    out = diagnostics.predicted_vs_actual(scored, 0.01, 42).collect()
    n = 20000
    assert abs(len(out) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n)
    actual = [r["actual"] for r in out]
    assert all(r["actual_min"] == min(actual) and r["actual_max"] == max(actual) for r in out)
    truth = {r["trip_id"]: (r["fare_amount"], r["prediction"]) for r in scored.collect()}
    assert all(truth[r["trip_id"]] == (r["actual"], r["prediction"]) for r in out)


def test_residual_histogram_counts_every_row(spark):
    rows = diagnostics.residual_histogram(_scored(spark), 50).collect()
    assert len(rows) == 50 and sum(r["n"] for r in rows) == 20000
    assert rows[0]["bin_lo"] == 0.0  # residuals are 0.5, 0.25 and 0.0


def test_single_rule_checks(spark):
    df = frame(spark, [trip(1), trip(2, pickup=None), trip(3, distance=0.0), trip(4, fare=2000.0)])
    assert [tuple(r) for r in check_null_times(df).collect()] == [("Null pickup/dropoff times", 1, 4, False)]
    assert check_distance(df).first()["issue_count"] == 1
    assert check_fare(df).first()["passed"] is False
