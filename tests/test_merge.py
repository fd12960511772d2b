import datetime as dt
import math
import os
import uuid

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cabmetrics.operators import merge
from tests.rows import CONFORMED_DDL, trip

T0 = dt.datetime(2026, 4, 1, 8, 0)


def batch(spark, rows):
    """Rows of (trip tuple, received_at)."""
    return spark.createDataFrame([(*t, r) for t, r in rows], CONFORMED_DDL + ", received_at timestamp_ntz")


def test_latest_per_trip_pre_aggregates(spark):
    df = batch(spark, [(trip(1, fare=float(i)), T0 + dt.timedelta(minutes=i)) for i in range(50)])
    out = merge.latest_per_trip(df.select(*merge.STATE_COLUMNS))
    assert out.count() == 1 and out.first()["fare_amount"] == 49.0
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "partial" in plan.lower() or "Partial" in plan
    assert out.filter(F.col("trip_id") == 1).count() == 1


def test_correction_audit_pairs_latest_with_replaced(spark):
    later, latest = T0 + dt.timedelta(days=1), T0 + dt.timedelta(days=2)
    rows = [
        (trip(1, fare=10.0), T0), (trip(1, fare=10.0), T0),        # repeats only: not corrected
        (trip(2, fare=10.0), T0), (trip(2, fare=12.0), later),     # one correction
        (trip(3, fare=5.0), T0), (trip(3, fare=6.0), later), (trip(3, fare=7.0), latest),
        (trip(4, fare=float("nan")), T0), (trip(4, fare=None), T0),  # same arrival, different records
    ]
    got = {r["trip_id"]: r for r in merge.correction_audit(batch(spark, rows)).collect()}
    assert sorted(got) == [2, 3, 4]
    assert (got[2]["previous_fare"], got[2]["latest_fare"], got[2]["fare_change"]) == (10.0, 12.0, 2.0)
    assert (got[3]["previous_fare"], got[3]["latest_fare"]) == (6.0, 7.0)
    assert got[3]["previous_received_at"] == later and got[3]["latest_received_at"] == latest
    # NaN sorts above every number and null below, so the NaN record is the later one.
    assert got[4]["previous_fare"] is None and math.isnan(got[4]["latest_fare"])


def files_of(root):
    return {os.path.join(folder, f): os.stat(os.path.join(folder, f)).st_mtime_ns for folder, _, files in os.walk(root) for f in files}
