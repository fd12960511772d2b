import os

import numpy as np
import pandas as pd

from cabmetrics.plans import reports


def test_late_arrival_report_matches_pandas(spark, sf001):
    got = {r["source_file"]: r for r in reports.late_arrival_report(spark, sf001).collect()}
    raw = pd.read_parquet(os.path.join(sf001, "trip_records.parquet"),
                          columns=["source_file", "tpep_pickup_datetime", "received_at"])
    raw["delay"] = (raw["received_at"] - raw["tpep_pickup_datetime"]).dt.total_seconds() / 3600
    assert set(got) == set(raw["source_file"])
    for name, g in raw.groupby("source_file"):
        row = got[name]
        d = g["delay"].dropna().sort_values().to_numpy()
        assert row["total_rows"] == len(g)
        assert row["late_rows"] == int((d > 24).sum())
        assert np.isclose(row["max_delay_hours"], d.max())
        rank = np.searchsorted(d, row["median_delay_hours"], side="right")
        assert abs(rank - 0.5 * len(d)) <= 0.01 * len(d) + 1
