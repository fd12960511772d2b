import math
import random

import numpy as np
import pytest

from cabmetrics.operators.distributions import (
    exact_quantiles,
    histogram,
    histogram_of_values,
    summary_stats,
    summary_stats_exact,
)


def _np_hist(values, bins=50):
    vals = np.array([v for v in values if v is not None and not math.isnan(v)])
    lo, hi = vals.min(), vals.max()
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    counts, _ = np.histogram(vals, bins=bins, range=(lo, hi))
    return list(counts)


@pytest.mark.parametrize(
    "values",
    [
        [random.Random(1).uniform(-5, 20) for _ in range(500)],
        [0.0, 1.0, 2.0, 3.0, 4.0, 5.0, 0.1, 0.2, 4.9, 5.0, 5.0],
        [3.0, 3.0, 3.0],
        [1.0, None, float("nan"), 2.0, 2.0, 10.0],
        [i / 50 for i in range(51)],
    ],
)
def test_histogram_matches_numpy(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    rows = histogram(df, ["x"], 50).orderBy("bin").collect()
    assert len(rows) == 50
    assert [r["n"] for r in rows] == _np_hist(values)


def test_single_series_histogram_and_empty_column(spark):
    df = spark.createDataFrame([(1.0,), (2.0,)], "v double")
    assert histogram_of_values(df, 50, key=None).columns == ["bin", "bin_lo", "bin_hi", "n"]
    empty = spark.createDataFrame([(None,)], "x double")
    assert histogram(empty, ["x"], 50).count() == 0


def _brute(values, p):
    vals = sorted((v for v in values if v is not None), key=lambda v: (math.isnan(v), v))
    if not vals:
        return None
    r = max(1, math.ceil(p * len(vals)))
    return vals[r - 1]


def _same(a, b):
    if a is None or b is None:
        return a is b
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return a == b


def test_exact_quantiles_match_brute_force(spark):
    rng = random.Random(7)
    cols = {
        "u": [rng.uniform(0, 1) for _ in range(2000)],
        "d": [float(rng.randint(0, 5)) for _ in range(2000)],
        "n": [rng.gauss(0, 1) if i % 10 else float("nan") for i in range(2000)],
        "z": [None if i % 3 else 1e300 * (i % 7 - 3) for i in range(2000)],
    }
    df = spark.createDataFrame(list(zip(*cols.values())), ", ".join(f"{c} double" for c in cols))
    probs = (0.0001, 0.25, 0.5, 0.75, 0.95, 1.0)
    got = exact_quantiles(df, list(cols), probs, buckets=16)
    for c, vals in cols.items():
        for p in probs:
            assert _same(got[(c, p)], _brute(vals, p)), (c, p)


def test_summary_quartiles_within_rank_error(spark):
    rng = random.Random(3)
    vals = [rng.expovariate(0.1) for _ in range(5000)] + [float("nan")] * 10
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    approx = summary_stats(df, ["x"]).first()
    exact = summary_stats_exact(df, ["x"]).first()
    finite = sorted(v for v in vals if not math.isnan(v))
    n = len(vals)
    for q, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
        rank = finite.index(approx[q]) + 1
        assert abs(rank - p * n) <= 0.01 * n + 1
        assert exact[q] == _brute(vals, p)
    assert math.isnan(approx["max"]) and math.isnan(approx["mean"])
    assert approx["count"] == n


def test_summary_of_nothing(spark):
    df = spark.createDataFrame([], "x double")
    row = summary_stats_exact(df, ["x"]).first()
    assert row["count"] == 0 and row["mean"] is None and row["q50"] is None
