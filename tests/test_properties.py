"""Property tests: histograms against NumPy, exact quantiles against sorting."""

import math

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cabmetrics.operators.distributions import exact_quantiles, histogram

values = st.lists(
    st.one_of(
        st.floats(min_value=-1e6, max_value=1e6, allow_nan=False),
        st.sampled_from([0.0, 1.0, 2.5, float("nan")]),
        st.none(),
    ),
    min_size=1,
    max_size=60,
)

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(values)
def test_histogram_counts_like_numpy(spark, vals):
    finite = np.array([v for v in vals if v is not None and not math.isnan(v)])
    rows = histogram(spark.createDataFrame([(v,) for v in vals], "x double"), ["x"], 50).orderBy("bin").collect()
    if finite.size == 0:
        assert rows == []
        return
    lo, hi = finite.min(), finite.max()
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    want, _ = np.histogram(finite, bins=50, range=(lo, hi))
    assert [r["n"] for r in rows] == list(want)


@SETTINGS
@given(values, st.sampled_from([0.1, 0.25, 0.5, 0.75, 0.99]))
def test_exact_quantile_is_the_ranked_value(spark, vals, p):
    got = exact_quantiles(spark.createDataFrame([(v,) for v in vals], "x double"), ["x"], (p,), buckets=8)[("x", p)]
    present = sorted((v for v in vals if v is not None), key=lambda v: (math.isnan(v), v))
    if not present:
        assert got is None
        return
    want = present[max(1, math.ceil(p * len(present))) - 1]
    assert (math.isnan(got) and math.isnan(want)) or got == want
