import math
import os

import numpy as np
import pytest
from cabmetrics.models.features import fare_model_features, scaled_features
from cabmetrics.plans.common import curated_trips


@pytest.fixture(scope="module")
def model_table(spark, sf001):
    return fare_model_features(curated_trips(spark, sf001)).cache()


def test_scaled_features_divide_by_sample_deviation(spark, model_table):
    scaled = scaled_features(model_table).toPandas().set_index("trip_id")
    raw = model_table.toPandas()
    sd = raw["trip_distance"].std(ddof=1)
    first = raw.iloc[0]
    got = scaled.loc[first["trip_id"], "s_trip_distance"]
    got = got.iloc[0] if hasattr(got, "iloc") else got
    assert math.isclose(got, first["trip_distance"] / sd, rel_tol=1e-9)
