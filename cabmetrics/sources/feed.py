"""The raw Parquet trip feed and its conformance to the declared trip schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabmetrics.functions import whole_int
from cabmetrics.schema import FEED_RENAMES, RAW_FEED_SCHEMA, TRIP_FIELDS


def read_trip_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw Parquet feed under its declared schema (no inference)."""
    return spark.read.schema(RAW_FEED_SCHEMA).parquet(path)


def conform_trips(raw: DataFrame, keep: tuple = ()) -> DataFrame:
    """Rename and cast raw feed rows to ``trip_id`` plus the declared 18 columns.

    Integer columns take the whole-number value and become null for null, NaN,
    fractional or out-of-range input; doubles keep their values, NaN included;
    timestamps keep their wall-clock values and text is kept as written.
    ``keep`` names extra raw columns (such as ``source_file``), or gives
    column expressions over the raw rows, to carry along.
    """
    feed_name = {v: k for k, v in FEED_RENAMES.items()}
    source_types = {f.name: f.dataType for f in raw.schema.fields}
    cols = [F.col("trip_id").cast("long").alias("trip_id")]
    for name, dtype in TRIP_FIELDS:
        src_name = feed_name.get(name, name)
        src = F.col(src_name)
        if isinstance(dtype, T.IntegerType):
            integral = isinstance(source_types.get(src_name), T.IntegralType)
            cols.append(whole_int(src, integral).alias(name))
        else:
            cols.append(src.cast(dtype).alias(name))
    cols += [F.col(k) if isinstance(k, str) else k for k in keep]
    return raw.select(*cols)
