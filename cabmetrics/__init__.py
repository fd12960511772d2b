"""cabmetrics: trip-record analytics on Apache Spark.

The library ingests raw taxi-trip feeds (typed Parquet and vendor CSV drops),
audits and cleans them, publishes a weekday-partitioned curated table, reports
demand, revenue and distributions, and trains and diagnoses fare models with
MLlib.  Every operator is a DataFrame -> DataFrame (or Column -> Column)
function, so the heavy lifting stays inside Spark's optimizer and executors.
"""

__version__ = "0.1.0"
