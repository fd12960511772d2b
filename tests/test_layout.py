"""Results that must not depend on how files were written, and empty results."""

import math

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cabmetrics.operators.cleaning import clean_trips
from cabmetrics.sources.csv_drops import read_trips_csv, write_csv_drops
from cabmetrics.storage.tables import read_table_path, register_table, write_partitioned


def test_nan_distance_survives_a_file_whose_statistics_leave_it_out(spark, tmp_path):
    trips = pa.table({"trip_distance": [math.nan, 0.0, -1.0], "passenger_count": [1, 1, 1], "fare_amount": [5.0] * 3})
    pq.write_table(trips, tmp_path / "trips.parquet")
    rows = spark.read.parquet(str(tmp_path / "trips.parquet")).select(
        "*", F.expr("timestamp_ntz'2026-03-01 10:00:00'").alias("pickup_ts"), F.expr("timestamp_ntz'2026-03-01 10:10:00'").alias("dropoff_ts")
    )
    assert [math.isnan(r.trip_distance) for r in clean_trips(rows).collect()] == [True]


def test_table_without_rows_keeps_its_columns(spark, tmp_path):
    path = str(tmp_path / "none")
    assert write_partitioned(spark.range(3).withColumn("pickup_day_of_week", F.lit(1)).where("id > 5"), path) == 0
    assert read_table_path(spark, path).columns == ["id", "pickup_day_of_week"]
    register_table(spark, "table_without_rows", path)
    assert spark.table("table_without_rows").count() == 0
    spark.sql("DROP TABLE table_without_rows")


def test_large_drop_is_split_and_numbers_are_read_strictly(spark, tmp_path):
    # Lines made up for the test: distances that only look like numbers, and a backslash before a quote.
    lines = ["header"] + [f'1,2026-03-01 10:00:00,2026-03-01 10:10:00,1,{d},1,"x\\",161,237,1,7.5' for d in ("1.5", "1d", "0x1p3", "Inf", "NaN", "2e1")]
    rows = spark.createDataFrame([("a.csv", k, line) for k, line in enumerate(lines, 1)], "file_name string, line_no int, line string")
    write_csv_drops(rows, str(tmp_path / "drops"), part_lines=3)
    assert len(list((tmp_path / "drops" / "file_name=a.csv").glob("part=*"))) == 3
    read = read_trips_csv(spark, str(tmp_path / "drops")).collect()
    assert sorted(str(r.trip_distance) for r in read) == ["1.5", "20.0", "None", "None", "None", "nan"]
    assert {(r[6], r.fare_amount) for r in read} == {("x\\", 7.5)}


def test_line_of_spaces_is_a_row_and_an_empty_line_is_not(spark, tmp_path):
    # Lines made up for the test.
    lines = ["header", "   ", "", "\t", "2,2026-03-01 10:00:00"]
    rows = spark.createDataFrame([("a.csv", k, line) for k, line in enumerate(lines, 1)], "file_name string, line_no int, line string")
    write_csv_drops(rows, str(tmp_path / "drops"))
    read = [tuple(r) for r in read_trips_csv(spark, str(tmp_path / "drops")).collect()]
    assert sorted(sum(v is not None for v in r) for r in read) == [0, 0, 2]
