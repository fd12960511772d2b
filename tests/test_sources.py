import datetime as dt
import os
import tempfile

import pytest
from pyspark.errors import AnalysisException

from cabmetrics.schema import RAW_FEED_SCHEMA, TRIP_COLUMNS
from cabmetrics.sources import conform_trips, read_trips_csv, read_with_fallback, write_csv_drops

HEADER = ",".join(
    ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count", "trip_distance",
     "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID", "payment_type", "fare_amount",
     "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount",
     "congestion_surcharge"]
)

# Vendor lines made up for the test: good, bad fields, short, long, blank, header again.
LINES = [
    HEADER,
    "2,2026-03-01 10:00:00,2026-03-01 10:12:00,1,2.5,1,N,161,237,1,12.5,1,0.5,2,0,1,18,2.5",
    "1.0,2026-03-01 10:00:00.5,03/01/2026 10:12,1.0,NaN,1,\" N\",161,237,1,n/a,1,0.5,2,0,1,18,2.5",
    "2,2026-03-01 11:00:00,2026-03-01 11:05:00,2",
    "2,2026-03-01 12:00:00,2026-03-01 12:05:00,2,1.1,1,y,1,2,1,7.5,0,0.5,0,0,1,9,0,1.75,extra",
    "",
    HEADER,
    "qwertyuiopasdfghjklzxcvbnm",
]


@pytest.fixture()
def drops(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="drops-"), "csv")
    rows = [("drop_a.csv", i + 1, line) for i, line in enumerate(LINES)]
    rows += [("drop b.csv", 1, HEADER), ("drop b.csv", 2, LINES[1])]
    write_csv_drops(spark.createDataFrame(rows, "file_name string, line_no int, line string"), path)
    return path


def test_csv_binds_by_position_and_loses_no_line(spark, drops):
    df = read_trips_csv(spark, drops)
    assert df.columns == TRIP_COLUMNS
    rows = df.collect()
    # 10 lines: each file's first line is skipped and the blank line gives no row.
    assert len(rows) == 7
    by_fare = {r["fare_amount"]: r for r in rows if r["fare_amount"] is not None}
    good = by_fare[12.5]
    assert good["pickup_ts"] == dt.datetime(2026, 3, 1, 10, 0) and good["vendor_id"] == 2
    bad = [r for r in rows if r["store_and_fwd_flag"] == " N"][0]
    assert bad["vendor_id"] is None and bad["passenger_count"] is None
    assert bad["pickup_ts"] is None and bad["dropoff_ts"] is None
    assert bad["trip_distance"] != bad["trip_distance"]  # NaN
    assert bad["fare_amount"] is None and bad["rate_code_id"] == 1
    short = [r for r in rows if r["passenger_count"] == 2 and r["trip_distance"] is None][0]
    assert all(short[c] is None for c in TRIP_COLUMNS[4:])
    long_ = by_fare[7.5]
    assert long_["congestion_surcharge"] == 0.0 and long_["store_and_fwd_flag"] == "y"
    header_again = [r for r in rows if r["store_and_fwd_flag"] == "store_and_fwd_flag"]
    assert len(header_again) == 1 and header_again[0]["vendor_id"] is None
    junk = [r for r in rows if all(r[c] is None for c in TRIP_COLUMNS)]
    assert len(junk) == 1


def test_conform_renames_and_casts(spark):
    ts = dt.datetime(2026, 3, 2, 9, 30)
    raw = spark.createDataFrame(
        [(7, 2, ts, ts + dt.timedelta(minutes=5), 1.0, 1.2, 99.0, "Y", 161, 43, 1, 9.5, 0.0, 0.5, 1.0, 0.0, 1.0,
          12.0, 2.5, 0.0, "f.parquet", ts),
         (8, 2**40, ts, None, 1.5, float("nan"), float("nan"), None, 3, 4, 0, float("nan"), None, None, None,
          None, None, None, None, None, "f.parquet", ts)],
        RAW_FEED_SCHEMA,
    )
    out = conform_trips(raw)
    assert out.columns == ["trip_id", *TRIP_COLUMNS]
    a, b = out.orderBy("trip_id").collect()
    assert (a["vendor_id"], a["passenger_count"], a["rate_code_id"], a["pickup_zone_id"]) == (2, 1, 99, 161)
    assert a["pickup_ts"] == ts
    assert (b["vendor_id"], b["passenger_count"], b["rate_code_id"]) == (None, None, None)
    assert b["fare_amount"] != b["fare_amount"]
    assert dict(out.dtypes)["pickup_ts"] == "timestamp_ntz"


def test_fallback_only_for_a_missing_path(spark, drops, tmp_path):
    feed = str(tmp_path / "feed.parquet")
    ts = dt.datetime(2026, 3, 2, 9, 30)
    spark.createDataFrame(
        [(1, 2, ts, ts, 1.0, 1.0, 1.0, "N", 1, 2, 1, 5.0, 0.0, 0.0, 0.0, 0.0, 0.0, 5.0, 0.0, 0.0, "f", ts)],
        RAW_FEED_SCHEMA,
    ).write.parquet(feed)
    df, source = read_with_fallback(spark, drops, feed)
    assert source == "csv" and df.count() == 7 and df.filter("trip_id IS NOT NULL").count() == 0
    df, source = read_with_fallback(spark, str(tmp_path / "missing"), feed)
    assert source == "parquet" and df.count() == 1
    with pytest.raises(AnalysisException):
        read_with_fallback(spark, str(tmp_path / "missing"), str(tmp_path / "also_missing"))


def test_each_drop_is_one_file_in_line_order(spark, drops):
    folders = sorted(d for d in os.listdir(drops) if d.startswith("file_name="))
    assert folders == ["file_name=drop b.csv", "file_name=drop_a.csv"]
    parts = {}
    for folder in folders:
        names = [f for f in os.listdir(os.path.join(drops, folder, "part=0")) if f.startswith("part-")]
        assert len(names) == 1
        parts[folder] = os.path.join(drops, folder, "part=0", names[0])
    with open(parts["file_name=drop_a.csv"]) as fh:
        assert fh.read().split("\n")[:-1] == LINES
