import datetime as dt
import os

from cabmetrics.operators.cleaning import clean_trips, curate
from cabmetrics.operators.quality import quality_report
from cabmetrics.schema import CURATED_COLUMNS, RAW_FEED_SCHEMA
from cabmetrics.sources.feed import conform_trips
from cabmetrics.streaming import jobs
from cabmetrics.streaming.source import trip_stream

T0 = dt.datetime(2026, 3, 10, 8, 0)


def raw_rows(start, n, file_name, received):
    """Made-up raw feed rows, some dirty, some late."""
    rows = []
    for i in range(n):
        k = start + i
        pickup = T0 + dt.timedelta(hours=(k * 7) % 40) if k % 11 else None
        dropoff = pickup + dt.timedelta(minutes=5 + k % 30) if pickup else None
        fare = float("nan") if k % 13 == 0 else 5.0 + k % 40
        rows.append((k, 2, pickup, dropoff, float(1 + k % 9), 0.5 + k % 7, 1.0, "N", 100 + k % 5, 7, 1,
                     fare, 0.0, 0.5, 0.0, 0.0, 1.0, fare + 1.5, 2.5, 0.0, file_name, received))
    return rows


def land(spark, folder, i, rows):
    spark.createDataFrame(rows, RAW_FEED_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, f"arrival={i}"))


def test_streams_survive_a_restart_and_match_the_batch_result(spark, tmp_path):
    landing = str(tmp_path / "landing")
    batches = [raw_rows(0, 40, "f0", T0), raw_rows(40, 40, "f1", T0 + dt.timedelta(days=1)),
               raw_rows(20, 30, "f2", T0 + dt.timedelta(days=2))]
    land(spark, landing, 0, batches[0])
    land(spark, landing, 1, batches[1])

    def raw():
        return trip_stream(spark, landing, max_files_per_trigger=1)

    def run_all():
        jobs.ingest_stream(raw(), str(tmp_path / "curated"), str(tmp_path / "ck_ingest"))
        jobs.quality_stream(raw(), str(tmp_path / "quality"), str(tmp_path / "ck_quality"))
        jobs.trips_per_hour_stream(raw(), str(tmp_path / "hourly"), str(tmp_path / "ck_hourly"))

    run_all()
    # Stop, a new file arrives (with rows repeating earlier trips), restart.
    land(spark, landing, 2, batches[2])
    run_all()
    run_all()  # nothing new: nothing changes

    every = spark.createDataFrame([r for b in batches for r in b], RAW_FEED_SCHEMA)
    want = sorted(curate(conform_trips(every)).select(*CURATED_COLUMNS).collect())
    got = sorted(spark.read.parquet(str(tmp_path / "curated")).select(*CURATED_COLUMNS).collect())
    assert got == want

    q = {r["check_name"]: tuple(r) for r in jobs.read_result(spark, str(tmp_path / "quality"), "x int").collect()}
    assert q == {r["check_name"]: tuple(r) for r in quality_report(conform_trips(every)).collect()}

    hourly = jobs.read_result(spark, str(tmp_path / "hourly"), "x int")
    assert hourly.groupBy().sum("trip_count").first()[0] == clean_trips(conform_trips(every)).count()


def test_watermark_drops_records_later_than_the_bound(spark, tmp_path):
    landing = str(tmp_path / "landing")

    def rows(items, name):
        out = []
        for k, (h, m) in items:
            pickup = dt.datetime(2026, 3, 10, h, m)
            out.append((k, 2, pickup, pickup + dt.timedelta(minutes=10), 1.0, 2.0, 1.0, "N", 161, 7, 1,
                        10.0, 0.0, 0.5, 0.0, 0.0, 1.0, 11.5, 2.5, 0.0, name, T0))
        return out

    land(spark, landing, 0, rows([(1, (10, 0)), (2, (10, 30)), (3, (14, 10))], "f0"))
    land(spark, landing, 1, rows([(4, (13, 30)), (5, (14, 20))], "f1"))
    land(spark, landing, 2, rows([(6, (10, 45)), (7, (14, 50))], "f2"))
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ck")
    jobs.revenue_with_watermark_stream(
        trip_stream(spark, landing, max_files_per_trigger=1), out, ckpt, lateness="1 hour"
    )
    got = {r["window_start"].hour: (r["trip_count"], r["total_fare"])
           for r in jobs.read_result(spark, out, "x int").collect()}
    # Spark judges a batch's records against the watermark the batch before
    # it reached: by the third file it stands at 13:10, past the end of the
    # 10:00 window, so the 10:45 record is dropped.
    assert got == {10: (2, 20.0), 13: (1, 10.0), 14: (3, 30.0)}
