import os
import uuid

import pytest
from pyspark.sql import functions as F

from cabmetrics.plans import ingest
from cabmetrics.schema import CURATED_COLUMNS
from cabmetrics.sources.feed import read_trip_feed
from cabmetrics.storage.tables import publish_table


def test_ingest_reports_audit_and_publishes_once(spark, sf001, tmp_path):
    name = f"curated_{uuid.uuid4().hex[:8]}"
    feed = os.path.join(sf001, "trip_records.parquet")
    first = ingest.ingest_parquet_feed(spark, feed, table_name=name, table_root=str(tmp_path))
    assert sorted(first.verdicts.collect()) == sorted(ingest.quality_report(spark, sf001).collect())
    assert first.retention.collect() == ingest.retention_report(spark, sf001).collect()
    kept = first.retention.first()["cleaned_rows"]
    assert first.check.matches and first.check.stored_rows == kept
    # A repeated run replaces the contents under the name; nothing doubles.
    second = ingest.ingest_parquet_feed(spark, feed, table_name=name, table_root=str(tmp_path))
    assert second.location != first.location
    assert spark.table(name).count() == kept


def test_verdicts_stay_readable_and_csv_drops_keep_all_columns(spark, sf0001, tmp_path):
    name = f"curated_{uuid.uuid4().hex[:8]}"
    run = ingest.ingest_csv_drops(spark, ingest.materialize_csv_drops(spark, sf0001), name, str(tmp_path))
    assert sorted(spark.table(name).columns) == sorted(CURATED_COLUMNS)
    assert spark.table(name).where("trip_id IS NOT NULL").count() == 0
    assert sorted(spark.table(f"{name}_verdicts").collect()) == sorted(run.verdicts.collect())
    assert spark.table(f"{name}_retention").collect() == run.retention.collect()


def test_feed_without_a_clean_row_gives_an_empty_table_and_its_verdicts(spark, sf0001, tmp_path):
    feed = str(tmp_path / "feed")
    read_trip_feed(spark, os.path.join(sf0001, "trip_records.parquet")).withColumn("fare_amount", F.lit(-1.0)).write.parquet(feed)
    name = f"curated_{uuid.uuid4().hex[:8]}"
    ingest.ingest_parquet_feed(spark, feed, name, str(tmp_path / "tables"))
    assert spark.table(name).count() == 0 and sorted(spark.table(name).columns) == sorted(CURATED_COLUMNS)
    assert spark.table(f"{name}_verdicts").count() == 5
