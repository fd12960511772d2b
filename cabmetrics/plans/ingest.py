"""Ingest jobs: raw feed or CSV drops -> audited, cleaned, enriched, published table.

One ingest reads its raw input once: the five quality verdicts and the
retention counts are observed on the raw rows while they flow into the
write, and so is the number of rows written.  The stored table is then
counted and must match, or the run fails before the catalog name moves.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cabmetrics.operators import quality
from cabmetrics.operators.cleaning import curate
from cabmetrics.operators.cleaning import enrich_trips as add_derived_columns
from cabmetrics.plans.common import (
    CURATED_TABLE,
    conformed_trips,
    feed_path,
    lines,
    raw_feed,
)
from cabmetrics.schema import CURATED_COLUMNS, DERIVED_COLUMNS, TRIP_COLUMNS
from cabmetrics.session import fresh_path, work_path
from cabmetrics.sources.csv_drops import read_trips_csv as parse_csv
from cabmetrics.sources.csv_drops import drop_parse_failures as parse_failures
from cabmetrics.sources.csv_drops import read_drop_fields, read_trips_csv_by_file, write_csv_drops
from cabmetrics.sources.fallback import read_with_fallback
from cabmetrics.sources.feed import conform_trips, read_trip_feed
from cabmetrics.storage.tables import WriteCheck, WriteMismatch, point_name, publish_table, read_table_name, write_partitioned

CSV_TABLE = "curated_trips_csv"
CSV_COLUMNS = [*TRIP_COLUMNS, *DERIVED_COLUMNS]


@dataclass
class IngestResult:
    """What one ingest run produced."""

    table: DataFrame
    verdicts: DataFrame
    retention: DataFrame
    check: WriteCheck
    location: str
    source: str


def ingest(
    spark: SparkSession,
    trips: DataFrame,
    table_name: str,
    table_root: str,
    columns: list[str],
    source: str,
) -> IngestResult:
    """Audit ``trips`` (conformed rows), clean and enrich them, and publish.

    The audit is observed on the raw rows as they stream into the write, so
    the raw input is read once for audit, retention and write together.  The
    verdicts never stop the run; only a mismatch between written and stored
    rows does.  Each run writes a fresh folder under ``table_root``.  The
    verdicts and retention figures stay readable afterwards as
    ``<table_name>_verdicts`` and ``<table_name>_retention``.

    The stored table always has all curated columns; the result's ``table``
    has the given ``columns``.
    """
    audit = Observation(f"audit_{uuid.uuid4().hex[:8]}")
    observed = trips.observe(audit, *quality.audit_metrics())
    curated = curate(observed).select(*CURATED_COLUMNS)
    version = uuid.uuid4().hex
    location = f"{table_root.rstrip('/')}/{version}"
    check = publish_table(spark, curated, table_name, location)
    verdicts, kept = quality.audit_frames(spark, audit.get)
    for name, frame in (("verdicts", verdicts), ("retention", kept)):
        path = f"{table_root.rstrip('/')}/{name}/{version}"
        write_partitioned(frame.coalesce(1), path, by=None, mode="errorifexists")
        point_name(spark, f"{table_name}_{name}", path)
    table = read_table_name(spark, table_name).select(*columns)
    return IngestResult(table, verdicts, kept, check, location, source)


def _root(spark: SparkSession, table_name: str, table_root: str | None) -> str:
    return table_root or work_path(spark, "tables", table_name)


def ingest_parquet_feed(
    spark: SparkSession, feed: str, table_name: str = CURATED_TABLE, table_root: str | None = None
) -> IngestResult:
    """Ingest the raw Parquet feed at ``feed`` into the table ``table_name``."""
    trips = conform_trips(read_trip_feed(spark, feed))
    return ingest(spark, trips, table_name, _root(spark, table_name, table_root), CURATED_COLUMNS, "parquet")


def ingest_csv_drops(
    spark: SparkSession, csv_path: str, table_name: str = CURATED_TABLE, table_root: str | None = None
) -> IngestResult:
    """Ingest vendor CSV drops under ``csv_path`` into ``table_name``, where their trip ids are null."""
    trips = parse_csv(spark, csv_path).withColumn("trip_id", F.lit(None).cast("bigint"))
    return ingest(spark, trips, table_name, _root(spark, table_name, table_root), CSV_COLUMNS, "csv")


def ingest_fallback(
    spark: SparkSession,
    primary_csv: str,
    fallback_feed: str,
    table_name: str = CURATED_TABLE,
    table_root: str | None = None,
) -> IngestResult:
    """Ingest the primary CSV location, or the Parquet feed when it is missing.

    Raises before writing anything when neither location exists.
    """
    trips, source = read_with_fallback(spark, primary_csv, fallback_feed)
    return ingest(spark, trips, table_name, _root(spark, table_name, table_root), CURATED_COLUMNS, source)


def materialize_csv_drops(spark: SparkSession, data_dir: str) -> str:
    """Lay the text lines of the CSV drops out as files; return their folder."""
    path = fresh_path(spark, "landing", "csv_drops")
    write_csv_drops(lines(spark, data_dir), path)
    return path


# ---- jobs over a data folder -------------------------------------------------


def conform_trips_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw feed conformed to the declared trip schema, every row kept."""
    return conformed_trips(spark, data_dir)


def read_trips_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vendor CSV drops written out as files and parsed by position."""
    return parse_csv(spark, materialize_csv_drops(spark, data_dir))


def enrich_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four derived columns on every conformed feed row, dirty ones included."""
    return add_derived_columns(conformed_trips(spark, data_dir)).select("trip_id", *DERIVED_COLUMNS)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-rule audit of the raw feed, one verdict row per rule."""
    return quality.quality_report(conformed_trips(spark, data_dir))


def retention_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Original, cleaned and removed row counts and the retained percentage."""
    return quality.retention_report(conformed_trips(spark, data_dir))


def file_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit per delivered source file."""
    return quality.file_quality_report(conformed_trips(spark, data_dir, keep=("source_file",)))


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows that cleaning removes, with reasons; also stored as a table.

    The quarantine table keeps every raw column exactly as delivered (so a
    row can be inspected and replayed through ingest) plus its reasons; the
    returned frame is that stored table's key columns and reasons.
    """
    raw = raw_feed(spark, data_dir)
    as_delivered = F.struct(*[F.col(c) for c in raw.columns]).alias("raw")
    bad = quality.quarantine_bad_rows(conform_trips(raw, keep=(as_delivered,)))
    location = fresh_path(spark, "tables", "quarantined_trips")
    publish_table(spark, bad.select("raw.*", "reasons"), "quarantined_trips", location, by=None)
    return read_table_name(spark, "quarantined_trips").select(
        "trip_id", "source_file", "received_at", "reasons"
    )


def ingest_trips_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw Parquet feed and return the published curated table."""
    return ingest_parquet_feed(spark, feed_path(data_dir)).table


def ingest_trips_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the vendor CSV drops and return the published curated table."""
    return ingest_csv_drops(spark, materialize_csv_drops(spark, data_dir)).table


def ingest_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest from the CSV landing folder, else from the Parquet feed.

    The landing folder is filled from the vendor drops first, so the primary
    branch is taken; the fallback is taken when no landing folder exists.
    """
    primary = materialize_csv_drops(spark, data_dir)
    return ingest_fallback(spark, primary, feed_path(data_dir)).table


def vendor_drop_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five-rule audit per vendor CSV drop, after parsing by position."""
    rows = read_trips_csv_by_file(spark, materialize_csv_drops(spark, data_dir))
    return quality.file_quality_report(rows, file_col="file_name")


def drop_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vendor CSV drop and column, the share of non-empty fields that failed to parse."""
    fields = read_drop_fields(spark, materialize_csv_drops(spark, data_dir))
    return parse_failures(fields, lines(spark, data_dir))


def ingest_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the trip feed and the CSV drops and return every check of both, passed or not.

    The report is stored and stays readable as ``ingest_run_report``. Failed checks stop
    nothing; stored rows that differ from the cleaned ones do.
    """
    runs = [
        ingest_parquet_feed(spark, feed_path(data_dir)),
        ingest_csv_drops(spark, materialize_csv_drops(spark, data_dir), table_name=CSV_TABLE),
    ]
    parts = []
    for run in runs:
        kept = run.retention.first()
        if run.check.stored_rows != kept.cleaned_rows:
            raise WriteMismatch(WriteCheck(kept.cleaned_rows, run.check.stored_rows))
        parts.append(run.verdicts.select(
            F.lit(run.source).alias("source"), "check_name", "issue_count", "total_rows", "passed",
            F.lit(kept.cleaned_rows).cast("long").alias("cleaned_rows"), F.lit(kept.retained_pct).cast("double").alias("retained_pct"),
        ))
    publish_table(spark, parts[0].union(parts[1]).coalesce(1), "ingest_run_report", fresh_path(spark, "tables", "ingest_run_report"), by=None)
    return read_table_name(spark, "ingest_run_report")
