"""Merge trip corrections: one current record per trip, by latest arrival.

The merge keeps a *state* table holding the latest record of every trip
seen, including records that fail cleaning (so a later replay of an older,
clean record cannot bring a deleted trip back).  Choosing the latest record
is a maximum over ``(received_at, record)``, which is associative and
commutative: batches merged in any grouping or order, or merged twice, give
the same state.  The curated view is the state's clean records, enriched.

A trip id with very many records costs one row per task (partial aggregation).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cabmetrics.operators.cleaning import enrich_trips, keep_condition
from cabmetrics.schema import CURATED_COLUMNS, TRIP_COLUMNS

STATE_COLUMNS = ["trip_id", *TRIP_COLUMNS, "received_at"]
# Struct field order decides which record is later: arrival time first,
# then the record's values, so ties on arrival resolve the same way always.
_ORDER = ["received_at", *TRIP_COLUMNS]


def _record():
    return F.struct(*_ORDER)


def latest_per_trip(records: DataFrame) -> DataFrame:
    """One row per ``trip_id``: its latest record (exact repeats collapse)."""
    return (
        records.groupBy("trip_id")
        .agg(F.max(_record()).alias("r"))
        .select("trip_id", *[F.col(f"r.{c}").alias(c) for c in _ORDER])
        .select(*STATE_COLUMNS)
    )


def trip_state(records: DataFrame) -> DataFrame:
    """The latest record of every trip with its derived columns, ``kept`` if it passes cleaning.

    ``records`` may hold earlier results of this function beside new records.
    """
    return enrich_trips(latest_per_trip(records.select(*STATE_COLUMNS))).withColumn("kept", keep_condition())


def trip_changes(records: DataFrame, since: dt.datetime) -> DataFrame:
    """What records received from ``since`` on changed in the curated trips.

    One row per trip that was inserted, updated or deleted, with its current columns (null
    for a delete). A trip delivered again with nothing but a later arrival is no change.
    One scan finds each trip's latest record before ``since`` and its latest of all.
    """
    record = F.struct("received_at", F.struct(*TRIP_COLUMNS).alias("trip"), keep_condition().alias("kept"))
    earlier = F.when(F.col("received_at") < F.lit(str(since)).cast("timestamp_ntz"), record)
    states = records.groupBy("trip_id").agg(F.max(earlier).alias("before"), F.max(record).alias("after"))
    was, is_ = F.coalesce("before.kept", F.lit(False)), F.col("after.kept")
    differs = ~F.col("before.trip").eqNullSafe(F.col("after.trip"))
    change = F.when(is_ & ~was, "insert").when(was & ~is_, "delete").when(was & is_ & differs, "update")
    changed = states.select("trip_id", change.alias("change_type"), "after.received_at", "after.trip.*").where("change_type IS NOT NULL")
    shown = [F.when(F.col("change_type") != "delete", F.col(c)).alias(c) for c in [*CURATED_COLUMNS[1:], "received_at"]]
    return enrich_trips(changed).select("trip_id", "change_type", *shown)


def correction_audit(records: DataFrame) -> DataFrame:
    """Per corrected trip: its latest record against the one it replaced.

    ``records`` are conformed feed rows with ``received_at``.  A trip counts
    as corrected when it has at least two different records (exact repeats
    do not count).  The latest record is the maximum of ``(received_at,
    record)``, the replaced one the next different one below it.  Repeats
    collapse inside each task, and every task then drops all but the two highest
    records of a trip, so a trip with very many records stays small.
    """
    rec = _record()
    newest = W.partitionBy("trip_id").orderBy(F.desc("record"))
    latest_two = (
        records.select("trip_id", rec.alias("record"))
        .distinct()
        .withColumn("place", F.row_number().over(newest))
        .filter("place <= 2")
    )
    return (
        latest_two.groupBy("trip_id")
        .agg(F.max("record").alias("last"), F.min("record").alias("prev"))
        .filter("last <> prev")
        .select(
            "trip_id",
            F.col("prev.received_at").alias("previous_received_at"),
            F.col("prev.fare_amount").alias("previous_fare"),
            F.col("prev.total_amount").alias("previous_total"),
            F.col("last.received_at").alias("latest_received_at"),
            F.col("last.fare_amount").alias("latest_fare"),
            F.col("last.total_amount").alias("latest_total"),
            (F.col("last.fare_amount") - F.col("prev.fare_amount")).alias("fare_change"),
        )
        .orderBy("trip_id")
    )
