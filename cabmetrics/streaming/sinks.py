"""Result sinks for streaming aggregates that survive stops and restarts.

A streaming aggregate keeps its running state in the query's checkpoint; the
sink stores each micro-batch's result as its own snapshot folder
``batch=<id>``.  A batch that is replayed after a failure rewrites the same
folder, and a reader takes the newest snapshot, so the stored result is
always one complete, consistent table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "batch"


def _snapshot_path(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/{BATCH}={batch_id}"


def read_snapshot(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """The newest stored snapshot (optionally older than batch ``before``), or None."""
    try:
        all_ = spark.read.parquet(path)
    except Exception as err:  # no snapshot written yet
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise
    if before is not None:
        all_ = all_.filter(F.col(BATCH) < before)
    latest = all_.agg(F.max(BATCH)).first()[0]
    if latest is None:
        return None
    return all_.filter(F.col(BATCH) == latest).drop(BATCH)


class SnapshotSink:
    """``foreachBatch`` sink writing the full result of every micro-batch.

    With ``key`` set (update output mode), the batch holds only changed rows:
    they replace the rows with the same key in the previous snapshot.
    Without ``key`` (complete output mode), the batch is the whole result.
    ``transform`` reshapes the result first (for example a lookup join on the
    already aggregated rows).
    """

    def __init__(
        self,
        path: str,
        transform: Callable[[DataFrame], DataFrame] | None = None,
        key: list[str] | None = None,
    ):
        self.path = path
        self.transform = transform
        self.key = key

    def _previous(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        """The snapshot of the batch before ``batch_id`` (None before the first).

        Micro-batch ids are consecutive from 0 and a batch is only recorded as
        done after its sink call returned, so that snapshot is complete;
        reading it by its own path keeps each batch's cost independent of how
        many batches came before.
        """
        if batch_id == 0:
            return None
        return spark.read.parquet(_snapshot_path(self.path, batch_id - 1))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        out = self.transform(batch) if self.transform else batch
        prev = self._previous(spark, batch_id) if self.key else None
        if prev is None:
            out.write.mode("overwrite").parquet(_snapshot_path(self.path, batch_id))
            return
        # The changed rows are used twice below, but must be computed once.
        changed = out.persist()
        try:
            kept = prev.join(changed.select(*self.key), self.key, "left_anti")
            kept.unionByName(changed).write.mode("overwrite").parquet(_snapshot_path(self.path, batch_id))
        finally:
            changed.unpersist()


# Streaming aggregates here keep a few thousand keys at most (hours, zones,
# counters), so a handful of state partitions serves any cluster size and
# keeps each micro-batch to a handful of tasks.
STATE_PARTITIONS = 8


def start_with(
    out: DataFrame,
    sink: SnapshotSink,
    output_mode: str,
    checkpoint: str,
    timeout_s: float | None = None,
    state_partitions: int = STATE_PARTITIONS,
):
    """Run ``out`` into ``sink`` until every available input is processed.

    The state partition count is fixed when a query first starts (Spark
    records it in the checkpoint); later restarts keep the recorded count.
    """
    spark = out.sparkSession
    writer = out.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        query = writer.trigger(availableNow=True).start()
    finally:
        spark.conf.set(key, before)
    return _wait(query, timeout_s)


def run_to_end(writer, timeout_s: float | None = None):
    """Start a ``DataStreamWriter`` with an available-now trigger and wait for it."""
    return _wait(writer.trigger(availableNow=True).start(), timeout_s)


def _wait(query, timeout_s: float | None):
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()
    return query
