"""Tables that batches are merged into by key, without rewriting what a batch leaves alone.

Rows lie in buckets by a hash of their key. A merge writes the buckets that its batch
touches to a new version folder; the table's name is a view of every bucket's newest
version, and replacing that view is one change in the catalog. Readers therefore see all
of a merge or nothing of it, and files of other buckets stay as they are.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmetrics.session import checkpoint_root
from cabmetrics.storage.tables import WriteMismatch, reconcile_write, write_partitioned
from cabmetrics.storage.versions import serve, table_parts

BUCKET = "bucket"
#: A table served by so many versions is rewritten whole by the next merge.
MAX_VERSIONS = 32


def upsert(
    spark: SparkSession,
    batch: DataFrame,
    name: str,
    root: str,
    key: str,
    reduce: Callable[[DataFrame], DataFrame],
    buckets: int,
    anew: bool = False,
) -> None:
    """Merge ``batch`` into the table ``name``, whose versions lie under ``root``.

    ``reduce`` turns any rows into one row per key, whatever was reduced before; it runs on
    the batch first, so that a key with very many rows is small afterwards, and then on the
    touched buckets with the batch. A table keeps the bucket count it was made with. With
    ``anew`` the batch replaces all rows.
    """
    before = None if anew else table_parts(spark, name)
    if before:
        buckets = before["buckets"]
    # The same hash deals rows to tasks, so every task holds and writes one bucket.
    bucket = F.pmod(F.hash(key), F.lit(buckets))
    checkpoint_root(spark)
    rows = reduce(batch)
    columns, touched, kept = rows.columns, [], {}
    if before:
        rows = rows.checkpoint()
        touched = [r[0] for r in rows.select(bucket).distinct().collect()]
        if not touched:
            return
        stored = spark.table(name)
        if len(before["parts"]) < MAX_VERSIONS:
            stored = stored.where(F.col(BUCKET).isin(touched))
            left = {folder: sorted(set(held) - set(touched)) for folder, held in before["parts"].items()}
            kept = {folder: held for folder, held in left.items() if held}
        else:
            touched = list(range(buckets))
        rows = reduce(stored.select(*columns).unionByName(rows).repartition(buckets, key))
    else:
        rows = rows.repartition(buckets, key)
    folder = f"{root.rstrip('/')}/{uuid.uuid4().hex}"
    written = write_partitioned(rows.withColumn(BUCKET, bucket), folder, BUCKET, mode="errorifexists")
    check = reconcile_write(spark, written, folder)
    if not check.matches:
        raise WriteMismatch(check)
    held = sorted(touched or range(buckets)) if written else []
    serve(spark, name, [*columns, BUCKET], BUCKET, kept | {folder: held}, buckets=buckets)
