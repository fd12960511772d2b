"""Housekeeping for stored tables: many small files become few large ones."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmetrics.schema import PARTITION_COLUMN
from cabmetrics.storage.tables import WriteCheck, WriteMismatch, table_location, write_partitioned
from cabmetrics.storage.versions import serve, table_parts

FILE_BYTES = 128_000_000


def _rows(spark: SparkSession, parts: dict[str, list[int]], by: str) -> DataFrame:
    """Rows of all parts with their ``file``: its path and size, and the row's place in it."""
    found = None
    for folder, held in parts.items():
        rows = spark.read.parquet(folder)
        rows = rows.select("*", F.col("_metadata").alias("file"))
        rows = rows.where(F.col(by).isin(held)) if held else rows
        found = rows if found is None else found.unionByName(rows)
    return found


def _digest(columns: list[str]) -> Column:
    """A sum over rows that changes with any value and not with their order."""
    return F.sum(F.xxhash64(*columns).cast("decimal(38,0)"))


def _files(rows: DataFrame, columns: list[str], by: str) -> dict:
    """Per partition: its rows, their digest, and number and bytes of the files that hold them."""
    per_file = rows.groupBy(by, "file.file_path", "file.file_size").agg(F.count("*").alias("n"), _digest(columns).alias("digest"))
    found = per_file.groupBy(by).agg(
        F.sum("n").alias("rows"), F.sum("digest").alias("digest"), F.count("*").alias("files"), F.sum("file_size").alias("bytes")
    )
    return {r[by]: r for r in found.collect()}


def compact_table(
    spark: SparkSession, name: str, root: str, by: str = PARTITION_COLUMN, file_bytes: int = FILE_BYTES
) -> DataFrame:
    """Merge the small files of the partitioned table ``name`` into files of about ``file_bytes``.

    Only partitions with more files than they need are written again, to a new folder under
    ``root``. Their rows are read back and compared before the name moves to them in one
    step, so readers see every row once at any moment and a failed run changes nothing.
    Superseded files stay where they are, for readers that still use them; nothing names
    them any more. Returns rows and files of every partition before and after.
    """
    parts = (table_parts(spark, name) or {}).get("parts") or {table_location(spark, name): []}
    columns = spark.table(name).columns
    rows = _rows(spark, parts, by)
    before = _files(rows, columns, by)
    wanted = {key: min(r.files, -(-r.bytes // file_bytes)) for key, r in before.items()}
    crowded = sorted(key for key, r in before.items() if r.files > wanted[key])
    after = dict(before)
    if crowded:
        place = F.xxhash64("file.file_path", "file.row_index")
        slots = F.create_map(*(F.lit(x) for key in crowded for x in (key, wanted[key])))
        merged = rows.where(F.col(by).isin(crowded)).withColumn("slot", F.pmod(place, slots[F.col(by)]))
        folder = f"{root.rstrip('/')}/{uuid.uuid4().hex}"
        write_partitioned(merged.repartition(by, "slot").select(*columns), folder, by, mode="errorifexists")
        written = _files(_rows(spark, {folder: []}, by), columns, by)
        for key in crowded:
            if key not in written or (written[key].rows, written[key].digest) != (before[key].rows, before[key].digest):
                raise WriteMismatch(WriteCheck(before[key].rows, written[key].rows if key in written else 0))
        after |= written
        every = {folder: held or sorted(before) for folder, held in parts.items()}
        left = {folder: sorted(set(held) - set(crowded)) for folder, held in every.items()}
        serve(spark, name, columns, by, {folder: held for folder, held in left.items() if held} | {folder: crowded})
    report = [(key, r.rows, r.files, after[key].files, after[key].bytes) for key, r in sorted(before.items())]
    return spark.createDataFrame(report, f"{by} int, row_count bigint, files_before bigint, files_after bigint, stored_bytes bigint")
