"""Writing, registering and checking stored trip tables.

Plain Parquet has no transaction log, so replacing a table in place would
destroy the old rows before the new ones are safe.  Every write here goes to
a fresh folder instead; only after the stored rows are counted and match the
rows written is the catalog name pointed at the new folder.  A failed or
repeated run therefore never leaves duplicated or partial rows readable
under the name.  (This assumes one writer per table.)
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cabmetrics.schema import PARTITION_COLUMN

DEFAULT_FORMAT = "parquet"
#: View property that holds the folder a published name points at.
LOCATION_PROPERTY = "cabmetrics.location"


def write_partitioned(
    df: DataFrame,
    path: str,
    by: str | list[str] | None = PARTITION_COLUMN,
    fmt: str = DEFAULT_FORMAT,
    mode: str = "overwrite",
) -> int:
    """Write ``df`` to ``path``, one folder per value of ``by``; return rows written.

    The row count is observed while writing (no second pass over the input).
    Each task writes its own rows to the partition folders it holds, so the
    write needs no shuffle; the row count per file is capped so that a
    partition value holding a large share of the rows still gives files of
    bounded size.
    """
    obs = Observation("write")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.mode(mode).format(fmt).option("maxRecordsPerFile", 5_000_000)
    if mode == "overwrite":
        # Replace the whole location, not only the partitions being written.
        writer = writer.option("partitionOverwriteMode", "static")
    if by:
        writer = writer.partitionBy(*([by] if isinstance(by, str) else by))
    writer.save(path)
    rows = int(obs.get["rows"])
    if by and not rows and mode != "append":
        # No partition folder was written, so an empty file keeps the columns.
        df.sparkSession.createDataFrame([], df.schema).write.mode("append").format(fmt).save(path)
    return rows


def read_table_path(spark: SparkSession, path: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """Read a stored table by its location."""
    return spark.read.format(fmt).load(path)


def read_table_name(spark: SparkSession, name: str) -> DataFrame:
    """Read a stored table through the catalog."""
    return spark.table(name)


def _table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def register_table(
    spark: SparkSession, name: str, path: str, fmt: str = DEFAULT_FORMAT, partitioned: bool = True
) -> bool:
    """Name the table stored at ``path`` in the catalog, unless the name exists.

    Partition folders are made known to the catalog, so a partitioned table
    never reads as empty.  Returns True when the name was created now.
    """
    if _table_exists(spark, name):
        return False
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING {fmt} LOCATION '{path}'")
    if partitioned and any(c.isPartition for c in spark.catalog.listColumns(name)):
        spark.catalog.recoverPartitions(name)
    return True


def table_location(spark: SparkSession, name: str) -> str | None:
    """The storage location the catalog gives for ``name``, or None if absent."""
    if not _table_exists(spark, name):
        return None
    for row in spark.sql(f"SHOW TBLPROPERTIES {name}").collect():
        if row["key"] == LOCATION_PROPERTY:
            return row["value"]
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").filter(F.col("col_name") == "Location").collect()
    return rows[0]["data_type"] if rows else None


def point_name(spark: SparkSession, name: str, path: str, fmt: str = DEFAULT_FORMAT) -> None:
    """Make ``name`` a view of the table stored at ``path``; older files are kept.

    Replacing a view is one change in the catalog, so readers see the old
    contents or the new ones, and a failure leaves the old ones.  Only a name
    that :func:`register_table` made has to be dropped first.
    """
    if _table_exists(spark, name) and spark.catalog.getTable(name).tableType != "VIEW":
        # The catalog entry is external, so dropping it leaves its files.
        spark.sql(f"DROP TABLE {name}")
    spark.sql(
        f"CREATE OR REPLACE VIEW {name} TBLPROPERTIES ('{LOCATION_PROPERTY}' = '{path}') AS SELECT * FROM {fmt}.`{path}`"
    )


@dataclass(frozen=True)
class WriteCheck:
    """Outcome of comparing written rows with the rows the stored table returns."""

    source_rows: int
    stored_rows: int

    @property
    def matches(self) -> bool:
        return self.source_rows == self.stored_rows

    def as_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [(self.source_rows, self.stored_rows, self.matches)],
            "source_rows bigint, stored_rows bigint, matches boolean",
        )


class WriteMismatch(RuntimeError):
    """The stored table does not return the rows that were written."""

    def __init__(self, check: WriteCheck):
        super().__init__(
            f"record count mismatch after write: wrote {check.source_rows}, "
            f"stored table returns {check.stored_rows}"
        )
        self.check = check


def reconcile_write(spark: SparkSession, source_rows: int, path: str, fmt: str = DEFAULT_FORMAT) -> WriteCheck:
    """Count the stored table at ``path`` and compare with ``source_rows``."""
    stored = read_table_path(spark, path, fmt).count()
    return WriteCheck(int(source_rows), int(stored))


def publish_table(
    spark: SparkSession,
    df: DataFrame,
    name: str,
    version_path: str,
    by: str | list[str] | None = PARTITION_COLUMN,
    fmt: str = DEFAULT_FORMAT,
) -> WriteCheck:
    """Write ``df`` to the fresh folder ``version_path``, check it, then name it.

    The write's row count is observed during the write and compared with a
    count of the stored files.  On a mismatch :class:`WriteMismatch` is
    raised and the catalog name keeps pointing at the previous contents.
    """
    written = write_partitioned(df, version_path, by, fmt, mode="errorifexists")
    check = reconcile_write(spark, written, version_path, fmt)
    if not check.matches:
        raise WriteMismatch(check)
    point_name(spark, name, version_path, fmt)
    return check


def _write_union(
    spark: SparkSession, df: DataFrame, previous_path: str | None, new_path: str, fmt: str
) -> int:
    """Write ``df`` with the union of its and the previous columns; return rows written."""
    out = df
    if previous_path is not None:
        old_schema = read_table_path(spark, previous_path, fmt).schema
        # Old columns first in their order, new ones after; missing ones null.
        out = spark.createDataFrame([], old_schema).unionByName(df, allowMissingColumns=True)
    return write_partitioned(out, new_path, by=None, fmt=fmt, mode="errorifexists")


def write_evolving_schema(
    spark: SparkSession, df: DataFrame, previous_path: str | None, new_path: str, fmt: str = DEFAULT_FORMAT
) -> DataFrame:
    """Store ``df`` at ``new_path`` with the union of its columns and the old ones.

    The new folder holds only ``df``'s rows; old columns it lacks are null.
    The old folder is left untouched, so a failed write never harms it.
    Returns the stored table read back.
    """
    _write_union(spark, df, previous_path, new_path, fmt)
    return read_table_path(spark, new_path, fmt)


def evolve_table(
    spark: SparkSession, name: str, df: DataFrame, new_path: str, fmt: str = DEFAULT_FORMAT
) -> DataFrame:
    """Replace the rows of table ``name`` with ``df``, keeping the union of columns.

    The new version goes to the fresh folder ``new_path``; the name moves to
    it only after its row count checks out, so a failed replacement leaves
    the previous version readable under the name.
    """
    previous = table_location(spark, name)
    written = _write_union(spark, df, previous, new_path, fmt)
    check = reconcile_write(spark, written, new_path, fmt)
    if not check.matches:
        raise WriteMismatch(check)
    point_name(spark, name, new_path, fmt)
    return read_table_name(spark, name)
